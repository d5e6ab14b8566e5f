"""Data-quality checks for any table.

Every check returns findings with the columns ``check_name``, ``column_name`` and ``n_rows``,
including zero counts. Findings may overlap and never fail the job. NaN is treated as null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from churnsift.functions.columns import numeric_value, nan_as_null
from churnsift.functions.money import zero_if_null
from churnsift.operators.quantiles import iqr_fences


@dataclass(frozen=True)
class CheckRules:
    """Checks to run in addition to the null count for every column.

    Attributes:
        keys: Columns that should form a unique key.
        outliers: Columns to check for outliers, mapped to their IQR multipliers.
        ranges: Columns that must be numeric, mapped to their inclusive valid ranges.
        non_negative: Columns that must not be negative.
    """

    keys: Sequence[str] = ()
    outliers: Mapping[str, float] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    non_negative: Sequence[str] = ()


def check_table(
    df: DataFrame, rules: CheckRules, distinct_keys: int | None = None
) -> DataFrame:
    """Run all checks, evaluating the row-level checks in a single scan.

    ``distinct_keys`` is forwarded to `check_duplicate_keys`.
    """
    findings = _count_failures(
        df,
        [
            *(_null_check(df, name) for name in df.columns),
            *(_outlier_check(df, name, k) for name, k in rules.outliers.items()),
            *(_range_check(df, name, *bounds) for name, bounds in rules.ranges.items()),
            *(_negative_check(df, name) for name in rules.non_negative),
        ],
    )
    if not rules.keys:
        return findings
    return findings.unionByName(check_duplicate_keys(df, rules.keys, distinct_keys))


def check_nulls(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Count nulls in the given columns (all by default). Empty strings are not null."""
    return _count_failures(df, [_null_check(df, name) for name in names or df.columns])


def check_duplicate_keys(
    df: DataFrame, keys: Sequence[str], distinct_keys: int | None = None
) -> DataFrame:
    """Count duplicate rows by key: three occurrences count as 2. Null keys compare equal.

    Pass the distinct key count as ``distinct_keys``, if already known, to avoid shuffling the keys.
    """
    if distinct_keys is None:
        counts = df.groupBy(*(nan_as_null(df, key) for key in keys)).agg(
            count("*").alias("_n")
        )
        duplicate_count = counts.agg(zero_if_null(F.sum(col("_n") - 1)).alias("n_rows"))
    else:
        duplicate_count = df.agg((count("*") - distinct_keys).alias("n_rows"))
    return duplicate_count.select(
        lit("duplicates").alias("check_name"),
        lit(",".join(keys)).alias("column_name"),
        "n_rows",
    )


def check_iqr_outliers(df: DataFrame, name: str, k: float = 3) -> DataFrame:
    """Count values strictly outside the column's exact lower and upper IQR fences."""
    return _count_failures(df, [_outlier_check(df, name, k)])


def check_valid_range(df: DataFrame, name: str, low: float, high: float) -> DataFrame:
    """Count values that are null, non-numeric or outside the inclusive range."""
    return _count_failures(df, [_range_check(df, name, low, high)])


def check_negative(df: DataFrame, name: str) -> DataFrame:
    """Count strictly negative values."""
    return _count_failures(df, [_negative_check(df, name)])


class _RowCheck(NamedTuple):
    check_name: str
    column_name: str
    fails: Column


def _null_check(df: DataFrame, name: str) -> _RowCheck:
    return _RowCheck("nulls", name, nan_as_null(df, name).isNull())


def _outlier_check(df: DataFrame, name: str, k: float) -> _RowCheck:
    return _RowCheck(
        "outliers", name, iqr_fences(df, name, k).excludes(numeric_value(df, name))
    )


def _range_check(df: DataFrame, name: str, low: float, high: float) -> _RowCheck:
    out_of_range = ~numeric_value(df, name).between(low, high)
    return _RowCheck("invalid_range", name, coalesce(out_of_range, lit(True)))


def _negative_check(df: DataFrame, name: str) -> _RowCheck:
    return _RowCheck("negative", name, numeric_value(df, name) < 0)


def _count_failures(df: DataFrame, checks: Sequence[_RowCheck]) -> DataFrame:
    findings = [
        struct(
            lit(check.check_name).alias("check_name"),
            lit(check.column_name).alias("column_name"),
            count_if(check.fails).alias("n_rows"),
        )
        for check in checks
    ]
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))
