"""Cleaning steps for any table. Each takes a DataFrame first, for use with ``transform``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from churnsift.functions.columns import column, numeric_value, nan_as_null
from churnsift.functions.dates import month_label, quarter_label
from churnsift.operators.duplicates import dedup_keep_first
from churnsift.operators.quantiles import (
    Fences,
    estimated_quartiles,
    exact_median,
    iqr_fences,
)
from churnsift.operators.selection import (
    RankedValues,
    to_fraction,
    nearest_double,
    order_statistics,
)
from churnsift.sources.scratch import materialize


def coerce_numeric(df: DataFrame, name: str) -> DataFrame:
    """Cast a column to double. NaN and non-numeric strings become null."""
    return df.withColumn(name, numeric_value(df, name))


def drop_nulls(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN."""
    for name in names:
        df = df.filter(nan_as_null(df, name).isNotNull())
    return df


def filter_range(df: DataFrame, name: str, low: float, high: float) -> DataFrame:
    """Keep rows within the inclusive range. Missing values are kept for later imputation."""
    return df.filter(coalesce(numeric_value(df, name).between(low, high), lit(True)))


def filter_iqr(df: DataFrame, name: str, k: float = 3, floor: float = 0) -> DataFrame:
    """Keep rows whose value is missing or between ``floor`` and the column's upper IQR fence."""
    return filter_range(df, name, floor, iqr_fences(df, name, k).upper)


def fill_numeric(df: DataFrame, name: str, value: float | None) -> DataFrame:
    """Cast a column to double and fill missing values with ``value``."""
    return df.withColumn(name, coalesce(numeric_value(df, name), lit(value)))


def impute_median(df: DataFrame, name: str) -> DataFrame:
    """Impute missing values with the exact median. An all-null column stays null."""
    return fill_numeric(df, name, exact_median(df, name))


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with the constant given for each column."""
    return df.withColumns(
        {
            name: coalesce(nan_as_null(df, name), lit(fill))
            for name, fill in values.items()
        }
    )


def replace_values(df: DataFrame, name: str, mapping: Mapping[Any, Any]) -> DataFrame:
    """Replace values that exactly match a key in ``mapping``. Other values are unchanged."""
    recoded = column(name)
    for old, new in mapping.items():
        recoded = when(column(name) == old, new).otherwise(recoded)
    return df.withColumn(name, recoded)


def add_periods(df: DataFrame, name: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_month`` and ``<prefix>_quarter`` labels from a date or timestamp column."""
    date_col = column(name)
    return df.withColumns(
        {
            f"{prefix}_month": month_label(date_col),
            f"{prefix}_quarter": quarter_label(date_col),
        }
    )


@dataclass(frozen=True)
class Thresholds:
    """Fitted cleaning parameters for a numeric column, reusable on later batches.

    Attributes:
        floor: The lower bound. Lower values are dropped; the lower IQR fence is not used.
        ceiling: The upper IQR fence. Higher values are dropped.
        fill: The median of the in-range values, used to impute missing values.
    """

    floor: float
    ceiling: float
    fill: float | None

    def apply(self, df: DataFrame, name: str) -> DataFrame:
        """Drop rows outside the thresholds and impute missing values."""
        return fill_numeric(
            filter_range(df, name, self.floor, self.ceiling), name, self.fill
        )


def fit_thresholds(
    df: DataFrame, name: str, k: float = 3, floor: float = 0
) -> Thresholds:
    """Compute exact thresholds from the quartiles of non-null values and the in-range median."""

    def compute_thresholds(values: RankedValues) -> Thresholds:
        ceiling = Fences.of(values, k).upper
        median = values.between(floor, ceiling).quantile(0.5)
        return Thresholds(floor, ceiling, nearest_double(median))

    return order_statistics(df, name, compute_thresholds)


def estimate_thresholds(
    df: DataFrame, name: str, k: float = 3, floor: float = 0
) -> tuple[Fences, Thresholds]:
    """Estimate IQR fences and thresholds with quantile sketches, always in two scans."""
    value = numeric_value(df, name)
    overall = df.agg(estimated_quartiles(value)).first()[0]
    fences = (
        Fences.around(to_fraction(overall[0]), to_fraction(overall[2]), k)
        if overall
        else Fences()
    )
    in_range = (
        df.filter(value.between(floor, fences.upper))
        .agg(estimated_quartiles(value))
        .first()[0]
    )
    return fences, Thresholds(floor, fences.upper, in_range[1] if in_range else None)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration for an event table with a key and one measure column.

    Attributes:
        keys: Columns to deduplicate on.
        order_by: Sort columns (ascending, nulls last). The first row for each key is kept.
        measure: The numeric column to filter for outliers and impute.
        iqr_multiplier: Values more than this many IQRs above the third quartile are outliers.
        floor: The inclusive lower bound for the measure.
        fills: Constant fill values for other columns.
        periods: Date or timestamp columns, mapped to the prefix of their month and quarter labels.
        columns: Output columns, including derived ones. Defaults to all columns.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    measure: str
    iqr_multiplier: float = 3
    floor: float = 0
    fills: Mapping[str, Any] = field(default_factory=dict)
    periods: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ()


def clean_table(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Deduplicate, drop outliers, fill missing values and add period labels. The order matters."""
    order = [column(name).asc_nulls_last() for name in rules.order_by]
    required_cols = {
        rules.measure,
        *rules.fills,
        *rules.periods,
        *(rules.columns or df.columns),
    }
    deduplicated = materialize(
        df.withColumns({name: nan_as_null(df, name) for name in df.columns})
        .transform(coerce_numeric, rules.measure)
        .transform(dedup_keep_first, rules.keys, order)
        .select([column(name) for name in df.columns if name in required_cols])
    )
    thresholds = fit_thresholds(
        deduplicated, rules.measure, rules.iqr_multiplier, rules.floor
    )
    cleaned = fill_constant(thresholds.apply(deduplicated, rules.measure), rules.fills)
    for name, prefix in rules.periods.items():
        cleaned = add_periods(cleaned, name, prefix)
    return cleaned.select([column(name) for name in rules.columns or cleaned.columns])
