"""Grouping, counting, sorting and set operations shared by the analyses."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from churnsift.functions.columns import column, numeric_value, nan_as_null
from churnsift.functions.money import DEFAULT_SCALE, exact_decimal, ratio

SortKeys = Sequence[Column | str]


def group_aggregate(
    df: DataFrame, group_by: Sequence[str], col_name: str, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Compute ``n_rows`` and the exact ``total`` and ``mean`` of a numeric column per group.

    The job fails if a value is infinite or has more than ``scale`` decimal places.
    """
    amount = numeric_value(df, col_name)
    total = F.sum(exact_decimal(amount, scale))
    return df.groupBy(*map(column, group_by)).agg(
        count("*").alias("n_rows"),
        total.cast("double").alias("total"),
        ratio(total, count(amount)).alias("mean"),
    )


def group_count_distinct(
    df: DataFrame, group_by: Sequence[str], col_name: str
) -> DataFrame:
    """Compute ``n_distinct``, the exact count of a column's distinct non-missing values per group."""
    distinct_count = count_distinct(nan_as_null(df, col_name))
    return df.groupBy(*map(column, group_by)).agg(distinct_count.alias("n_distinct"))


def count_where(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Count all rows, or those matching ``predicate``, returning a single row with ``n_rows``."""
    return df.agg(
        (count("*") if predicate is None else count_if(predicate)).alias("n_rows")
    )


def sort_rows(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort the table globally across range partitions. Nulls sort lowest."""
    return df.orderBy(*sort_columns(order_by))


def top_k(df: DataFrame, order_by: SortKeys, k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order. Each task keeps only its local top ``k``."""
    return sort_rows(df, order_by).limit(k)


def sort_columns(order_by: SortKeys) -> list[Column]:
    """Convert sort keys to columns. Plain column names sort ascending."""
    return [column(key) if isinstance(key, str) else key for key in order_by]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def revise(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert into ``existing_df``, applying ``merge_fn`` to the old and new rows of updated keys.

    Rows with other keys pass through unchanged, without a shuffle if few keys are updated.
    """
    keys = list(keys)
    updated_keys_df = updates_df.select(keys).distinct()
    merged_df = merge_fn(
        existing_df.join(updated_keys_df, keys, "semi").unionByName(updates_df)
    )
    return existing_df.join(updated_keys_df, keys, "anti").unionByName(merged_df)
