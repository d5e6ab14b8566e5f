"""Schema validation, column profiling and drift measurement for any table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

from churnsift.execution import run_concurrently
from churnsift.functions.columns import column, is_floating, nan_as_null
from churnsift.functions.money import ratio, zero_if_null
from churnsift.functions.parsing import to_text, try_date, try_int, try_number
from churnsift.operators.ordering import with_running_totals
from churnsift.operators.relational import union_all
from churnsift.operators.skew import SALT_BUCKETS, count_high_cardinality_keys

STRICT_PARSERS = {"double": try_number, "int": try_int, "date": try_date}


def check_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Compare schemas, returning one row with a ``status`` per expected or actual column.

    The status is ``missing``, ``extra``, ``mistyped`` or ``ok``. For a mistyped column,
    ``n_unconvertible`` counts the non-null values that cannot be converted to the expected type.
    """
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    actual_types = dict(df.dtypes)
    checks = [
        _check_column_type(name, expected_types.get(name), actual_types.get(name))
        for name in expected_types | actual_types
    ]
    return df.agg(array(*checks).alias("verdicts")).select(inline("verdicts"))


def _check_column_type(
    col_name: str, expected_type: str | None, actual_type: str | None
) -> Column:
    if actual_type is None:
        status, n_unconvertible = "missing", lit(None)
    elif expected_type is None:
        status, n_unconvertible = "extra", lit(None)
    elif expected_type == actual_type:
        status, n_unconvertible = "ok", lit(0)
    else:
        text = trim(to_text(column(col_name)))
        parse = STRICT_PARSERS.get(
            expected_type, lambda value: value.try_cast(expected_type)
        )
        status = "mistyped"
        n_unconvertible = F.count(text) - F.count(parse(text))
    return struct(
        lit(col_name).alias("column_name"),
        lit(expected_type).cast("string").alias("expected_type"),
        lit(actual_type).cast("string").alias("actual_type"),
        lit(status).alias("status"),
        n_unconvertible.cast("long").alias("n_unconvertible"),
    )


def profile_columns(df: DataFrame, values_per_task: int = SALT_BUCKETS) -> DataFrame:
    """Return each column's row count, missing count, exact cardinality and mode frequency.

    String columns also report the mode (the lowest value on a tie) and the maximum length. Each
    column is scanned separately, so ``df`` should be a stored table. Approximate cardinality only
    selects the counting strategy: ``values_per_task`` limits task memory, not the result.
    """
    values = {name: _comparable_value(df, name) for name in df.columns}
    approx_cardinalities = df.agg(*map(approx_count_distinct, values.values())).first()

    def profile_column(col_name: str, approx_cardinality: int) -> DataFrame:
        values_df = df.select(values[col_name].alias("value"))
        if approx_cardinality > values_per_task:
            counts_df = count_high_cardinality_keys(
                values_df, ["value"], values_per_task
            )
        else:
            counts_df = values_df.groupBy("value").count()
        return _summarise_counts(
            counts_df, col_name, isinstance(df.schema[col_name].dataType, StringType)
        )

    profile_jobs = [
        partial(profile_column, *args) for args in zip(values, approx_cardinalities)
    ]
    return union_all(run_concurrently(df.sparkSession, profile_jobs))


def _comparable_value(df: DataFrame, col_name: str) -> Column:
    value = nan_as_null(df, col_name)
    if is_floating(df, col_name):
        # Add zero to normalise -0.0 to 0.0: they are equal but convert to different strings.
        return to_text(value + 0.0)
    return (
        value
        if isinstance(df.schema[col_name].dataType, IntegralType)
        else to_text(value)
    )


def _summarise_counts(
    counts_df: DataFrame, col_name: str, is_string: bool
) -> DataFrame:
    is_not_null = col("value").isNotNull()
    count = col("count")
    top_value = F.min(when(is_not_null, struct(-count, "value")))["value"]
    return counts_df.agg(
        lit(col_name).alias("column_name"),
        zero_if_null(F.sum(count)).alias("n_rows"),
        zero_if_null(F.sum(when(~is_not_null, count))).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        zero_if_null(F.max(when(is_not_null, count))).alias("top_count"),
        (top_value if is_string else lit(None)).cast("string").alias("top_value"),
        (F.max(length("value")) if is_string else lit(None))
        .cast("int")
        .alias("max_length"),
    )


def measure_drift(
    history_df: DataFrame, feed_df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Return both missing rates, the distribution distance and the new value count per column.

    The distance compares non-missing values and ranges from 0 to 1. It is the exact
    Kolmogorov-Smirnov statistic for numeric columns and the total variation distance otherwise.
    """
    combined_df = union_all(
        df.select(
            *(nan_as_null(df, name).alias(name) for name in col_names)
        ).withColumn("_is_feed", lit(is_feed))
        for df, is_feed in ((history_df, False), (feed_df, True))
    )
    counts_expr = array(F.count("*"), *(F.count(column(name)) for name in col_names))
    counts = {False: [0] * (len(col_names) + 1), True: [0] * (len(col_names) + 1)}
    counts.update(combined_df.groupBy("_is_feed").agg(counts_expr).collect())
    (history_rows, *history_non_null), (feed_rows, *feed_non_null) = (
        counts[False],
        counts[True],
    )
    return union_all(
        _compare_distributions(combined_df, name, n_history, n_feed).select(
            lit(name).alias("column_name"),
            ratio(lit(history_rows - n_history), lit(history_rows)).alias(
                "missing_history"
            ),
            ratio(lit(feed_rows - n_feed), lit(feed_rows)).alias("missing_feed"),
            "distance",
            "new_values",
        )
        for name, n_history, n_feed in zip(col_names, history_non_null, feed_non_null)
    )


def _compare_distributions(
    combined_df: DataFrame, col_name: str, n_history: int, n_feed: int
) -> DataFrame:
    def abs_proportion_diff(history_col: str, feed_col: str) -> Column:
        return F.abs(
            ratio(col(history_col), lit(n_history)) - ratio(col(feed_col), lit(n_feed))
        )

    counts_df = (
        combined_df.filter(column(col_name).isNotNull())
        .groupBy(column(col_name).alias("value"))
        .agg(
            count_if(~col("_is_feed")).alias("history"),
            count_if("_is_feed").alias("feed"),
        )
    )
    if isinstance(combined_df.schema[col_name].dataType, NumericType):
        running_total_cols = {"history_so_far": "history", "feed_so_far": "feed"}
        counts_df = with_running_totals(counts_df, ["value"], running_total_cols)
        distance = F.max(abs_proportion_diff("history_so_far", "feed_so_far"))
    else:
        distance = F.sum(abs_proportion_diff("history", "feed")) / 2
    return counts_df.agg(
        distance.alias("distance"), count_if(col("history") == 0).alias("new_values")
    )
