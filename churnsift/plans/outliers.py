"""IQR outlier analyses: multiplier comparison, segmentation, iterative trimming, approximation."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from churnsift.execution import run_concurrently
from churnsift.functions.dates import month_label, month_start
from churnsift.functions.parsing import parse_date
from churnsift.operators.cleaning import drop_nulls
from churnsift.operators.group_quantiles import group_quantiles
from churnsift.operators.quantiles import Fences, estimated_quartiles, fence_columns
from churnsift.operators.selection import RankedValues, nearest_double, order_statistics
from churnsift.operators.skew import lookup_join
from churnsift.plans.cleaning import first_copies, standardise
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import create_literal_df

# Standard multipliers for mild and extreme outliers.
IQR_MULTIPLIERS = (1.5, 3.0)

FENCES_SCHEMA = (
    "series string, k double, n_values bigint, q1 double, median double, q3 double, "
    "lower_fence double, upper_fence double, n_below bigint, n_above bigint"
)
TRIMMING_SCHEMA = (
    "k double, round_no int, n_values bigint, q1 double, q3 double, "
    "upper_fence double, removed bigint"
)


def compare_fences(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    multipliers: Sequence[float] = IQR_MULTIPLIERS,
) -> DataFrame:
    """Compute exact quartiles, fences and outlier counts for ages and raw/deduplicated amounts."""

    def describe(series: str, values: RankedValues, k: float) -> tuple:
        if not values:
            return series, k, 0, None, None, None, None, None, 0, 0
        fences, n = Fences.of(values, k), len(values)
        quartiles = fences.q1, nearest_double(values.quantile(0.5)), fences.q3
        n_below = n - len(values.between(low=fences.lower))
        n_above = n - len(values.between(high=fences.upper))
        return series, k, n, *quartiles, fences.lower, fences.upper, n_below, n_above

    def profile_column(series: str, df: DataFrame, column: str) -> list[tuple]:
        return order_statistics(
            df, column, lambda v: [describe(series, v, k) for k in multipliers]
        )

    spark = raw_transactions.sparkSession
    tasks = [
        partial(profile_column, "raw_amount", raw_transactions, "amount"),
        lambda: profile_column(
            "dedup_amount", _deduplicated_amounts(raw_transactions), "amount"
        ),
        partial(profile_column, "age", raw_customers, "age"),
    ]
    rows = [row for series in run_concurrently(spark, tasks) for row in series]
    return create_literal_df(spark, rows, FENCES_SCHEMA)


def trim_until_stable(
    raw: DataFrame, multipliers: Sequence[float] = IQR_MULTIPLIERS
) -> DataFrame:
    """Repeat outlier removal until convergence; return one row per multiplier and iteration.

    Each iteration leaves a contiguous range of the sorted amounts, so all iterations share the
    same few scans and none needs its own intermediate table.
    """

    def trim(values: RankedValues, k: float) -> Iterator[tuple]:
        for iteration in count(1):
            if not values:
                return
            fences = Fences.of(values, k)
            inliers = values.between(0, fences.upper)
            n_removed = len(values) - len(inliers)
            yield k, iteration, len(
                values
            ), fences.q1, fences.q3, fences.upper, n_removed
            if not n_removed:
                return
            values = inliers

    rows = order_statistics(
        _deduplicated_amounts(raw),
        "amount",
        lambda v: [row for k in multipliers for row in trim(v, k)],
    )
    return create_literal_df(raw.sparkSession, rows, TRIMMING_SCHEMA)


def segment_outliers(raw: DataFrame, k: float = 3) -> DataFrame:
    """Return deduplicated rows with amounts outside exact fences per product type and channel."""
    keys = ["product_type", "channel"]
    amounts = first_copies(raw).select("transaction_id", *keys, "amount")
    amounts = materialize(standardise(drop_nulls(amounts, ["amount"])))
    quartiles = group_quantiles(amounts, keys, "amount", {"q1": 0.25, "q3": 0.75})
    fences = materialize(
        quartiles.select(*keys, *fence_columns(col("q1"), col("q3"), k))
    )
    return (
        lookup_join(amounts, fences, keys)
        .filter(~col("amount").between(col("lower_fence"), col("upper_fence")))
        .select("transaction_id", *keys, "amount", "lower_fence", "upper_fence")
    )


def approx_monthly_fences(raw: DataFrame, k: float = 3) -> DataFrame:
    """Estimate quartiles and fences of the raw amounts, per month and for ``all``, in one scan."""
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    return (
        drop_nulls(raw, ["amount"])
        .withColumn("month", month_start(parse_date(col("txn_date"))))
        .rollup("month")
        .agg(
            F.count("*").alias("n_values"),
            estimated_quartiles(col("amount")).alias("quartiles"),
        )
        .select(
            coalesce(month_label(col("month")), lit("all")).alias("period"),
            "n_values",
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            *fence_columns(q1, q3, k),
        )
    )


def _deduplicated_amounts(raw: DataFrame) -> DataFrame:
    return materialize(first_copies(raw).select("amount"))
