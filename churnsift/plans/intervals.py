"""Poisson bootstrap confidence intervals for the report's churn rates and mean spend.

When sampling n of n customers with replacement, each customer's draw count approaches Poisson(1)
as n grows. The counts are derived from a hash of the customer id, so all resamples are aggregated
in one pass and the result is independent of partitioning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    struct,
    when,
    xxhash64,
)

from churnsift.execution import get_shuffle_partitions
from churnsift.functions.labels import churn_status
from churnsift.functions.money import exact_sum, ratio
from churnsift.plans.activity import with_totals
from churnsift.sources.scratch import materialize

# Resample 0 includes every customer exactly once, giving the point estimate.
ORIGINAL_SAMPLE_ID = 0
# The probability of a larger Poisson draw is below the resolution of a double.
MAX_POISSON_DRAW = 17


def bootstrap_report_intervals(
    customers: DataFrame,
    transactions: DataFrame,
    confidence: float = 0.95,
    resamples: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Return the ``estimate`` with ``low`` and ``high`` bounds per ``analysis`` and ``segment``."""
    churn_terms = col("is_churned") * 100, lit(1)
    spend_terms = col("total_spend"), col("txn_count")
    metrics = {
        "churn_by_plan": (col("plan"), *churn_terms),
        "churn_by_age_group": (col("age_group"), *churn_terms),
        "spend_by_churn_status": (churn_status(col("is_churned")), *spend_terms),
        "revenue_by_city": (col("city"), *spend_terms),
    }
    metric_structs = [
        struct(
            lit(analysis).alias("analysis"),
            segment.alias("segment"),
            xxhash64(lit(analysis), segment).alias("figure"),
            numerator.cast("double").alias("part"),
            denominator.cast("long").alias("whole"),
        )
        for analysis, (segment, numerator, denominator) in metrics.items()
    ]
    contributions = materialize(
        with_totals(customers, transactions)
        .withColumn("customer", xxhash64(lit(seed), "customer_id"))
        .select("customer", inline(array(*metric_structs)))
        .filter("whole > 0")
        .repartition(get_shuffle_partitions(customers.sparkSession), "customer")
    )
    resample_ids = sequence(lit(ORIGINAL_SAMPLE_ID), lit(resamples))
    is_original = col("resample") == ORIGINAL_SAMPLE_ID
    draws = col("draws")
    tail_prob = (1 - confidence) / 2
    bounds = percentile(when(~is_original, col("value")), [tail_prob, 1 - tail_prob])
    intervals = (
        contributions.withColumn("resample", explode(resample_ids))
        .withColumn("bits", xxhash64("customer", "resample"))
        .withColumn("draws", when(is_original, 1).otherwise(_poisson(col("bits"))))
        .groupBy("figure", "resample")
        .agg(
            ratio(exact_sum(draws * col("part")), F.sum(draws * col("whole"))).alias(
                "value"
            )
        )
        .groupBy("figure")
        .agg(
            F.max(when(is_original, col("value"))).alias("estimate"),
            bounds[0].alias("low"),
            bounds[1].alias("high"),
        )
    )
    metric_labels = contributions.select("figure", "analysis", "segment").distinct()
    return metric_labels.join(intervals, "figure").drop("figure")


def _poisson(bits: Column) -> Column:
    """Map 64 random bits to a Poisson(1) draw using inverse transform sampling."""
    draw, cdf = F, 0.0
    for count in range(MAX_POISSON_DRAW):
        cdf += math.exp(-1) / math.factorial(count)
        draw = draw.when(bits < (cdf - 0.5) * 2.0**64, count)
    return draw.otherwise(MAX_POISSON_DRAW)
