"""Recommend plan upgrades for Free customers based on the most similar paying customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    mode,
    stddev_pop,
    when,
)

from churnsift.functions.money import exact_sum, ratio
from churnsift.operators.neighbours import nearest_neighbours
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

FREE_PLAN = "Free"
SUBSCRIPTION = "Subscription"
FEATURE_COLUMNS = ("age", "frequency", "mean_amount", "subscription_share")


def upgrade_offers(
    customers: DataFrame, transactions: DataFrame, k: int = 5
) -> DataFrame:
    """Return each Free customer's ``k`` nearest paying neighbours and their most common plan.

    Churned customers are excluded. Distances use `FEATURE_COLUMNS`, scaled to unit variance.
    Ties between plans are broken lexicographically.
    """
    purchase_stats = transactions.groupBy("customer_id").agg(
        log1p(count("*")).alias("frequency"),
        ratio(exact_sum("amount"), count("amount")).alias("mean_amount"),
        avg((col("product_type") == SUBSCRIPTION).cast("int")).alias(
            "subscription_share"
        ),
    )
    retained = materialize(
        customers.filter("is_churned = 0")
        .join(purchase_stats, "customer_id", "left")
        .select(col("customer_id").alias("id"), "plan", *FEATURE_COLUMNS)
        .fillna(0)
    )
    stddevs = retained.agg(
        *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled = [
        col(name) / std if std else lit(0.0)
        for name, std in zip(FEATURE_COLUMNS, stddevs)
    ]
    points = retained.withColumn("point", array(*scaled))
    is_free = col("plan") == FREE_PLAN

    neighbours = materialize(
        nearest_neighbours(points.filter(is_free), points.filter(~is_free), k)
    )
    plans = (
        retained.filter(~is_free)
        .select("id", "plan")
        .toDF("neighbour_id", "neighbour_plan")
    )
    modal_plan = mode("neighbour_plan", deterministic=True).over(
        Window.partitionBy("id")
    )
    return lookup_join(neighbours, plans, ["neighbour_id"]).select(
        col("id").alias("customer_id"),
        *("neighbour_no", "neighbour_id", "neighbour_plan", "distance"),
        modal_plan.alias("offer_plan"),
    )
