"""The four standard retention targets: the highest-churn plan, age group, month and frequency.

Unlike `recommendations`, this reports the top segment without testing for statistical significance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, elt, lit, when

from churnsift.functions.labels import format_text
from churnsift.functions.money import rate_pct
from churnsift.operators.duplicates import dedup_keep_first
from churnsift.operators.quantiles import exact_median
from churnsift.operators.relational import union_all
from churnsift.plans.activity import with_totals
from churnsift.plans.churn import (
    churn_by_activity_month,
    churn_by_segment,
    exact_churn_share,
)
from churnsift.sources.scratch import materialize

# Maps each topic to its group label (``%s`` is the segment) and recommended action.
RECOMMENDATION_TEMPLATES = {
    "plan": (
        "Customers on the %s plan",
        "Try upgrade and loyalty offers on this plan first.",
    ),
    "age_group": (
        "Customers aged %s",
        "Aim onboarding and retention campaigns at them first.",
    ),
    "month": (
        "Customers who bought in %s",
        "Look for price or product changes around that month.",
    ),
    "frequency": (
        "Customers who are %s buyers",
        "Watch their pace of buying as an early warning.",
    ),
}


def find_retention_targets(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each topic's highest-churn segment, pooled churn rate and recommendation.

    Ties are broken by segment name, ascending. Frequent buyers are those with a transaction count
    above the median.
    """
    customer_totals = materialize(with_totals(customers, transactions))
    is_frequent = col("txn_count") > lit(exact_median(customer_totals, "txn_count"))
    frequency = when(is_frequent, "frequent").otherwise("infrequent")
    with_frequency = customer_totals.withColumn("frequency", frequency)
    month_segments = churn_by_activity_month(
        customers, transactions
    ).withColumnsRenamed({"txn_month": "segment", "active_customers": "customers"})
    segments = union_all(
        [
            churn_by_segment(with_frequency, ["plan", "age_group", "frequency"]),
            month_segments.withColumn("dimension", lit("month")),
        ]
    )
    topic_window = Window.partitionBy("dimension")
    pooled_rate = rate_pct(
        F.sum("churned").over(topic_window), F.sum("customers").over(topic_window)
    )
    top_segments = dedup_keep_first(
        segments.withColumn("pooled_rate_pct", pooled_rate),
        ["dimension"],
        [exact_churn_share().desc(), "segment"],
    )
    position = array_position(
        lit(list(RECOMMENDATION_TEMPLATES)), col("dimension")
    ).cast("int")
    template_cols = "segment", "churn_rate_pct", "pooled_rate_pct"
    recommendations = [
        format_text(
            f"{group} churn most: %s%%, against %s%% overall. {action}", *template_cols
        )
        for group, action in RECOMMENDATION_TEMPLATES.values()
    ]
    return top_segments.select(
        position.alias("position"),
        col("dimension").alias("topic"),
        *("segment", "customers", "churn_rate_pct", "pooled_rate_pct"),
        elt(position, *recommendations).alias("advice"),
    )
