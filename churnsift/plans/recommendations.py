"""Plain-language retention recommendations computed from the cleaned tables.

Each recommendation compares the churn rate of a customer segment with that of a comparison group.
An action is recommended only if the difference is statistically significant; otherwise the
recommendation is not to act on it.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    format_number,
    least,
    lit,
    month,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_to_date,
    when,
    year,
)

from churnsift.functions.dates import days_until, month_label
from churnsift.functions.labels import format_text
from churnsift.functions.money import rate_pct, ratio, round_money, zero_if_null
from churnsift.operators.duplicates import dedup_keep_first
from churnsift.plans.activity import with_totals
from churnsift.plans.churn import FREQUENCY_BAND_WIDTH, churn_rates
from churnsift.plans.engagement import RECENT_DAYS
from churnsift.settings import DEFAULTS
from churnsift.sources.scratch import materialize

# Minimum z-score for significance. The worst of many segments is selected (multiple comparisons),
# so the usual threshold of 2 would produce false positives.
Z_SCORE_THRESHOLD = 3.0
# The z-test is valid only if both groups have at least this expected churned and retained count.
MIN_EXPECTED_COUNT = 5


class Topic(NamedTuple):
    """A topic's group label (``%s`` is the segment), recommended action and comparison label."""

    group: str
    action: str
    others: str = "everyone else"


TOPICS = {
    "plan": Topic(
        "Customers on the %s plan",
        "Review what this plan offers, and try upgrade or loyalty offers on it first.",
    ),
    "age_group": Topic(
        "Customers aged %s",
        "Aim onboarding and retention campaigns at this age group first.",
    ),
    "city": Topic(
        'Customers whose city is recorded as "%s"',
        "Look for local causes, such as service quality or a competitor.",
    ),
    "spend": Topic(
        "Customers who have spent %s",
        "Size retention offers to what this group spends, so that they cost less than they keep.",
    ),
    "frequency": Topic(
        "Customers with %s purchases",
        "Track how often each customer buys, and start retention offers with this group.",
    ),
    "recency": Topic(
        "Customers who %s",
        "Use time since the last purchase as an early warning, and contact this group now.",
    ),
    "last_month": Topic(
        "Customers whose last purchase was in %s",
        "Check which price, product or service changes were made around that month.",
        others="those whose last purchase was the month before",
    ),
}
NO_ACTION_MESSAGE = (
    "This gap may well be chance, so don't target the group because of it."
)


def retention_recommendations(
    customers: DataFrame, transactions: DataFrame, as_of: date = DEFAULTS.as_of
) -> DataFrame:
    """Return a finding and recommendation for each topic's segment with the highest churn z-score.

    Significant findings come first, ordered by ``spend_at_stake``: the total spend to date of the
    segment's retained customers. ``z_score`` is null when the samples are too small to test.
    """
    compared = _with_comparison_group(
        _segment_stats(with_totals(customers, transactions), as_of)
    )
    top_segments = dedup_keep_first(
        compared.filter("others > 0").withColumn("z_score", _z_score()),
        ["topic"],
        [desc_nulls_last("z_score"), desc("churn_rate_pct"), "segment"],
    ).withColumn("others_rate_pct", rate_pct(col("others_churned"), col("others")))
    is_significant = zero_if_null("z_score") >= Z_SCORE_THRESHOLD
    recommendation = _by_topic(
        lambda topic: when(is_significant, topic.action).otherwise(NO_ACTION_MESSAGE)
    )
    sort_key = struct(
        ~is_significant, -col("spend_at_stake"), "topic", struct("*").alias("row")
    )
    # The collected list is small: one row per topic.
    ranked = top_segments.agg(sort_array(collect_list(sort_key))["row"].alias("rows"))
    numbered = ranked.select(posexplode("rows").alias("index", "row")).select(
        "index", "row.*"
    )
    return numbered.select(
        (col("index") + 1).alias("priority"),
        "topic",
        "segment",
        "customers",
        "churned",
        "churn_rate_pct",
        "others_rate_pct",
        "spend_at_stake",
        "z_score",
        when(is_significant, "clear").otherwise("weak").alias("evidence"),
        _by_topic(_format_finding).alias("finding"),
        recommendation.alias("recommendation"),
    )


def _segment_stats(customer_totals: DataFrame, as_of: date) -> DataFrame:
    """Compute the customer count, churn and spend at stake per topic and segment."""
    customer_totals = materialize(customer_totals)
    spend = col("total_spend")
    txn_cutoff = FREQUENCY_BAND_WIDTH
    is_below_avg = spend < lit(customer_totals.agg(avg(spend)).first()[0])
    days_inactive = days_until(col("last_purchase"), as_of)
    segment_cols = {
        "spend": when(is_below_avg, "less than the average").otherwise(
            "the average or more"
        ),
        "frequency": when(
            col("txn_count") < txn_cutoff, f"under {txn_cutoff}"
        ).otherwise(f"{txn_cutoff} or more"),
        "recency": when(days_inactive.isNull(), "have never bought")
        .when(
            days_inactive > RECENT_DAYS, f"have not bought for over {RECENT_DAYS} days"
        )
        .otherwise(f"bought in the last {RECENT_DAYS} days"),
        "last_month": month_label(col("last_purchase")),
    }
    customer_segments = (
        customer_totals.withColumns(segment_cols)
        .unpivot(["is_churned", "total_spend"], list(TOPICS), "topic", "segment")
        .dropna(subset="segment")
    )
    retained_spend = round_money(
        F.sum(when(col("is_churned") == 0, spend).otherwise(0))
    )
    segments = churn_rates(
        customer_segments, ["topic", "segment"], retained_spend.alias("spend_at_stake")
    )
    return materialize(segments)


def _with_comparison_group(segments: DataFrame) -> DataFrame:
    """Add the customer and churned counts of each segment's comparison group.

    Customers with an old last purchase have probably churned, so comparing a month with all other
    customers would always look significant. Comparing it with the previous month isolates changes
    in that month. There is no comparison if the previous calendar month has no last purchases.
    """
    total_customers, total_churned = (
        segments.filter("topic = 'plan'")
        .agg(F.sum("customers"), F.sum("churned"))
        .first()
    )
    is_month = col("topic") == "last_month"
    first_day = try_to_date("segment", "yyyy-MM")
    month_index = year(first_day) * 12 + month(first_day)
    prev_month_window = (
        Window.partitionBy("topic").orderBy(month_index).rangeBetween(-1, -1)
    )
    month_segments = segments.filter(is_month).select(
        "*",
        F.max("customers").over(prev_month_window).alias("others"),
        F.max("churned").over(prev_month_window).alias("others_churned"),
    )
    other_segments = segments.filter(~is_month).select(
        "*",
        (lit(total_customers) - col("customers")).alias("others"),
        (lit(total_churned) - col("churned")).alias("others_churned"),
    )
    return other_segments.unionByName(month_segments)


def _z_score() -> Column:
    """Return the two-proportion z statistic of a segment against its comparison group."""
    n_segment = col("customers")
    n_others = col("others")
    pooled_rate = ratio(col("churned") + col("others_churned"), n_segment + n_others)
    rate_diff = ratio(col("churned"), n_segment) - ratio(
        col("others_churned"), n_others
    )
    is_testable = (
        least(n_segment, n_others) * least(pooled_rate, 1 - pooled_rate)
        >= MIN_EXPECTED_COUNT
    )
    return when(
        is_testable,
        rate_diff
        / sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_segment + 1 / n_others)),
    )


def _by_topic(build_text: Callable[[Topic], Column]) -> Column:
    return coalesce(
        *(when(col("topic") == name, build_text(t)) for name, t in TOPICS.items())
    )


def _format_finding(topic: Topic) -> Column:
    return format_text(
        f"{topic.group}: %s%% have left, against %s%% of {topic.others}. "
        "The %s who remain have spent %s so far.",
        "segment",
        "churn_rate_pct",
        "others_rate_pct",
        format_number(col("customers") - col("churned"), 0),
        format_number("spend_at_stake", 0),
    )
