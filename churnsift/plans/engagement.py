"""How often and how recently customers buy. All analyses take the clean tables.

Windows per customer hold one row per day or month, never one per transaction, so the
calendar bounds them however busy an account is.
"""

import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from churnsift.execution import run_concurrently
from churnsift.functions.dates import (
    days_until,
    month_label,
    month_start,
    calendar_months_between,
    quarter_label,
)
from churnsift.functions.labels import first_matching_label, category_bitmask
from churnsift.functions.money import exact_sum, rate_pct, ratio, zero_if_null
from churnsift.operators.group_quantiles import group_quantiles
from churnsift.operators.selection import RankedValues, order_statistics
from churnsift.operators.skew import lookup_join
from churnsift.operators.timelines import build_date_spine, explode_days_forward
from churnsift.plans.activity import buyers
from churnsift.plans.revenue import REFUND
from churnsift.settings import DEFAULTS
from churnsift.sources.scratch import materialize

RECENT_DAYS = 90
ROLLING_DAYS = (1, 7, 30)
RFM_LEVELS = 5
# 2**15 registers estimate distinct customers with a standard error of about 0.6%.
SKETCH_PRECISION = 15


def customer_features(
    customers: DataFrame, transactions: DataFrame, as_of: date = DEFAULTS.as_of
) -> DataFrame:
    """One row per customer with profile, spend and engagement features."""
    totals = materialize(_engagement_totals(transactions, as_of))
    sizes = totals.select("customer_id", col("amounts").alias("n_values"))
    medians = group_quantiles(
        transactions, ["customer_id"], "amount", {"median": 0.5}, sizes=sizes
    )
    return (
        customers.join(totals, "customer_id", "left")
        .join(medians, "customer_id", "left")
        .fillna(
            0, ["txn_count", "total_spend", "active_months", "txns_last_90d", "refunds"]
        )
        .select(
            *("customer_id", "age", "plan", "tenure_days", "is_churned"),
            *(
                "txn_count",
                "total_spend",
                col("median").cast("double").alias("median_amount"),
            ),
            *(
                "active_months",
                "recency_days",
                "txns_last_90d",
                "refunds",
                "top_channel",
            ),
        )
    )


def _engagement_totals(transactions: DataFrame, as_of: date) -> DataFrame:
    """Counts, sums and the top channel per customer, from one pass over the transactions.

    Active months are bits in one number per 64 months. Unlike a set, that keeps the aggregation
    in a hash table instead of sorting the transactions.
    """
    days_ago = days_until(col("txn_date"), as_of)
    month_no = year("txn_date") * 12 + F.month("txn_date")
    span = floor(month_no / 64).alias("span")
    cells = transactions.groupBy("customer_id", "channel", span).agg(
        count("*").alias("n"),
        count("amount").alias("amounts"),
        exact_sum("amount").alias("spend"),
        bit_or(category_bitmask(month_no % 64)).alias("months"),
        F.min(days_ago).alias("recency"),
        count_if(days_ago.between(1, RECENT_DAYS)).alias("recent"),
        count_if(col("product_type") == REFUND).alias("refunds"),
    )
    in_span = Window.partitionBy("customer_id", "span").orderBy("channel")
    counted = bit_or("months").over(in_span.rowsBetween(Window.unboundedPreceding, -1))
    return (
        cells.repartition("customer_id")
        .withColumn(
            "new_months", col("months").bitwiseAND(bitwise_not(zero_if_null(counted)))
        )
        .withColumn(
            "uses", F.sum("n").over(Window.partitionBy("customer_id", "channel"))
        )
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("txn_count"),
            F.sum("amounts").alias("amounts"),
            F.sum("spend").cast("double").alias("total_spend"),
            F.sum(bit_count("new_months")).alias("active_months"),
            F.min("recency").alias("recency_days"),
            F.sum("recent").alias("txns_last_90d"),
            F.sum("refunds").alias("refunds"),
            F.min(struct(-col("uses"), "channel"))["channel"].alias("top_channel"),
        )
    )


def engagement_early_warning(
    customers: DataFrame,
    transactions: DataFrame,
    as_of: date = DEFAULTS.as_of,
    min_prior: int = 3,
) -> DataFrame:
    """Retained customers who bought less than half as often in the last 90 days as the 90 before.

    Customers with fewer than ``min_prior`` earlier purchases give too weak a signal to be listed.
    """
    day = col("txn_date")
    period = timedelta(days=RECENT_DAYS)
    is_prior = day < as_of - period
    prior = col("prior_txns")
    recent = col("recent_txns")
    fallen_off = (
        transactions.filter((day >= as_of - 2 * period) & (day < as_of))
        .groupBy("customer_id")
        .agg(
            count_if(is_prior).alias("prior_txns"),
            count_if(~is_prior).alias("recent_txns"),
            exact_sum(when(is_prior, col("amount")))
            .cast("double")
            .alias("prior_spend"),
            F.max("txn_date").alias("last_purchase"),
        )
        .filter((prior >= min_prior) & (recent * 2 < prior))
    )
    return (
        customers.filter("is_churned = 0")
        .select("customer_id", "plan")
        .join(fallen_off, "customer_id")
        .withColumn("warning", when(recent == 0, "silent").otherwise("fading"))
    )


def backtest_early_warning(
    customers: DataFrame, transactions: DataFrame, min_prior: int = 3
) -> DataFrame:
    """Per past first of a month and warning: how many customers bought nothing in the next 90 days.

    Only cutoffs whose three periods lie within the data count. Each customer's days are brought
    together first, and then copied to the nine or so cutoffs that they matter for.
    """
    day, cutoff = col("txn_date"), col("cutoff")
    first_day, last_day = map(lit, transactions.agg(F.min(day), F.max(day)).first())
    nearby = sequence(
        month_start(day - RECENT_DAYS), day + 2 * RECENT_DAYS, expr("INTERVAL 1 MONTH")
    )
    period = floor(datediff(day, cutoff) / RECENT_DAYS)
    prior, recent, later = (
        F.sum(col("n") * (period == no).cast("int")) for no in (-2, -1, 0)
    )
    warning = first_matching_label(
        {"silent": recent == 0, "fading": recent * 2 < prior}, "none"
    )
    rated = (
        transactions.groupBy("customer_id", day)
        .agg(count("*").alias("n"), exact_sum("amount").alias("spend"))
        .repartition("customer_id")
        .withColumn("cutoff", explode(nearby))
        .filter(
            (cutoff - 2 * RECENT_DAYS >= first_day)
            & (cutoff + (RECENT_DAYS - 1) <= last_day)
        )
        .groupBy("customer_id", cutoff)
        .agg(
            prior.alias("prior_txns"),
            warning.alias("warning"),
            (later == 0).alias("has_lapsed"),
            F.sum(when(period == -2, col("spend"))).alias("prior_spend"),
        )
        .filter(col("prior_txns") >= min_prior)
    )
    lapsed = count_if("has_lapsed")
    return (
        rated.join(customers, "customer_id")
        .groupBy(cutoff, "warning")
        .agg(
            count("*").alias("customers"),
            lapsed.alias("lapsed"),
            F.sum("is_churned").alias("churned"),
            ratio(lapsed, count("*")).alias("lapse_rate"),
            ratio(lapsed, F.sum(lapsed).over(Window.partitionBy(cutoff))).alias(
                "lapsed_share"
            ),
            zero_if_null(F.sum("prior_spend")).cast("double").alias("prior_spend"),
        )
    )


def rfm_scores(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for each buyer's recency, frequency and spend; equal values score alike.

    A score depends only on which of four exact order statistics a value exceeds, so the buyers
    are never sorted.
    """
    totals = materialize(
        buyers(customers, transactions).select(
            "customer_id",
            "is_churned",
            "last_purchase",
            "txn_count",
            col("total_spend").cast("double"),
        )
    )

    def cutoffs(values: RankedValues) -> list[float]:
        ranks = [
            math.ceil(level * len(values) / RFM_LEVELS) - 1
            for level in range(1, RFM_LEVELS)
        ]
        return [values.value_at(rank) for rank in ranks] if values else []

    def score(measure: Column) -> Column:
        limits = order_statistics(
            totals.select(measure.alias("measure")), "measure", cutoffs
        )
        return sum(((measure > limit).cast("int") for limit in limits), lit(1))

    measures = {
        "r_score": unix_date("last_purchase"),
        "f_score": col("txn_count"),
        "m_score": col("total_spend"),
    }
    scores = run_concurrently(
        totals.sparkSession, (partial(score, m) for m in measures.values())
    )
    return totals.withColumns(dict(zip(measures, scores)))


def cohort_retention(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Buyers and revenue of each signup month's customers, by months since signup."""
    signups = customers.select(
        "customer_id", "signup_date", month_start(col("signup_date")).alias("cohort")
    )
    sizes = signups.groupBy("cohort").agg(count("*").alias("cohort_size"))
    activity = (
        lookup_join(transactions, signups, ["customer_id"])
        .filter("txn_date >= signup_date")
        .groupBy(
            "cohort",
            calendar_months_between(col("cohort"), col("txn_date")).alias("month_no"),
        )
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            exact_sum("amount").cast("double").alias("revenue"),
        )
    )
    return activity.join(sizes, "cohort").select(
        month_label(col("cohort")).alias("cohort"),
        "month_no",
        "cohort_size",
        "active_customers",
        rate_pct(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        "revenue",
    )


def monthly_customer_flow(transactions: DataFrame) -> DataFrame:
    """Each month's buyers split into new, continuing and returned, and those who just lapsed."""
    month = col("month")
    previous = col("previous")
    flows = materialize(
        transactions.select("customer_id", month_start(col("txn_date")).alias("month"))
        .distinct()
        .withColumn(
            "previous",
            lag(month).over(Window.partitionBy("customer_id").orderBy(month)),
        )
        .groupBy(month)
        .agg(
            count("*").alias("active_customers"),
            count_if(previous.isNull()).alias("new_customers"),
            count_if(calendar_months_between(previous, month) == 1).alias("continuing"),
            count_if(calendar_months_between(previous, month) > 1).alias("returned"),
        )
    )
    month_before = flows.select(
        add_months(month, 1).alias("month"),
        col("active_customers").alias("active_before"),
    )
    return (
        build_date_spine(flows, "month", "1 month")
        .join(flows, "month", "left")
        .join(month_before, "month", "left")
        .fillna(0)
        .select(
            month_label(month).alias("txn_month"),
            *("active_customers", "new_customers", "continuing", "returned"),
            (col("active_before") - col("continuing")).alias("lapsed"),
        )
    )


def rolling_active_customers(transactions: DataFrame) -> DataFrame:
    """Exact distinct buyers over the last 1, 7 and 30 days, and 30-day revenue, for every day.

    Within a period a customer is counted through their latest purchase day only. So a purchase day
    counts until the customer's next one, and distinct counts become sums over a small table.
    """
    longest = max(ROLLING_DAYS)
    next_day = lead("txn_date").over(
        Window.partitionBy("customer_id").orderBy("txn_date")
    )
    daily = materialize(
        transactions.groupBy("customer_id", "txn_date")
        .agg(exact_sum("amount").alias("spend"))
        .withColumn("latest_for", least(datediff(next_day, "txn_date"), lit(longest)))
        .groupBy("txn_date", "latest_for")
        .agg(count("*").alias("buyers"), F.sum("spend").alias("spend"))
    )

    def active(days: int) -> Column:
        counted = col("days_ago") < least("latest_for", lit(days))
        return F.sum(when(counted, col("buyers"))).alias(f"active_{days}d")

    trailing = (
        explode_days_forward(daily, "txn_date", longest - 1)
        .groupBy("txn_date")
        .agg(
            *map(active, ROLLING_DAYS),
            F.sum("spend").cast("double").alias(f"revenue_{longest}d"),
        )
    )
    return (
        build_date_spine(daily, "txn_date").join(trailing, "txn_date", "left").fillna(0)
    )


def purchase_gaps_by_status(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of the days between purchases, per plan and churn flag.

    Gaps are whole days, so the exact percentile holds one counter per length, not the gaps.
    """
    in_order = Window.partitionBy("customer_id").orderBy("txn_date")
    quantiles = percentile("gap", [0.5, 0.9], col("gaps"))
    return (
        transactions.select("customer_id", "txn_date")
        .distinct()
        .withColumn("gap", datediff("txn_date", lag("txn_date").over(in_order)))
        .withColumn("is_first_gap", row_number().over(in_order) == 2)
        .dropna(subset="gap")
        .join(customers, "customer_id")
        .groupBy("plan", "is_churned", "gap")
        .agg(count_if("is_first_gap").alias("customers"), count("*").alias("gaps"))
        .groupBy("plan", "is_churned")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("gaps").alias("gaps"),
            ratio(F.sum(col("gap") * col("gaps")), F.sum("gaps")).alias("mean_gap"),
            quantiles[0].alias("median_gap"),
            quantiles[1].alias("p90_gap"),
        )
    )


def monthly_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Per ``month``: its ``transactions`` and a mergeable HyperLogLog ``sketch`` of its buyers."""
    # The sketch would skip an id that is empty text, but not its hash.
    buyer = xxhash64("customer_id")
    return transactions.groupBy(month_start(col("txn_date")).alias("month")).agg(
        count("*").alias("transactions"),
        hll_sketch_agg(buyer, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimated buyers per month, quarter, year and ``all``, from the monthly sketches alone."""
    month = col("month")
    periods = array(
        month_label(month), quarter_label(month), date_format(month, "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"),
        )
    )
