"""Numeric features, one row per customer. Features are never null, even without purchases."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expm1,
    lit,
    log1p,
    right,
    when,
)

from churnsift.functions.dates import days_until
from churnsift.functions.money import sum_or_zero

PAID_PLANS = ("Basic", "Pro", "Enterprise")
LOOKBACK_DAYS = (30, 90, 180, 365)


def is_held_out() -> Column:
    """Return whether a customer is in the evaluation holdout set (about 20% of customers)."""
    return right("customer_id", lit(1)).isin("0", "5")


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the features, in order, into the ``features`` vector column for Spark ML."""
    values = array(*(feature.cast("double") for feature in features.values()))
    return array_to_vector(values).alias("features")


def plan_features() -> dict[str, Column]:
    """One-hot encode the paid plans, with all other plans as the reference category."""
    return {f"plan_{plan.lower()}": col("plan") == plan for plan in PAID_PLANS}


def with_purchase_history(
    customers: DataFrame, transactions: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Add the aggregates required by `engagement_features`, plus ``extra_aggs``, to all customers.

    The built-in aggregates only cover purchases before ``as_of``; ``extra_aggs`` cover all of them.
    """
    days_ago = days_until(col("txn_date"), as_of)
    periods = {"ever": days_ago > 0} | {
        f"{n}d": days_ago.between(1, n) for n in LOOKBACK_DAYS
    }
    history = transactions.groupBy("customer_id").agg(
        F.min(when(periods["ever"], days_ago)).alias("days_silent"),
        F.max(when(periods["ever"], days_ago)).alias("days_buying"),
        *(
            count_if(in_period).alias(f"txns_{name}")
            for name, in_period in periods.items()
        ),
        *(
            sum_or_zero(when(periods[name], col("amount"))).alias(f"spend_{name}")
            for name in ("ever", "90d")
        ),
        *extra_aggs,
    )
    return customers.join(history, "customer_id", "left").fillna(0, history.columns[1:])


def engagement_features(as_of: date) -> dict[str, Column]:
    """Build profile, volume, recency and momentum features from `with_purchase_history` columns."""
    recency_days = col("days_silent")
    txn_count = col("txns_ever")
    features = {
        "age": coalesce("age", lit(0)),
        "tenure": days_until(col("signup_date"), as_of),
        **plan_features(),
        "never_bought": txn_count == 0,
        "purchases": log1p(txn_count),
        "spend": log1p("spend_ever"),
        "recent_spend": log1p("spend_90d"),
        "silence": log1p(recency_days),
        "missed_purchases": log1p(recency_days * txn_count / (col("days_buying") + 1)),
    }
    for days in LOOKBACK_DAYS:
        features[f"purchases_{days}d"] = log1p(f"txns_{days}d")
        # Probability of a purchase within 90 days, given this lookback window's purchase rate.
        features[f"pace_{days}d"] = -expm1(-col(f"txns_{days}d") * 90 / days)
    return features
