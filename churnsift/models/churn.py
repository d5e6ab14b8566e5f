"""Logistic regression models of churn: one explanatory and one predictive."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p

from churnsift.models.features import (
    engagement_features,
    feature_vector,
    is_held_out,
    plan_features,
    with_purchase_history,
)
from churnsift.models.fitting import fit_to_convergence
from churnsift.models.logistic import fit_logistic
from churnsift.operators.profiling import measure_drift
from churnsift.plans.activity import with_totals
from churnsift.settings import DEFAULTS
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import create_literal_df

# Ridge penalties keep coefficients finite when a feature perfectly separates the classes.
ODDS_PENALTY = 0.0005
RISK_PENALTY = 0.01
# Fallback risk score when there is no training data.
DEFAULT_RISK = 0.5


def churn_odds_ratios(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the churn odds ratio of each feature, holding the others constant.

    Age is measured in decades above 40, tenure in years, and frequency as ``log1p`` of the
    purchase count. The ratios are null if all customers have the same churn label.
    """
    features = {
        "age": coalesce((col("age") - 40) / 10, lit(0)),
        "tenure": col("tenure_days") / 365,
        "frequency": log1p("txn_count"),
        **plan_features(),
    }
    names = ["intercept", *features]
    ratios = [None] * len(names)
    if customers.select("is_churned").distinct().count() > 1:
        columns = [
            feature.cast("double").alias(name) for name, feature in features.items()
        ]
        examples = materialize(
            with_totals(customers, transactions).select("is_churned", *columns)
        )
        ratios = map(
            math.exp, fit_logistic(examples, "is_churned", list(features), ODDS_PENALTY)
        )
    schema = "term string, odds_ratio double"
    return create_literal_df(customers.sparkSession, zip(names, ratios), schema)


def build_risk_examples(
    customers: DataFrame, transactions: DataFrame, as_of: date = DEFAULTS.as_of
) -> DataFrame:
    """Return each customer's id, churn label, holdout flag and engagement features at ``as_of``."""
    return with_purchase_history(customers, transactions, as_of).select(
        "customer_id",
        "is_churned",
        is_held_out().alias("held_out"),
        feature_vector(engagement_features(as_of)),
    )


def train_risk_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a churn model on the training split of `build_risk_examples`; None if it is empty."""
    training = examples.filter("NOT held_out")
    if training.isEmpty():
        return None
    estimator = LogisticRegression(
        labelCol="is_churned", regParam=RISK_PENALTY, tol=1e-4
    )
    return fit_to_convergence(estimator, training)


def score_risk(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace the features from `build_risk_examples` with ``risk``, the churn probability."""
    if model is None:
        scored = examples.withColumn("risk", lit(DEFAULT_RISK))
    else:
        # Round for reproducibility: trailing digits depend on the gradient summation order.
        risk = F.round(vector_to_array(col("probability"))[1], 6)
        scored = model.transform(examples).withColumn("risk", risk)
    return scored.select("customer_id", "is_churned", "held_out", "risk")


def score_risk_with_counts(
    customers: DataFrame,
    transactions: DataFrame,
    as_of: date,
    model: LogisticRegressionModel | None,
) -> DataFrame:
    """Return each customer's transaction count (``txns``) and their ``risk`` at ``as_of``."""
    totals = with_totals(customers, transactions)
    counts = totals.select("customer_id", col("txn_count").alias("txns"))
    risks = score_risk(build_risk_examples(customers, transactions, as_of), model)
    return materialize(counts.join(risks.select("customer_id", "risk"), "customer_id"))


def risk_drift(before: DataFrame, after: DataFrame, threshold: float) -> DataFrame:
    """Join two `score_risk_with_counts` results and measure the drift in the risk distribution.

    ``drift`` is the exact Kolmogorov-Smirnov statistic; ``retrain`` is true above ``threshold``.
    """
    drift = lit(measure_drift(before, after, ["risk"]).first().distance).cast("double")
    before, after = (
        df.toDF("customer_id", f"txns_{suffix}", f"risk_{suffix}")
        for suffix, df in (("before", before), ("after", after))
    )
    return before.join(after, "customer_id", "full").select(
        *("customer_id", "txns_before", "txns_after", "risk_before", "risk_after"),
        drift.alias("drift"),
        (drift > threshold).alias("retrain"),
    )
