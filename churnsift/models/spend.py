"""Forecast each customer's quarterly spend from features as of the start of the quarter."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p, trunc, when

from churnsift.functions.dates import quarter_start
from churnsift.functions.money import round_money, sum_or_zero
from churnsift.models.features import (
    engagement_features,
    feature_vector,
    with_purchase_history,
)
from churnsift.sources.scratch import materialize


def predict_quarter_spend(
    customers: DataFrame, transactions: DataFrame, start: date
) -> DataFrame:
    """Return previous, actual and predicted spend for the quarter beginning at ``start``.

    A ridge regression is trained on the previous quarter's log spend, using features as of the
    start of that quarter, and then applied to the features as of ``start``.
    """
    training = materialize(
        _build_feature_snapshot(
            customers, transactions, quarter_start(start, -1)
        ).select("features", log1p("actual_spend").alias("label"))
    )
    current = _build_feature_snapshot(customers, transactions, start)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored = current.withColumn("prediction", lit(max_label or 0.0))
    else:
        scored = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(training)
            .transform(current)
        )
    clipped = least(greatest("prediction", lit(0.0)), lit(max_label))
    predicted = round_money(expm1(clipped)).alias("predicted_spend")
    return scored.select("customer_id", "previous_spend", "actual_spend", predicted)


def _build_feature_snapshot(
    customers: DataFrame, transactions: DataFrame, start: date
) -> DataFrame:
    def sum_spend(quarter: date) -> Column:
        return sum_or_zero(when(trunc("txn_date", "quarter") == quarter, col("amount")))

    aggs = {
        "previous_spend": sum_spend(quarter_start(start, -1)),
        "actual_spend": sum_spend(start),
    }
    history = with_purchase_history(
        customers, transactions, start, *(agg.alias(name) for name, agg in aggs.items())
    )
    return history.select(
        "customer_id", *aggs, feature_vector(engagement_features(start))
    )
