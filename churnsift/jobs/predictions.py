"""Model training and scoring jobs."""

from dataclasses import replace

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnsift.functions.dates import quarter_start
from churnsift.jobs import inputs
from churnsift.models import anomalies, churn, forecast, offers, plan, segments, spend
from churnsift.operators.relational import union_all
from churnsift.plans import cleaning
from churnsift.plans.feed import clean_new_feed_rows
from churnsift.plans.refresh import apply_customer_updates
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.files import join_path
from churnsift.sources.scratch import materialize


def churn_odds_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate churn odds ratios for plan, age, tenure and purchase frequency."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.SPEND_COLUMNS, ages=True
    )
    return churn.churn_odds_ratios(*tables)


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict each customer's churn probability and save the model for later scoring.

    Training is skipped if ``saved_model``, an earlier run's ``risk_model`` directory, is provided.
    """
    settings = inputs.resolve_settings(spark, data_dir, settings)
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS, ages=True
    )
    examples = churn.build_risk_examples(*tables, settings.as_of)
    if saved_model:
        return churn.score_risk(examples, LogisticRegressionModel.load(saved_model))
    examples = materialize(examples)
    model = churn.train_risk_model(examples)
    if model is not None:
        model.write().overwrite().save(
            join_path(inputs.resolve_output_dir(spark, target), "risk_model")
        )
    return churn.score_risk(examples, model)


def churn_risk_drift(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    saved_model: str | None = None,
    threshold: float = 0.1,
) -> DataFrame:
    """Measure score drift between historical data and the next quarter to decide when to retrain.

    Both periods are scored with the same model. If ``saved_model`` is not provided, a model is
    first trained on the historical data and saved under ``target``.
    """
    raw_customers, raw_transactions = inputs.read_raw_tables(spark, data_dir)
    feed = inputs.read(spark, data_dir, "transaction_feed")
    updates = inputs.read(spark, data_dir, "customer_updates")
    history = cleaning.fit_transactions(
        raw_transactions, settings, ["transaction_id", *inputs.DATED_SPEND_COLUMNS]
    )
    baseline = (
        cleaning.clean_customers(raw_customers, settings),
        history.clean(),
        settings.as_of,
    )
    next_settings = replace(settings, as_of=quarter_start(settings.as_of, 1))
    next_quarter = (
        cleaning.clean_customers(
            materialize(apply_customer_updates(raw_customers, updates)), next_settings
        ),
        union_all([history.clean(), materialize(clean_new_feed_rows(history, feed))]),
        next_settings.as_of,
    )
    examples = churn.build_risk_examples(*baseline)
    if not saved_model and (
        trained_model := churn.train_risk_model(materialize(examples))
    ):
        saved_model = join_path(inputs.resolve_output_dir(spark, target), "risk_model")
        trained_model.write().overwrite().save(saved_model)
    model = LogisticRegressionModel.load(saved_model) if saved_model else None
    scores = [
        churn.score_risk_with_counts(*period, model)
        for period in (baseline, next_quarter)
    ]
    return churn.risk_drift(*scores, threshold)


def predict_missing_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict missing plans from purchase behaviour instead of defaulting them to Free."""
    raw_customers = inputs.read(spark, data_dir, "raw_customers").withColumn(
        "given_plan", col("plan")
    )
    columns = [*inputs.SPEND_COLUMNS, "product_type", "channel"]
    transactions = inputs.transactions(spark, data_dir, settings, *columns)
    return plan.predict_missing_plan(
        cleaning.clean_customers(raw_customers, settings), transactions
    )


def predict_quarter_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each customer's spend in the last full quarter using data from before it."""
    settings = inputs.resolve_settings(spark, data_dir, settings)
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS, ages=True
    )
    return spend.predict_quarter_spend(*tables, quarter_start(settings.as_of, -1))


def customer_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customers into five behavioural segments and report churn per segment."""
    settings = inputs.resolve_settings(spark, data_dir, settings)
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return segments.customer_clusters(*tables, settings.as_of)


def upgrade_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend the most common plan among each retained Free customer's five nearest paid neighbours."""
    columns = [*inputs.SPEND_COLUMNS, "product_type"]
    tables = inputs.load_clean_tables(spark, data_dir, settings, *columns, ages=True)
    return offers.upgrade_offers(*tables)


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily revenue per channel for the last full quarter and compare it with actuals."""
    settings = inputs.resolve_settings(spark, data_dir, settings)
    transactions = inputs.transactions(
        spark, data_dir, settings, "txn_date", "channel", "amount"
    )
    start = quarter_start(settings.as_of, -1)
    end = quarter_start(settings.as_of)
    return forecast.forecast_daily_revenue(transactions, start, end)


def score_unusual_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_score: float = 3,
) -> DataFrame:
    """Rank transactions within IQR bounds that are anomalous for their customer, product and channel."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    observed = (
        cleaning.fit_transactions(raw_transactions, settings)
        .observed()
        .drop("txn_month", "txn_quarter")
    )
    customers = inputs.customers(spark, data_dir, settings, ages=False)
    return anomalies.rank_anomalies(
        anomalies.score_transactions(customers, observed), min_score
    )
