"""Streaming jobs, backfilled from the stored tables in multiple batches."""

from pyspark.sql import DataFrame, SparkSession

from churnsift.jobs import inputs
from churnsift.operators.deliveries import DEFAULT_BATCH_COUNT
from churnsift.settings import DEFAULTS, Settings
from churnsift.streaming import customers, feed, transactions
from churnsift.streaming.backfill import backfill
from churnsift.streaming.base import StreamJob

ARRIVAL_ORDER_COLUMNS = {
    "raw_transactions": "ingest_seq",
    "transaction_feed": "feed_seq",
    "customer_updates": "update_id",
}


def stream_dedup_transactions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Emit each transaction exactly once, regardless of how late its duplicates arrive."""
    job = transactions.DedupStream(spark, inputs.resolve_output_dir(spark, target))
    return _backfill(job, data_dir, deliveries, "raw_transactions")


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Sessionize each customer's purchases and flag sessions closed by a long inactivity gap."""
    job = transactions.ActivitySessionStream(
        spark, inputs.resolve_output_dir(spark, target)
    )
    return _backfill(job, data_dir, deliveries, "raw_transactions")


def stream_quality_checks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Run quality checks on incoming transactions and aggregate counts by arrival date."""
    job = feed.QualityCheckStream(spark, inputs.resolve_output_dir(spark, target))
    job.seed(inputs.read(spark, data_dir, "raw_transactions"), settings)
    return _backfill(job, data_dir, deliveries, "transaction_feed")


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Clean incoming rows with fixed thresholds, routing each to the cleaned table or quarantine."""
    job = feed.CleaningStream(spark, inputs.resolve_output_dir(spark, target))
    job.seed(inputs.read(spark, data_dir, "raw_transactions"), settings)
    return _backfill(job, data_dir, deliveries, "transaction_feed")


def stream_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update the monthly trend, applying late-arriving rows to past months."""
    job = feed.MonthlyTrendStream(spark, inputs.resolve_output_dir(spark, target))
    job.seed(inputs.read(spark, data_dir, "raw_transactions"), settings)
    return _backfill(job, data_dir, deliveries, "transaction_feed")


def stream_revenue_by_city(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update daily revenue per city and count late-arriving transactions."""
    job = feed.CityRevenueStream(spark, inputs.resolve_output_dir(spark, target))
    job.seed(*inputs.read_raw_tables(spark, data_dir), settings)
    return _backfill(job, data_dir, deliveries, "transaction_feed")


def stream_churn_by_plan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update churn per plan as customers change plans, churn and reactivate."""
    job = customers.PlanChurnStream(
        spark, inputs.resolve_output_dir(spark, target), settings
    )
    job.seed(inputs.read(spark, data_dir, "raw_customers"))
    return _backfill(job, data_dir, deliveries, "customer_updates")


def stream_purchases_after_churn(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Detect transactions received within a week after the customer was reported as churned."""
    job = customers.PurchaseAfterChurnStream(
        spark, inputs.resolve_output_dir(spark, target)
    )
    return _backfill(job, data_dir, deliveries, "transaction_feed", "customer_updates")


def _backfill(
    job: StreamJob, data_dir: str, deliveries: int, *tables: str
) -> DataFrame:
    sources = {
        ARRIVAL_ORDER_COLUMNS[table]: inputs.read(job.spark, data_dir, table)
        for table in tables
    }
    return backfill(job, sources, deliveries)
