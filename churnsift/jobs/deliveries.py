"""Ingestion of files, extracts, incremental transactions and customer updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnsift.jobs import inputs
from churnsift.operators.deliveries import DEFAULT_BATCH_COUNT, split_into_batches
from churnsift.operators.relational import union_all
from churnsift.plans import customer_versions, loading
from churnsift.plans.feed import TransactionStore, clean_feed
from churnsift.plans.restatement import PublishedTrend, totals_before_and_after
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.files import join_path
from churnsift.sources.schemas import TYPED_TRANSACTIONS
from churnsift.sources.tables import write_table


def load_transaction_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load raw CSV lines, writing valid records and quarantining malformed ones."""
    lines = inputs.read(spark, data_dir, "transaction_lines")
    output_tables = loading.load_transaction_lines(
        lines, inputs.resolve_output_dir(spark, target)
    )
    valid_records = output_tables["transactions"].withColumn("status", lit("ok"))
    all_records = union_all([valid_records, output_tables["quarantine"]])
    return all_records.select("line_id", "status", *TYPED_TRANSACTIONS.names)


def load_customer_imports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate an untyped customer extract and classify its rows as new, existing or invalid."""
    imports = inputs.read(spark, data_dir, "customer_imports")
    existing_customers = inputs.read(spark, data_dir, "raw_customers")
    return loading.load_customer_imports(
        imports, existing_customers, inputs.resolve_output_dir(spark, target)
    )


def merge_transaction_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Merge the feed into the stored clean transactions in batches.

    The last batch is merged twice to simulate redelivery after a lost acknowledgement.
    """
    store = TransactionStore(spark, inputs.resolve_output_dir(spark, target))
    store.seed(inputs.read(spark, data_dir, "raw_transactions"), settings)
    feed = inputs.read(spark, data_dir, "transaction_feed")
    batches = split_into_batches(feed, "feed_seq", deliveries)
    for batch in [*batches, batches[-1]]:
        store.merge(batch)
    return store.read()


def restate_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish historical monthly totals, restate them with the feed, and report the changes.

    The refresh is idempotent and is applied twice to simulate a retry.
    """
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    feed = inputs.read(spark, data_dir, "transaction_feed")
    original_totals, restated_totals = totals_before_and_after(
        raw_transactions, feed, settings
    )
    trend = PublishedTrend(
        spark, join_path(inputs.resolve_output_dir(spark, target), "monthly_trend")
    )
    trend.publish(original_totals)
    for _ in range(2):
        trend.refresh(restated_totals)
    return trend.read()


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert updates into the stored customer table, handling late and duplicate records.

    The first batch is replayed at the end, the worst case for stale versions.
    """
    path = join_path(inputs.resolve_output_dir(spark, target), "current_customers")
    store = customer_versions.CustomerStore(spark, path)
    store.seed(inputs.read(spark, data_dir, "raw_customers"))
    updates = inputs.read(spark, data_dir, "customer_updates")
    batches = split_into_batches(updates, "update_id", deliveries)
    for batch in [*batches, batches[0]]:
        store.upsert(batch)
    store.compact()
    return store.read()


def customer_plan_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each customer's effective-dated history of plan and churn status."""
    raw_customers = inputs.read(spark, data_dir, "raw_customers")
    updates = inputs.read(spark, data_dir, "customer_updates")
    history = customer_versions.plan_history(raw_customers, updates)
    return write_table(
        history, join_path(inputs.resolve_output_dir(spark, target), "plan_history")
    )


def revenue_by_plan_at_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute the feed's revenue to each customer's plan as of the purchase date."""
    raw_customers, raw_transactions = inputs.read_raw_tables(spark, data_dir)
    cleaned_feed = clean_feed(
        raw_transactions, inputs.read(spark, data_dir, "transaction_feed"), settings
    )
    updates = inputs.read(spark, data_dir, "customer_updates")
    return customer_versions.revenue_by_plan_at_purchase(
        raw_customers, updates, cleaned_feed
    )
