"""Data quality and profiling jobs for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from churnsift.jobs import inputs
from churnsift.operators import checks, duplicates, profiling
from churnsift.operators.sampling import heavy_hitters
from churnsift.plans import quality
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.schemas import TYPED_CUSTOMERS, TYPED_TRANSACTIONS
from churnsift.sources.tables import scan_table

EXPECTED_SCHEMAS = {
    "raw_customers": TYPED_CUSTOMERS,
    "raw_transactions": TYPED_TRANSACTIONS,
    "customer_imports": TYPED_CUSTOMERS,
}
ORDER_LINE_RULES = checks.CheckRules(
    keys=("l_orderkey", "l_linenumber"),
    outliers={"l_extendedprice": 1.5},
    ranges={"l_quantity": (1, 45)},
    non_negative=("l_discount",),
)


def quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the five quality checks on both raw tables and list every finding."""
    return quality.quality_report(*inputs.read_raw_tables(spark, data_dir), settings)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored schemas of the raw tables against the expected schemas."""
    results = {
        name: profiling.check_schema(
            scan_table(spark, inputs.input_path(data_dir, name)), expected
        )
        for name, expected in EXPECTED_SCHEMAS.items()
    }
    return quality.union_table_results(results)


def check_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    rules: checks.CheckRules = ORDER_LINE_RULES,
) -> DataFrame:
    """Run the five quality checks on any table using the given keys, columns and thresholds."""
    return checks.check_table(inputs.read(spark, data_dir, table), rules)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw tables to help choose cleaning rules."""
    profiles = {
        name: profiling.profile_columns(inputs.read(spark, data_dir, name))
        for name in ("raw_customers", "raw_transactions")
    }
    return quality.union_table_results(profiles)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction IDs and the columns with conflicting values."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    compare_columns = ["customer_id", "txn_date", "amount", "product_type", "channel"]
    return duplicates.find_duplicate_conflicts(
        raw_transactions, "transaction_id", "ingest_seq", compare_columns
    )


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases recorded under more than one transaction ID."""
    return quality.find_suspected_double_charges(
        inputs.read(spark, data_dir, "raw_transactions")
    )


def recheck_clean_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rerun the five quality checks after cleaning to show resolved and remaining issues."""
    return quality.recheck_clean_tables(
        *inputs.read_raw_tables(spark, data_dir), settings
    )


def check_customer_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cleaned transactions that reference an unknown or dropped customer, or predate signup."""
    raw_customers = inputs.read(spark, data_dir, "raw_customers")
    transactions = inputs.transactions(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return quality.check_customer_links(raw_customers, transactions, settings)


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transaction quality metrics and flag spikes in missing amounts."""
    return quality.daily_quality_alerts(
        inputs.read(spark, data_dir, "raw_transactions")
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the feed and historical data to detect stale thresholds."""
    history = inputs.read(spark, data_dir, "raw_transactions")
    feed = inputs.read(spark, data_dir, "transaction_feed")
    return profiling.measure_drift(history, feed, ["amount", "product_type", "channel"])


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter customers whose large share of raw transactions skews averages."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    return heavy_hitters(raw_transactions, "customer_id", min_share).withColumnRenamed(
        "n_rows", "transactions"
    )
