"""Customer activity over time, and per-customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnsift.jobs import inputs
from churnsift.operators.sampling import stratified_sample
from churnsift.operators.skew import lookup_join
from churnsift.plans import engagement
from churnsift.plans.activity import with_totals
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.files import join_path
from churnsift.sources.scratch import intermediates
from churnsift.sources.tables import write_table


def customer_features(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the per-customer table of profile, spend and engagement features."""
    settings = inputs.resolve_settings(spark, data_dir, settings)
    columns = [*inputs.DATED_SPEND_COLUMNS, "product_type", "channel"]
    path = join_path(inputs.resolve_output_dir(spark, target), "customer_features")
    with intermediates(spark):
        tables = inputs.load_clean_tables(
            spark, data_dir, settings, *columns, ages=True
        )
        return write_table(engagement.customer_features(*tables, settings.as_of), path)


def engagement_early_warning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List retained customers whose purchase activity has dropped sharply."""
    settings = inputs.resolve_settings(spark, data_dir, settings)
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return engagement.engagement_early_warning(*tables, settings.as_of)


def backtest_early_warning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the early warning at each month start, counting subsequent lapses and churn."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return engagement.backtest_early_warning(*tables)


def rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return engagement.rfm_scores(*tables)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention and spend over time for each monthly signup cohort."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return engagement.cohort_retention(*tables)


def monthly_customer_flow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each month's customers into new, continuing, returning and lapsed buyers."""
    transactions = inputs.transactions(
        spark, data_dir, settings, "customer_id", "txn_date"
    )
    return engagement.monthly_customer_flow(transactions)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily active customers over 1-, 7- and 30-day windows, with rolling revenue."""
    transactions = inputs.transactions(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return engagement.rolling_active_customers(transactions)


def purchase_gaps_by_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the time between purchases of churned and retained customers on each plan."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, "customer_id", "txn_date"
    )
    return engagement.purchase_gaps_by_status(*tables)


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write monthly distinct-customer sketches and merge them to estimate longer periods."""
    transactions = inputs.transactions(
        spark, data_dir, settings, "customer_id", "txn_date"
    )
    path = join_path(inputs.resolve_output_dir(spark, target), "monthly_sketches")
    sketches = write_table(engagement.monthly_customer_sketches(transactions), path)
    return engagement.estimate_active_customers(sketches)


def stratified_customer_sample(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible customer sample, stratified by plan and churn, with transactions."""
    output_dir = inputs.resolve_output_dir(spark, target)
    customers, transactions = inputs.load_clean_tables(
        spark, data_dir, settings, ages=True
    )
    sample = stratified_sample(
        customers, "customer_id", ["plan", "is_churned"], share, seed
    )
    sampled_customers = write_table(sample, join_path(output_dir, "customers"))
    sampled_txns = lookup_join(transactions, sampled_customers, ["customer_id"], "semi")
    sampled_txns = write_table(
        sampled_txns.select(transactions.columns), join_path(output_dir, "transactions")
    )
    total_spend = col("total_spend").cast("double")
    return with_totals(sampled_customers, sampled_txns).select(
        "customer_id", "plan", "is_churned", "weight", "txn_count", total_spend
    )
