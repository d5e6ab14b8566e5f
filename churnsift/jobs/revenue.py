"""Revenue by churn status, month, city, product, channel and customer."""

from pyspark.sql import DataFrame, SparkSession

from churnsift.jobs import inputs
from churnsift.plans import revenue
from churnsift.settings import DEFAULTS, Settings


def spend_by_churn_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the spend of churned and retained customers."""
    tables = inputs.load_clean_tables(spark, data_dir, settings, *inputs.SPEND_COLUMNS)
    return revenue.spend_by_churn_status(*tables)


def monthly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute transaction counts, revenue and active customers for the earliest months."""
    settings = inputs.resolve_settings(spark, data_dir, settings)
    transactions = inputs.transactions(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return revenue.monthly_trend(transactions, settings.trend_months)


def revenue_by_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all cities by customer revenue."""
    return revenue.revenue_by_city(
        *inputs.load_clean_tables(spark, data_dir, settings, *inputs.SPEND_COLUMNS)
    )


def revenue_by_canonical_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank cities by revenue after mapping spelling variants and typos to canonical names."""
    tables = inputs.load_clean_tables(spark, data_dir, settings, *inputs.SPEND_COLUMNS)
    return revenue.revenue_by_canonical_city(*tables)


def revenue_by_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute transaction counts and revenue per product type."""
    transactions = inputs.transactions(
        spark, data_dir, settings, "product_type", "amount"
    )
    return revenue.revenue_by_product(transactions)


def top_spenders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by total spend."""
    return revenue.top_spenders(
        *inputs.load_clean_tables(spark, data_dir, settings, *inputs.SPEND_COLUMNS), k
    )


def join_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich every cleaned transaction with its customer's attributes."""
    return revenue.join_transactions(
        *inputs.load_clean_tables(spark, data_dir, settings, ages=True)
    )


def quarterly_channel_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute gross and net revenue per quarter and channel, with year-over-year growth."""
    columns = [*inputs.DATED_SPEND_COLUMNS, "product_type", "channel"]
    transactions = inputs.transactions(spark, data_dir, settings, *columns)
    return revenue.quarterly_channel_revenue(transactions)


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile raw transaction amounts with reported revenue by month."""
    customers = inputs.customers(spark, data_dir, settings, ages=False)
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    return revenue.revenue_reconciliation(customers, raw_transactions, settings)
