"""Raw table cleaning, with audits of rejected rows and imputed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnsift.functions.parsing import to_text
from churnsift.jobs import inputs
from churnsift.operators.cleaning import CleaningRules, clean_table
from churnsift.operators.spelling import canonicalize_spellings
from churnsift.plans import cleaning, imputation, outliers
from churnsift.plans.quality import union_table_results
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.tables import write_tables

EVENT_RULES = CleaningRules(
    keys=("event_id",),
    order_by=("ts", "value", "event_type", "user_id"),
    measure="value",
    iqr_multiplier=1.5,
    fills={"event_type": "Unknown"},
    periods={"ts": "event"},
    columns=(
        "event_id",
        "user_id",
        "event_type",
        "value",
        "event_month",
        "event_quarter",
    ),
)


def clean_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Coerce and filter ages, impute missing values, and derive tenure and age group."""
    return inputs.customers(spark, data_dir, settings, ages=True)


def clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate, drop negative amounts and outliers, impute nulls, derive month and quarter."""
    return inputs.transactions(spark, data_dir, settings)


def approx_clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the transactions using approximate quartiles and median, and report the estimates."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    columns = ["transaction_id", "customer_id", "txn_month", "product_type", "amount"]
    return cleaning.approx_clean_transactions(raw_transactions, settings, columns)


def clean_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    rules: CleaningRules = EVENT_RULES,
) -> DataFrame:
    """Apply the transaction cleaning steps to any table using the given rules."""
    return clean_table(inputs.read(spark, data_dir, table), rules)


def cleaning_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows removed and retained by cleaning."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    customers = inputs.customers(spark, data_dir, settings, ages=False)
    fitted = cleaning.fit_transactions(raw_transactions, settings, ["amount"])
    return cleaning.cleaning_audit(raw_transactions, fitted, customers)


def quarantine_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine rejected raw rows with all columns, and return their keys and reasons."""
    raw_customers, raw_transactions = inputs.read_raw_tables(spark, data_dir)
    rejected = {
        "customers": cleaning.rejected_customers(raw_customers, settings),
        "transactions": cleaning.rejected_transactions(raw_transactions, settings),
    }
    row_keys = {
        "customers": col("customer_id"),
        "transactions": to_text(col("ingest_seq")),
    }
    reasons_by_table = {
        name: df.select(row_keys[name].alias("row_key"), "customer_id", "reason")
        for name, df in write_tables(
            rejected, inputs.resolve_output_dir(spark, target)
        ).items()
    }
    return union_table_results(reasons_by_table)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact quartiles and fences at multipliers 1.5 and 3, with and without duplicates."""
    return outliers.compare_fences(*inputs.read_raw_tables(spark, data_dir))


def approx_iqr_fences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quartiles and outlier fences per month and overall, in one scan."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    return outliers.approx_monthly_fences(raw_transactions, settings.iqr_multiplier)


def segment_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag outlier amounts within each product type and channel segment."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    return outliers.segment_outliers(raw_transactions, settings.iqr_multiplier)


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively until convergence, to show what a single pass misses."""
    return outliers.trim_until_stable(inputs.read(spark, data_dir, "raw_transactions"))


def impute_customer_median(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing amounts with the per-customer median instead of the global median."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    return imputation.impute_customer_median(raw_transactions, settings)


def imputation_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the effect of imputation on each segment's churn rate."""
    return imputation.imputation_impact(
        inputs.read(spark, data_dir, "raw_customers"), settings
    )


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants and typos to a canonical spelling."""
    city_mapping = canonicalize_spellings(
        inputs.read(spark, data_dir, "raw_customers"), "city"
    )
    return city_mapping.toDF("city", "customers", "canonical_city", "group_customers")
