"""Individual validation, cleaning and analysis steps, for inspecting a rule in isolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from churnsift.functions import dates, labels, money, parsing
from churnsift.jobs import inputs
from churnsift.operators import checks, cleaning, quantiles, relational
from churnsift.plans import cleaning as rules
from churnsift.plans.churn import churn_rates
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources import tables
from churnsift.sources.files import join_path
from churnsift.sources.schemas import RAW_TRANSACTIONS


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the ID, customer and date columns of the raw transactions."""
    columns = ["ingest_seq", "transaction_id", "customer_id", "txn_date"]
    path = inputs.input_path(data_dir, "raw_transactions")
    return tables.scan_table(spark, path, RAW_TRANSACTIONS, columns)


def write_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a snapshot of the raw customers, overwriting any earlier one, and read it back."""
    path = join_path(inputs.resolve_output_dir(spark, target), "customer_snapshot")
    return tables.write_table(_read_raw_customers(spark, data_dir), path)


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw transactions."""
    return checks.check_nulls(_read_raw_transactions(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw transactions by transaction ID."""
    return checks.check_duplicate_keys(
        _read_raw_transactions(spark, data_dir), ["transaction_id"]
    )


def check_iqr_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count raw amounts outside the IQR bounds."""
    raw_transactions = _read_raw_transactions(spark, data_dir)
    return checks.check_iqr_outliers(
        raw_transactions, "amount", settings.iqr_multiplier
    )


def check_valid_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count raw ages that are missing, non-numeric or outside the plausible range."""
    return checks.check_valid_range(
        _read_raw_customers(spark, data_dir), "age", *settings.plausible_ages
    )


def check_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative amounts in the raw transactions."""
    return checks.check_negative(_read_raw_transactions(spark, data_dir), "amount")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the age column of the raw customers to a numeric type."""
    return cleaning.coerce_numeric(_read_raw_customers(spark, data_dir), "age")


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw transactions with a missing amount."""
    return cleaning.drop_nulls(_read_raw_transactions(spark, data_dir), ["amount"])


def filter_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep raw customers whose age is in range or can be imputed."""
    return cleaning.filter_range(
        _read_raw_customers(spark, data_dir), "age", *settings.kept_ages
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions, keeping the first ingested record for each ID."""
    return rules.first_copies(_read_raw_transactions(spark, data_dir))


def filter_iqr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop raw transactions with negative or outlier amounts, without deduplicating."""
    raw_transactions = cleaning.coerce_numeric(
        _read_raw_transactions(spark, data_dir), "amount"
    )
    return cleaning.filter_iqr(raw_transactions, "amount", settings.iqr_multiplier)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transaction amounts with the median of all raw amounts."""
    return cleaning.impute_median(_read_raw_transactions(spark, data_dir), "amount")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing gender, city and plan values in the raw customers with defaults."""
    return cleaning.fill_constant(
        _read_raw_customers(spark, data_dir), rules.CUSTOMER_FILLS
    )


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the unknown gender value in the raw customers."""
    return cleaning.replace_values(
        _read_raw_customers(spark, data_dir), "gender", rules.GENDER_RECODING
    )


def truncate_int(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each valid customer's age, both as given and truncated to whole years."""
    customers = inputs.customers(spark, data_dir, settings, ages=False)
    return customers.select(
        "customer_id", "age", parsing.truncate_int(col("age")).alias("years")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw transaction's date, failing on malformed values."""
    return _read_raw_transactions(spark, data_dir).select(
        "ingest_seq", _parse_txn_date().alias("txn_date")
    )


def tenure_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each raw customer's tenure in days since signup."""
    tenure = dates.days_until(parsing.parse_date(col("signup_date")), settings.as_of)
    return _read_raw_customers(spark, data_dir).select(
        "customer_id", tenure.alias("tenure_days")
    )


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket raw, uncleaned ages into age groups; out-of-range ages map to null."""
    age_group = labels.bucketize(col("age"), rules.AGE_EDGES, rules.AGE_LABELS)
    return coerce_numeric(spark, data_dir).select(
        "customer_id", "age", age_group.alias("age_group")
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar month of each raw transaction."""
    month = dates.month_label(_parse_txn_date())
    return _read_raw_transactions(spark, data_dir).select(
        "ingest_seq", month.alias("txn_month")
    )


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar quarter of each raw transaction."""
    quarter = dates.quarter_label(_parse_txn_date())
    return _read_raw_transactions(spark, data_dir).select(
        "ingest_seq", quarter.alias("txn_quarter")
    )


def offset_date(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute each raw customer's first follow-up date by adding ``days`` to the signup date."""
    follow_up_date = dates.offset_date(parsing.parse_date(col("signup_date")), days)
    return _read_raw_customers(spark, data_dir).select(
        "customer_id", follow_up_date.alias("follow_up_date")
    )


def to_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast every column of the cleaned customers to string for untyped downstream systems."""
    customers = inputs.customers(spark, data_dir, settings, ages=True)
    return customers.withColumns(
        {name: parsing.to_text(col(name)) for name in customers.columns}
    )


def format_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a one-line description of each raw transaction."""
    columns = ["ingest_seq", "transaction_id", "customer_id", "txn_date"]
    description = labels.format_text("#%06d: %s by %s on %s", *columns)
    return _read_raw_transactions(spark, data_dir).select(
        "ingest_seq", description.alias("description")
    )


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw customer's churn flag to a status label."""
    status = labels.churn_status(col("is_churned"))
    return _read_raw_customers(spark, data_dir).select(
        "customer_id", status.alias("status")
    )


def rate_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate of raw customers per signup month, as a percentage."""
    month = dates.month_label(parsing.parse_date(col("signup_date")))
    return churn_rates(
        _read_raw_customers(spark, data_dir), [month.alias("signup_month")]
    )


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total and mean raw amount per customer ID, then round to cents."""
    total = money.exact_sum("amount")
    return (
        drop_nulls(spark, data_dir)
        .groupBy("customer_id")
        .agg(
            money.round_money(total).alias("total"),
            money.rounded_mean(total, count("*")).alias("mean"),
        )
    )


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the total and mean raw amount per channel."""
    return relational.group_aggregate(
        _read_raw_transactions(spark, data_dir), ["channel"], "amount"
    )


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of customer IDs per channel in the raw transactions."""
    raw_transactions = _read_raw_transactions(spark, data_dir)
    return relational.group_count_distinct(raw_transactions, ["channel"], "customer_id")


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw transactions with a zero amount, which no quality check reports."""
    return relational.count_where(
        _read_raw_transactions(spark, data_dir), col("amount") == 0
    )


def exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of the raw amounts."""
    median = quantiles.exact_median(_read_raw_transactions(spark, data_dir), "amount")
    return tables.create_literal_df(spark, [(median,)], "median double")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the raw customers by signup date in descending order."""
    return relational.sort_rows(
        _read_raw_customers(spark, data_dir), [desc("signup_date"), "customer_id"]
    )


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` raw transactions by amount."""
    return relational.top_k(
        drop_nulls(spark, data_dir), [desc("amount"), "ingest_seq"], k
    )


def _read_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "raw_customers")


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "raw_transactions")


def _parse_txn_date() -> Column:
    return parsing.parse_date(col("txn_date"))
