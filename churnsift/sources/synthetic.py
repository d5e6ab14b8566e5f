"""Deterministic synthetic tables of any size, for testing quality checks, cleaning and capacity.

Rows are generated in parallel, and the same seed gives the same rows on any cluster.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from churnsift.functions.dates import offset_date
from churnsift.functions.draws import KeyedRandom
from churnsift.functions.labels import format_text
from churnsift.functions.parsing import to_text

ROWS_PER_TASK = 5_000_000

# ID formats, and values to sample uniformly; a value listed twice is twice as likely.
CUSTOMER_ID_FORMAT = "C%05d"
TRANSACTION_ID_FORMAT = "TXN%06d"
INVALID_AGES = ("-5", "200", None)
GENDERS = ("M", "M", "F", "F", "UNKNOWN", None)
CITIES = (
    "Ashmoor",
    "Brightfen",
    "Calderwick",
    "Dunmarrow",
    "Elmsreach",
    "Farrowby",
    "Glenhollow",
)
PLANS = ("Free", "Basic", "Pro", "Enterprise", None)
PRODUCT_TYPES = ("Subscription", "One-time", "Addon", "Refund", None)
CHANNELS = ("Web", "Mobile", "API", "Offline")

INVALID_AGE_RATE = 0.04
CHURN_RATE = 0.25


def generate_customers(spark: SparkSession, n: int = 2000, seed: int = 42) -> DataFrame:
    """Generate ``n`` raw customers with nulls and invalid ages. Churn is sampled independently."""
    rng = KeyedRandom(col("id"), seed)
    age = when(
        rng.chance("age is bad", INVALID_AGE_RATE), rng.choice("bad age", INVALID_AGES)
    )
    return _generate_row_ids(spark, n).select(
        format_text(CUSTOMER_ID_FORMAT, "id").alias("customer_id"),
        age.otherwise(to_text(rng.integer("age", 18, 70))).alias("age"),
        rng.choice("gender", GENDERS).alias("gender"),
        rng.choice("city", [*CITIES, None]).alias("city"),
        _random_date_string(rng, "signup_date", date(2021, 1, 1), date(2023, 1, 1)),
        rng.choice("plan", PLANS).alias("plan"),
        rng.chance("is_churned", CHURN_RATE).cast("int").alias("is_churned"),
    )


def generate_transactions(
    spark: SparkSession, n: int = 50_000, n_customers: int = 2000, seed: int = 42
) -> DataFrame:
    """Generate ``n`` raw transactions with valid amounts, uniformly distributed over customers."""
    rng = KeyedRandom(col("id"), seed)
    customer_no = rng.integer("customer_id", 1, max(n_customers, 1))
    return _generate_row_ids(spark, n).select(
        format_text(TRANSACTION_ID_FORMAT, "id").alias("transaction_id"),
        format_text(CUSTOMER_ID_FORMAT, customer_no).alias("customer_id"),
        _random_date_string(rng, "txn_date", date(2022, 1, 1), date(2023, 12, 31)),
        (rng.integer("cents", 10_00, 5000_00) / 100).alias("amount"),
        rng.choice("product_type", PRODUCT_TYPES).alias("product_type"),
        rng.choice("channel", CHANNELS).alias("channel"),
        col("id").alias("ingest_seq"),
    )


def _generate_row_ids(spark: SparkSession, n: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK)
    return spark.range(1, n + 1, numPartitions=num_partitions)


def _random_date_string(rng: KeyedRandom, name: str, first: date, last: date) -> Column:
    offset_days = rng.integer(name, 0, (last - first).days)
    return to_text(offset_date(lit(first), offset_days)).alias(name)
