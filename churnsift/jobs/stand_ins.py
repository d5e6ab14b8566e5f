"""Synthetic data generation and defect injection for testing quality rules at production scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnsift.jobs import inputs
from churnsift.operators import defects
from churnsift.operators.cleaning import coerce_numeric
from churnsift.plans.stand_ins import AMOUNT_DEFECTS
from churnsift.sources import synthetic


def synth_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate deterministic, deliberately dirty customer data matching the raw row count."""
    n_customers = inputs.read(spark, data_dir, "raw_customers").count()
    return synthetic.generate_customers(spark, n_customers, seed)


def synth_transactions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate deterministic transactions for the synthetic customers, matching the raw row count."""
    n_customers, n_transactions = (
        df.count() for df in inputs.read_raw_tables(spark, data_dir)
    )
    return synthetic.generate_transactions(spark, n_transactions, n_customers, seed)


def inject_defects(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Replace a deterministic sample of amounts with sentinel values and nulls."""
    raw_transactions = coerce_numeric(
        inputs.read(spark, data_dir, "raw_transactions"), "amount"
    )
    original_amount = col("amount").alias("original_amount")
    amounts = raw_transactions.select(
        "ingest_seq", "transaction_id", original_amount, "amount"
    )
    return defects.inject_defects(amounts, "ingest_seq", "amount", AMOUNT_DEFECTS, seed)


def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    copies: int = 300,
    pool: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Append a deterministic set of duplicate rows to the raw transactions."""
    raw_transactions = inputs.read(spark, data_dir, "raw_transactions")
    return defects.inject_duplicates(raw_transactions, "ingest_seq", copies, pool, seed)
