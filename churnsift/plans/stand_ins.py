"""Synthetic raw tables with injected defects, for running the pipeline without production data."""

from pyspark.sql import DataFrame, SparkSession

from churnsift.operators.defects import Defect, inject_defects, inject_duplicates
from churnsift.sources.schemas import RAW_TRANSACTIONS
from churnsift.sources.synthetic import generate_customers, generate_transactions

# Injection rates and replacement values for defects in the amount column.
AMOUNT_DEFECTS = (
    Defect("sentinel", 0.01, (-50, 999999, 0)),
    Defect("nulled", 0.03, (None,)),
)


def generate_synthetic_tables(
    spark: SparkSession,
    n_customers: int = 2000,
    n_transactions: int = 50_000,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Generate ``raw_customers`` and ``raw_transactions`` that trigger every data quality check."""
    transactions = generate_transactions(spark, n_transactions, n_customers, seed)
    with_defects = inject_defects(
        transactions, "ingest_seq", "amount", AMOUNT_DEFECTS, seed
    )
    with_duplicates = inject_duplicates(with_defects, "ingest_seq", seed=seed)
    return {
        "raw_customers": generate_customers(spark, n_customers, seed),
        "raw_transactions": with_duplicates.select(RAW_TRANSACTIONS.names),
    }
