"""Refresh a completed run with all data that arrived after it."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from churnsift.execution import run_concurrently
from churnsift.functions.parsing import to_text
from churnsift.operators.relational import union_all
from churnsift.plans import loading
from churnsift.plans.customer_versions import latest_versions
from churnsift.plans.run import REFRESH_FOLDERS, load_completed_run, full_run
from churnsift.sources.files import join_path
from churnsift.sources.schemas import RAW_CUSTOMERS, RAW_TRANSACTIONS, TYPED_CUSTOMERS
from churnsift.sources.scratch import intermediates, materialize
from churnsift.sources.tables import read_managed_table


@dataclass(frozen=True)
class IncrementalInputs:
    """All data received since the raw tables, including any processed by earlier refreshes."""

    transaction_feed: DataFrame
    transaction_lines: DataFrame
    customer_updates: DataFrame
    customer_imports: DataFrame


def refresh_run(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    incremental: IncrementalInputs,
    target: str,
    generated_at: datetime,
) -> DataFrame:
    """Load the incremental inputs and rerun the pipeline with the run's settings and thresholds.

    New outputs are written to a separate folder and become current when their manifest is
    published, so a failed or interrupted refresh leaves the previous state intact. Returns that
    manifest. Raises ``ValueError`` if cleaning rejects a value, such as a malformed date.
    """
    spark = raw_transactions.sparkSession
    current_run = load_completed_run(spark, target)
    folder = join_path(
        target, REFRESH_FOLDERS[current_run.refreshes % len(REFRESH_FOLDERS)]
    )

    def load_customers() -> DataFrame:
        imports_path = join_path(folder, "imports")
        loading.load_customer_imports(
            incremental.customer_imports, raw_customers, imports_path
        )
        imported = read_managed_table(
            spark, join_path(imports_path, "customers"), TYPED_CUSTOMERS
        )
        # Keep an age that overflows a double numeric, so it counts as out of range, not missing.
        age = replace(to_text(col("age")), lit("Infinity"), lit("1e999"))
        imported = imported.withColumns(
            {"age": age, "signup_date": to_text(col("signup_date"))}
        )
        combined = raw_customers.unionByName(imported)
        return materialize(
            apply_customer_updates(combined, incremental.customer_updates)
        )

    def load_transactions() -> DataFrame:
        loaded = loading.load_transaction_lines(
            incremental.transaction_lines, join_path(folder, "lines")
        )
        records = loaded["transactions"].withColumn(
            "txn_date", to_text(col("txn_date"))
        )
        return concat_transaction_logs(
            ingest_seq=raw_transactions,
            feed_seq=incremental.transaction_feed,
            line_id=records,
        )

    with intermediates(spark):
        tables = run_concurrently(spark, [load_customers, load_transactions])
        try:
            return full_run(
                *tables,
                folder,
                generated_at,
                current_run.settings,
                refreshing=current_run,
            )
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise ValueError(f"{target} was not refreshed: {error}") from error


def apply_customer_updates(raw_customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each customer, in the raw schema."""
    return latest_versions(union_all([raw_customers, updates])).select(
        RAW_CUSTOMERS.names
    )


def concat_transaction_logs(**logs: DataFrame) -> DataFrame:
    """Union transaction logs into one raw table, with ``ingest_seq`` following argument order.

    Each keyword is the name of that log's sequence column.
    """
    return union_all(
        log.withColumn("ingest_seq", lit(Decimal(index * 2**64)) + col(seq_col))
        for index, (seq_col, log) in enumerate(logs.items())
    ).select(RAW_TRANSACTIONS.names)
