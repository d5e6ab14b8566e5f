"""Ledger export: all clean transactions as globally sorted CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from churnsift.functions.parsing import to_text
from churnsift.operators.ordering import numbered_in_order
from churnsift.sources.csv_files import write_csv

LEDGER_COLUMNS = (
    "transaction_id",
    "customer_id",
    "txn_date",
    "amount",
    "product_type",
    "channel",
)


def export_ledger(transactions: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV files in ``path`` and return the rows read back from them.

    Across files in filename order, rows are sorted by date, amount descending, then id.
    ``position`` is the 1-based global row number.
    """
    order = ["txn_date", desc_nulls_last("amount"), "transaction_id"]
    with numbered_in_order(
        transactions.select(*LEDGER_COLUMNS), order, "position"
    ) as numbered:
        ledger = numbered.withColumn("txn_date", to_text(col("txn_date")))
        return write_csv(ledger.select("position", *LEDGER_COLUMNS), path)
