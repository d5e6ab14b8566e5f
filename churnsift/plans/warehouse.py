"""The cleaned warehouse tables used by analyses and ad hoc SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnsift.execution import run_concurrently
from churnsift.sources.files import join_path
from churnsift.sources.schemas import CLEAN_CUSTOMERS, CLEAN_TRANSACTIONS
from churnsift.sources.tables import read_managed_table, write_partitioned, write_table

SCHEMAS = {"customers": CLEAN_CUSTOMERS, "transactions": CLEAN_TRANSACTIONS}
# Partitioning by month enables partition pruning for queries over a range of months.
PARTITION_COLUMNS = {"customers": (), "transactions": ("txn_month",)}


def store_table(name: str, rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``customers`` or ``transactions`` table and read it back."""
    rows = rows.to(SCHEMAS[name])
    path = join_path(folder, name)
    partition_by = PARTITION_COLUMNS[name]
    return (
        write_partitioned(rows, path, partition_by)
        if partition_by
        else write_table(rows, path)
    )


def write_warehouse_tables(
    customers: DataFrame, transactions: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Overwrite both tables concurrently and return the written tables, keyed by name."""
    tables = {"customers": customers, "transactions": transactions}
    writes = [partial(store_table, name, df, folder) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(customers.sparkSession, writes)))


def read_warehouse_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return both warehouse tables, keyed by name."""
    return {
        name: read_managed_table(spark, join_path(folder, name), s)
        for name, s in SCHEMAS.items()
    }
