"""Read, write and query Parquet tables."""

import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnsift.execution import run_concurrently, is_small, session_options
from churnsift.functions.columns import column
from churnsift.sources.files import join_path

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 64
MIN_ROWS_PER_FILE = 10_000

# The config is session-wide, and must not change between planning a write and executing it.
_open_files_lock = threading.Lock()


class MissingColumnError(ValueError):
    """An input table is missing a column from its declared schema."""


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table, optionally applying a declared schema and selecting the given columns.

    Raises `MissingColumnError` if the files lack a column, which would otherwise be read as null.
    """
    inferred_df = spark.read.parquet(path)
    df = inferred_df if schema is None else read_managed_table(spark, path, schema)
    file_columns = {name.lower() for name in inferred_df.columns}
    if missing := [
        name for name in columns or df.columns if name.lower() not in file_columns
    ]:
        raise MissingColumnError(f"{path} has no column {', '.join(missing)}")
    return df.select(*map(column, columns)) if columns else df


def read_managed_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table that this library wrote with the given schema. It may have no data files."""
    schema = as_schema(schema)
    # Spark moves partition columns to the end; the projection restores the declared order.
    return spark.read.schema(schema).parquet(path).select(*map(column, schema.names))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    A partitioned table is rebalanced first: small partitions get one file rather than one per
    task, and large ones are still written by many tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    return _overwrite(output_df, path, partition_by)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like `write_table`, but rebalance only if needed. ``df`` should be cheap to scan twice.

    If the existing partitioning yields large enough files, each task keeps one file writer open
    per output partition, which avoids both a shuffle and a sort.
    """
    skip_rebalance = not is_small(df) and _can_skip_rebalance(df, partition_by)
    with _open_files_lock:
        if not skip_rebalance:
            return write_table(df, path, partition_by)
        with session_options(
            df.sparkSession, {MAX_OPEN_FILES_KEY: str(MAX_OPEN_FILES)}
        ):
            return _overwrite(df, path, partition_by)


def _can_skip_rebalance(df: DataFrame, partition_by: Sequence[str]) -> bool:
    file_stats = df.groupBy(spark_partition_id().alias("_task"), *partition_by).count()
    task_stats = file_stats.groupBy("_task").agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )
    has_enough_rows = F.sum("rows") >= F.sum("files") * MIN_ROWS_PER_FILE
    return bool(
        task_stats.agg(has_enough_rows & (F.max("files") < MAX_OPEN_FILES)).first()[0]
    )


def _overwrite(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return read_managed_table(df.sparkSession, path, df.schema)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to ``output_dir/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, join_path(output_dir, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL statement against them.

    ``arguments`` are bound to named parameters such as ``:large``, never interpolated as text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(arguments or {}))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small statistics or metadata DataFrame via Arrow, so it needs no Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
