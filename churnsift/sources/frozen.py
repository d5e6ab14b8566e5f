"""Persist statistics as single-row tables so that later runs reuse exactly the same values."""

from dataclasses import astuple, fields
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from churnsift.sources.tables import create_literal_df, read_managed_table, write_table

Statistics = TypeVar("Statistics")


def save_statistics(spark: SparkSession, statistics: Any, path: str) -> None:
    """Save a dataclass whose fields are all doubles as a single-row table."""
    write_table(
        create_literal_df(
            spark, [astuple(statistics)], _schema_from_dataclass(type(statistics))
        ),
        path,
    )


def load_statistics(
    spark: SparkSession, stats_cls: type[Statistics], path: str
) -> Statistics:
    """Load statistics written by `save_statistics`."""
    return stats_cls(
        *read_managed_table(spark, path, _schema_from_dataclass(stats_cls)).first()
    )


def _schema_from_dataclass(stats_cls: type) -> str:
    return ", ".join(f"{field.name} double" for field in fields(stats_cls))
