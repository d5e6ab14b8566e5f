"""A manifest table that lists a directory's outputs and marks them as complete."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from churnsift.sources.files import join_path, exists
from churnsift.sources.tables import create_literal_df, read_managed_table, write_table


class IncompleteOutputError(RuntimeError):
    """The job that writes a directory has never run, is still running, or was interrupted."""


class Manifest:
    """An output manifest. Withdraw it before overwriting any output; publish it after the last."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.path = join_path(folder, "manifest")

    def withdraw(self) -> None:
        """Truncate the previous run's manifest, if there is one."""
        if exists(self.spark, self.path):
            self.publish([])

    def publish(self, entries: Iterable[Sequence[Any]]) -> DataFrame:
        """Write the entries to a single file, so that they appear atomically, and return them."""
        return write_table(
            create_literal_df(self.spark, entries, self.schema).coalesce(1), self.path
        )

    def is_published(self) -> bool:
        """Return whether the directory's outputs are complete and come from a single run."""
        return exists(self.spark, self.path) and not self._scan().isEmpty()

    def require(self) -> None:
        """Raise `IncompleteOutputError` unless the manifest is published."""
        if not self.is_published():
            raise IncompleteOutputError(f"{self.folder} holds no completed output")

    def read(self) -> DataFrame:
        """Return the manifest entries, raising if the manifest is not published."""
        self.require()
        return self._scan()

    def _scan(self) -> DataFrame:
        return read_managed_table(self.spark, self.path, self.schema)
