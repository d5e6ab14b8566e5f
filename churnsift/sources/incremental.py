"""Two Parquet table layouts for idempotent, crash-safe incremental writes.

Both assume a single writer. A marker file, written after the data, commits a directory;
uncommitted directories are never read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnsift.sources.files import join_path, exists, glob_paths, touch
from churnsift.sources.scratch import intermediates
from churnsift.sources.tables import (
    as_schema,
    create_literal_df,
    read_managed_table,
    write_table,
)

COMPLETE_MARKER = "_COMPLETE"
VERSION_MARKER = "_VERSION_"
SEEDED_MARKER = "_SEEDED"


def seed_once(spark: SparkSession, folder: str, seed: Callable[[], None]) -> None:
    """Seed a directory with its initial tables, unless a previous run finished seeding it."""
    marker = join_path(folder, SEEDED_MARKER)
    if not exists(spark, marker):
        with intermediates(spark):
            seed()
        touch(spark, marker)


class AppendTable:
    """A table appended to in numbered batches, each in its own ``batch=N`` directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.partition_by = partition_by

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write and commit a batch, overwriting any previous attempt, and read it back."""
        written_df = write_table(
            rows.to(self.schema), self._folder(batch), self.partition_by
        )
        touch(self.spark, join_path(self._folder(batch), COMPLETE_MARKER))
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those numbered below ``before``."""
        batch_dirs = [
            self._folder(n) for n in self.batches() if before is None or n < before
        ]
        if not batch_dirs:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*batch_dirs).select(self.schema.names)

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = glob_paths(
            self.spark, join_path(self.path, "batch=*", COMPLETE_MARKER)
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def _folder(self, batch: int) -> str:
        return join_path(self.path, f"batch={batch}")


class SnapshotTable:
    """A versioned table in which each snapshot is computed from the previous one.

    Spark cannot overwrite a path it is reading, so versions alternate between two directories.
    The current version stays intact until the next is committed, and old ones don't accumulate.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)

    def version(self) -> int | None:
        """Return the current version number, or None if nothing has been committed."""
        return self._current()[0]

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been committed."""
        return self._read(self._current()[1])

    def update(
        self, transform: Callable[[DataFrame], DataFrame], version: int | None = None
    ) -> None:
        """Commit ``transform(current snapshot)`` as the given version, by default the next one.

        This is a no-op if the table has already reached ``version``, so a replayed micro-batch
        is applied only once.
        """
        current_version, active_slot = self._current()
        next_version = 0 if current_version is None else current_version + 1
        version = next_version if version is None else version
        if version < next_version:
            return
        target_dir = join_path(self.path, "b" if active_slot == "a" else "a")
        write_table(transform(self._read(active_slot)).to(self.schema), target_dir)
        touch(self.spark, join_path(target_dir, f"{VERSION_MARKER}{version}"))

    def _current(self) -> tuple[int, str] | tuple[None, None]:
        markers = glob_paths(
            self.spark, join_path(self.path, "[ab]", f"{VERSION_MARKER}*")
        )
        marker_parts = [marker.split("/")[-2:] for marker in markers]
        versions = [
            (int(name.removeprefix(VERSION_MARKER)), slot)
            for slot, name in marker_parts
        ]
        return max(versions, default=(None, None))

    def _read(self, slot: str | None) -> DataFrame:
        if slot is None:
            return create_literal_df(self.spark, [], self.schema)
        return read_managed_table(self.spark, join_path(self.path, slot), self.schema)
