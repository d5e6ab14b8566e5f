"""A large table with batch appends and key lookups whose cost scales with the batch size."""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from churnsift.execution import estimate_size_bytes
from churnsift.sources.files import join_path, glob_paths, read_text, touch, write_text
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import as_schema, create_literal_df, write_table

BYTES_PER_FILE = 32 * 2**20
MAX_FILES_PER_FOLDER = 100_000
MAX_BROADCAST_BYTES = 128 * 2**20
# Approximate size of a row on disk, or its overhead beyond the key in a hash table.
ROW_BYTES = 64
BOUNDS_FILE = "_bounds.json"
BATCHES_MARKER = "_BATCHES_"


class _BatchRange(NamedTuple):
    """A segment: the directory holding batches ``first`` through ``last``."""

    last: int
    first: int
    name: str


class KeyedTable:
    """A range-partitioned Parquet table with per-file min/max bounds on the first key column.

    The first batch, typically the historical load, has its own segment and is never rewritten.
    Later batches are compacted LSM-style, so n of them occupy at most log2(n) + 1 segments.
    Compaction writes to an unused directory and commits it with a marker file, so the latest
    batch can be safely retried after a failure. Keys must be non-null strings or integers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """``compact`` is applied when segments are merged, and may drop superseded rows."""
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.keys = list(keys)
        self.compact = compact

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write and commit a batch, overwriting any previous attempt, and return its rows."""
        segments = self._folders(before=batch)
        name, to_merge = "first", []
        rows = segment_df = rows.to(self.schema)
        if segments:
            active_names = {segment.name for segment in segments}
            level = next(
                level for level in count() if f"level_{level}" not in active_names
            )
            name, to_merge = f"level_{level}", segments[:level]
            rows = segment_df = materialize(rows)
        if to_merge:
            segment_df = self.compact(
                rows.unionByName(self._scan([s.name for s in to_merge]))
            )
        self._write_ranges(segment_df, join_path(self.path, name))
        first_batch = to_merge[-1].first if to_merge else batch
        touch(
            self.spark,
            join_path(self.path, name, f"{BATCHES_MARKER}{first_batch}_{batch}"),
        )
        return rows

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan([segment.name for segment in self._folders()])

    def lookup(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose key is in ``lookup_df``, from batches numbered below ``before``.

        Files whose range contains no lookup key are skipped. The rest are hash semi-joined to the
        lookup keys, which needs no sort, and no shuffle unless the keys are too large to broadcast.
        """
        key = col(self.keys[0])
        file_ranges = [
            (join_path(segment.name, name), low, high)
            for segment in self._folders(before)
            for name, low, high in json.loads(
                read_text(self.spark, join_path(self.path, segment.name, BOUNDS_FILE))
            )
        ]
        if not file_ranges:
            return self._scan([])
        boundaries = sorted({bound for _, *bounds in file_ranges for bound in bounds})
        keys = lookup_df.select(self.keys).filter(
            key.between(boundaries[0], boundaries[-1])
        )
        size = F.sum(octet_length(concat_ws("", *self.keys)) + ROW_BYTES)
        # Collects at most one row per boundary.
        buckets = sorted(
            keys.groupBy(self._cuts_reached(boundaries)).agg(F.min(key), size).collect()
        )
        min_keys = [low for _, low, _ in buckets]

        def has_lookup_key(low: Any, high: Any) -> bool:
            index = bisect_left(min_keys, low)
            return index < len(min_keys) and min_keys[index] <= high

        pruned_df = self._scan(
            [name for name, low, high in file_ranges if has_lookup_key(low, high)]
        )
        if sum(size for _, _, size in buckets) <= MAX_BROADCAST_BYTES:
            return pruned_df.join(broadcast(keys), self.keys, "semi")
        return pruned_df.join(keys.distinct().hint("shuffle_hash"), self.keys, "semi")

    def _write_ranges(self, rows: DataFrame, folder: str) -> None:
        size = estimate_size_bytes(rows)
        cores = self.spark.sparkContext.defaultParallelism
        if size > MAX_FILES_PER_FOLDER * BYTES_PER_FILE:
            # Spark's estimates for joins and for tables of unknown size can be far too high.
            size = rows.count() * ROW_BYTES
        min_parallelism = min(cores, 1 + size * cores**2 // BYTES_PER_FILE)
        num_files = min(
            max(size // BYTES_PER_FILE, min_parallelism), MAX_FILES_PER_FOLDER
        )
        sorted_df = rows.repartitionByRange(num_files, *self.keys).sortWithinPartitions(
            *self.keys
        )
        by_file = write_table(sorted_df, folder).groupBy("_metadata.file_name")
        bounds = by_file.agg(F.min(self.keys[0]), F.max(self.keys[0])).collect()
        write_text(self.spark, join_path(folder, BOUNDS_FILE), json.dumps(bounds))

    def _cuts_reached(self, boundaries: list) -> Column:
        """Count the sorted boundaries at or below each row's first key, using binary search."""
        array_type = ArrayType(self.schema[self.keys[0]].dataType)
        boundary_array = from_json(lit(json.dumps(boundaries)), array_type)
        steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(boundary_array, index + step - 1) <= col(self.keys[0])
            return when(can_advance, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance).alias("cuts_reached")

    def _folders(self, before: int | None = None) -> list[_BatchRange]:
        """Return the segments that cover each batch below ``before`` exactly once, newest first."""
        committed_segments = []
        for marker in glob_paths(
            self.spark, join_path(self.path, "*", f"{BATCHES_MARKER}*")
        ):
            name, marker_name = marker.split("/")[-2:]
            first, last = map(int, marker_name.removeprefix(BATCHES_MARKER).split("_"))
            committed_segments.append(_BatchRange(last, first, name))
        active_segments = []
        for segment in sorted(committed_segments, reverse=True):
            if before is None or segment.last < before:
                active_segments.append(segment)
                before = segment.first
        return active_segments

    def _scan(self, names: list[str]) -> DataFrame:
        if not names:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(join_path(self.path, n) for n in names)
        )
