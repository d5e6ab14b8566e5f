"""Running NumPy code inside Spark tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from churnsift.execution import (
    estimate_size_bytes,
    session_options,
    get_shuffle_partitions,
)
from churnsift.llm.arrays import split_bounds_by_weight
from churnsift.shipping import ship_package
from churnsift.sources.scratch import intermediates
from churnsift.sources.tables import as_schema

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

INPUT_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
INPUT_BATCH_BYTES = 2**22
OUTPUT_BATCH_BYTES = 2**20
OUTPUT_BATCH_PARTS = 1000
# Spark does not split files into tasks of less than this.
MIN_SPLIT_BYTES = 4 * 2**20
WORKSPACE_OPTIONS = {
    # Every step ends in a stored table, after which nothing can need its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Writers buffer a row group, and readers cannot split one.
    "parquet.block.size": str(16 * 2**20),
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A block for a job of many steps, which frees shuffle files and intermediate tables early.

    Yields the function that stores a table beyond the end of the block.
    """
    with session_options(spark, WORKSPACE_OPTIONS), intermediates(spark) as keep:
        yield keep


def prepare_session(spark: SparkSession) -> None:
    """Give executors the library, and unless the user has chosen otherwise, small Arrow batches.

    Each batch is held several times over, outside the heap. The setting lasts, because results are
    lazy and Spark reads it when they run.
    """
    ship_package(spark)
    if spark.conf.get(INPUT_BATCH_SETTING, None) is None:
        spark.conf.set(INPUT_BATCH_SETTING, INPUT_BATCH_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Deal out a table that is too small to be read by all cores. Others stay as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    if MIN_SPLIT_BYTES / 4 < size < cores * MIN_SPLIT_BYTES:
        return df.repartition(cores)
    return df


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``function`` with the batches of each partition; it yields columns in schema order."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def run(batches: Batches) -> Batches:
        # With one allocator, NumPy and Arrow reuse what the other has freed.
        pa.set_memory_pool(pa.system_memory_pool())
        waiting, size = [], 0
        for columns in function(batch for batch in batches if batch.num_rows):
            waiting.append(pa.record_batch(list(columns), schema=arrow_schema))
            size += waiting[-1].get_total_buffer_size()
            if size >= OUTPUT_BATCH_BYTES or len(waiting) >= OUTPUT_BATCH_PARTS:
                yield _concat_batches(waiting)
                waiting, size = [], 0
        if waiting:
            yield _concat_batches(waiting)

    run.__name__ = getattr(function, "func", function).__name__
    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``function`` with each group of rows. The keys are integers and never null.

    The caller bounds the groups. Unlike ``applyInArrow``, this sends many small groups to Python in
    one batch, and keeps Spark from merging partitions that are small but costly.
    """

    def run(batches: Batches) -> Iterator[Columns]:
        for group in _iter_key_groups(batches, keys):
            yield from function(group)

    run.__name__ = getattr(function, "func", function).__name__
    dealt = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_batches(dealt.sortWithinPartitions(*keys), run, schema)


def split_batches_by_bytes(
    batches: Batches, text: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``size`` bytes of the column ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        for start, stop in pairwise(split_bounds_by_weight(lengths, size)):
            yield batch.slice(start, stop - start)


def _iter_key_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    parts, current = [], None
    for batch in batches:
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *changes.tolist(), batch.num_rows]):
            key = values[start].tolist()
            if parts and key != current:
                yield _concat_batches(parts)
                parts = []
            parts.append(batch.slice(start, stop - start))
            current = key
    if parts:
        yield _concat_batches(parts)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
