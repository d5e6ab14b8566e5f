"""Shared base for streaming jobs: checkpointing, batch numbering and on-disk state."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnsift.execution import SHUFFLE_PARTITIONS, cached, is_local, session_options
from churnsift.sources.files import join_path, exists, touch
from churnsift.sources.scratch import intermediates

# Batch or version number of a job's seed data. Micro-batches are numbered after it.
SEED_BATCH = 0
PROGRESS_MARKER = "_HAS_BATCHES"

# RocksDB spills state to disk when it exceeds memory, and each batch checkpoints only its changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, source_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from a directory. Each micro-batch reads all new files."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )


class StreamJob(ABC):
    """A streaming query that keeps tables under ``target`` up to date.

    After a failure, Spark replays the unfinished micro-batch with the same rows and ID. Jobs write
    only to tables that are idempotent per batch number, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. Without a trigger, it processes all available data and stops."""
        checkpoint = self.path("checkpoint")
        if exists(self.spark, self.path(PROGRESS_MARKER)) and not exists(
            self.spark, checkpoint
        ):
            raise RuntimeError(
                f"{self.target} has lost its checkpoint; start over in a new target"
            )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._run_batch)
        )
        defaults = dict(STATE_STORE_DEFAULTS)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default 200 is too many for one machine.
            defaults[SHUFFLE_PARTITIONS] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_options(self.spark, defaults):
            return writer.start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return join_path(self.target, name)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            touch(self.spark, self.path(PROGRESS_MARKER))
        with cached(batch_df), intermediates(self.spark):
            # count() fills the cache, so state is updated once and joins get accurate size stats.
            if batch_df.count():
                self.process(batch_df, SEED_BATCH + 1 + batch_id)
