"""SparkSession setup for the CLI and tests. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from churnsift.execution import SHUFFLE_PARTITIONS, get_shuffle_partitions
from churnsift.sources.files import size_in_bytes

# Compressed Parquet expands about 8x in memory, so each task sorts roughly 1 GB.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 128 * 2**20
MAX_SHUFFLE_PARTITIONS = 100_000

SESSION_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run compiles a few hundred stages, and repeats many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("churnsift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Increase the shuffle partition count based on input size, unless the user has set it.

    Adaptive query execution coalesces small partitions, but never adds any to the default 200.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = (
            size_in_bytes(spark, data_dir) // INPUT_BYTES_PER_SHUFFLE_PARTITION
        )
        if num_partitions > get_shuffle_partitions(spark):
            spark.conf.set(
                SHUFFLE_PARTITIONS, min(num_partitions, MAX_SHUFFLE_PARTITIONS)
            )
