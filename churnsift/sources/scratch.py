"""Intermediate tables in the cluster's shared checkpoint directory.

Each application creates its own uniquely named subdirectory and never deletes anything outside
it. Tables are deleted when their `intermediates` block exits, when `release_scratch` is
called, or at the latest when the application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnsift.execution import is_local
from churnsift.sources.files import join_path, get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_own_folders: dict[str, str] = {}
_lock = threading.Lock()
_scoped_table_paths: ContextVar[list[str] | None] = ContextVar(
    "tables_of_block", default=None
)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it as a Parquet table in scratch space.

    Unlike a cache, the table survives executor loss. Later reads benefit from column pruning,
    and the optimizer uses its actual size when deciding whether to broadcast it.
    """
    return _write_scratch_table(_scoped_table_paths.get(), df)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that `materialize` writes inside the block when the block exits.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    materialize_result = partial(_write_scratch_table, _scoped_table_paths.get())
    created_paths: list[str] = []
    token = _scoped_table_paths.set(created_paths)
    try:
        yield materialize_result
    finally:
        _scoped_table_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, application-scoped path that all executors can access."""
    return join_path(_get_app_scratch_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory. Call between jobs of a long-lived session.

    DataFrames that the library returned earlier may read from it, and must not be used afterwards.
    """
    with _lock:
        scratch_dir = _own_folders.pop(spark.sparkContext.applicationId, None)
    if scratch_dir:
        fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _write_scratch_table(made: list[str] | None, df: DataFrame) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "table")
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _own_folders:
            scratch_dir = join_path(
                get_checkpoint_dir(spark), f"churnsift-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _own_folders[app_id] = scratch_dir
        return _own_folders[app_id]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
    )
