"""Direct binary file I/O from Spark tasks, in folders shared by all executors.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of
exactly one attempt to the folder's manifest, and readers use only the manifest. Orphaned files from
failed or speculative attempts are therefore never read.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from churnsift.sources.files import join_path, exists

MANIFEST = "manifest"
WRITE_BUFFER_BYTES = 2**20


def attempt_file_name(index: int, suffix: str) -> str:
    """Build a unique file name for this task attempt. Names sort by partition, then ``index``."""
    return f"{TaskContext.get().partitionId():06d}-{index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing. ``folder`` includes a scheme, as returned by `qualify_path`."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(
        join_path(path, name), None, WRITE_BUFFER_BYTES
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Commit a folder by writing its file manifest, and return the stored manifest."""
    manifest.write.parquet(join_path(folder, MANIFEST))
    return read_manifest(manifest.sparkSession, folder)


def require_no_manifest(spark: SparkSession, folder: str) -> None:
    """Fail fast if the folder already has a manifest."""
    if exists(spark, join_path(folder, MANIFEST)):
        raise FileExistsError(
            f"{folder} already holds a data set; choose another folder"
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a committed folder."""
    return spark.read.parquet(join_path(folder, MANIFEST))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow filesystem and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )
