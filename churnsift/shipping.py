"""Distribute this package to the executors for jobs that import it there."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from churnsift.sources.files import (
    join_path,
    get_filesystem_and_path,
    qualify_path,
    write_bytes,
)
from churnsift.sources.scratch import get_checkpoint_dir


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip this package into the shared checkpoint directory and make it importable on executors.

    No-op if it was imported from an archive, as ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    path = qualify_path(
        spark, join_path(get_checkpoint_dir(spark), f"churnsift-{uuid.uuid4().hex}.zip")
    )
    write_bytes(spark, path, buffer.getvalue())
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(path)
