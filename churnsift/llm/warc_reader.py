"""Read WARC archives in parallel splits by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks
therefore only report candidates: an offset and the successor offset implied by the record length.
The real records are those reachable from offset 0. Pointer jumping finds them at two levels: within
each split in NumPy, and across splits in Spark, with one small join per doubling step.
"""

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    explode,
    inline,
    least,
    lit,
    replace,
    sequence,
    url_decode,
)

from churnsift.execution import get_shuffle_partitions
from churnsift.llm import task_files
from churnsift.llm.tasks import Batches, Columns, map_batches, workspace
from churnsift.llm.warc_records import (
    BLANK_LINE,
    WarcRecord,
    ArchiveSplit,
    parse_fields,
    parse_length,
)
from churnsift.llm.warc_writer import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD
from churnsift.sources.files import qualify_path
from churnsift.sources.scratch import materialize

SPLIT_BYTES = 2**23
RECORDS_PER_BATCH = 256
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, page_id long, "
    "refers_to long, refers_to_record string, payload binary, payload_bytes long, "
    "payload_digest string"
)


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file`` and ``size`` of each archive that `write_warc` committed to ``folder``."""
    file_path = concat_ws("/", lit(qualify_path(spark, folder)), "file")
    return task_files.read_manifest(spark, folder).select(
        file_path.alias("file"), "size"
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``file`` and ``size`` of each archive matching a path or glob, from any writer."""
    file_path = url_decode(replace(col("path"), lit("+"), lit("%2B")))
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(file_path.alias("file"), col("length").alias("size"))


def read_warc(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read uncompressed or gzipped archives into one `RECORD_SCHEMA` row per record.

    The payload of an HTTP message is its body as stored. Its length and SHA-1 hex digest are
    computed from the bytes read. A revisit record has no payload and reports the length and digest
    of the payload it refers to. Missing fields are null, and empty files produce no rows.

    Raises ``ValueError`` if a record chain breaks before the end of its file. With
    ``strict=False``, the records before the corruption are returned instead.
    """
    spark = archives.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    files = archives.select("file", "size").filter(col("size") > 0).distinct()
    start = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits = files.withColumn("start", start).select(
        "file", "start", least(col("start") + split_bytes, "size").alias("stop")
    )
    with workspace(spark) as keep:
        candidates = materialize(
            map_batches(
                splits.repartitionByRange(num_partitions, "file", "start"),
                _scan_splits,
                "file string, start long, stop long, "
                "offsets array<long>, successors array<long>, exits array<long>",
            )
        )
        reachable = _find_reachable_offsets(candidates)
        if strict:
            _validate_chains(files, reachable)
        split_entries = reachable.withColumn(
            "start", col("entry") - col("entry") % split_bytes
        )
        verified_splits = keep(
            candidates.drop("exits").join(split_entries, ["file", "start"])
        )
    return map_batches(
        verified_splits.repartitionByRange(num_partitions, "file", "start"),
        _read_splits,
        RECORD_SCHEMA,
    )


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this split."""
    pointers = _successor_indices(offsets, successors)
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def trace_chain(
    entry_offset: int, offsets: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the split's candidates that are reachable from ``entry_offset``."""
    pointers = _successor_indices(offsets, successors)
    is_reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return is_reachable


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own index at the end of a chain."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _find_reachable_offsets(candidates: DataFrame) -> DataFrame:
    """Return the offsets where each file's chain of real records starts, enters a split or ends."""
    edges = candidates.select("file", inline(arrays_zip("offsets", "exits")))
    edges = edges.toDF("file", "entry", "exit")
    file_starts = candidates.filter(col("start") == 0).select(
        "file", col("start").alias("entry")
    )
    entry_points = file_starts.union(edges.select("file", "exit")).distinct()
    jumps = materialize(edges.join(entry_points, ["file", "entry"], "semi"))
    reachable = file_starts
    # Each iteration doubles the number of splits per jump, until no jump from offset 0 remains.
    while not jumps.filter(col("entry") == 0).isEmpty():
        newly_reachable = jumps.join(reachable, ["file", "entry"]).select(
            "file", "exit"
        )
        reachable = materialize(reachable.union(newly_reachable))
        doubled_jumps = jumps.join(
            jumps.toDF("file", "exit", "further"), ["file", "exit"]
        )
        jumps = materialize(
            doubled_jumps.select("file", "entry", col("further").alias("exit"))
        )
    return reachable


def _validate_chains(files: DataFrame, reachable: DataFrame) -> None:
    chain_ends = reachable.groupBy("file").agg(F.max("entry").alias("end"))
    corrupt_archive = (
        files.join(chain_ends, "file").filter(col("end") != col("size")).first()
    )
    if corrupt_archive:
        raise ValueError(
            f"{corrupt_archive.file} has no valid record at offset {corrupt_archive.end}"
        )


def _scan_splits(batches: Batches) -> Iterator[Columns]:
    for row in _iter_rows(batches):
        with task_files.open_file(row["file"]) as file:
            candidates = list(
                ArchiveSplit(file, row["start"], row["stop"]).candidates()
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        values = (
            *row.values(),
            offsets,
            successors,
            find_chain_exits(offsets, successors),
        )
        yield [[value] for value in values]


def _read_splits(batches: Batches) -> Iterator[Columns]:
    for row in _iter_rows(batches):
        bounds = np.array([row["offsets"], row["successors"]], np.int64)
        chain = bounds.T[trace_chain(row["entry"], *bounds)].tolist()
        with task_files.open_file(row["file"]) as file:
            split = ArchiveSplit(file, row["start"], row["stop"])
            for batch_start in range(0, len(chain), RECORDS_PER_BATCH):
                records = [
                    (
                        row["file"],
                        offset,
                        *_parse_record(split.record(offset, successor)),
                    )
                    for offset, successor in chain[
                        batch_start : batch_start + RECORDS_PER_BATCH
                    ]
                ]
                yield list(zip(*records))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _parse_record(record: WarcRecord) -> tuple:
    get_field = record.fields.get
    http_header, payload = b"", record.block
    if get_field("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if get_field("warc-type") == "revisit":
        size = parse_length(parse_fields(http_header).get("content-length"))
        payload_fields = None, size, _hex_digest(get_field("warc-payload-digest", ""))
    else:
        payload_fields = payload, len(payload), hashlib.sha1(payload).hexdigest()
    return (
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-target-uri"),
        _parse_page_id(get_field(PAGE_ID_FIELD.lower(), "")),
        _parse_page_id(get_field(REFERS_TO_PAGE_FIELD.lower(), "")),
        get_field("warc-refers-to"),
        *payload_fields,
    )


def _parse_page_id(text: str) -> int | None:
    return int(text) if re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _hex_digest(digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed Base32 or hex digest to plain hex. Return None if invalid."""
    match = re.fullmatch(r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", digest.lower())
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())
