"""Write pages to WARC archives, deduplicating large payloads."""

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, struct

from churnsift.llm import task_files
from churnsift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    repartition_if_small,
    split_batches_by_bytes,
    workspace,
)
from churnsift.llm.warc_records import format_record
from churnsift.operators.skew import lookup_join
from churnsift.sources.files import qualify_path
from churnsift.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields, which other readers ignore.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
UNKNOWN_URL = "about:blank"
PAYLOAD_BYTES_PER_BATCH = 2**22


@dataclass(frozen=True)
class WarcWriteOptions:
    """Options for `write_warc`.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Set ``gzip_level`` to None to
    disable compression.
    """

    min_revisit_bytes: int = 1000
    gzip_level: int | None = 3
    file_bytes: int = 10**9


def write_warc(
    pages: DataFrame,
    folder: str,
    archiving: WarcWriteOptions = WarcWriteOptions(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new folder.

    Among pages with the same large payload, the one with the largest id is written as a response
    record and the rest as revisit records that refer to it. Returns the manifest, with ``file``,
    ``size`` and ``n_records`` for each archive.

    Null HTML is written as an empty payload and a null URL as `UNKNOWN_URL`. Null ids rank lowest.
    Rows that tie for the largest id, such as duplicate rows, are all written as responses.
    """
    spark = pages.sparkSession
    task_files.require_no_manifest(spark, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = repartition_if_small(pages.select("page_id", "url", "html")).select(
        col("page_id").cast("long"),
        coalesce("url", lit(UNKNOWN_URL)).alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    originals = (
        hashed_pages.filter(length("payload") >= archiving.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )
    with workspace(spark):
        files = map_batches(
            lookup_join(hashed_pages, materialize(originals), ["digest"], "left"),
            partial(_write_archives, qualify_path(spark, folder), archiving, date),
            "file string, size long, n_records long",
        )
        return task_files.commit_manifest(files, folder)


def _write_archives(
    folder: str, archiving: WarcWriteOptions, date: str, batches: Batches
) -> Iterator[Columns]:
    suffix = ".warc" if archiving.gzip_level is None else ".warc.gz"
    records = (
        format_record(*_build_record(date, **page), archiving.gzip_level)
        for batch in split_batches_by_bytes(batches, "payload", PAYLOAD_BYTES_PER_BATCH)
        for page in batch.to_pylist()
    )
    for file_index, record in enumerate(records):
        file_name = task_files.attempt_file_name(file_index, suffix)
        with task_files.create_file(folder, file_name) as stream:
            size, n_records = stream.write(record), 1
            while size < archiving.file_bytes and (record := next(records, None)):
                size, n_records = size + stream.write(record), n_records + 1
        yield [file_name], [size], [n_records]


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None or original["page_id"] == page_id:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_FIELD: original["page_id"],
    }
    return fields | revisit_fields, http_header


def _record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"
