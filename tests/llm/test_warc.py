import gzip
import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from churnsift.llm.__main__ import main
from churnsift.llm.warc_reader import (
    find_chain_exits,
    trace_chain,
    list_archives,
    read_warc,
    list_committed_archives,
)
from churnsift.llm.warc_records import ArchiveSplit, format_record
from churnsift.llm.warc_writer import WarcWriteOptions, write_warc
from tests.llm.corpus import assert_matches_sql, collect_multiset, generate_text, table

PAGES = "page_id long, url string, html string"


def make_resource_record(block, gzip_level=None):
    return format_record({"WARC-Type": "resource"}, block, gzip_level)


def make_nested_payloads(gzip_level):
    """Build payloads with embedded archives and magic bytes that look like record boundaries."""
    inner = b"".join(
        make_resource_record(b"quoted %d" % n, gzip_level) for n in range(8)
    )
    magic = b"WARC/1.1\r\n\x1f\x8b\x08" * 40
    return [
        b"first",
        inner,
        b"",
        magic,
        make_resource_record(inner, gzip_level),
        b"end",
    ]


def test_traces_record_chains_within_split():
    offsets = np.array([0, 5, 10, 12, 20])
    successors = np.array([10, 12, 20, 17, 40])
    assert find_chain_exits(offsets, successors).tolist() == [40, 17, 40, 17, 40]
    assert offsets[trace_chain(0, offsets, successors)].tolist() == [0, 10, 20]
    assert not trace_chain(3, offsets, successors).any()


@pytest.mark.parametrize("split_bytes", [97, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = Counter()
    # Gzip level 0 stores its input uncompressed, so embedded gzip members appear verbatim.
    for name, level in (("a+b c.warc", None), ("stored.warc.gz", 0)):
        blocks = make_nested_payloads(level)
        archive = b"".join(make_resource_record(block, level) for block in blocks)
        assert (
            len(
                list(
                    ArchiveSplit(pa.BufferReader(archive), 0, len(archive)).candidates()
                )
            )
            > 20
        )
        (tmp_path / name).write_bytes(archive)
        expected.update(blocks)
    (tmp_path / "empty.warc").touch()
    records = read_warc(list_archives(spark, str(tmp_path)), split_bytes)
    assert Counter(bytes(row.payload) for row in records.collect()) == expected


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    # Deliberately truncate the archive partway through the second record.
    (tmp_path / "cut.warc").write_bytes(
        make_resource_record(b"whole")
        + make_resource_record(make_resource_record(b"inner"))[:-3]
    )
    archives = list_archives(spark, str(tmp_path))
    with pytest.raises(
        ValueError, match=f"offset {len(make_resource_record(b'whole'))}"
    ):
        read_warc(archives)
    assert [row.payload for row in read_warc(archives, strict=False).collect()] == [
        b"whole"
    ]


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path, gzip_level):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, "http://a.test/", large, 3),
        (None, "http://b.test/", large, 3),
        (3, "http://c.test/\r\nContent-Length: 0", large, None),
        (3, "http://c.test/\r\nContent-Length: 0", large, None),
        (4, None, small, None),
        (5, "http://" + "e" * 20_000, small, None),
        (6, "", None, None),
        (-7, "http://g.test/", generate_text(0, 100_000), None),
        (
            8,
            "http://h.test/",
            "\r\n\r\n" + make_resource_record(b"quoted").decode(),
            None,
        ),
    ]
    pages = table(spark, [row[:3] for row in rows], PAGES)
    manifest = write_warc(
        pages, str(tmp_path), WarcWriteOptions(gzip_level=gzip_level, file_bytes=3000)
    )
    records = read_warc(
        list_committed_archives(spark, str(tmp_path)), split_bytes=50_000
    )

    payloads = [(html or "").encode() for _, _, html, _ in rows]
    content = records.select(
        "page_id", "refers_to", "payload", "payload_bytes", "payload_digest"
    )
    assert collect_multiset(content) == Counter(
        (
            page_id,
            refers_to,
            None if refers_to else data,
            len(data),
            hashlib.sha1(data).hexdigest(),
        )
        for (page_id, _, _, refers_to), data in zip(rows, payloads)
    )
    by_page = {row.page_id: row for row in records.collect()}
    assert (by_page[1].record_type, by_page[3].record_type) == ("revisit", "response")
    assert by_page[1].refers_to_record == by_page[3].record_id
    content = (tmp_path / manifest.first().file).read_bytes()
    assert (gzip.decompress(content) if gzip_level else content).startswith(
        b"WARC/1.1\r\n"
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES), str(tmp_path)).isEmpty()
    assert read_warc(list_committed_archives(spark, str(tmp_path))).isEmpty()


def test_cli_round_trip_matches_sql(spark, sample_dir, tmp_path):
    target = str(tmp_path / "archives")
    output = str(tmp_path / "output")
    main(
        [
            "warc_round_trip",
            "--data",
            sample_dir,
            "--target",
            target,
            "--output",
            output,
        ]
    )
    assert not list_committed_archives(spark, target).isEmpty()
    assert_matches_sql(spark.read.parquet(output), sample_dir, "warc_round_trip")
