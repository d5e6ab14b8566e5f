import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnsift.llm import jobs
from churnsift.llm.differencing import partition, partition_by_capacity
from churnsift.llm.packing import (
    PackingConfig,
    pack_documents,
    plan_windows,
    explode_pieces,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table
from tests.plans import get_executed_plan


def test_differencing_matches_textbook_partitions():
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


def test_subset_count_increases_until_all_fit_capacity():
    assert len(partition_by_capacity([8, 7, 6, 5, 4], 16)) == 2
    assert len(partition_by_capacity([8, 7, 6, 5, 4], 15)) == 3
    assert len(partition_by_capacity([6] * 500, 10)) == 500
    with pytest.raises(ValueError, match="larger than"):
        partition_by_capacity([11], 10)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 70), min_size=1),
    st.integers(1, 32),
    st.sampled_from([0, 0.1, 1]),
)
def test_each_token_is_packed_once_within_padding_limit(lengths, capacity, max_padding):
    windows = plan_windows(lengths, PackingConfig(capacity, max_padding=max_padding))
    packed_positions = [
        (p.document, p.start + n) for w in windows for p in w for n in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    padding = len(windows) * capacity - sum(lengths)
    assert padding < capacity or padding <= max_padding * len(windows) * capacity + 1e-9


def test_documents_are_not_split_unless_padding_exceeds_limit():
    assert (
        sum(map(len, plan_windows([51] * 100, PackingConfig(100, max_padding=1))))
        == 100
    )
    assert len(plan_windows([51] * 100, PackingConfig(100))) == 51


def test_packs_edge_case_rows_completely_and_deterministically(spark, plain_ids):
    rows = [
        *((n, generate_text(n, n)) for n in range(40)),
        (99, generate_text(0, 20_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    sequences_df = pack_documents(
        table(spark, rows), jobs.load_vocabulary(2), PackingConfig(256)
    )
    pieces = explode_pieces(sequences_df).collect()
    packed_tokens = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4"), piece.start
        )
    )
    assert packed_tokens == Counter(
        (doc_id, *entry)
        for doc_id, text in rows
        for entry in enumerate([*plain_ids(text), 2])
    )
    from_reversed_df = pack_documents(
        table(spark, rows[::-1]), jobs.load_vocabulary(2), PackingConfig(256)
    )
    assert explode_pieces(from_reversed_df).collect() == pieces
    assert pack_documents(table(spark, []), jobs.load_vocabulary(2)).isEmpty()


def test_packs_sample_documents_with_low_padding_and_no_shuffle(
    spark, sample_dir, plain_ids
):
    documents = jobs.read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*plain_ids(row.text), 2], "<u4") for row in documents
    }
    report_df = jobs.pack_sequences(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(report_df)

    pieces = report_df.collect()
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096
    assert sum(sequence_lengths.values()) >= 0.99 * 4096 * len(sequence_lengths)
