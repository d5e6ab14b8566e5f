import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnsift.llm import jobs, tokenization
from churnsift.llm.token_files import read_token_files, write_token_files
from churnsift.llm.token_shard import TokenShard, pack_bits, unpack_bits
from churnsift.llm.tokenization import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table

FRAGMENTS = [
    *"aZ9'.Σé日 \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u0301",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def encode(vocabulary, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids.tolist()
        for _, tokens, lengths in vocabulary.encode([batch])
        for ids in np.split(tokens, np.cumsum(lengths)[:-1])
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    assert encode(jobs.load_vocabulary(7), texts) == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_encodes_words_when_cache_is_full(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 0)
    monkeypatch.setattr(tokenization, "TEXT_BYTES_AT_ONCE", 500)
    texts = [generate_text(seed, 60) for seed in range(10)]
    assert encode(jobs.load_vocabulary(7), texts) == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    text = "two  spaces\n and a line"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode(Vocabulary.from_file(path, 0), [text]) == [[*expected, 0]]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    for count in (0, 1, 7, 8, 29):
        ids = np.random.default_rng(bits).integers(0, 2**bits, count, np.uint32)
        ids[:1] = 2**bits - 1
        packed_int = sum(int(value) << bits * index for index, value in enumerate(ids))
        assert pack_bits(ids, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack_bits(pack_bits(ids, bits), bits, count).tolist() == ids.tolist()


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def test_shards_round_trip_in_id_order_and_allow_random_access(
    spark, tmp_path, plain_ids
):
    rows = [(7 * n % 50, generate_text(n, 40)) for n in range(50)]
    rows += [(99, generate_text(0, 30_000)), *EDGE_CASE_DOCUMENTS]
    output_dir = str(tmp_path / "with space")
    eos_id = 70_000
    manifest_df = write_token_files(
        table(spark, rows), output_dir, jobs.load_vocabulary(eos_id), block_tokens=100
    )
    # Simulate a partial file left by a failed task attempt.
    Path(output_dir, "000000-00000-lost.tokens").write_bytes(b"unfinished")

    loaded_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    documents = [
        (row.doc_id, *np.frombuffer(row.token_ids, "<u4").tolist())
        for row in loaded_rows
    ]
    assert Counter(documents) == Counter(
        (doc_id, *plain_ids(text), eos_id) for doc_id, text in rows
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in loaded_rows] == [None, None, *sorted_doc_ids]
    assert [row.start for row in loaded_rows] == np.cumsum(
        [0, *(r.n_tokens for r in loaded_rows)]
    )[:-1].tolist()

    token_stream = [token for _, *tokens in documents for token in tokens]
    first_entry = manifest_df.orderBy("start").first()
    with TokenShard(f"{output_dir}/{first_entry.file}") as shard:
        assert shard.bits == 17
        assert shard.document(7).tolist() == [*plain_ids(generate_text(1, 40)), eos_id]
        for start, stop in ((0, 0), (100, 100), (95, 305), (200, 300), (0, len(shard))):
            assert shard.tokens(start, stop).tolist() == token_stream[start:stop]
        with pytest.raises(KeyError):
            shard.document(77)
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(f"{output_dir}/000000-00000-lost.tokens")
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), output_dir, jobs.load_vocabulary(eos_id))


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), jobs.load_vocabulary(1)
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_start_offsets_are_contiguous_across_shards(
    spark, sample_dir, plain_ids, like_a_cluster
):
    expected, start = [], 0
    for row in (
        jobs.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*plain_ids(row.text), 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, jobs.bit_packed_tokens(spark, sample_dir).collect()))
        == expected
    )
