import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnsift.llm import jobs
from churnsift.llm.anchors import find_anchor_runs
from churnsift.llm.arrays import from_bytes
from churnsift.llm.expressions import TEXT_KEY_COLUMNS, with_text_key
from churnsift.llm.repeats import remove_repeats, repeated_spans
from churnsift.llm.shared_passages import shared_passages
from churnsift.llm.suffix_array import lyndon_groups, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    replace_random_words,
    generate_text,
    table,
)

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes)


def brute_force_repeat_masks(texts, size):
    """Yield a mask per text, with 1 for each byte inside a repeated substring of `size` bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[n : n + size]) for t in texts for n in range(len(t) - size + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if counts[hash(text[start : start + size])] > 1:
                mask[start : start + size] = b"\x01" * size
        yield mask


def brute_force_passage_masks(texts, size):
    """Yield a mask per text, with 1 for each word in a `size`-word passage shared with another text."""
    texts = [(text or "").encode().lower().split() for text in texts]
    windows = [
        [b" ".join(t[n : n + size]) for n in range(len(t) - size + 1)] for t in texts
    ]
    doc_frequency = Counter(
        window for doc_windows in windows for window in set(doc_windows)
    )
    for words, doc_windows in zip(texts, windows):
        mask = bytearray(len(words))
        for start, window in enumerate(doc_windows):
            if doc_frequency[window] > 1:
                mask[start : start + size] = b"\x01" * size
        yield mask


@given(SHORT_BYTE_STRINGS)
def test_suffixes_are_sorted(text):
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@given(SHORT_BYTE_STRINGS)
def test_groups_are_lyndon_prefixes_and_pointers_reference_smaller_suffixes(text):
    group_ids, previous_smaller = lyndon_groups(text)
    prefixes = defaultdict(set)
    for start in range(len(text)):
        smaller_suffixes = [n for n in range(len(text) + 1) if text[n:] < text[start:]]
        prefixes[group_ids[start]].add(
            text[start : min(n for n in smaller_suffixes if n > start)]
        )
        assert previous_smaller[start] in [-1, *smaller_suffixes]
    ordered_prefixes = [prefix for _, [prefix] in sorted(prefixes.items())]
    assert ordered_prefixes == sorted(set(ordered_prefixes))


def test_long_runs_take_linear_time():
    assert suffix_array(b"a" + b"b" * 200_000)[:3].tolist() == [0, 200_000, 199_999]


@settings(deadline=None)
@given(st.lists(SHORT_BYTE_STRINGS), st.integers(1, 9))
def test_runs_cover_each_window_once_and_equal_windows_share_anchors(texts, size):
    runs = find_anchor_runs(*from_bytes(pa.array(texts, pa.binary())), size)
    anchor_by_window = {}
    covered = []
    for row, start, stop, anchor, may_repeat in zip(*runs):
        windows = [texts[row][n : n + size] for n in range(start, stop)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        covered += [(row, n) for n in range(start, stop)]
    assert covered == [
        (row, n) for row, t in enumerate(texts) for n in range(len(t) - size + 1)
    ]


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(12, 300), (100, 2000), (400, 2**16)]
)
def test_spans_match_brute_force(spark, like_a_cluster, size, shard_bytes):
    rng = random.Random(size)
    shared_text = generate_text(0, 90)
    long_text = generate_text(1, 25_000)
    texts = [
        f"{generate_text(n + 10, 20)} {shared_text[n:]} {generate_text(n + 100, 20)}"
        for n in range(40)
    ]
    texts += [replace_random_words(generate_text(2, 300), n, n % 4) for n in range(30)]
    texts += ["".join(rng.choices("abc", k=200)) for _ in range(10)]
    texts += [
        "z" * size,
        "y" * (size + 1),
        "xw" * 30_000,
        "q" * (size - 1),
        "q" * (size - 1),
    ]
    texts += [
        long_text,
        long_text[70_000:80_000],
        f"{generate_text(3, 100)}|{generate_text(3, 100)}",
    ]
    rows = [
        *enumerate(texts),
        (0, generate_text(4, 100)),
        *[(None, generate_text(5, 100))] * 2,
        *EDGE_CASE_DOCUMENTS,
    ]

    result = repeated_spans(table(spark, rows), size, shard_bytes=shard_bytes).collect()
    assert Counter(
        (row.document.doc_id, *map(tuple, row.spans)) for row in result
    ) == Counter(
        (doc_id, *(match.span() for match in re.finditer(b"\x01+", mask)))
        for (doc_id, _), mask in zip(
            rows, brute_force_repeat_masks([text for _, text in rows], size)
        )
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    # The repeat starts in the last byte of é and ĩ, and ends in the first bytes of 😀 and 😁.
    shared_text = "-0123456789abcdefghijklmnopqrstuvwxyz-"
    rows = [
        (1, f"aé{shared_text}😀"),
        (2, f"bĩ{shared_text}😁"),
        (3, shared_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduplicated_df = remove_repeats(table(spark, rows), 30)
    assert deduplicated_df.columns == table(spark, rows).columns
    assert collect_multiset(deduplicated_df) == collect_multiset(
        table(spark, [(1, "aé😀"), (2, "bĩ😁"), *EDGE_CASE_DOCUMENTS])
    )
    assert remove_repeats(table(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = Counter()
    texts = [row.text for row in rows]
    for row, byte_mask, word_mask in zip(
        rows, brute_force_repeat_masks(texts, 400), brute_force_passage_masks(texts, 51)
    ):
        remaining_bytes = bytes(
            byte
            for byte, is_repeated in zip(row.text.encode(), byte_mask)
            if not is_repeated
        )
        n_spans = len(re.findall(b"\x01+", byte_mask))
        removal_stats = (
            len(byte_mask),
            sum(byte_mask),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        expected[(row.doc_id, *removal_stats, sum(word_mask), any(word_mask))] += 1
    assert collect_multiset(jobs.repeated_strings(spark, sample_dir)) == expected


def test_shared_passages_below_byte_threshold_are_reported_but_not_removed(
    spark, tmp_path
):
    def make_passage(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    bodies = [make_passage("a", 51)] * 2 + [make_passage("b", 50)] * 2
    bodies += [f"{make_passage('c', 60)} and {make_passage('c', 60)}"]
    rows = [
        (n, f"{generate_text(n, 80)} <{n}> {body} <{n}>")
        for n, body in enumerate(bodies)
    ]
    table(spark, [*rows, (5, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.repeated_strings(spark, str(tmp_path))
    assert collect_multiset(
        result_df.select("doc_id", "n_removed", "n_shared_words", "shares_passage")
    ) == Counter(
        [(0, 0, 51, True), (1, 0, 51, True), *((n, 0, 0, False) for n in range(2, 6))]
    )


@pytest.mark.parametrize(("size", "bucket_runs"), [(1, 2**10), (6, 2**10), (51, 8)])
def test_shared_passages_match_brute_force(spark, like_a_cluster, size, bucket_runs):
    rng = random.Random(size)
    shared_words = generate_text(0, 70).split()
    long_text = generate_text(1, 40_000)
    texts = [
        " ".join(
            [generate_text(n + 10, 20), *shared_words[n:], generate_text(n + 100, 20)]
        )
        for n in range(40)
    ]
    texts += [replace_random_words(generate_text(2, 300), n, n % 4) for n in range(30)]
    texts += [" ".join(rng.choices("abc", k=80)) for _ in range(10)]
    texts += [
        "z " * 500,
        "y x " * 3000,
        "y x " * size,
        long_text,
        long_text[270_000:300_000],
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(3, 100)}",
        generate_text(6, 60).replace("a", "A"),
    ]
    texts += [generate_text(6, 60).replace(" ", " \n")]
    rows = [
        *enumerate(texts),
        (0, generate_text(4, 100)),
        *[(None, generate_text(5, 100))] * 2,
        *EDGE_CASE_DOCUMENTS,
    ]

    docs_df = table(spark, rows)
    passages_df = shared_passages(docs_df, size, bucket_runs=bucket_runs)
    result_df = with_text_key(docs_df, "doc_id", "text").join(
        passages_df, TEXT_KEY_COLUMNS, "left"
    )
    assert Counter(
        (row.document.doc_id, *map(tuple, row.spans or ()))
        for row in result_df.collect()
    ) == Counter(
        (doc_id, *(match.span() for match in re.finditer(b"\x01+", mask)))
        for (doc_id, _), mask in zip(
            rows, brute_force_passage_masks([text for _, text in rows], size)
        )
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "few words"), (4, "few words")]]
)
def test_empty_or_short_input_has_no_shared_passages(spark, rows):
    assert shared_passages(table(spark, rows)).isEmpty()
