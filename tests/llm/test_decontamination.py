import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_join, col, concat_ws, when, xxhash64

from churnsift.llm import decontamination, jobs
from churnsift.llm.bloom import BloomFilter
from churnsift.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    collect_multiset,
    generate_text,
    table,
)

BENCHMARK = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        size = min(13, len(item_tokens))
        ngrams = {
            tuple(item_tokens[n : n + size]) for n in range(len(item_tokens) - size + 1)
        }
        for start in (
            n for n in range(len(tokens)) if tuple(tokens[n : n + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(tokens),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


def test_bloom_filter_is_bounded_with_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(100_000).withColumn("hash", xxhash64("id"))
    bloom = BloomFilter(hashes.filter("id < 4096"), "hash", cell_bits=10)
    positives = Counter(row.id < 4096 for row in bloom.sift(hashes).collect())
    assert bloom.cells.count() <= 1024
    assert positives[True] == 4096 and positives[False] < 800


@pytest.mark.parametrize("cell_bits", [0, 22], ids=["full filter", "sparse filter"])
def test_ngram_overlap_matches_brute_force(
    spark, monkeypatch, like_a_cluster, cell_bits
):
    monkeypatch.setattr(decontamination, "FILTER_CELL_BITS", cell_bits)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 100)
    rng = random.Random(0)
    items = [(size, generate_text(size, size)) for size in (*range(1, 16), 40, 100)]
    # A two-letter alphabet produces many identical k-grams, and therefore ties for the minimum.
    items += [(200 + n, " ".join(rng.choices("ab", k=20))) for n in range(20)]
    items += [(300, "a " * 15), (301, generate_text(40, 40)), items[5]]
    items += [(None, "no id"), (302, None), (303, "?")]
    texts = [" ".join(rng.choices("ab", k=300)) for _ in range(20)] + [
        "A! " * 40,
        "No ID",
        "GÉ",
    ]
    for n in range(150):
        excerpt = rng.choice(items[:17])[1].split()[
            rng.choice([0, 0, 1]) : rng.randint(11, 45)
        ]
        reformatted = ",_ ".join(excerpt).title()
        texts.append(
            f"{generate_text(n + 900, n % 4 * 90)} {reformatted} {generate_text(n + 500, n % 3)}"
        )
    rows = [
        *enumerate(texts),
        (0, generate_text(14, 14)),
        (999, f"{generate_text(0, 30_000)} {generate_text(13, 13)}"),
    ]
    rows += [rows[30], *EDGE_CASE_DOCUMENTS]

    actual = benchmark_overlap(
        table(spark, rows), table(spark, items, BENCHMARK)
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_contamination_threshold_is_five_percent_inclusive(spark):
    item = generate_text(0, 13)
    rows = [
        (1, f"{item} {generate_text(1, 247)}"),
        (2, f"{item} {generate_text(1, 248)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    clean_docs = drop_contaminated(
        table(spark, rows), table(spark, [(1, item)], BENCHMARK)
    )
    assert collect_multiset(clean_docs) == collect_multiset(table(spark, rows[1:]))


def test_join_on_skewed_passage_is_salted(spark, like_a_cluster, plans):
    item = generate_text(0, 13)
    text = concat_ws(" ", "doc_id", when(col("doc_id") % 3 == 0, item))
    docs = spark.range(60_000).toDF("doc_id").withColumn("text", text)
    overlap = benchmark_overlap(docs, table(spark, [(1, item), (2, item)], BENCHMARK))
    counts = overlap.groupBy("n_hit", array_join("item_ids", ",")).count()
    assert set(collect_multiset(counts)) == {(13, "1,2", 20_000), (0, "", 40_000)}
    assert re.search(r"BroadcastHashJoin \[fingerprint", "".join(plans))
    assert re.search(r"hashpartitioning\(window#\d+, _salt", "".join(plans))


def test_empty_tables(spark):
    docs = table(spark, [(1, "some words")])
    benchmark = table(spark, [(1, "words")], BENCHMARK)
    assert benchmark_overlap(table(spark, []), benchmark).isEmpty()
    assert collect_multiset(
        drop_contaminated(docs, table(spark, [], BENCHMARK))
    ) == collect_multiset(docs)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "benchmark_contamination")
