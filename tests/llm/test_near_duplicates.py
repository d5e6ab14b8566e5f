from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnsift.llm import jobs, near_duplicates, superminhash
from churnsift.llm.arrays import GOLDEN_GAMMA, mix64
from churnsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from churnsift.llm.superminhash import FRACTION_BITS, shingle_sets, compute_signatures
from churnsift.llm.union_find import spanning_links
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    collect_multiset,
    replace_random_words,
    find_connected_components,
    generate_text,
    table,
)

FRAGMENTS = [*"aAé É\t\x00\u00a0", "abcdefgh"]


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, size):
    doc_shingles = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    component_ids = find_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(doc_shingles, 2)
        if None not in (left_id, right_id) and a and 100 * len(a & b) >= 80 * len(a | b)
    )
    return Counter(
        (i, len(s), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, s in doc_shingles
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    st.integers(1, 5),
)
def test_hash_counts_match_distinct_shingle_counts(texts, size):
    hashes, offsets = shingle_sets(pa.array(["skipped", *texts], pa.string())[1:], size)
    expected_sets = [shingles(text, size) for text in texts]
    assert np.diff(offsets).tolist() == [len(s) for s in expected_sets]
    assert len(set(hashes)) == len(set().union(*expected_sets))


def test_early_stopping_matches_full_permutation_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "ELEMENTS_AT_ONCE", 50)
    elements = mix64(np.arange(150, dtype=np.uint64))
    offsets = np.array([0, 1, 1, 8, 150])
    n_slots = 16
    expected = np.full((4, n_slots), superminhash.EMPTY_SLOT)
    for row, element in zip(np.repeat(range(4), np.diff(offsets)), elements):
        permutation = list(range(n_slots))
        random_values = mix64(
            element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, random_value in enumerate(random_values):
            swap_index = rank + ((random_value >> 32) * (n_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            value = (rank << FRACTION_BITS) + (
                random_value % 2**32 >> 32 - FRACTION_BITS
            )
            expected[row, permutation[rank]] = min(
                expected[row, permutation[rank]], value
            )
    assert np.array_equal(compute_signatures(elements, offsets, n_slots), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**64, (1000, 40), np.uint64)
    offsets = np.arange(1001) * 30
    left, right = (
        compute_signatures(subset.ravel(), offsets, 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_union_find_links_each_node_to_min_id_in_component(edges):
    nodes, roots = spanning_links(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    assert dict(zip(nodes, roots)) == expected


def test_groups_match_brute_force_when_buckets_are_tiled(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 4000)
    base = generate_text(0, 100)
    chain = [generate_text(1, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 4))
    # Pairs that are similar to each other, but not to the representative of most of their buckets.
    similar_pairs = [
        replace_random_words(replace_random_words(base, n // 2, 7), n + 100, 1)
        for n in range(60)
    ]
    variants = [replace_random_words(base, n, n % 7) for n in range(80)]
    boundary_cases = ["a b c d e", "a b c d e f", "A\tB  c d", "ONE", "one", "é", "É"]
    long_texts = [
        generate_text(2, 40_000),
        replace_random_words(generate_text(2, 40_000), 0, 500),
    ]
    texts = [
        base,
        *similar_pairs,
        *variants,
        *chain[::-1],
        *boundary_cases,
        *long_texts,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    groups_df = near_duplicate_groups(
        table(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert collect_multiset(groups_df) == brute_force_near_duplicates(rows, 2)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (1, replace_random_words(text, 0, 2)),
        (2, generate_text(1, 200)),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert collect_multiset(deduplicated_df) == collect_multiset(
        table(spark, list(set(rows[1:])))
    )
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample_dir):
    groups_df = jobs.text_near_duplicates(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, "text_near_duplicates")
