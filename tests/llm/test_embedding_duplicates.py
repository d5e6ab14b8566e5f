import math
from collections import Counter

import numpy as np
import pyarrow as pa

from churnsift.llm import tiles
from churnsift.llm.embedding_duplicates import (
    PivotIndexConfig,
    embedding_duplicate_groups,
)
from churnsift.llm.pivots import choose_pivots, nearest_pivots
from tests.llm.corpus import collect_multiset, find_connected_components, table

EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_similar_pivots_are_pruned_and_nearest_pivot_ranks_first():
    sample = pa.array([[1.0, 0.0], [1.0, 0.01], [0.0, 2.0], [-1.0]])
    pivots = choose_pivots(sample, 10, 0.9)
    assert pivots.tolist() == [[1, 0], [0, 1], [-1, 0]]
    nearest = nearest_pivots(pa.array([[-3.0, 1.0], [1.0, 2.0, 9.0]]), pivots, 2)
    assert nearest.tolist() == [[2, 1], [1, 0]]


def test_recall_near_threshold_and_exact_link_counts_in_tiled_group(
    spark, like_a_cluster
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(700, 64)))
    neighbors = make_vectors_at_cosine(rng, base_vectors, rng.uniform(0.92, 0.945, 700))
    dense_cluster = make_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (600, 1)), rng.uniform(0.99, 1, 600)
    )
    vectors = np.concatenate(
        [base_vectors, neighbors, dense_cluster, dense_cluster[:100]]
    )
    labels = np.concatenate([np.arange(1400) % 700 // 350, np.zeros(700, int)])
    labels[701:720] = 5
    rows = list(zip(range(len(vectors)), (3 * vectors).tolist(), labels.tolist()))
    result = embedding_duplicate_groups(
        table(spark, rows, EMBEDDINGS), index=PivotIndexConfig(block_vectors=150)
    )
    result = sorted(result.collect())

    is_linked = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    expected_counts = is_linked.sum(axis=1) - 1
    link_counts = np.array([row.n_links for row in result])
    assert (link_counts <= expected_counts).all()
    assert link_counts[1:700].sum() >= 0.99 * expected_counts[1:700].sum() > 300
    assert (link_counts[1400:] == expected_counts[1400:]).all()
    component_ids = find_connected_components(np.argwhere(is_linked).tolist())
    assert all(
        component_ids[row.component_id] == component_ids[row.vec_id] for row in result
    )
    assert (
        np.mean([row.component_id == component_ids[row.vec_id] for row in result])
        >= 0.995
    )


def test_dense_cluster_link_counts_are_exact_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    map_groups = tiles.map_groups
    tiled_row_counts = []

    def spy_map_groups(df, *args):
        tiled_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(tiles, "map_groups", spy_map_groups)
    base_vectors = normalize_vectors(rng.normal(size=(200, 64)))
    # The trailing vectors may link to only part of the cluster, or to none of it.
    cosines = np.concatenate([rng.uniform(0.997, 1, 3000), rng.uniform(0.91, 0.99, 40)])
    dense_cluster = make_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (len(cosines), 1)), cosines
    )
    vectors = np.concatenate([base_vectors, dense_cluster, dense_cluster[:50]])
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    index_config = PivotIndexConfig(block_vectors=150)
    result = sorted(
        embedding_duplicate_groups(
            table(spark, rows, EMBEDDINGS), index=index_config
        ).collect()
    )

    is_linked = vectors @ vectors.T >= 0.93
    assert [row.n_links for row in result] == (is_linked.sum(axis=1) - 1).tolist()
    assert all(row.component_id == (0 if row.n_links else row.vec_id) for row in result)
    # A tiled self-join of the cluster would replicate each of its postings 20 times.
    assert sum(tiled_row_counts) < 3 * index_config.lists * len(rows)


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    isolated_rows = [
        *((n, vector, 0) for n, vector in enumerate(invalid_vectors)),
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 7),
        (23, [1.0, 1.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    linked_rows = [
        *[(30, [1.0, 1.0], 0)] * 2,
        (31, [1e200, 1e200], 0),
        (32, [2.0, 1.9], 0),
    ]
    expected = Counter((n, 0, n, True) for n, _, _ in isolated_rows)
    expected.update((n, 3, 30, n == 30) for n, _, _ in linked_rows)
    assert (
        collect_multiset(
            embedding_duplicate_groups(
                table(spark, isolated_rows + linked_rows, EMBEDDINGS)
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicate_groups(
        table(spark, [], EMBEDDINGS), label_col=None
    ).isEmpty()
