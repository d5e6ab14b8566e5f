"""Cluster near-duplicate embeddings with a pivot-permutation index.

Similar vectors rank the pivots in nearly the same order. Each vector is added to the posting lists
of its nearest pivots. Two vectors in the same list are a candidate pair if a longer prefix of their
rankings shares enough pivots, and are linked if their exact cosine similarity meets the threshold.
Links are counted and clustered locally, so n duplicates produce about n rows instead of n^2.

A pivot's core is the set of vectors that are nearest to it and within half the threshold angle. By
the triangle inequality any two of them are linked, so verifying a core takes one cosine per member.
A large near-duplicate cluster almost always contains a pivot, and then also takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from churnsift.functions.columns import column
from churnsift.llm.arrays import from_lists, matrix_to_lists
from churnsift.llm.pivots import (
    choose_pivots,
    nearest_pivots,
    pivot_cosines,
    count_shared_pivots,
    unit_vectors,
)
from churnsift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    repartition_if_small,
    workspace,
)
from churnsift.llm.tiles import compare_in_tiles
from churnsift.llm.union_find import DisjointSets, group_links, relabel
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

SAMPLE_PER_PIVOT = 2
# Tightens the core threshold by well over the floating-point error of a cosine.
CORE_MARGIN = 1e-9
# Two hashes form the deduplication key for (label, vector) pairs.
DIGEST_COLUMNS = ["digest", "second_digest"]


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings. More ``lists`` or a lower ``min_shared`` raises both recall and cost.

    Each vector is represented by its ``prefix`` nearest pivots and indexed under the first ``lists``
    of them. There is one pivot per ``vectors_per_pivot`` distinct vectors, up to ``max_pivots``.
    Pivots are chosen from a sample of twice their number, but every vector is indexed. Posting lists
    longer than twice ``block_vectors`` are compared in tiles.
    """

    prefix: int = 24
    lists: int = 10
    min_shared: int = 5
    vectors_per_pivot: int = 32
    max_pivots: int = 2**15
    block_vectors: int = 512

    def __post_init__(self):
        if not (1 <= self.lists <= self.prefix and 1 <= self.min_shared <= self.prefix):
            raise ValueError(f"impossible settings: {self}")


def embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    index: PivotIndexConfig = PivotIndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors are compared only if they have the same dimension and, unless ``label_col`` is None, the
    same label. Pairs below ``min_cosine`` are never linked, and false negatives are very rare.
    ``n_links`` counts the other directly linked rows, including duplicates. ``component_id`` is the
    minimum id in the component, and that row is kept. Rows that share an id form a single node.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, all
    zeros, or contains a null, NaN or infinity.
    """
    vector = col("vector")
    spark = embeddings.sparkSession
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & exists(vector, lambda x: x != 0)
    )
    df = embeddings.select(
        column(id_col).cast("long").alias("vec_id"),
        column(vector_col).alias("vector"),
        (lit(0) if label_col is None else column(label_col)).alias("label"),
    )
    digests = [
        when(col("usable"), xxhash64(lit(name), vector, "label")).alias(name)
        for name in DIGEST_COLUMNS
    ]
    df = repartition_if_small(df).withColumn("usable", is_valid).select("*", *digests)
    with workspace(spark) as persist_result:
        df = materialize(df)
        distinct_vectors = materialize(
            df.filter("usable")
            .groupBy(*DIGEST_COLUMNS)
            .agg(
                F.min("vec_id").alias("id"),
                count("*").alias("copies"),
                first(xxhash64("label", size(vector))).alias("space"),
                first(vector).alias("vector"),
            )
        )
        near_matches = materialize(
            _find_similar_vectors(distinct_vectors, min_cosine, index)
        )
        duplicate_count = (col("copies") - 1).alias("links")
        exact_matches = distinct_vectors.select(
            *DIGEST_COLUMNS, col("id").alias("node"), duplicate_count
        )
        totals = (
            exact_matches.unionByName(near_matches.drop("root"))
            .groupBy(*DIGEST_COLUMNS)
            .agg(F.min("node").alias("component"), F.sum("links").alias("links"))
        )
        totals = materialize(relabel(totals, "component", group_links(near_matches)))
        component = coalesce("component", "vec_id")
        return persist_result(
            lookup_join(
                df.select("vec_id", *DIGEST_COLUMNS), totals, DIGEST_COLUMNS, "left"
            ).select(
                "vec_id",
                coalesce("links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _find_similar_vectors(
    distinct_vectors: DataFrame, min_cosine: float, index: PivotIndexConfig
) -> DataFrame:
    """Return each linked vector's link count and local component root, per core or tile."""
    indexed_vectors, prefix = _assign_pivots(distinct_vectors, min_cosine, index)
    posting_links = compare_in_tiles(
        _build_postings(indexed_vectors, index),
        index.block_vectors,
        partial(
            _link_posting_list, min_cosine, index.lists, min(index.min_shared, prefix)
        ),
        "digest long, second_digest long, node long, root long, links long",
    )
    return posting_links.unionByName(_link_cores(indexed_vectors))


def _assign_pivots(
    distinct_vectors: DataFrame, min_cosine: float, index: PivotIndexConfig
) -> tuple[DataFrame, int]:
    """Return the vectors with ``nearest`` pivots and a nullable ``core``, and the prefix length."""
    target_pivots = max(
        distinct_vectors.count() // index.vectors_per_pivot, 4 * index.prefix
    )
    n_pivots = min(target_pivots, index.max_pivots)
    sample = (
        distinct_vectors.orderBy(*DIGEST_COLUMNS)
        .limit(SAMPLE_PER_PIVOT * n_pivots)
        .select("vector")
        .toArrow()
    )
    # The minimum angle between pivots is twice the threshold angle, capped at 60 degrees.
    max_pivot_cosine = math.cos(min(2 * math.acos(min_cosine), math.pi / 3))
    pivots = choose_pivots(
        sample["vector"].combine_chunks(), n_pivots, max_pivot_cosine
    )
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    prefix = min(index.prefix, len(pivots))
    core_cosine = math.cos(math.acos(min_cosine) / 2) + CORE_MARGIN
    indexed_vectors = map_batches(
        distinct_vectors,
        partial(_assign_pivots_in_batches, broadcast_pivots, prefix, core_cosine),
        f"{distinct_vectors.schema.toDDL()}, nearest array<int>, in_core boolean",
    )
    core = when(col("in_core"), xxhash64("space", get("nearest", 0)))
    return materialize(indexed_vectors.withColumn("core", core).drop("in_core")), prefix


def _build_postings(indexed_vectors: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Build the posting lists, excluding a list's largest core from the probes if it exceeds a block."""
    postings = (
        indexed_vectors.withColumn("pivot", explode(F.slice("nearest", 1, index.lists)))
        .withColumn("group", xxhash64("space", "pivot"))
        .drop("space")
    )
    largest_cores = materialize(
        postings.filter(col("core").isNotNull())
        .groupBy("group", "core")
        .count()
        .filter(col("count") > index.block_vectors)
        .groupBy("group")
        .agg(F.max(struct("count", "core"))["core"].alias("crowd"))
    )
    return (
        lookup_join(postings, largest_cores, ["group"], "left")
        # Treat a vector without a core as a singleton core.
        .withColumn("core", coalesce("core", "digest"))
        .withColumns({"probe": ~col("core").eqNullSafe(col("crowd")), "weight": lit(1)})
        .drop("crowd")
    )


def _link_cores(indexed_vectors: DataFrame) -> DataFrame:
    """Link each core member to all other members, counting their exact duplicates too."""
    members = indexed_vectors.filter(col("core").isNotNull()).select(
        *DIGEST_COLUMNS, "id", "copies", "core"
    )
    cores = materialize(
        members.groupBy("core")
        .agg(
            F.min("id").alias("root"),
            F.sum("copies").alias("rows"),
            count("*").alias("size"),
        )
        .filter(col("size") > 1)
    )
    return lookup_join(members, cores, ["core"]).select(
        *DIGEST_COLUMNS,
        col("id").alias("node"),
        "root",
        (col("rows") - col("copies")).alias("links"),
    )


def _assign_pivots_in_batches(
    pivots: Broadcast, prefix: int, core_cosine: float, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        nearest = nearest_pivots(batch["vector"], pivots.value, prefix)
        in_core = (
            pivot_cosines(batch["vector"], pivots.value[nearest[:, 0]]) >= core_cosine
        )
        yield *batch.columns, matrix_to_lists(nearest), in_core


def _link_posting_list(
    min_cosine: float,
    lists: int,
    min_shared: int,
    tile: pa.RecordBatch,
    probes: int,
    start: int,
) -> Iterator[Columns]:
    n_rows = tile.num_rows
    if n_rows < 2 or probes == 0 or start == n_rows:
        return
    nearest = from_lists(tile["nearest"])[0].reshape(n_rows, -1)
    is_candidate = count_shared_pivots(nearest[:probes], nearest[start:]) >= min_shared
    is_candidate &= np.arange(probes)[:, None] < np.arange(start, n_rows)
    cores = tile["core"].to_numpy()
    is_candidate &= cores[:probes, None] != cores[start:]
    # A pair can appear in several posting lists. Count it only under the lowest pivot id.
    lower_pivots = np.where(
        nearest[:, :lists] < tile["pivot"][0].as_py(), nearest[:, :lists], -1
    )
    is_candidate &= (
        count_shared_pivots(lower_pivots[:probes], lower_pivots[start:]) == 0
    )
    left_candidates, right_candidates = (
        np.flatnonzero(is_candidate.any(axis)) for axis in (1, 0)
    )
    if not len(left_candidates):
        return

    [(_, vectors)] = unit_vectors(tile["vector"])
    is_similar = (
        vectors[left_candidates] @ vectors[start + right_candidates].T >= min_cosine
    )
    left, right = np.nonzero(
        is_similar & is_candidate[np.ix_(left_candidates, right_candidates)]
    )
    if not len(left):
        return
    left = left_candidates[left]
    right = start + right_candidates[right]
    copies = tile["copies"].to_numpy()
    ids = tile["id"].to_numpy()
    link_counts = np.bincount(left, copies[right], n_rows) + np.bincount(
        right, copies[left], n_rows
    )
    components = DisjointSets(n_rows)
    components.unite(left, right)
    linked = np.flatnonzero(link_counts)
    digests = (tile[name].take(linked) for name in DIGEST_COLUMNS)
    yield *digests, ids[linked], ids[components.roots[linked]], link_counts[
        linked
    ].astype(np.int64)
