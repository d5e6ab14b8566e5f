"""Group near-duplicate texts using SuperMinHash, LSH banding, verification and union-find.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Representatives whose signatures match on a band share a bucket.
3. Each bucket member is verified against the bucket's leader (its lowest id). This takes linear
   time and connects almost all of a large duplicate group.
4. If a bucket still spans multiple components, members outside the leader's component are verified
   against all the others, in tiles. No candidate pair is missed, regardless of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    first,
    struct,
    xxhash64,
)

from churnsift.functions.columns import column
from churnsift.llm.arrays import (
    from_bytes,
    matrix_to_lists,
    lengths_to_offsets,
    ranges,
    row_sums,
    to_bytes,
)
from churnsift.llm.expressions import select_id_and_text
from churnsift.llm.superminhash import (
    MAX_SLOTS,
    band_keys,
    shingle_sets,
    compute_signatures,
)
from churnsift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    repartition_if_small,
    split_batches_by_bytes,
    workspace,
)
from churnsift.llm.tiles import compare_in_tiles
from churnsift.llm.union_find import (
    LINKS_SCHEMA,
    DisjointSets,
    group_links,
    relabel,
    spanning_links,
)
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

TEXT_BYTES_AT_ONCE = 2**20
SHINGLES_PER_BLOCK = 2**17
# Fixed weight added to each set's shingle count, so that blocks of tiny sets stay small too.
SET_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets reach a Jaccard similarity of ``min_percent``.

    With the default bands, the LSH false negative rate is 5 in a million at exactly 80% similarity
    and 6 in a billion at 85%. A lower threshold needs fewer rows per band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self):
        settings = self.shingle_words, self.min_percent, self.bands, self.band_rows
        if (
            min(settings) < 1
            or self.min_percent > 100
            or self.bands * self.band_rows > MAX_SLOTS
        ):
            raise ValueError(f"impossible settings: {self}")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the connected component, and that document is kept. Links
    are verified on the full sets of 64-bit shingle hashes. Texts that are null or have no words
    are never linked. Neither are rows with a null id, which are kept with a null component. Rows
    with the same id are treated as one node and get the same component.
    """
    texts = repartition_if_small(select_id_and_text(docs, id_col, text_col))
    with workspace(docs.sparkSession) as persist_result:
        sketches = materialize(
            map_batches(
                texts,
                partial(_compute_sketches, similarity),
                "doc_id long, n_shingles long, digest binary, buckets array<long>",
            )
        )
        distinct_sets = materialize(
            sketches.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.min("doc_id").alias("id"), first("buckets").alias("buckets"))
        )
        groups = _group_similar_sets(
            texts, _find_candidate_buckets(distinct_sets), similarity
        )
        components = distinct_sets.select("digest", col("id").alias("component"))
        components = materialize(relabel(components, "component", groups))
        component = coalesce("component", "doc_id")
        return persist_result(
            lookup_join(
                sketches.drop("buckets"), components, ["digest"], "left"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all their columns.

    Kept rows with the same non-null id and text are also deduplicated.
    """
    with workspace(docs.sparkSession) as persist_result:
        duplicate_ids = persist_result(
            near_duplicate_groups(docs, similarity, id_col, text_col)
            .groupBy("doc_id")
            .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
            .filter(col("doc_id").isNotNull() & (~col("kept") | (col("rows") > 1)))
        )
    keyed_docs = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        xxhash64(column(text_col)).alias("text_hash"),
        struct("*").alias("document"),
    )
    unique_docs = keyed_docs.join(duplicate_ids, "doc_id", "anti").select("document")
    repeated_kept_ids = duplicate_ids.filter("kept")
    if not repeated_kept_ids.isEmpty():
        deduplicated = keyed_docs.join(
            repeated_kept_ids, "doc_id", "semi"
        ).dropDuplicates(["doc_id", "text_hash"])
        unique_docs = unique_docs.union(deduplicated.select("document"))
    return unique_docs.select("document.*")


def _find_candidate_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id`` and ``leader`` (the lowest id) for buckets with two or more ids."""
    postings = distinct_sets.select("id", explode("buckets").alias("bucket"))
    leaders = materialize(
        postings.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .filter(col("leader") != col("last"))
        .drop("last")
    )
    return materialize(lookup_join(postings, leaders, ["bucket"]))


def _group_similar_sets(
    texts: DataFrame, buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components of representatives that share a bucket and pass verification."""
    candidates = materialize(buckets.select(col("id").alias("doc_id")).distinct())
    candidate_sets = materialize(
        map_batches(
            texts.join(candidates, "doc_id", "semi"),
            partial(_compute_shingle_sets, similarity.shingle_words),
            "id long, weight long, shingles binary",
        )
    )

    def find_verified_links(members: DataFrame) -> DataFrame:
        member_sets = materialize(members.toDF("group", "id", "probe").distinct()).join(
            candidate_sets, "id"
        )
        verify = partial(_verify_candidates, similarity.min_percent)
        return materialize(
            compare_in_tiles(member_sets, SHINGLES_PER_BLOCK, verify, LINKS_SCHEMA)
        )

    leader = col("leader")
    groups = group_links(
        find_verified_links(buckets.select(leader, "id", col("id") == leader))
    )

    non_leaders = buckets.filter(col("id") != leader).withColumn("component", col("id"))
    non_leaders = materialize(
        relabel(relabel(non_leaders, "component", groups), "leader", groups)
    )
    unresolved_buckets = materialize(
        non_leaders.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("divided"))
        .filter("divided")
    )
    if unresolved_buckets.isEmpty():
        return groups
    # Merge buckets with connected leaders so a set is shuffled once rather than once per band.
    unresolved_members = lookup_join(
        non_leaders, unresolved_buckets, ["bucket"], "semi"
    )
    new_links = find_verified_links(
        unresolved_members.select(leader, "id", col("component") != leader)
    )
    return groups if new_links.isEmpty() else group_links(groups.unionByName(new_links))


def _compute_sketches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        digests = [
            (
                xxhash.xxh3_128_digest(doc_shingles)
                if len(doc_shingles) and doc_id is not None
                else None
            )
            for doc_id, doc_shingles in zip(
                batch["doc_id"].to_pylist(), np.split(shingles, offsets[1:-1])
            )
        ]
        buckets = matrix_to_lists(band_keys(signatures, similarity.bands))
        yield batch["doc_id"], np.diff(offsets), digests, buckets


def _compute_shingle_sets(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        yield batch["doc_id"], np.diff(offsets) + SET_OVERHEAD, to_bytes(
            shingles, offsets
        )


def _verify_candidates(
    min_percent: int, tile: pa.RecordBatch, probes: int, start: int
) -> Iterator[Columns]:
    """Yield links connecting all similar pairs in a tile, skipping pairs already connected."""
    data, byte_offsets = from_bytes(tile["shingles"])
    unique_shingles, codes = np.unique(data.view(np.uint64), return_inverse=True)
    offsets = byte_offsets // unique_shingles.itemsize
    sizes = np.diff(offsets)
    components = DisjointSets(len(sizes))
    in_probe = np.zeros(len(unique_shingles), bool)
    for probe in np.flatnonzero(sizes[:probes]):
        size = sizes[probe]
        candidates = np.arange(max(start, probe + 1), len(sizes))
        smaller = np.minimum(sizes[candidates], size)
        larger = np.maximum(sizes[candidates], size)
        passes_size_filter = 100 * smaller >= min_percent * larger
        candidates = candidates[
            passes_size_filter
            & (components.roots[candidates] != components.roots[probe])
        ]
        if not len(candidates):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        is_shared = in_probe[codes[ranges(offsets[candidates], sizes[candidates])]]
        in_probe[probe_codes] = False
        overlap = row_sums(is_shared, lengths_to_offsets(sizes[candidates]), np.int64)
        matches = candidates[
            100 * overlap >= min_percent * (size + sizes[candidates] - overlap)
        ]
        components.unite(matches, np.full_like(matches, probe))
    ids = tile["id"].to_numpy()
    yield spanning_links(ids, ids[components.roots])
