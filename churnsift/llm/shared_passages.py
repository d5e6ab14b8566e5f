"""Find long word sequences shared between documents, regardless of their byte length.

A window is a word n-gram of fixed length. Matching shuffles only candidate window hashes, not text:

1. Count the anchors, as in `repeats`. Windows with a unique anchor cannot be shared, and a
   size-limited Bloom filter drops most of them before the shuffle.
2. Group the rest by anchor into buckets of bounded size, and find those present in multiple rows.
3. For hot anchors that would overflow a bucket, aggregate by individual window instead.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
)

from churnsift.llm.anchors import find_anchor_runs
from churnsift.llm.arrays import (
    GOLDEN_GAMMA,
    from_lists,
    mix64,
    lengths_to_offsets,
    ranges,
    row_numbers,
    run_starts,
    to_lists,
)
from churnsift.llm.expressions import TEXT_KEY_COLUMNS, with_text_key
from churnsift.llm.spans import merge_spans
from churnsift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    repartition_if_small,
    split_batches_by_bytes,
    workspace,
)
from churnsift.llm.words import WHITESPACE, Words
from churnsift.operators.bloom import BloomFilter
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

MIN_WORDS = 51
BUCKET_RUNS = 2**10
MAX_CELL_BITS = 22
TEXT_BYTES_AT_ONCE = 2**18

RUNS_SCHEMA = "id_hash long, text_hash long, holder long, offset int, anchor long, windows array<long>"
RANGES_SCHEMA = "id_hash long, text_hash long, start int, stop int"


def shared_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_runs: int = BUCKET_RUNS,
) -> DataFrame:
    """Return `TEXT_KEY_COLUMNS` and word ``spans`` for texts sharing a passage with another row.

    Spans are zero-based ``[start, stop)`` ranges: the maximal ranges covered by sequences of
    ``min_words`` words that also occur in another row. Words are split on whitespace and compared
    by hash after ASCII lowercasing. Passages that repeat only within one text are ignored.

    Null, empty and short texts never match. Each row is a separate text regardless of its id, so
    duplicate rows match each other; they share a key and appear once in the output.
    ``bucket_runs`` limits the work per task and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = with_text_key(repartition_if_small(docs), id_col, text_col).select(
        *TEXT_KEY_COLUMNS, "text"
    )
    with workspace(docs.sparkSession) as save_result:
        find_anchors = partial(_find_anchors, min_words)
        anchors = map_batches(texts.select("text"), find_anchors, "anchor long")
        repeated = materialize(
            anchors.groupBy("anchor").count().filter(col("count") > 1)
        )
        hot_anchors = materialize(
            repeated.filter(col("count") > bucket_runs).drop("count")
        )
        cell_bits = min((repeated.count() // 4).bit_length(), MAX_CELL_BITS)
        indexed_texts = texts.withColumn("holder", monotonically_increasing_id())
        runs = map_batches(indexed_texts, partial(_hash_runs, min_words), RUNS_SCHEMA)
        runs = materialize(BloomFilter(repeated, "anchor", cell_bits).sift(runs))

        bucket = pmod("anchor", lit(runs.count() // bucket_runs + 1))
        bucketed = lookup_join(runs, hot_anchors, ["anchor"], "anti").withColumn(
            "bucket", bucket
        )
        matches = map_groups(
            bucketed, ["bucket"], partial(_match_bucket, min_words), RANGES_SCHEMA
        )
        if not hot_anchors.isEmpty():
            hot_runs = lookup_join(runs, hot_anchors, ["anchor"], "semi")
            matches = matches.unionByName(_match_by_counting(hot_runs, min_words))
        return save_result(merge_spans(matches, TEXT_KEY_COLUMNS))


def _match_by_counting(runs: DataFrame, window: int) -> DataFrame:
    """Compute the same ranges as `_match_bucket`, with no limit on the runs per anchor."""
    join_keys = ["anchor", "window"]
    windows = runs.select("*", posexplode("windows").alias("at", "window")).drop(
        "windows"
    )
    shared_windows = materialize(
        windows.groupBy(join_keys)
        .agg((F.min("holder") < F.max("holder")).alias("is_shared"))
        .filter("is_shared")
        .select(join_keys)
    )
    start = col("offset") + col("at")
    return (
        lookup_join(windows, shared_windows, join_keys, "semi")
        .groupBy(*TEXT_KEY_COLUMNS, "offset")
        .agg(F.min(start).alias("start"), (F.max(start) + window).alias("stop"))
        .drop("offset")
    )


def _find_anchors(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield the anchor of each run."""
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
        words = Words.split(batch["text"], WHITESPACE)
        *_, anchor = _split_anchor_runs(words.hashes(), words.offsets, window)
        yield [anchor]


def _hash_runs(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield each run with its window hashes, as `RUNS_SCHEMA` columns."""
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
        words = Words.split(batch["text"], WHITESPACE)
        hashes = words.hashes()
        row, start, length, anchor = _split_anchor_runs(hashes, words.offsets, window)
        windows = _window_hashes(hashes, window)[
            ranges(words.offsets[row] + start, length)
        ]
        row_keys = (batch[name].take(row) for name in (*TEXT_KEY_COLUMNS, "holder"))
        yield *row_keys, start, anchor, to_lists(
            windows.view(np.int64), lengths_to_offsets(length)
        )


def _match_bucket(window: int, bucket: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each run's word range covered by windows found in another row, as `RANGES_SCHEMA`."""
    hashes, offsets = from_lists(bucket["windows"])
    run, order = row_numbers(np.diff(offsets)), np.argsort(hashes)
    row_ids = bucket["holder"].to_numpy()[run[order]]
    hash_starts = run_starts(hashes[order])
    is_shared = np.minimum.reduceat(row_ids, hash_starts) < np.maximum.reduceat(
        row_ids, hash_starts
    )
    shared_idx = np.sort(
        order[np.repeat(is_shared, np.diff(hash_starts, append=len(order)))]
    )
    run = run[shared_idx]
    start = (bucket["offset"].to_numpy()[run] + shared_idx - offsets[run]).astype(
        np.int32
    )
    first_idx = run_starts(run)
    last_idx = np.append(first_idx, len(run))[1:] - 1
    keys = (bucket[name].take(run[first_idx]) for name in TEXT_KEY_COLUMNS)
    yield *keys, start[first_idx], start[last_idx] + window


def _split_anchor_runs(
    hashes: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length and anchor of each run of windows with the same anchor.

    Runs are split so that all windows in a run overlap, and any subset covers a contiguous range.
    """
    # One byte per word is enough: equal windows must share an anchor, and collisions are allowed.
    runs = find_anchor_runs(hashes.astype(np.uint8), offsets, window)
    chunk_counts = -((runs.start - runs.stop) // window)
    run = row_numbers(chunk_counts)
    start = runs.start[run] + ranges(0, chunk_counts) * window
    # Rehash the anchors: they are minima, but the Bloom filter needs well-distributed high bits.
    anchor = mix64(runs.anchor[run].view(np.uint64)).view(np.int64)
    return (
        runs.row[run],
        start.astype(np.int32),
        np.minimum(runs.stop[run] - start, window),
        anchor,
    )


def _window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash each sliding window of ``window`` hashes using prefix doubling."""
    width = 1
    while width < window:
        step = min(width, window - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width = width + step
    return hashes
