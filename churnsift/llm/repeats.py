"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array over the whole corpus would not fit in one task. Suffixes only need to be compared if
they could share a full window of ``min_bytes``, so they are sharded by their window's anchor:

1. Count the anchors. Suffixes with a unique anchor cannot repeat and are not shuffled.
2. Assign each anchor a ``home`` shard: the first text segment that contains it. Adjacent anchors
   usually share a shard, so a copied passage is shuffled intact. Identical passages are sent once.
3. Build a suffix array over each shard's passages and mark adjacent suffixes that share a window.
4. Sort oversized shards in parts, then match distinct windows across the parts by digest.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from churnsift.llm import repeat_shards as shards
from churnsift.llm.expressions import TEXT_KEY_COLUMNS, with_text_key, let
from churnsift.llm.spans import merge_spans, empty_spans
from churnsift.llm.tasks import map_batches, map_groups, repartition_if_small, workspace
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

MIN_BYTES = 400
SHARD_BYTES = 2**16


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Return each row as a ``document`` struct with the ``spans`` of its repeated UTF-8 bytes.

    Spans are zero-based ``[start, stop)`` ranges: the maximal ranges covered by substrings of
    ``min_bytes`` that also occur elsewhere, in the same text or another. Occurrences may overlap
    but never cross texts, and all are marked, including the first. If ``min_words`` is set,
    repeated sequences of that many whitespace-delimited words are marked too, at any byte length.

    Null, empty and short texts have no spans. Each row is a separate text regardless of its id, so
    duplicate rows match each other. ``shard_bytes`` limits the work per task and does not affect
    the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    texts = with_text_key(repartition_if_small(docs), id_col, text_col)
    is_candidate = has_routes = col("routes").isNotNull()
    with workspace(docs.sparkSession) as save_result:
        with workspace(docs.sparkSession) as save_intermediate:
            routes = _route_repeated_runs(
                texts.select(*TEXT_KEY_COLUMNS, "text"), min_bytes
            )
            if min_words:
                word_runs = save_intermediate(
                    _repeated_word_runs(texts, min_words, min_bytes)
                )
                run_counts = word_runs.groupBy(TEXT_KEY_COLUMNS).agg(
                    count("*").alias("word_runs")
                )
                routes = routes.join(run_counts, TEXT_KEY_COLUMNS, "full")
                is_candidate = has_routes | col("word_runs").isNotNull()
            routes = materialize(routes)
            # The only shuffle of the full corpus. Only texts with routes are shuffled again.
            routed = save_result(
                texts.drop("text").join(routes, TEXT_KEY_COLUMNS, "left")
            )
        text = col("document")[text_col].cast("string").alias("text")
        passages = materialize(
            map_batches(
                routed.filter(has_routes).select(*TEXT_KEY_COLUMNS, text, "routes"),
                partial(shards.cut_passages, min_bytes),
                shards.PASSAGES_SCHEMA,
            )
        )
        passage_spans = materialize(
            _repeats_in_passages(passages, min_bytes, shard_bytes)
        )
        text_ranges = (
            lookup_join(
                passages.select(*TEXT_KEY_COLUMNS, "offset", "passage"),
                passage_spans,
                ["passage"],
            )
            .select(*TEXT_KEY_COLUMNS, "offset", inline("spans"))
            .withColumns(
                {name: col(name) + col("offset") for name in ("start", "stop")}
            )
        )
        if min_words:
            text_ranges = text_ranges.drop("offset").unionByName(word_runs)
        spans = save_result(merge_spans(text_ranges, TEXT_KEY_COLUMNS))
    candidates = routed.filter(is_candidate).join(spans, TEXT_KEY_COLUMNS, "left")
    return candidates.unionByName(
        routed.filter(~is_candidate), allowMissingColumns=True
    ).select("document", coalesce("spans", empty_spans()).alias("spans"))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the `repeated_spans` from each text, preserving all columns.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. Rows whose
    entire text is removed are dropped; texts that were already null or empty are unchanged.
    """
    document = col("document")
    spans = col("spans")
    data = document[text_col].cast("binary")
    deduped_text = let(
        data, lambda raw: remove_spans(raw, _align_to_char_boundaries(raw, spans))
    )
    retained_docs = repeated_spans(
        docs, min_bytes, id_col, text_col, min_words=min_words
    ).filter(
        ~exists(
            spans,
            lambda span: span.stop - span.start == octet_length(document[text_col]),
        )
    )
    return retained_docs.select(
        *(
            (deduped_text.cast("string") if name == text_col else document[name]).alias(
                name
            )
            for name in docs.columns
        )
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans``, which must be sorted and non-overlapping."""

    def concat_gaps(raw: Column) -> Column:
        starts = concat(array(lit(0)), spans["stop"])
        stops = concat(spans["start"], array(length(raw)))
        # array_join only accepts strings; the casts neither validate nor modify the bytes.
        segments = zip_with(
            starts,
            stops,
            lambda pos, end: substring(raw, pos + 1, end - pos).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    return when(size(spans) > 0, let(data, concat_gaps)).otherwise(data)


def _route_repeated_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Collect each text's window runs with a repeated anchor, sorted, with their home shards."""
    runs = materialize(
        map_batches(
            texts, partial(shards.find_anchors, min_bytes), shards.ANCHORS_SCHEMA
        )
    )
    is_repeated = (count("*") > 1) | bool_or("recurs")
    anchor_shards = materialize(
        runs.groupBy("anchor")
        .agg(F.min("place").alias("home"), is_repeated.alias("repeats"))
        .filter("repeats")
        .drop("repeats")
    )
    return (
        lookup_join(runs, anchor_shards, ["anchor"])
        .groupBy(TEXT_KEY_COLUMNS)
        .agg(sort_array(collect_set(struct("start", "stop", "home"))).alias("routes"))
    )


def _repeated_word_runs(texts: DataFrame, min_words: int, min_bytes: int) -> DataFrame:
    """Find ranges of repeated word n-grams under ``min_bytes``. Suffix arrays find longer ones."""
    find_runs = partial(shards.find_word_runs, min_words, min_bytes)
    runs = materialize(
        map_batches(
            texts.select(*TEXT_KEY_COLUMNS, "text"), find_runs, shards.WORD_RUNS_SCHEMA
        )
    )
    repeated = materialize(
        runs.groupBy("digest").count().filter(col("count") > 1).drop("count")
    )
    return lookup_join(runs, repeated, ["digest"], "semi").drop("digest")


def _repeats_in_passages(
    passages: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Find the repeated ``spans`` of each distinct ``passage``."""
    distinct_passages = materialize(
        passages.groupBy("home", "passage", "content").agg(count("*").alias("copies"))
    )
    oversized_shards = materialize(
        distinct_passages.groupBy("home")
        .agg(ceil(F.sum(length("content")) / shard_bytes).alias("parts"))
        .filter(col("parts") > 1)
    )
    salted_passages = (
        lookup_join(distinct_passages, oversized_shards, ["home"], "left")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("passage"), col("parts")))
    )
    shard_results = materialize(
        map_groups(
            salted_passages,
            ["home", "part"],
            partial(shards.sort_shard, min_bytes),
            shards.FINDINGS_SCHEMA,
        )
    )
    ranges = shard_results.filter(col("bucket").isNull()).select(
        "passage", "start", "stop"
    )
    if not oversized_shards.isEmpty():
        candidates = shard_results.filter(col("bucket").isNotNull()).select(
            "bucket", "windows"
        )
        match_parts = partial(shards.match_parts, min_bytes)
        ranges = ranges.union(
            map_groups(candidates, ["bucket"], match_parts, shards.RANGES_SCHEMA)
        )
    return merge_spans(ranges, ["passage"])


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink byte spans to the UTF-8 characters they fully cover, dropping empty spans."""

    def find_boundary(position: Column, step: int) -> Column:
        nearby = [position + step * distance for distance in range(4)]
        is_continuation = [
            substring(data, pos + 1, lit(1)).between(b"\x80", b"\xbf") for pos in nearby
        ]
        return coalesce(
            *(when(~flag, pos) for flag, pos in zip(is_continuation, nearby)), position
        )

    aligned = transform(
        spans,
        lambda s: struct(
            find_boundary(s.start, 1).alias("start"),
            find_boundary(s.stop, -1).alias("stop"),
        ),
    )
    return F.filter(aligned, lambda span: span.start < span.stop)
