"""Detect benchmark contamination in training documents using winnowing, in pure Spark SQL.

A window is a word n-gram from a benchmark item. When a document contains that window, both sides
select the same k-gram within it as a fingerprint. The two sides are joined on fingerprint, each match
is expanded to the candidate windows around it, and those are compared exactly. There are therefore
no false negatives, and hash collisions cause no false positives. A bounded-size Bloom filter drops
most fingerprints before the join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from churnsift.llm.bloom import BloomFilter
from churnsift.llm.expressions import TEXT_KEY_COLUMNS, ascii_lower, with_text_key, let
from churnsift.llm.spans import total_span_length, merge_spans, empty_spans
from churnsift.llm.tasks import repartition_if_small, workspace
from churnsift.llm.winnowing import Winnowing
from churnsift.operators.relational import union_all
from churnsift.operators.skew import lookup_join, salted_join
from churnsift.sources.scratch import materialize

# Matches runs of non-alphanumeric ASCII characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FILTER_CELL_BITS = 22
# Texts are searched in overlapping chunks to keep row size bounded regardless of text length.
PIECE_WORDS = 1024


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document when matching benchmark windows cover at least ``min_percent`` of its words.

    Windows are ``window_words`` words long. A shorter benchmark item is treated as a single window.
    """

    window_words: int = 13
    min_percent: int = 5

    def __post_init__(self):
        if self.window_words < 1 or not 0 <= self.min_percent <= 100:
            raise ValueError(f"impossible settings: {self}")

    def verdict(self) -> Column:
        """Return the contamination predicate over the ``n_hit`` and ``n_words`` columns."""
        n_hit = col("n_hit")
        return (n_hit > 0) & (100 * n_hit >= self.min_percent * col("n_words"))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each
    input row. ``spans`` holds the zero-based word ranges covered by matching windows, and
    ``item_ids`` holds the ids of the matching benchmark items as sorted strings.

    Null and empty texts have no words in either input. Each row is evaluated on its own text, even
    if its id is duplicated or null. Duplicate items count once. Items with a null id still match,
    but are omitted from ``item_ids``.
    """
    texts = with_text_key(repartition_if_small(docs), id_col, text_col)
    with workspace(docs.sparkSession) as persist_result:
        overlaps = persist_result(
            _find_overlaps(texts, benchmark, rule.window_words).drop("n_words")
        )
    word_counts = texts.select(
        *TEXT_KEY_COLUMNS,
        col("document")[id_col].alias("doc_id"),
        size(_split_words(col("text"))).cast("long").alias("n_words"),
    )
    return (
        word_counts.join(overlaps, TEXT_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", empty_spans()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("contaminated", rule.verdict())
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` flags as contaminated, preserving all columns."""
    with workspace(docs.sparkSession) as persist_result:
        texts = with_text_key(repartition_if_small(docs), id_col, text_col)
        overlaps = _find_overlaps(texts, benchmark, rule.window_words)
        contaminated_keys = persist_result(
            overlaps.filter(rule.verdict()).select(TEXT_KEY_COLUMNS)
        )
    clean_docs = with_text_key(docs, id_col, text_col).join(
        contaminated_keys, TEXT_KEY_COLUMNS, "anti"
    )
    return clean_docs.select("document.*")


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``n_words``, ``spans``, ``n_hit`` and ``item_ids`` for texts with a matching window."""
    items = materialize(_prepare_benchmark_items(benchmark, window_words))
    spans = [row.span for row in items.select("span").distinct().collect()] or [
        window_words
    ]
    schemes = [Winnowing(span) for span in spans]
    windows = materialize(
        union_all(
            _build_benchmark_windows(items, scheme) for scheme in schemes
        ).distinct()
    )
    # Deduplicating (lead, length) pairs bounds the array size, however many items share a fingerprint.
    shape = struct("lead", "length")
    shapes = materialize(
        windows.groupBy("fingerprint").agg(collect_set(shape).alias("shapes"))
    )
    chunks = _chunk_texts(texts, window_words)
    bloom_filter = BloomFilter(shapes, "fingerprint", FILTER_CELL_BITS)
    prefiltered = (
        bloom_filter.sift(_compute_fingerprints(chunks, scheme)) for scheme in schemes
    )
    contexts = materialize(
        union_all(_trim_to_context(df, window_words) for df in prefiltered)
    )

    window_start = col("position") - col("lead")
    candidate_windows = materialize(
        lookup_join(contexts, shapes, ["fingerprint"])
        .select("*", inline("shapes"))
        .filter(window_start >= 1)
        .select(
            *TEXT_KEY_COLUMNS,
            "n_words",
            (col("skipped") + window_start - 1).alias("start"),
            "length",
            _window_at(window_start).alias("window"),
        )
    )
    distinct_windows = materialize(windows.select("window", "length").distinct())
    matches = lookup_join(
        candidate_windows, distinct_windows, ["window", "length"], "semi"
    )
    match_ranges = matches.withColumn("stop", col("start") + col("length"))
    matched_windows = matches.select(*TEXT_KEY_COLUMNS, "window").distinct()
    matched_items = (
        salted_join(
            matched_windows,
            windows.select("window", "item_id"),
            ["window"],
            spread_by="id_hash",
        )
        .groupBy(TEXT_KEY_COLUMNS)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        merge_spans(match_ranges, [*TEXT_KEY_COLUMNS, "n_words"])
        .withColumn("n_hit", total_span_length(col("spans")))
        .join(matched_items, TEXT_KEY_COLUMNS)
    )


def _prepare_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Tokenize each item into ``words`` and compute its window ``length`` and winnowing ``span``.

    A short item's span is its length rounded down to a power of two. Documents then need only a few
    fingerprint schemes, or just one if there are no short items.
    """
    spans = sorted(
        {window_words, *(2**power for power in range(window_words.bit_length()))}
    )
    words = _split_words(ascii_lower(col("text"))).alias("words")
    return (
        benchmark.select(col("item_id").cast("string"), words)
        .withColumn("length", least(size("words"), lit(window_words)))
        .withColumn(
            "span", array_max(F.filter(lit(spans), lambda s: s <= col("length")))
        )
        .filter(col("length") > 0)
    )


def _build_benchmark_windows(items: DataFrame, scheme: Winnowing) -> DataFrame:
    """Return each window with its fingerprint and ``lead``, the fingerprint's word offset in it."""
    window_start = col("block") + col("step")
    # Use an outer explode, or the optimizer would add a filter that duplicates all the hashing.
    return (
        scheme.with_minima(items.filter(col("span") == scheme.span))
        .select("*", posexplode_outer("minima").alias("step", "minimum"))
        .filter(window_start + col("length") - 1 <= size("words"))
        .select(
            "item_id",
            "length",
            _window_at(window_start).alias("window"),
            (col("minimum") - col("step")).alias("lead"),
            scheme.fingerprint(col("block") + col("minimum")).alias("fingerprint"),
        )
    )


def _chunk_texts(texts: DataFrame, window_words: int) -> DataFrame:
    """Split texts into chunks of ``words``, each starting at word offset ``skipped``.

    Chunks overlap so that every window is fully contained in one of them.
    """

    def build_chunks(words: Column) -> Column:
        return transform(
            sequence(lit(0), size(words), lit(PIECE_WORDS)),
            lambda offset: struct(
                size(words).cast("long").alias("n_words"),
                offset.alias("skipped"),
                F.slice(words, offset + 1, PIECE_WORDS + window_words - 1).alias(
                    "words"
                ),
            ),
        )

    return texts.select(
        *TEXT_KEY_COLUMNS,
        inline(let(_split_words(ascii_lower(col("text"))), build_chunks)),
    )


def _compute_fingerprints(chunks: DataFrame, scheme: Winnowing) -> DataFrame:
    return (
        scheme.with_minima(chunks)
        .withColumn("minimum", explode(array_distinct("minima")))
        .withColumn("position", col("block") + col("minimum"))
        .withColumn("fingerprint", scheme.fingerprint(col("position")))
    )


def _trim_to_context(fingerprints: DataFrame, window_words: int) -> DataFrame:
    """Keep only the words that a window around the fingerprint could cover."""
    context_offset = greatest(col("position") - window_words, lit(0))
    return fingerprints.select(
        *TEXT_KEY_COLUMNS,
        "n_words",
        "fingerprint",
        (col("skipped") + context_offset).alias("skipped"),
        (col("position") - context_offset).alias("position"),
        F.slice("words", context_offset + 1, 2 * window_words).alias("words"),
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), WORD_SEPARATOR_PATTERN), "")


def _window_at(first: Column) -> Column:
    return array_join(F.slice("words", first, col("length")), " ")
