"""Detect license statements by Dice similarity to templates, using only Spark SQL.

For word bigram sets A and B, the Dice coefficient is ``2 |A ∩ B| / (|A| + |B|)``. It can reach a
threshold t only if the smaller set is at least ``t / (2 - t)`` times the size of the larger, so a
passage is compared only with templates of similar size. Statements that do not align with passage
boundaries are found by sliding a window of each template's length over the text.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from churnsift.llm.expressions import select_id_and_text, let, sequence_from_one
from churnsift.llm.license_templates import TEMPLATES
from churnsift.llm.tasks import repartition_if_small
from churnsift.sources.tables import create_literal_df

Templates = Mapping[str, Sequence[str]]

# Capped because the templates are broadcast. The full SPDX list is about a third of this limit.
MAX_TEMPLATE_CHARACTERS = 2**24
_NON_WORD = r"[^\p{L}\p{N}]+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s++[^\p{L}\p{N}]*+(?=\p{Lu})"
# Matches a dated copyright notice up to the end of its sentence or line.
_COPYRIGHT_HOLDER = (
    r"(?:copyright|\(c\)|©)(?:\s|\(c\)|©){0,9}\d{4}.*?(?=\.\s|all rights|\r|\n|$)"
)
# Replaces the notice and is excluded from bigrams. Uppercase cannot collide with normalized text.
_HOLDER_PLACEHOLDER = "GAP"


def license_matches(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``passage``, ``license`` and ``dice`` for each passage matching a license.

    Passages are the full text and each of its paragraphs, lines and sentences. Matching ignores
    case, punctuation and copyright holders, and requires a Dice coefficient of at least
    ``min_percent``. Each passage gets its highest-scoring license, with ties broken alphabetically.
    Null and empty texts have no matches, and passages are deduplicated per id.
    """
    templates_df = _template_bigrams(docs.sparkSession, templates)
    prefilter = _build_bigram_prefilter(
        [row.template for row in templates_df.collect()], min_percent
    )
    text = col("text")
    splits = [
        split(text, pattern) for pattern in (_PARAGRAPH_BREAK, r"\n", _SENTENCE_BREAK)
    ]
    candidates = F.filter(array_distinct(concat(array(text), *splits)), prefilter)
    passage_structs = transform(
        candidates,
        lambda passage: struct(
            passage.alias("passage"), _distinct_bigrams(passage).alias("bigrams")
        ),
    )
    size = F.size("bigrams")
    template_size = F.size("template")
    passages = (
        repartition_if_small(select_id_and_text(docs, id_col, text_col))
        .filter(prefilter(text))
        .select("doc_id", inline(passage_structs))
        .withColumn("size_class", _size_bucket(size))
    )
    min_size = ceil(template_size * min_percent / (200 - min_percent))
    max_size = floor(template_size * (200 - min_percent) / min_percent)
    templates_by_size = templates_df.withColumn(
        "size_class", explode(sequence(_size_bucket(min_size), _size_bucket(max_size)))
    )
    overlap = F.size(array_intersect("bigrams", "template"))
    dice = when(size.between(min_size, max_size), 2 * overlap / (size + template_size))
    return (
        passages.join(broadcast(templates_by_size), "size_class")
        .withColumn("dice", dice)
        .filter(col("dice") >= min_percent / 100)
        .groupBy("doc_id", "passage")
        .agg(*_best_license())
    )


def license_windows(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``dice`` for each statement found by a sliding window.

    Each template is compared with every window of the same number of bigrams, ignoring sentence
    and paragraph boundaries, or with the full text if that is shorter. Only the best window per
    statement is kept, with ties broken by most matched bigrams, then alphabetically. Texts are
    scanned with and without copyright holders masked, since a license notice may be in the same
    sentence. Duplicate rows are removed.
    """
    templates_df = _template_bigrams(docs.sparkSession, templates)
    bigram_sets = [row.template for row in templates_df.collect()]
    prefilter = _build_bigram_prefilter(bigram_sets, min_percent)
    vocabulary = sorted({bigram for bigrams in bigram_sets for bigram in bigrams})

    def index_bigrams(bigrams: Column) -> Column:
        def build_struct(positions: Column) -> Column:
            return struct(
                xxhash64(bigrams).alias("reading"),
                bigrams.alias("pairs"),
                positions.alias("places"),
                array_distinct(
                    transform(positions, lambda pos: bigrams[pos - 1])
                ).alias("familiar"),
            )

        positions = F.filter(
            sequence_from_one(F.size(bigrams)),
            lambda pos: bigrams[pos - 1].isin(vocabulary),
        )
        return let(positions, build_struct)

    text = col("text")
    variants = array_distinct(
        array(_normalize_text(text), _mask_copyright_holders(text))
    )
    texts = (
        repartition_if_small(select_id_and_text(docs, id_col, text_col))
        .filter(prefilter(text))
        .select(
            "doc_id",
            inline(
                transform(variants, lambda x: let(_ordered_bigrams(x), index_bigrams))
            ),
        )
        .withColumn("size_class", _size_bucket(F.size("familiar")))
    )
    min_overlap = ceil(F.size("template") * min_percent / (200 - min_percent)).cast(
        "int"
    )
    templates_by_size = templates_df.withColumn("least", min_overlap).withColumn(
        "size_class",
        explode(
            sequence(_size_bucket(min_overlap), _size_bucket(lit(len(vocabulary))))
        ),
    )
    windows = (
        texts.join(broadcast(templates_by_size), "size_class")
        .filter(F.size(array_intersect("familiar", "template")) >= col("least"))
        .select("doc_id", "reading", "license", inline(_matching_windows(min_percent)))
    )
    return _suppress_overlapping_windows(windows).distinct()


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and ``dice``, and all matched ``licenses``.

    Combines the results of `license_matches` and `license_windows`.

    ``licenses`` is sorted and comma-separated. If nothing matches, as with null and empty texts, it
    is empty and ``license`` and ``dice`` are null. Rows with the same id, including null, share
    their matches.
    """
    matches = (
        license_matches(docs, templates, min_percent, id_col, text_col)
        .drop("passage")
        .unionByName(license_windows(docs, templates, min_percent, id_col, text_col))
        .groupBy(col("doc_id").alias("matched_id"))
        .agg(*_best_license(), sort_array(collect_set("license")).alias("licenses"))
    )
    ids = select_id_and_text(docs, id_col, text_col).select("doc_id")
    return ids.join(
        matches, col("doc_id").eqNullSafe(col("matched_id")), "left"
    ).select("doc_id", "license", "dice", concat_ws(",", "licenses").alias("licenses"))


def _matching_windows(min_percent: int) -> Column:
    """Return ``dice`` and ``matched`` positions for each window of ``pairs`` matching ``template``.

    A match requires ``least`` of the template's bigrams, so windows with fewer hits are not scored.
    """
    bigrams = col("pairs")
    template = col("template")
    length = col("length")
    last_start = greatest(F.size(bigrams) - length + 1, lit(1))

    def find_candidate_starts(hits: Column) -> Column:
        def get_starts_for_hit(first_hit: Column, i: Column) -> Column:
            last_required_hit = get(hits, i + col("least") - 1)
            offset = greatest(get(hits, i - 1), last_required_hit - length, lit(0))
            count = when(
                last_required_hit.isNotNull(), least(first_hit, last_start) - offset
            )
            return transform(sequence_from_one(count), lambda step: offset + step)

        return flatten(transform(hits, get_starts_for_hit))

    def score_window(start: Column) -> Column:
        # Unlike ``slice``, this does not copy the whole text for each window.
        positions = sequence(start, least(start + length - 1, F.size(bigrams)))
        dice = let(
            array_distinct(transform(positions, lambda pos: bigrams[pos - 1])),
            lambda window_bigrams: 2
            * F.size(array_intersect(window_bigrams, template))
            / (F.size(window_bigrams) + F.size(template)),
        )
        return struct(dice.alias("dice"), positions.alias("places"))

    def in_template(pos: Column) -> Column:
        return array_contains(template, bigrams[pos - 1])

    windows = transform(
        let(F.filter("places", in_template), find_candidate_starts), score_window
    )
    return transform(
        F.filter(windows, lambda window: window.dice >= min_percent / 100),
        lambda w: struct(
            w.dice.alias("dice"), F.filter(w.places, in_template).alias("matched")
        ),
    )


def _suppress_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Apply greedy non-maximum suppression to overlapping windows.

    Windows are visited best first and kept only if most of their matched positions are not yet
    covered. Related licenses share most of their wording, so one statement tends to match them all.
    """
    first = array_min("matched")
    last = array_max("matched")
    by_position = Window.partitionBy("doc_id", "reading").orderBy(first, last)
    prev_max_end = F.max(last).over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = struct(-col("dice"), -F.size("matched"), "license", "dice", "matched")

    def append_if_new(acc: Column, window: Column) -> Column:
        uncovered = array_except(window.matched, flatten(acc["matched"]))
        is_new = 2 * F.size(uncovered) > F.size(window.matched)
        return when(is_new, concat(acc, array(window))).otherwise(acc)

    return (
        windows.withColumn(
            "opening", when(prev_max_end.isNull() | (first > prev_max_end), first)
        )
        .withColumn("stretch", F.max("opening").over(by_position))
        .groupBy("doc_id", "reading", "stretch")
        .agg(sort_array(collect_set(ranked)).alias("rivals"))
        .select(
            "doc_id",
            inline(aggregate("rivals", F.slice("rivals", 1, 1), append_if_new)),
        )
        .select("doc_id", "license", "dice")
    )


def _template_bigrams(spark: SparkSession, templates: Templates) -> DataFrame:
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    if sum(len(text) for _, text in rows) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"over {MAX_TEMPLATE_CHARACTERS} characters of templates; scan in parts"
        )
    length = F.size(_ordered_bigrams(_mask_copyright_holders(col("text"))))
    return (
        create_literal_df(spark, rows, "license string, text string")
        .select(
            "license",
            _distinct_bigrams(col("text")).alias("template"),
            length.alias("length"),
        )
        .filter(F.size("template") > 0)
    )


def _build_bigram_prefilter(
    templates: list[list[str]], min_percent: int
) -> Callable[[Column], Column]:
    """Build a predicate that checks whether a text contains any of the `_prefilter_bigrams`."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    bigrams = _prefilter_bigrams(templates, min_percent)
    first_words = sorted({bigram.partition(" ")[0] for bigram in bigrams})

    def find_hits(words: Column) -> Column:
        return F.filter(
            words,
            lambda word, i: word.isin(first_words)
            & concat_ws(" ", word, get(words, i + 1)).isin(bigrams),
        )

    return lambda text: F.size(let(_split_words(_normalize_text(text)), find_hits)) > 0


def _prefilter_bigrams(templates: list[list[str]], min_percent: int) -> list[str]:
    """Select bigrams for prefix filtering: a text containing none of them cannot match.

    A match shares at least ``t / (2 - t)`` of a template's bigrams, so omitting fewer than that
    loses no matches. The shortest bigrams are omitted because they tend to be the most common.
    """
    selected = set()
    for bigrams in templates:
        min_overlap = -(-len(bigrams) * min_percent // (200 - min_percent))
        selected.update(sorted(sorted(bigrams), key=len)[min_overlap - 1 :])
    return sorted(selected)


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _split_words(text: Column) -> Column:
    return split(text, _NON_WORD)


def _mask_copyright_holders(text: Column) -> Column:
    pattern = rf"(?<![\p{{L}}\p{{N}}]){_COPYRIGHT_HOLDER}"
    return regexp_replace(_normalize_text(text), pattern, f" {_HOLDER_PLACEHOLDER} ")


def _ordered_bigrams(normalized_text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        return transform(
            sequence_from_one(F.size(words) - 1),
            lambda i: concat_ws(" ", words[i - 1], words[i]),
        )

    words = array_remove(_split_words(normalized_text), "")
    return F.filter(
        let(words, to_bigrams), lambda bigram: ~bigram.contains(_HOLDER_PLACEHOLDER)
    )


def _distinct_bigrams(text: Column) -> Column:
    return array_distinct(_ordered_bigrams(_mask_copyright_holders(text)))


def _size_bucket(size: Column) -> Column:
    return floor(log2(size))


def _best_license() -> list[Column]:
    best = F.min(struct(-col("dice"), "license"))
    return [best["license"].alias("license"), F.max("dice").alias("dice")]
