"""Score toxicity with a factorization machine over hashed terms.

A linear model sums per-word weights, so it cannot learn that a harsh word is harmless next to
"weather" but toxic next to the name of a group. Pairwise feature interactions capture this.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, xxhash64

from churnsift.functions.columns import column
from churnsift.llm.arrays import (
    from_lists,
    mix64,
    row_numbers,
    row_sums,
    run_starts,
    to_lists,
)
from churnsift.llm.expressions import select_id_and_text
from churnsift.llm.factorization import (
    FactorizationMachine,
    TrainingSchedule,
    SparseRows,
)
from churnsift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    prepare_session,
    repartition_if_small,
    split_batches_by_bytes,
    workspace,
)
from churnsift.llm.words import ASCII_NON_ALPHANUMERIC, Words
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import create_literal_df, write_table

DEFAULT_THRESHOLD = 0.3
# Word prefixes are also used as terms, so unseen inflections of a known word still match.
STEM_BYTES = (4, 6)
TEXT_BYTES_AT_ONCE = 2**19
# Term weight components: the minimum, the boost for frequent terms, and the boost for toxic terms.
LEAST_EMPHASIS = 0.02
COMMON_EMPHASIS = 0.2
TOXIC_EMPHASIS = 6
# Document frequencies at which those two boosts reach half strength.
COMMON_DOCUMENTS, CONVINCING_DOCUMENTS = 200, 10
# A term's toxic document count is attributed to chance up to this z-score.
SIGNIFICANCE_Z_SCORE = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training sample limits.

    At most ``max_rows`` labelled documents are sampled by id hash. If they contain more than
    ``max_terms`` terms in total, the documents are downsampled to approximately that limit.
    """

    hash_bits: int = 20
    rank: int = 4
    max_rows: int = 20_000
    max_terms: int = 8_000_000
    schedule: TrainingSchedule = TrainingSchedule()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the term weights (``emphasis``) that scale its features."""

    emphasis: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        terms, offsets = hashed_terms(texts, len(self.emphasis))
        return self.machine.probabilities(
            _build_features(terms, offsets, self.emphasis)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        arrays = self.emphasis, self.machine.weights, self.machine.factors
        row = (self.machine.bias, *(array.astype("<f4").tobytes() for array in arrays))
        schema = "bias double, emphasis binary, weights binary, factors binary"
        write_table(create_literal_df(spark, [row], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        bias, *arrays = spark.read.parquet(path).first()
        term_weights, weights, factors = (
            np.frombuffer(array, "<f4") for array in arrays
        )
        return cls(
            term_weights,
            FactorizationMachine(bias, weights, factors.reshape(len(weights), -1)),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Null labels and labels with a null or unknown id are ignored. An id with conflicting labels is
    treated as toxic, and duplicate rows count once. With no toxic examples, every score is 0.
    """
    width = 2**config.hash_bits
    texts = select_id_and_text(docs, id_col, text_col)
    # Broadcast at most max_rows ids to avoid shuffling the text.
    sampled_labels = (
        labels.select(
            column(id_col).cast("long").alias("doc_id"),
            column(label_col).alias("label"),
        )
        .filter(col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_rows)
    )
    labelled_docs = repartition_if_small(texts).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = map_batches(
        labelled_docs.select(xxhash64("text", "doc_id").alias("draw"), "label", "text"),
        partial(_build_training_examples, width),
        "draw long, label int, terms array<int>",
    )
    with workspace(docs.sparkSession):
        examples = materialize(examples)
        total_terms = examples.agg(F.sum(size("terms") + 1)).first()[0] or 1
        is_sampled = col("draw") / 2.0**64 + 0.5 <= config.max_terms / total_terms
        sample = examples.filter(is_sampled).toArrow()
    sample = sample.take(np.unique(sample["draw"].to_numpy(), return_index=True)[1])
    terms, offsets = from_lists(sample["terms"].combine_chunks())
    return fit_terms(terms, offsets, sample["label"].to_numpy(), config)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return the full text's toxicity score, from 0 to 1.

    Null and empty texts are scored as documents with no terms.
    """
    prepare_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", TEXT_BYTES_AT_ONCE
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(broadcast_model.value.scores(batch["text"]) for batch in batches),
                ]
            )
        )

    # Prevent the optimizer from duplicating the UDF call in each filter and projection using it.
    return score_texts.asNondeterministic()(text.cast("string"))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) for each row, including duplicates."""
    score = toxicity_score(docs.sparkSession, model, col("text"))
    scored = repartition_if_small(select_id_and_text(docs, id_col, text_col)).select(
        "doc_id", score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns."""
    score = toxicity_score(docs.sparkSession, model, column(text_col))
    return repartition_if_small(docs).filter(score < threshold)


def hashed_terms(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct words and stems as a ragged array of hashes in ``[0, width)``."""
    words = Words.split(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    row_base = row_numbers(np.diff(words.offsets)) * width
    keys = [row_base + (words.hashes() & (width - 1)).view(np.int64)]
    for stem_bytes in STEM_BYTES:
        stem_keys = row_base + (
            mix64(words.stem_hashes(stem_bytes)) & (width - 1)
        ).view(np.int64)
        keys.append(stem_keys[words.lengths >= stem_bytes])
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[run_starts(sorted_keys)]
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) * width)
    return (distinct_keys & (width - 1)).astype(np.int32), offsets


def fit_terms(
    terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model to documents featurized by `hashed_terms`."""
    width = 2**config.hash_bits
    if not labels.any():
        zeros = np.zeros(width, np.float32)
        return ToxicityModel(
            zeros, FactorizationMachine(-np.inf, zeros, zeros[:, None])
        )
    term_weights = _compute_term_weights(
        terms, np.repeat(labels == 1, np.diff(offsets)), labels.mean(), width
    )
    features = _build_features(terms, offsets, term_weights)
    machine = FactorizationMachine.fit(
        features, labels, width, config.rank, config.schedule
    )
    return ToxicityModel(term_weights, machine)


def _compute_term_weights(
    terms: np.ndarray, is_toxic: np.ndarray, toxic_rate: float, width: int
) -> np.ndarray:
    """Weight terms by document frequency and, more strongly, by association with toxic documents.

    Most terms are rare and would cause overfitting if left unscaled. Frequent terms get a boost
    even when they are not predictive alone, since they may matter in pairwise interactions.
    """
    doc_freq = np.bincount(terms, minlength=width)
    significance_threshold = (
        1
        + toxic_rate * doc_freq
        + SIGNIFICANCE_Z_SCORE * np.sqrt(toxic_rate * (1 - toxic_rate) * doc_freq)
    )
    excess = np.maximum(
        np.bincount(terms[is_toxic], minlength=width) - significance_threshold, 0
    )
    frequency_boost = COMMON_EMPHASIS * doc_freq / (doc_freq + COMMON_DOCUMENTS)
    toxicity_boost = TOXIC_EMPHASIS * excess / (doc_freq + CONVINCING_DOCUMENTS)
    return (LEAST_EMPHASIS + frequency_boost + toxicity_boost).astype(np.float32)


def _build_features(
    terms: np.ndarray, offsets: np.ndarray, term_weights: np.ndarray
) -> SparseRows:
    """Build sparse term weight vectors, normalized so noise does not accumulate in long texts."""
    values = term_weights[terms]
    values /= np.repeat(np.sqrt(1 + row_sums(values**2, offsets)), np.diff(offsets))
    return SparseRows(terms, values, offsets)


def _build_training_examples(width: int, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
        yield batch["draw"], batch["label"], to_lists(
            *hashed_terms(batch["text"], width)
        )
