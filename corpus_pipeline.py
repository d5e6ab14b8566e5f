"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the auxiliary tables. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from churnsift.llm import jobs
from churnsift.llm.decontamination import drop_contaminated
from churnsift.llm.near_duplicates import drop_near_duplicates
from churnsift.llm.packing import pack_documents
from churnsift.llm.repeats import remove_repeats
from churnsift.llm.tasks import workspace
from churnsift.llm.toxicity import drop_toxic

# A duplicate passage is removed if it reaches either threshold.
MIN_REPEAT_BYTES = 200
MIN_REPEAT_WORDS = 51


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, jobs.fit_toxicity_model(spark, docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left empty."""
    deduped = remove_repeats(docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token IDs."""
    sequences = pack_documents(docs, jobs.load_vocabulary(jobs.PACKED_END_ID))
    return jobs.build_piece_report(sequences, "token_ids")


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output for the next stage."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Return the Parquet-backed output of the first ``num_stages`` stages.

    Each stage's intermediate input is cleaned up once that stage completes.
    """
    if num_stages == 0:
        return jobs.read_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with workspace(spark) as materialize_result:
        return materialize_result(
            stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
        )
