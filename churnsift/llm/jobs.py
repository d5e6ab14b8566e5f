"""Jobs that run the corpus operators on the tables in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). For operators
with large outputs, the job reports sizes and checksums that can be compared across runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from churnsift.llm import (
    licenses,
    packing,
    token_files,
    toxicity,
    url_filter,
    warc_reader,
)
from churnsift.llm.decontamination import benchmark_overlap
from churnsift.llm.embedding_duplicates import embedding_duplicate_groups
from churnsift.llm.expressions import TEXT_KEY_COLUMNS, with_text_key
from churnsift.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from churnsift.llm.repeats import repeated_spans, remove_spans
from churnsift.llm.shared_passages import shared_passages
from churnsift.llm.spans import total_span_length
from churnsift.llm.tokenization import Vocabulary
from churnsift.llm.warc_writer import write_warc
from churnsift.sources.files import join_path
from churnsift.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_END_ID = 2
STORED_END_ID = 1
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and report the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    return build_piece_report(
        packing.pack_documents(documents, load_vocabulary(PACKED_END_ID, tokenizer))
    )


def bit_packed_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write documents as bit-packed token ids, then read them back and report sizes and checksums."""
    target = target or new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, target, load_vocabulary(STORED_END_ID, tokenizer)
    )
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 25% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        documents, fit_toxicity_model(spark, documents, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL. Aliases of blocked URLs are also blocked."""
    rules = url_filter.build_rules_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's metadata."""
    target = target or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), target)
    return warc_reader.read_warc(
        warc_reader.list_committed_archives(spark, target)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, SimilarityConfig(shingle_words=2))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and report counts and a checksum of the remaining text.

    A passage of over 50 words can still be too short to remove. ``n_shared_words`` counts the input
    words in passages of over 50 words that also appear in another document, whether or not they
    were removed. ``shares_passage`` is true if that count is positive.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    shared_counts = shared_passages(documents).select(
        *TEXT_KEY_COLUMNS, total_span_length(col("spans")).alias("words")
    )
    docs_with_spans = repeated_spans(documents).select("document.*", "spans")
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    spans = col("document.spans")
    removal_stats = with_text_key(docs_with_spans, "doc_id", "text").select(
        *TEXT_KEY_COLUMNS,
        "document.doc_id",
        length(text_bytes).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans(text_bytes, spans), 256).alias("kept_sha256"),
    )
    n_shared_words = coalesce("words", lit(0))
    return (
        removal_stats.join(shared_counts, TEXT_KEY_COLUMNS, "left")
        .withColumns(
            {"n_shared_words": n_shared_words, "shares_passage": n_shared_words > 0}
        )
        .drop(*TEXT_KEY_COLUMNS, "words")
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def load_vocabulary(end_id: int, tokenizer: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer``, defaulting to `TOKENIZER_FILE` in ``$TOKENIZER_DIR``."""
    path = tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.from_file(path, end_id)


def build_piece_report(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Report the source, position and token id checksum of each piece in the packed sequences."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~is_held_out()))


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the 25% holdout set reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
