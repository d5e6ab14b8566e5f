"""Deduplicate a sequence-ordered stream, keeping the first occurrence of each transaction.

``dropDuplicates`` would keep an arbitrary row among duplicates in the same batch, and shuffle all
rows for an ID to one task. Instead, a streaming aggregation tracks each ID's first batch time and
sequence number. It pre-aggregates before the shuffle, and a batch touches only its own IDs' state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from churnsift.operators.relational import union_all

FIRST_SEQ = "_first_seq"


def mark_first_occurrences(stream: DataFrame, sequence_col: str) -> DataFrame:
    """Add a marker row with each ID's lowest sequence number to the batch where it first appears.

    In a stream, ``current_timestamp`` is the batch timestamp, which is stable across retries.
    """
    markers = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min(sequence_col).alias(FIRST_SEQ),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
    )
    return union_all([stream, markers.select(FIRST_SEQ)])


def filter_first_occurrences(batch_df: DataFrame, sequence_col: str) -> DataFrame:
    """Return the first occurrence of each ID, using the markers from `mark_first_occurrences`."""
    markers = batch_df.select(col(FIRST_SEQ).alias(sequence_col))
    return batch_df.join(markers, sequence_col, "semi").drop(FIRST_SEQ)
