"""Duplicate detection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat_ws,
    count,
    lit,
    row_number,
    when,
    xxhash64,
)

from churnsift.execution import is_small
from churnsift.functions.columns import column, nan_as_null
from churnsift.operators.bloom import BloomFilter
from churnsift.operators.relational import SortKeys, sort_columns
from churnsift.operators.skew import count_high_cardinality_keys, lookup_join
from churnsift.sources.scratch import materialize

# With up to eight duplicate keys per cell, the Bloom filter's false positive rate is about 3%.
KEYS_PER_CELL = 8
MAX_CELL_BITS = 22


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Keep the first row per key in the given order. Null keys are treated as equal.

    Spark also applies the one-row-per-key limit before the shuffle, so a key with millions of
    duplicates shuffles only one row per input partition.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(*sort_columns(order_by))
    return (
        df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def dedup_mostly_unique(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Deduplicate like `dedup_keep_first`, optimised for a stored table with mostly unique keys.

    Key hashes are counted first, and a Bloom filter of the duplicate hashes selects candidate rows.
    Only candidates are shuffled in full, deduplicated by key and materialized, so scanning the
    result needs no shuffle. Small tables fall back to `dedup_keep_first`.
    """
    if is_small(df):
        return dedup_keep_first(df, keys, order_by)
    hashed_df = df.withColumn("_hash", xxhash64(*map(column, keys)))
    duplicate_hashes_df = materialize(
        count_high_cardinality_keys(hashed_df, ["_hash"])
        .filter("count > 1")
        .drop("count")
    )
    cell_bits = min(
        (duplicate_hashes_df.count() // KEYS_PER_CELL).bit_length(), MAX_CELL_BITS
    )
    bloom_filter = BloomFilter(duplicate_hashes_df, "_hash", cell_bits)
    deduped_df = materialize(
        dedup_keep_first(bloom_filter.sift(hashed_df).drop("_hash"), keys, order_by)
    )
    return bloom_filter.rest(hashed_df).drop("_hash").unionByName(deduped_df)


def flag_duplicates(
    df: DataFrame, deduped_df: DataFrame, sequence_col: str
) -> DataFrame:
    """Add ``is_repeat``, which is true for rows missing from ``deduped_df``.

    The join key is the unique ``sequence_col``, so a heavily duplicated key causes no skew.
    """
    flags_df = deduped_df.select(sequence_col, lit(False).alias("is_repeat"))
    return df.join(flags_df, sequence_col, "left").fillna({"is_repeat": True})


def find_duplicate_conflicts(
    df: DataFrame, key: str, sequence_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per duplicated non-null key, summarising conflicts between its rows.

    ``versions`` counts the distinct combinations of ``compare_cols``, and ``differing_columns``
    lists the columns in which any two duplicates differ. NaN is treated as null.
    """
    duplicate_keys_df = materialize(
        df.groupBy(key)
        .agg(
            count("*").alias("copies"),
            F.min(sequence_col).alias("kept_seq"),
            F.max(sequence_col).alias("last_seq"),
        )
        .filter("copies > 1")
    )
    values_df = df.select(
        key, *(nan_as_null(df, name).alias(name) for name in compare_cols)
    )
    conflict_cols = [
        when(_has_conflicting_values(column(name)), name) for name in compare_cols
    ]
    return (
        lookup_join(values_df, duplicate_keys_df, [key])
        .distinct()
        .groupBy(*duplicate_keys_df.columns)
        .agg(
            count("*").alias("versions"),
            concat_ws(",", *conflict_cols).alias("differing_columns"),
        )
    )


def _has_conflicting_values(value: Column) -> Column:
    is_partly_null = bool_or(value.isNull()) & bool_or(value.isNotNull())
    return is_partly_null | (F.min(value) != F.max(value))
