"""Skew-resistant joins and counts, for data where a few keys hold a large share of the rows.

Sampling only selects the join strategy for a key; every row is joined either way. Moderately
skewed keys are left to Spark's adaptive skew handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from churnsift.execution import is_broadcast_automatically

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1000
SAMPLE_SHARE = 0.01
SAMPLE_FRACTION = 64
SALT_BUCKETS = 1_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join facts to a lookup table with at most one row per key (inner, left, semi or anti).

    Facts with a hot key are never shuffled: their lookup rows, at most `MAX_HOT_KEYS`, are
    broadcast. The rest use whichever join strategy Spark picks for the size of ``lookup``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = list(keys)
    is_hot = _skew_predicate(facts, lookup, keys, hot_key_rows)
    if is_hot is None:
        return facts.join(lookup, keys, how)
    hot_joined = facts.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    return facts.filter(~is_hot).join(lookup, keys, how).unionByName(hot_joined)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    Left rows with a hot key are hashed on ``spread_by`` into `SAMPLE_FRACTION` salt buckets. Only
    right rows with a hot key are replicated to every bucket.
    """
    keys = list(keys)
    is_hot = _skew_predicate(left, right, keys, hot_key_rows)
    if is_hot is None:
        return left.join(right, keys)
    num_salts = when(is_hot, SAMPLE_FRACTION).otherwise(1)
    salted_left = left.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"]).drop("_salt")


def count_high_cardinality_keys(
    df: DataFrame, keys: Sequence[str], keys_per_task: int = SALT_BUCKETS
) -> DataFrame:
    """Return the row ``count`` per key when most keys are rare. ``df`` should be cheap to scan.

    A plain groupBy holds every key a task reads, and then a fixed share of all keys after the
    shuffle. This repartitions first, scaling the partition count with the row count so that each
    task holds at most about ``keys_per_task`` keys. Only hot keys are pre-aggregated.
    """
    keys = list(keys)
    keys_df = df.select(keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(keys_df.count() / keys_per_task))
    is_hot = _hot_key_predicate(keys_df, keys, HOT_KEY_ROWS)
    if is_hot is None:
        return keys_df.repartition(num_tasks, *keys).groupBy(keys).count()
    hot_counts = keys_df.filter(is_hot).groupBy(keys).count()
    return (
        keys_df.filter(~is_hot)
        .repartition(num_tasks, *keys)
        .groupBy(keys)
        .count()
        .unionByName(hot_counts)
    )


def _skew_predicate(
    skewed_df: DataFrame, other_df: DataFrame, keys: list[str], hot_key_rows: int
) -> Column | None:
    """Build a predicate, valid on both tables, that matches the hottest keys of ``skewed_df``.

    Return None if there are no hot keys, or if Spark will broadcast ``other_df`` and so avoid the
    shuffle altogether.
    """
    if skewed_df.select(keys).dtypes != other_df.select(keys).dtypes:
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    if is_broadcast_automatically(other_df):
        return None
    return _hot_key_predicate(skewed_df, keys, hot_key_rows)


def _hot_key_predicate(
    df: DataFrame, keys: list[str], hot_key_rows: int
) -> Column | None:
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.sample(SAMPLE_SHARE, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter(col("count") >= hot_key_rows * SAMPLE_SHARE)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None
