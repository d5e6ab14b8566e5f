"""Exact stratified sampling and heavy hitter detection."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, struct

from churnsift.functions.draws import KeyedRandom
from churnsift.functions.money import ratio
from churnsift.operators.ordering import with_row_number
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], fraction: float, seed: int = 42
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, without replacement.

    The added ``weight`` is the stratum size divided by its sample size. Sampling depends only on the
    seed and the unique ``key``. Rows are ranked across range partitions, so a stratum may be huge.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1: {fraction}")
    random_sort_key = KeyedRandom(col(key), seed).bits("sample")
    ranked_df = with_row_number(
        df, [*strata, random_sort_key, key], "_position"
    ).withColumn("_stratum", struct(*strata))
    sample_size = ceil(count("*") * lit(Decimal(str(fraction)))).cast("long")
    quotas_df = materialize(
        ranked_df.groupBy("_stratum").agg(
            (F.min("_position") + sample_size).alias("_end"),
            (count("*") / sample_size).alias("weight"),
        )
    )
    return (
        lookup_join(ranked_df, quotas_df, ["_stratum"])
        .filter(col("_position") < col("_end"))
        .drop("_stratum", "_position", "_end")
    )


def heavy_hitters(df: DataFrame, col_name: str, min_share: float) -> DataFrame:
    """Return non-null values in at least ``min_share`` of the rows, with ``n_rows`` and ``share``.

    A fixed-size sketch finds a small candidate set with no false negatives. Only the candidates
    are then counted, so the long tail of rare values is never shuffled.
    """
    candidates = df.freqItems([col_name], support=min_share / 2).first()[0]
    total_rows = df.count()
    return (
        df.filter(col(col_name).isin(candidates))
        .groupBy(col_name)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") >= lit(Decimal(str(min_share)) * total_rows))
        .withColumn("share", ratio(col("n_rows"), lit(total_rows)))
    )
