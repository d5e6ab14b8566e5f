"""Exact quantiles per group, for any number of groups of any size."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from churnsift.functions.columns import numeric_value
from churnsift.functions.money import DEFAULT_SCALE, exact_decimal
from churnsift.operators.selection import log_bin
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

# Maximum number of values per group that a task sorts in memory.
SMALL_GROUP_ROWS = 100_000
# Quantiles are interpolated as decimals so that outlier fences derived from them are exact. The
# rest of Spark's 38 digits of precision is reserved for the decimal places interpolation adds.
QUANTILE_DIGITS = 28
SPLITS_PER_BIN = 1024


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col_name: str,
    probabilities: Mapping[str, float],
    small_group_rows: int = SMALL_GROUP_ROWS,
    scale: int = DEFAULT_SCALE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the keys, ``n_values`` and decimal quantiles of each group with non-missing values.

    ``probabilities`` maps output column names to probabilities. Quantiles are interpolated
    linearly between two values, and the job fails if either has more than ``scale`` decimal places.
    Small groups are sorted in memory; large groups use histogram-based selection so that no task
    processes an entire large group. Pass precomputed ``n_values`` per group as ``sizes`` to avoid
    one scan of ``df``.
    """
    values_df = df.select(*keys, numeric_value(df, col_name).alias("_value")).dropna(
        subset="_value"
    )
    if sizes is None:
        sizes = values_df.groupBy(*keys).agg(count("*").alias("n_values"))
    large_groups_df = sizes.filter(col("n_values") > small_group_rows)
    large_groups_df = materialize(
        large_groups_df.withColumn("_group", monotonically_increasing_id())
    )
    positions = {
        label: (col("n_values") - 1) * lit(Decimal(str(probability)))
        for label, probability in probabilities.items()
    }
    ranks = {
        f"_below_{label}": floor(pos).cast("long") for label, pos in positions.items()
    }
    ranks |= {
        f"_above_{label}": ceil(pos).cast("long") for label, pos in positions.items()
    }

    if large_groups_df.isEmpty():
        stats_df = _select_by_sorting(values_df, keys, ranks)
    else:
        # Join on a struct of the keys so that null keys match.
        join_key = struct(*keys).alias("_key")
        keyed_df = values_df.select("*", join_key)
        lookup_df = large_groups_df.select(join_key, "_group", "n_values")
        small_stats_df = _select_by_sorting(
            lookup_join(keyed_df, lookup_df, ["_key"], "anti"), keys, ranks
        )
        large_stats_df = _select_by_histogram(
            lookup_join(keyed_df, lookup_df, ["_key"]), ranks, small_group_rows
        )
        stats_df = small_stats_df.unionByName(
            large_groups_df.join(large_stats_df, "_group").drop("_group")
        )
    quantiles = [
        _interpolate(label, pos, scale).alias(label) for label, pos in positions.items()
    ]
    return stats_df.select(*keys, "n_values", *quantiles)


def _interpolate(label: str, position: Column, scale: int) -> Column:
    lower = exact_decimal(col(f"_below_{label}"), scale, QUANTILE_DIGITS)
    upper = exact_decimal(col(f"_above_{label}"), scale, QUANTILE_DIGITS)
    return lower + (upper - lower) * (position % 1)


def _select_by_sorting(
    values_df: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    groups_df = values_df.groupBy(*keys).agg(
        count("*").alias("n_values"),
        sort_array(collect_list("_value")).alias("_sorted"),
    )
    rank_values = [
        get("_sorted", rank.cast("int")).alias(label) for label, rank in ranks.items()
    ]
    return groups_df.select(*keys, "n_values", *rank_values)


def _select_by_histogram(
    values_df: DataFrame, ranks: Mapping[str, Column], max_bin_rows: int
) -> DataFrame:
    """Refine the bins containing the target ranks until they are small, then rank their values."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    start, size = col("_start"), col("count")
    contains_rank = {
        label: (start <= rank) & (rank < start + size) for label, rank in ranks.items()
    }
    values_df = values_df.select("_group", "n_values", "_value")

    def refine_bins(df: DataFrame, sub_bin: Column) -> DataFrame:
        """Split the bins that begin at rank ``_start``, keeping sub-bins with a target rank."""
        running_window = Window.partitionBy("_group", "_start").orderBy("_low")
        bounds = F.min(value).alias("_low"), F.max(value).alias("_high")
        return materialize(
            df.groupBy("_group", "n_values", "_start", sub_bin.alias("_part"))
            .agg(count("*").alias("count"), *bounds)
            .withColumn("_start", start + F.sum(size).over(running_window) - size)
            .filter(reduce(or_, contains_rank.values()))
        )

    def get_bin_values(bins_df: DataFrame) -> DataFrame:
        # A group has at most one bin per target rank.
        bin_struct = struct(low, high, start)
        group_bins_df = bins_df.groupBy("_group").agg(
            collect_list(bin_struct).alias("_bins")
        )
        joined_df = lookup_join(values_df, materialize(group_bins_df), ["_group"])
        return joined_df.select(*values_df.columns, inline("_bins")).filter(
            value.between(low, high)
        )

    bins_df = refine_bins(values_df.withColumn("_start", lit(0)), log_bin(value))
    # The maximum value gets its own sub-bin, so every pass makes progress.
    equal_width_bin = when(
        value < high, floor((value - low) / (high - low) * SPLITS_PER_BIN)
    )
    while bins_df.filter((size > max_bin_rows) & (low < high)).count():
        bins_df = refine_bins(get_bin_values(bins_df), equal_width_bin)
    rank_values = [
        F.max(when(in_bin, low)).alias(label) for label, in_bin in contains_rank.items()
    ]
    return (
        refine_bins(get_bin_values(bins_df), value).groupBy("_group").agg(*rank_values)
    )
