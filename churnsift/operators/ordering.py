"""Global row numbers and running totals.

An unpartitioned window would move the whole table into one task. Instead, the table is split into
range partitions of roughly equal size, and each is offset by the totals of the preceding ranges.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from churnsift.execution import cached, get_shuffle_partitions
from churnsift.operators.relational import SortKeys, sort_columns
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import create_literal_df

RANGE_ID_COLUMN = "_slice"
# Limits the size of the range totals table, and keeps five-digit output file numbers in order.
MAX_RANGE_PARTITIONS = 100_000
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = 2**33 - 1


def with_range_id(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Add `RANGE_ID_COLUMN`, the ID of the row's range partition in the given order.

    The result is materialized because Spark would resample the range bounds on each evaluation.
    """
    return materialize(_sort_into_ranges(df, order_by))


def with_row_number(
    df: DataFrame, order_by: SortKeys, name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers from 1. ``order_by`` should break all ties between distinct rows."""
    partitioned_df = materialize(_number_within_ranges(df, order_by, name))
    return _add_range_offsets(partitioned_df, partitioned_df, {name: lit(1)})


@contextmanager
def numbered_in_order(
    df: DataFrame, order_by: SortKeys, name: str
) -> Iterator[DataFrame]:
    """Like `with_row_number`, but preserve partition order for writes inside the ``with`` block.

    Reading back a materialized table would lose that order, so the partitions are cached instead.
    A lost partition is recomputed from the same shuffle, so its range bounds do not change.
    """
    with cached(_number_within_ranges(df, order_by, name)) as partitioned_df:
        yield _add_range_offsets(partitioned_df, partitioned_df, {name: lit(1)})


def with_running_totals(
    df: DataFrame, order_by: SortKeys, count_cols: Mapping[str, str]
) -> DataFrame:
    """Add a running total for each ``{output name: count column}``, including tied rows."""
    partitioned_df = with_range_id(df, order_by)
    running_window = Window.partitionBy(RANGE_ID_COLUMN).orderBy(
        *sort_columns(order_by)
    )
    weights = {name: col(source) for name, source in count_cols.items()}
    local_totals_df = partitioned_df.withColumns(
        {name: F.sum(w).over(running_window) for name, w in weights.items()}
    )
    return _add_range_offsets(local_totals_df, partitioned_df, weights)


def _sort_into_ranges(df: DataFrame, order_by: SortKeys) -> DataFrame:
    sort_cols = sort_columns(order_by)
    if get_shuffle_partitions(df.sparkSession) > MAX_RANGE_PARTITIONS:
        partitioned_df = df.repartitionByRange(MAX_RANGE_PARTITIONS, *sort_cols)
    else:
        partitioned_df = df.repartitionByRange(*sort_cols)
    return partitioned_df.sortWithinPartitions(*sort_cols).withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )


def _number_within_ranges(df: DataFrame, order_by: SortKeys, name: str) -> DataFrame:
    local_row_number = (
        monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK) + 1
    )
    return _sort_into_ranges(df, order_by).withColumn(name, local_row_number)


def _add_range_offsets(
    local_totals_df: DataFrame, partitioned_df: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """Offset each named column by its total weight in preceding ranges. Collects one row per range."""
    range_totals = (
        partitioned_df.groupBy(RANGE_ID_COLUMN)
        .agg(*map(F.sum, weights.values()))
        .collect()
    )
    running_totals, offset_rows = [0] * len(weights), []
    for range_id, *sums in sorted(range_totals):
        offset_rows.append((range_id, running_totals))
        running_totals = [
            total + range_sum for total, range_sum in zip(running_totals, sums)
        ]
    offsets_df = create_literal_df(
        partitioned_df.sparkSession,
        offset_rows,
        f"{RANGE_ID_COLUMN} int, _carried array<bigint>",
    )
    global_totals = {
        name: col(name) + col("_carried")[index] for index, name in enumerate(weights)
    }
    return (
        local_totals_df.join(broadcast(offsets_df), RANGE_ID_COLUMN)
        .withColumns(global_totals)
        .drop(RANGE_ID_COLUMN, "_carried")
    )
