"""Utilities for merging and measuring ranges within documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` ranges into sorted ``spans`` per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(
        prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")
    )
    return (
        ranges.select(*keys, "start", "stop")
        .distinct()
        .withColumn("opening", span_start)
        .select(*keys, F.max("opening").over(window_spec).alias("start"), "stop")
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s.stop - s.start
    )
