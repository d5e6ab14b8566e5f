"""Pairwise comparison within groups of any size, using tasks of bounded size.

A group too large for one task is hash-partitioned into blocks, and a pair of blocks forms a tile.
Comparisons run inside the tile, so pairs are never materialized as rows. Probe rows are compared
with every other group member; non-probe ("settled") rows need not be compared with each other.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from churnsift.llm.tasks import Columns, map_groups
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

# Called with a tile's rows, a probe count n, and a start index. It must compare each row i < n with
# every row j where j > i and j >= start. No pair within a group is compared twice.
Comparison = Callable[[pa.RecordBatch, int, int], Iterable[Columns]]


def compare_in_tiles(
    members: DataFrame, block_weight: int, compare: Comparison, schema: str
) -> DataFrame:
    """Run ``compare`` on each tile of a table with ``group``, ``id``, ``probe`` and ``weight``.

    Other columns are passed through. The input is evaluated more than once, but those columns are
    pruned from the extra evaluations.
    """
    is_probe, weight = col("probe"), col("weight")
    oversized_groups = materialize(
        members.groupBy("group")
        .agg(
            F.sum(weight).alias("all"),
            F.sum(weight * is_probe.cast("int")).alias("probing"),
        )
        .filter(col("all") > 2 * block_weight)
        .select(
            "group",
            ceil(col("probing") / block_weight).alias("probe_blocks"),
            ceil((col("all") - col("probing")) / block_weight).alias("settled_blocks"),
        )
    )
    probe_blocks = col("probe_blocks")
    non_probe_blocks = col("settled_blocks")
    block_id = (
        when(probe_blocks.isNull(), 0)
        .when(is_probe, pmod(xxhash64("id"), probe_blocks))
        .otherwise(probe_blocks + pmod(xxhash64("id"), non_probe_blocks))
    )
    n_tiles = coalesce(probe_blocks + non_probe_blocks * is_probe.cast("int"), lit(1))
    tiled = (
        lookup_join(members, oversized_groups, ["group"], "left")
        .withColumn("block", block_id)
        .withColumn(
            "partner", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1)))
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("probe_blocks", "settled_blocks", "partner", "weight")
    )
    return map_groups(
        tiled, ["group", "low", "high"], partial(_compare_tile, compare), schema
    )


def _compare_tile(compare: Comparison, tile: pa.RecordBatch) -> Iterable[Columns]:
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    is_low_probe = tile["probe"].to_numpy(zero_copy_only=False) & (
        tile["block"].to_numpy() == low
    )
    n_probes = int(is_low_probe.sum())
    ordered = (
        tile
        if is_low_probe.all()
        else tile.take(np.argsort(~is_low_probe, kind="stable"))
    )
    return compare(ordered, n_probes, 0 if low == high else n_probes)
