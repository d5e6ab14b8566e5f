"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

A k-d tree built from a sample partitions the space into cells (the ``box`` column) with roughly
equal point counts. Each query first searches its own cell. The resulting search radius determines
which other cells could contain a closer point.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    md5,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from churnsift.operators.skew import lookup_join
from churnsift.shipping import ship_package
from churnsift.sources.scratch import materialize

POINTS_PER_BOX = 1000
QUERIES_PER_BLOCK = 2000
MAX_SAMPLE = 1_000_000
MIN_SAMPLE_PER_CELL = 8
DISTANCES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Boxes:
    """A k-d tree. Points under a node's split value go to child ``below``, others to ``below + 1``."""

    axes: np.ndarray
    cuts: np.ndarray
    below: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float) -> "Boxes":
        """Bisect the sample on the highest-variance axis down to ``leaf_size``. Leaves have axis -1."""
        subsets, nodes = [sample], []
        for node_id, subset in enumerate(subsets):
            subsets[node_id] = None
            if len(subset) <= leaf_size or not np.ptp(subset, axis=0).any():
                nodes.append((-1, 0.0, -1))
                continue
            axis = subset.var(axis=0).argmax()
            values = subset[:, axis]
            split_value = max(np.median(values), values[values > values.min()].min())
            nodes.append((axis, split_value, len(subsets)))
            subsets += [subset[values < split_value], subset[values >= split_value]]
        return cls(*map(np.array, zip(*nodes)))

    def within(self, points: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Return each point's own cell and any other cells closer than its radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        offsets = np.zeros_like(points)
        while (is_internal := self.axes[nodes] >= 0).any():
            internal = np.flatnonzero(is_internal)
            axis = self.axes[nodes[internal]]
            left_child = self.below[nodes[internal]]
            split_offset = points[rows[internal], axis] - self.cuts[nodes[internal]]
            far_offsets = offsets[internal]
            far_offsets[np.arange(len(internal)), axis] = split_offset
            in_radius = np.linalg.norm(far_offsets, axis=1) < radii[rows[internal]]
            nodes[internal] = left_child + (split_offset >= 0)
            rows = np.concatenate([rows, rows[internal][in_radius]])
            nodes = np.concatenate(
                [nodes, (left_child + (split_offset < 0))[in_radius]]
            )
            offsets = np.concatenate([offsets, far_offsets[in_radius]])
        return np.split(
            nodes[np.argsort(rows, kind="stable")], np.bincount(rows).cumsum()[:-1]
        )


def nearest_neighbours(
    queries_df: DataFrame, points_df: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest points to each query.

    Both inputs must have a unique string ``id`` and a ``point`` array of finite doubles. The result
    has the columns ``id``, ``neighbour_no``, ``neighbour_id`` and ``distance``.
    """
    spark = queries_df.sparkSession
    ship_package(spark)
    # At most k copies of a point can be neighbours, and identical queries share one result.
    duplicate_rank = row_number().over(Window.partitionBy("point").orderBy("id"))
    points_df = points_df.select("id", "point", duplicate_rank.alias("place"))
    points_df = materialize(points_df.where(col("place") <= k))
    queries_df = queries_df.select(
        "id", "point", md5(col("point").cast("string")).alias("query")
    )
    sample = (
        points_df.orderBy(xxhash64("id"))
        .limit(MAX_SAMPLE)
        .select("point")
        .toArrow()["point"]
    )
    leaf_size = max(
        POINTS_PER_BOX * len(sample) / max(points_df.count(), 1), MIN_SAMPLE_PER_CELL
    )
    broadcast_tree = spark.sparkContext.broadcast(
        Boxes.fit(np.array(sample.to_pylist()), leaf_size)
    )

    @pandas_udf("array<long>")
    def find_cells_in_radius(point: pd.Series, radius: pd.Series) -> pd.Series:
        return pd.Series(
            broadcast_tree.value.within(np.stack(point), radius.to_numpy())
        )

    distinct_queries_df = queries_df.select("query", "point").distinct()
    own_cell = find_cells_in_radius("point", lit(0.0))[0]
    own_cell_queries_df, points_df = (
        materialize(df.withColumn("box", own_cell))
        for df in (distinct_queries_df, points_df)
    )
    candidates_df = materialize(_search_cells(own_cell_queries_df, points_df, k))
    radii_df = candidates_df.groupBy("query").agg(
        when(count("*") == k, F.max("distance")).alias("radius")
    )
    cells_in_radius = find_cells_in_radius("point", coalesce("radius", lit(np.inf)))
    other_cell = explode(array_remove(cells_in_radius, col("box")))
    other_cell_queries_df = materialize(
        own_cell_queries_df.join(radii_df, "query", "left").select(
            "query", "point", other_cell.alias("box")
        )
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy("distance", "neighbour_id")
    )
    neighbours_df = materialize(
        candidates_df.union(_search_cells(other_cell_queries_df, points_df, k))
        .withColumn("neighbour_no", rank)
        .where(col("neighbour_no") <= k)
        .groupBy("query")
        .agg(
            collect_list(struct("neighbour_no", "neighbour_id", "distance")).alias(
                "nearest"
            )
        )
    )
    return lookup_join(queries_df, neighbours_df, ["query"]).select(
        "id", inline("nearest")
    )


def _search_cells(queries_df: DataFrame, points_df: DataFrame, k: int) -> DataFrame:
    """Find the nearest points in each query's cell.

    Cells with many queries are salted into blocks, with their points replicated to each block.
    """
    block_counts_df = materialize(
        queries_df.groupBy("box").agg(
            ceil(count("*") / QUERIES_PER_BLOCK).alias("blocks")
        )
    )
    salt = pmod(F.hash("query"), col("blocks"))
    salted_queries_df = lookup_join(queries_df, block_counts_df, ["box"]).withColumn(
        "block", salt
    )
    replicated_points_df = points_df.join(
        block_counts_df.toDF("box", "copies"), "box"
    ).withColumn("block", explode(sequence(lit(0), col("copies") - 1)))

    def find_nearest(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _nearest_in_cell(queries_pdf, points_pdf, k)

    return (
        salted_queries_df.groupBy("box", "block")
        .cogroup(replicated_points_df.groupBy("box", "block"))
        .applyInPandas(
            find_nearest, "query string, neighbour_id string, distance double"
        )
    )


def _nearest_in_cell(
    queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries_pdf.empty or points_pdf.empty:
        return pd.DataFrame()
    points_pdf = points_pdf.sort_values("id")
    points = np.stack(points_pdf["point"])
    batch_size = 1 + DISTANCES_PER_BATCH // len(points_pdf)
    results = []
    for start in range(0, len(queries_pdf), batch_size):
        batch_pdf = queries_pdf[start : start + batch_size]
        axes = zip(np.stack(batch_pdf["point"]).T, points.T)
        sq_distances = sum(
            (query_coords[:, None] - point_coords) ** 2
            for query_coords, point_coords in axes
        )
        for _ in range(min(k, len(points))):
            min_indices = np.arange(len(batch_pdf)), sq_distances.argmin(axis=1)
            ids = points_pdf["id"].to_numpy()[min_indices[1]]
            distances = np.sqrt(sq_distances[min_indices])
            results.append(
                batch_pdf[["query"]].assign(neighbour_id=ids, distance=distances)
            )
            sq_distances[min_indices] = np.inf
    return pd.concat(results)
