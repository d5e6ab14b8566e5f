"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row."""
    links = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, _min_neighbours(edges), ["node"])
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    is_unresolved = (count("*") > 1) & bool_or(col("side") == 0)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
