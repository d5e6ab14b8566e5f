"""Find connected components using union-find within tasks and star contraction across tasks."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from churnsift.llm.tasks import Batches, Columns, map_batches
from churnsift.operators.components import connected_components
from churnsift.operators.skew import lookup_join

LINKS_SCHEMA = "node long, root long"
BATCHES_PER_CHUNK = 100


class DisjointSets:
    """Union-find over ``range(size)``, where each set's root is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair, then compress all paths so that ``roots`` is up to date."""
        roots = self.roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        self.roots = roots


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one per non-root id, pointing to the minimum id in its component."""
    ids, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    sets = DisjointSets(len(ids))
    sets.unite(endpoint_indices[: len(left)], endpoint_indices[len(left) :])
    roots = ids[sets.roots]
    return ids[ids != roots], roots[ids != roots]


def group_links(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum id in its connected component, as ``root``.

    ``links`` must match `LINKS_SCHEMA`. Root nodes have no row in the result.
    """
    partitioned_links = links.select("node", "root").hint("rebalance", "node")
    return connected_components(
        map_batches(partitioned_links, _contract_links, LINKS_SCHEMA), "node", "root"
    )


def relabel(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``id_col`` with their component roots, as returned by `group_links`."""
    roots = components.select(col("node").alias(id_col), col("root").alias("_root"))
    joined = lookup_join(df, roots, [id_col], "left")
    return joined.withColumn(id_col, coalesce("_root", id_col)).drop("_root")


def _contract_links(batches: Batches) -> Iterator[Columns]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        yield spanning_links(links["node"].to_numpy(), links["root"].to_numpy())
