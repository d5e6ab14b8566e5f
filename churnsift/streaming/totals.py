"""Running totals backed by a snapshot table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnsift.operators.relational import union_all
from churnsift.sources.incremental import SnapshotTable


class RunningTotals:
    """Maintains running sums per key, applying each batch exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.table = SnapshotTable(spark, path, schema)
        self.keys = keys

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add deltas containing the keys and any of the metric columns. Values may be negative."""
        metric_cols = [
            name for name in self.table.schema.names if name not in self.keys
        ]
        sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
        self.table.update(
            lambda totals: union_all([totals, deltas])
            .groupBy(*self.keys)
            .agg(*sum_exprs),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the totals across all completed batches."""
        return self.table.read()
