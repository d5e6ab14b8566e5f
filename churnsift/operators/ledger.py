"""Track the keys seen in a large historical load and in subsequent batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnsift.sources.keyed import KeyedTable

HISTORY_BATCH = 0


class KeyIndex:
    """Persistent index of seen keys. A batch reads only the ranges that its own keys fall in.

    ``schema`` defines the key columns and any other columns to store with a batch's new keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.table = KeyedTable(spark, folder, schema, keys)

    def seed(self, history_df: DataFrame) -> None:
        """Seed the index from historical data, which must have one row per key."""
        self.table.write(history_df.select(self.table.keys), HISTORY_BATCH)

    def add(self, candidates_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the candidates with unseen keys. Candidates must be unique by key.

        Only keys from earlier batches count as seen, so replaying a batch is idempotent.
        """
        if not self.table.is_started():
            raise FileNotFoundError(
                f"{self.table.path} holds no history; seed the job first"
            )
        existing_df = self.table.lookup(candidates_df, before=batch_id)
        return self.table.write(
            candidates_df.join(existing_df, self.table.keys, "anti"), batch_id
        )
