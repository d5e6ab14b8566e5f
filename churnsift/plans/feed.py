"""Incremental transaction batches, cleaned with thresholds fitted on historical data.

Batches arrive in order of their unique ``feed_seq``. Deduplication keeps the first occurrence of
each id, even if that occurrence is then rejected.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from churnsift.execution import run_concurrently
from churnsift.operators.cleaning import Thresholds, coerce_numeric
from churnsift.operators.duplicates import dedup_keep_first, flag_duplicates
from churnsift.operators.ledger import HISTORY_BATCH, KeyIndex
from churnsift.plans.cleaning import FittedTransactions, fit_transactions
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.files import join_path
from churnsift.sources.frozen import save_statistics, load_statistics
from churnsift.sources.incremental import AppendTable, seed_once
from churnsift.sources.schemas import CLEAN_TRANSACTIONS
from churnsift.sources.scratch import intermediates

STORE_SCHEMA = StructType([*CLEAN_TRANSACTIONS, StructField("origin", StringType())])


def clean_feed(
    raw: DataFrame, feed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the whole feed as a single batch, without persisting state."""
    return clean_new_feed_rows(
        fit_transactions(raw, settings, ["transaction_id"]), feed
    )


def clean_new_feed_rows(history: FittedTransactions, feed: DataFrame) -> DataFrame:
    """Deduplicate and clean feed rows not in ``history``, which must include transaction ids."""
    deduplicated = dedup_keep_first(feed, ["transaction_id"], ["feed_seq"])
    new_rows = deduplicated.join(history.first_copies, "transaction_id", "anti")
    return FittedTransactions(new_rows, history.thresholds).clean()


class TransactionIdIndex(KeyIndex):
    """Persistent index of all transaction ids seen so far."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "transaction_id string, feed_seq bigint"
        super().__init__(
            spark, join_path(folder, "seen_ids"), schema, ["transaction_id"]
        )

    def register(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's new ids and return its rows with an ``is_repeat`` duplicate flag."""
        first_seen = batch_df.groupBy("transaction_id").agg(
            F.min("feed_seq").alias("feed_seq")
        )
        return coerce_numeric(
            flag_duplicates(batch_df, self.add(first_seen, batch_id), "feed_seq"),
            "amount",
        )


class FeedValidator:
    """Validates incoming batches against the stored ids and frozen thresholds."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.ledger = TransactionIdIndex(spark, folder)
        self._thresholds_path = join_path(folder, "thresholds")

    def seed(self, history: FittedTransactions) -> None:
        """Persist the historical ids and thresholds."""
        self.ledger.seed(history.first_copies)
        save_statistics(self.spark, history.thresholds, self._thresholds_path)

    @cached_property
    def thresholds(self) -> Thresholds:
        """The thresholds persisted by `seed`."""
        return load_statistics(self.spark, Thresholds, self._thresholds_path)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Register a batch and return its valid rows, cleaned."""
        return self.clean(self.ledger.register(batch_df, batch_id))

    def clean(self, registered: DataFrame) -> DataFrame:
        """Deduplicate and clean a batch that is already registered in the id index."""
        return FittedTransactions(
            registered.filter("NOT is_repeat"), self.thresholds
        ).clean()


class TransactionStore:
    """Append-only store of clean transactions. Merges never read or rewrite existing rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.gate = FeedValidator(spark, folder)
        self.table = AppendTable(
            spark, join_path(folder, "transactions"), STORE_SCHEMA, ["txn_month"]
        )

    def seed(self, raw: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Persist the cleaned history with its ids and thresholds, unless already seeded."""

        def store_history() -> None:
            history = fit_transactions(raw, settings)
            rows = history.clean().withColumn("origin", lit("history"))
            tasks = [
                lambda: self.gate.seed(history),
                lambda: self.table.write(rows, HISTORY_BATCH),
            ]
            run_concurrently(self.spark, tasks)

        seed_once(self.spark, self.folder, store_history)

    def merge(self, batch_df: DataFrame) -> None:
        """Append a batch's accepted rows. Idempotent across replays and retries after failure."""
        batch_ids = self.table.batches()
        if not batch_ids:
            raise RuntimeError(
                f"seed the store in {self.folder} before merging into it"
            )
        # The rows are written last, so the batch id of an interrupted merge is reused.
        batch_id = batch_ids[-1] + 1
        with intermediates(self.spark):
            accepted = self.gate.admit(batch_df, batch_id)
            self.table.write(accepted.withColumn("origin", lit("feed")), batch_id)

    def read(self) -> DataFrame:
        """Return all clean transactions, each with its ``origin``: ``history`` or ``feed``."""
        return self.table.read()
