"""Streaming jobs for raw transactions that arrive in ``ingest_seq`` order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, rank

from churnsift.functions.parsing import parse_date
from churnsift.operators.cleaning import coerce_numeric
from churnsift.operators.timelines import merge_intervals
from churnsift.sources.incremental import AppendTable
from churnsift.sources.keyed import KeyedTable
from churnsift.sources.scratch import materialize
from churnsift.streaming.base import StreamJob
from churnsift.streaming.first_copies import (
    filter_first_occurrences,
    mark_first_occurrences,
)


class DedupStream(StreamJob):
    """Deduplicates transactions, regardless of how late the duplicates arrive."""

    SCHEMA = (
        "transaction_id string, ingest_seq bigint, customer_id string, txn_date date, "
        "amount double, product_type string, channel string"
    )

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.transactions = AppendTable(spark, self.path("transactions"), self.SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return mark_first_occurrences(stream, "ingest_seq")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped = coerce_numeric(
            filter_first_occurrences(batch_df, "ingest_seq"), "amount"
        )
        self.transactions.write(
            deduped.withColumn("txn_date", parse_date(col("txn_date"))), batch_id
        )

    def result(self) -> DataFrame:
        return self.transactions.read()


class ActivitySessionStream(StreamJob):
    """Sessionizes each customer's purchases. A session ends once inactivity exceeds ``max_gap_days``.

    Each batch writes all sessions for only the customers it contains, superseding earlier versions.
    ``ended`` depends on the latest purchase across all customers, so it is derived at read time.
    """

    SCHEMA = "customer_id string, first_date date, last_date date, transactions bigint, batch bigint"

    def __init__(
        self, spark: SparkSession, target: str, max_gap_days: int = 30
    ) -> None:
        super().__init__(spark, target)
        self.max_gap_days = max_gap_days
        self.spells = KeyedTable(
            spark, self.path("spells"), self.SCHEMA, ["customer_id"], _current
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases = stream.select(
            "ingest_seq", "transaction_id", "customer_id", "txn_date"
        )
        return mark_first_occurrences(purchases, "ingest_seq").drop("transaction_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_activity = (
            filter_first_occurrences(batch_df, "ingest_seq")
            .groupBy("customer_id", parse_date(col("txn_date")).alias("first_date"))
            .agg(count("*").alias("transactions"))
            .withColumn("last_date", col("first_date"))
        )
        daily_activity = materialize(daily_activity)
        stored_sessions = _current(
            self.spells.lookup(daily_activity, before=batch_id)
        ).drop("batch")
        sessions = merge_intervals(
            stored_sessions.unionByName(daily_activity),
            "customer_id",
            "transactions",
            self.max_gap_days,
        )
        self.spells.write(sessions.withColumn("batch", lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        sessions = self.spells.read()
        latest_date = sessions.agg(F.max("last_date")).first()[0]
        has_ended = datediff(lit(latest_date), "last_date") > self.max_gap_days
        return _current(sessions).drop("batch").withColumn("ended", has_ended)


def _current(spells: DataFrame) -> DataFrame:
    """Return each customer's sessions from the latest batch that included that customer."""
    latest_batch_window = Window.partitionBy("customer_id").orderBy(desc("batch"))
    return (
        spells.withColumn("rank", rank().over(latest_batch_window))
        .filter("rank = 1")
        .drop("rank")
    )
