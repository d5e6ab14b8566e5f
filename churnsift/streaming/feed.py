"""Streaming jobs for a feed that extends the historical data and arrives in ``feed_seq`` order.

Each job is seeded from the history once. Duplicates are detected with an ID lookup table rather
than the streaming state store, which would first have to load every historical ID.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from churnsift.execution import run_concurrently
from churnsift.functions.money import MONEY_TYPE, exact_sum, round_money
from churnsift.operators.ledger import KeyIndex
from churnsift.operators.quantiles import Fences, iqr_fences
from churnsift.operators.relational import union_all
from churnsift.plans.cleaning import (
    fit_transactions,
    kept_customers,
    rejection_reason,
    standardise,
)
from churnsift.plans.feed import FeedValidator, TransactionIdIndex
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.frozen import save_statistics, load_statistics
from churnsift.sources.incremental import AppendTable, seed_once
from churnsift.sources.keyed import KeyedTable
from churnsift.sources.schemas import CLEAN_TRANSACTIONS, TRANSACTION_FEED
from churnsift.streaming.base import SEED_BATCH, StreamJob
from churnsift.streaming.totals import RunningTotals


class QualityCheckStream(StreamJob):
    """Counts data quality issues in the transaction feed by received date."""

    SCHEMA = (
        "received_date date, n_rows bigint, n_null_amount bigint, n_null_product bigint, "
        "n_duplicates bigint, n_negative bigint, n_outliers bigint"
    )

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.ledger = TransactionIdIndex(spark, target)
        self.counts = RunningTotals(
            spark, self.path("counts"), self.SCHEMA, ["received_date"]
        )

    def seed(self, raw_transactions: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Save the historical IDs and the IQR fences for amounts, computed before deduplication."""

        def save_fences() -> None:
            fences = iqr_fences(raw_transactions, "amount", settings.iqr_multiplier)
            save_statistics(self.spark, fences, self.path("fences"))

        steps = [
            save_fences,
            lambda: self.ledger.seed(
                raw_transactions.select("transaction_id").distinct()
            ),
        ]
        seed_once(self.spark, self.target, lambda: run_concurrently(self.spark, steps))

    @cached_property
    def fences(self) -> Fences:
        """The IQR fences saved by `seed`."""
        return load_statistics(self.spark, Fences, self.path("fences"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        amount = col("amount")
        counts = (
            self.ledger.register(batch_df, batch_id)
            .groupBy(col("received_at").cast("date").alias("received_date"))
            .agg(
                count("*").alias("n_rows"),
                count_if(amount.isNull()).alias("n_null_amount"),
                count_if(isnull("product_type")).alias("n_null_product"),
                count_if("is_repeat").alias("n_duplicates"),
                count_if(amount < 0).alias("n_negative"),
                count_if(self.fences.excludes(amount)).alias("n_outliers"),
            )
        )
        self.counts.add(counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class CleaningStream(StreamJob):
    """Routes each row to the clean table or to quarantine.

    The clean table matches the clean schema exactly, so it can be read together with the history.
    Row lineage, and whether each amount was imputed, is recorded in ``admissions``.
    """

    ADMISSIONS_SCHEMA = (
        "feed_seq bigint, transaction_id string, outcome string, amount double, "
        "product_type string, txn_month string"
    )
    QUARANTINE_SCHEMA = StructType(
        [*TRANSACTION_FEED, StructField("outcome", StringType())]
    )

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.gate = FeedValidator(spark, target)
        self.transactions = AppendTable(
            spark, self.path("transactions"), CLEAN_TRANSACTIONS
        )
        self.admissions = AppendTable(
            spark, self.path("admissions"), self.ADMISSIONS_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), self.QUARANTINE_SCHEMA
        )

    def seed(self, raw_transactions: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Save the historical IDs and cleaning thresholds."""

        def seed_state() -> None:
            self.gate.seed(
                fit_transactions(raw_transactions, settings, ["transaction_id"])
            )

        seed_once(self.spark, self.target, seed_state)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = rejection_reason(self.gate.thresholds)
        accepted_outcome = when(isnull("amount"), "imputed").otherwise("clean")
        classified = self.gate.ledger.register(batch_df, batch_id).withColumn(
            "outcome", coalesce(reason, accepted_outcome)
        )
        accepted = self.gate.clean(classified)
        writes = [
            lambda: self.transactions.write(accepted, batch_id),
            lambda: self.admissions.write(accepted, batch_id),
            lambda: self.quarantine.write(
                classified.filter(reason.isNotNull()), batch_id
            ),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        rejected = standardise(self.quarantine.read()).select(
            self.admissions.schema.names
        )
        return self.admissions.read().unionByName(rejected)


class MonthlyTrendStream(StreamJob):
    """Maintains the transaction count, revenue and exact distinct buyer count per month.

    Distinct counts are not additive, so each batch adds only the buyers who are new for the month.
    """

    BUYER = ("txn_month", "customer_id")
    SCHEMA = f"txn_month string, transactions bigint, total_revenue {MONEY_TYPE}, active_customers bigint"

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        buyer_schema = "txn_month string, customer_id string"
        self.gate = FeedValidator(spark, target)
        self.buyers = KeyIndex(spark, self.path("buyers"), buyer_schema, self.BUYER)
        self.months = RunningTotals(
            spark, self.path("months"), self.SCHEMA, ["txn_month"]
        )

    def seed(self, raw_transactions: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Save the historical IDs and thresholds, and initialize totals from the cleaned history."""

        def seed_totals(clean_transactions: DataFrame) -> None:
            self.buyers.seed(clean_transactions.select(*self.BUYER).distinct())
            self._add(clean_transactions, self.buyers.table.read(), SEED_BATCH)

        def seed_state() -> None:
            history = fit_transactions(
                raw_transactions, settings, ["transaction_id", *self.BUYER]
            )
            steps = [
                lambda: self.gate.seed(history),
                lambda: seed_totals(history.clean()),
            ]
            run_concurrently(self.spark, steps)

        seed_once(self.spark, self.target, seed_state)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted = self.gate.admit(batch_df, batch_id)
        self._add(
            accepted,
            self.buyers.add(accepted.select(*self.BUYER).distinct(), batch_id),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.months.read().withColumn(
            "total_revenue", round_money(col("total_revenue"))
        )

    def _add(
        self, transactions: DataFrame, new_buyers: DataFrame, batch_id: int
    ) -> None:
        sales = transactions.groupBy("txn_month").agg(
            count("*").alias("transactions"), exact_sum("amount").alias("total_revenue")
        )
        buyers = new_buyers.withColumn("active_customers", lit(1))
        self.months.add(union_all([sales, buyers]), batch_id)


class CityRevenueStream(StreamJob):
    """Maintains revenue by transaction date and city, and counts late-arriving rows."""

    CITIES_SCHEMA = "customer_id string, city string"
    SCHEMA = (
        f"txn_date date, city string, transactions bigint, revenue {MONEY_TYPE}, "
        "late_transactions bigint"
    )

    def __init__(
        self, spark: SparkSession, target: str, late_after_days: int = 7
    ) -> None:
        super().__init__(spark, target)
        self.late_after_days = late_after_days
        self.gate = FeedValidator(spark, target)
        self.cities = KeyedTable(
            spark, self.path("cities"), self.CITIES_SCHEMA, ["customer_id"]
        )
        self.days = RunningTotals(
            spark, self.path("days"), self.SCHEMA, ["txn_date", "city"]
        )

    def seed(
        self,
        raw_customers: DataFrame,
        raw_transactions: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        """Save the city lookup for valid customers, and the historical IDs and thresholds."""
        steps = [
            lambda: self.cities.write(
                kept_customers(raw_customers, settings), SEED_BATCH
            ),
            lambda: self.gate.seed(
                fit_transactions(raw_transactions, settings, ["transaction_id"])
            ),
        ]
        seed_once(self.spark, self.target, lambda: run_concurrently(self.spark, steps))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_days = datediff(col("received_at").cast("date"), "txn_date")
        purchases = (
            self.gate.admit(batch_df, batch_id)
            .groupBy("customer_id", "txn_date")
            .agg(
                count("*").alias("transactions"),
                exact_sum("amount").alias("revenue"),
                count_if(delay_days > self.late_after_days).alias("late_transactions"),
            )
        )
        self.days.add(
            purchases.join(self.cities.lookup(batch_df), "customer_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read().withColumn("revenue", col("revenue").cast("double"))
