"""Streaming jobs for customer updates, which may arrive out of order or be duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, make_dt_interval

from churnsift.execution import run_concurrently
from churnsift.functions.money import rate_pct
from churnsift.functions.parsing import to_text
from churnsift.operators.relational import union_all
from churnsift.operators.timelines import join_within_window
from churnsift.plans.cleaning import kept_customers
from churnsift.plans.customer_versions import (
    VERSION_SCHEMA,
    latest_versions,
    version_changes,
)
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.incremental import AppendTable, seed_once
from churnsift.sources.keyed import KeyedTable
from churnsift.sources.scratch import materialize
from churnsift.streaming.base import SEED_BATCH, StreamJob
from churnsift.streaming.first_copies import (
    filter_first_occurrences,
    mark_first_occurrences,
)
from churnsift.streaming.totals import RunningTotals


class PlanChurnStream(StreamJob):
    """Maintains churn metrics per plan as customers change plan, churn and reactivate.

    Each micro-batch looks up the stored versions of its customers, upserts the newer versions,
    and applies the resulting deltas to the running totals.
    """

    SCHEMA = "plan string, total_customers bigint, churned bigint"

    def __init__(
        self, spark: SparkSession, target: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, target)
        self.settings = settings
        self.versions = KeyedTable(
            spark,
            self.path("versions"),
            VERSION_SCHEMA,
            ["customer_id"],
            latest_versions,
        )
        self.plans = RunningTotals(spark, self.path("plans"), self.SCHEMA, ["plan"])

    def seed(self, raw_customers: DataFrame) -> None:
        """Initialize state from the customer snapshot."""
        steps = [
            lambda: self.versions.write(raw_customers, SEED_BATCH),
            lambda: self._count(raw_customers.withColumn("sign", lit(1)), SEED_BATCH),
        ]
        seed_once(self.spark, self.target, lambda: run_concurrently(self.spark, steps))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.versions.is_started():
            raise FileNotFoundError(
                f"{self.target} holds no customers; seed the job first"
            )
        changes = materialize(
            version_changes(self.versions.lookup(batch_df, before=batch_id), batch_df)
        )
        steps = [
            lambda: self.versions.write(changes.filter("sign = 1"), batch_id),
            lambda: self._count(changes, batch_id),
        ]
        run_concurrently(self.spark, steps)

    def result(self) -> DataFrame:
        churn_rate = rate_pct(col("churned"), col("total_customers"))
        return (
            self.plans.read()
            .filter("total_customers > 0")
            .withColumn("churn_rate_pct", churn_rate)
        )

    def _count(self, changes: DataFrame, batch_id: int) -> None:
        sign = col("sign")
        deltas = kept_customers(changes, self.settings).select(
            "plan",
            sign.alias("total_customers"),
            (sign * col("is_churned")).alias("churned"),
        )
        self.plans.add(deltas, batch_id)


class PurchaseAfterChurnStream(StreamJob):
    """Joins each transaction to its customer's churn reports within a lookback window.

    Takes two input streams: the transaction feed, in ``feed_seq`` order, and the customer
    updates. Both sides are stored, and a match is emitted in the batch where its second row arrives.
    """

    PURCHASES_SCHEMA = (
        "transaction_id string, customer_id string, received_at timestamp_ntz"
    )
    REPORTS_SCHEMA = "update_id bigint, customer_id string, updated_at timestamp_ntz"
    SCHEMA = f"transaction_id string, {REPORTS_SCHEMA}, received_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, target: str, within: timedelta = timedelta(hours=168)
    ) -> None:
        super().__init__(spark, target)
        self.within = within
        self.purchases = AppendTable(
            spark, self.path("purchases"), self.PURCHASES_SCHEMA
        )
        self.reports = AppendTable(
            spark, self.path("churn_reports"), self.REPORTS_SCHEMA
        )
        self.matches = AppendTable(spark, self.path("matches"), self.SCHEMA)

    def prepare(self, feed: DataFrame, updates: DataFrame) -> DataFrame:
        purchases = feed.select("feed_seq", *self.purchases.schema.names)
        reports = updates.filter("is_churned = 1").select(self.reports.schema.names)
        return union_all([mark_first_occurrences(purchases, "feed_seq"), reports])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_purchases, stored_reports = self._in_reach(batch_df, batch_id)
        reports = (
            batch_df.dropna(subset="update_id")
            .select(self.reports.schema.names)
            .distinct()
        )
        writes = [
            lambda: self.purchases.write(
                filter_first_occurrences(batch_df, "feed_seq"), batch_id
            ),
            lambda: self.reports.write(
                reports.join(stored_reports, "update_id", "anti"), batch_id
            ),
        ]
        new_purchases, new_reports = run_concurrently(self.spark, writes)
        joins = [
            lambda: self._match(
                new_purchases, union_all([stored_reports, new_reports])
            ),
            lambda: self._match(stored_purchases, new_reports),
        ]
        self.matches.write(union_all(run_concurrently(self.spark, joins)), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _in_reach(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored purchases and reports recent enough to match or duplicate a batch row.

        The lower bounds come from the batch itself, so old files are skipped without losing late data.
        """
        min_report_time = F.min("updated_at")
        lookback = make_dt_interval(secs=lit(self.within.total_seconds()))
        lower_bounds = [
            min_report_time,
            least(min_report_time, F.min("received_at") - lookback),
        ]
        # Collect the bounds as strings, because a datetime literal would pick up a time zone.
        purchases_from, reports_from = (
            lit(bound).cast("timestamp_ntz")
            for bound in batch_df.agg(*map(to_text, lower_bounds)).first()
        )
        return (
            self.purchases.read(before=batch_id).filter(
                col("received_at") >= purchases_from
            ),
            self.reports.read(before=batch_id).filter(
                col("updated_at") >= reports_from
            ),
        )

    def _match(self, purchases: DataFrame, reports: DataFrame) -> DataFrame:
        return join_within_window(
            purchases,
            reports,
            key="customer_id",
            event_time="received_at",
            cause_time="updated_at",
            within=self.within,
            event_id="transaction_id",
        )
