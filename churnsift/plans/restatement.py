"""Publish monthly metrics and restate them to account for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, isnull

from churnsift.execution import run_concurrently
from churnsift.functions.labels import first_matching_label
from churnsift.functions.money import round_money
from churnsift.operators.cleaning import coerce_numeric
from churnsift.operators.duplicates import dedup_keep_first
from churnsift.operators.relational import union_all
from churnsift.plans.cleaning import FittedTransactions
from churnsift.plans.revenue import monthly_totals
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.incremental import SnapshotTable
from churnsift.sources.scratch import materialize

SCHEMA = (
    "txn_month string, transactions_before bigint, transactions_after bigint, "
    "revenue_before double, revenue_after double, active_customers bigint, change string"
)


def totals_before_and_after(
    history: DataFrame, feed: DataFrame, settings: Settings = DEFAULTS
) -> list[DataFrame]:
    """Compute monthly totals for the history alone, and for history and feed cleaned together.

    History rows sort before feed rows, so deduplication keeps the same history rows in both cases
    and needs only one shuffle. Thresholds are fitted separately, so even months without
    late-arriving rows can change.
    """
    combined = union_all([history, feed])
    order = [asc_nulls_last("ingest_seq"), "feed_seq"]
    deduped = materialize(
        coerce_numeric(
            dedup_keep_first(combined, ["transaction_id"], order), "amount"
        ).select(
            "customer_id", "txn_date", "amount", isnull("feed_seq").alias("is_history")
        )
    )

    def compute_totals(df: DataFrame) -> DataFrame:
        return materialize(monthly_totals(FittedTransactions.of(df, settings).clean()))

    return run_concurrently(
        history.sparkSession,
        [
            lambda: compute_totals(deduped.filter("is_history")),
            lambda: compute_totals(deduped),
        ],
    )


class PublishedTrend:
    """A snapshot table of each month's originally published and current metrics."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = SnapshotTable(spark, folder, SCHEMA)

    def publish(self, totals: DataFrame) -> None:
        """Overwrite the table, using these monthly totals as the new baseline."""
        self.table.update(
            lambda _: _compare_with_published(_select_metrics(totals, "before"), totals)
        )

    def refresh(self, totals: DataFrame) -> None:
        """Upsert all current monthly totals. This operation is idempotent."""
        self.table.update(lambda published: _compare_with_published(published, totals))

    def read(self) -> DataFrame:
        """Return one row per month, with ``change`` set to ``new``, ``restated`` or ``same``."""
        return self.table.read()


def _select_metrics(totals: DataFrame, suffix: str) -> DataFrame:
    return totals.select(
        "txn_month",
        col("transactions").alias(f"transactions_{suffix}"),
        round_money(col("total_revenue")).alias(f"revenue_{suffix}"),
        "active_customers",
    )


def _compare_with_published(published: DataFrame, totals: DataFrame) -> DataFrame:
    has_changed = expr(
        "transactions_before != transactions_after OR revenue_before != revenue_after"
    )
    change = first_matching_label(
        {"new": col("transactions_before") == 0, "restated": has_changed}, "same"
    )
    return (
        published.select("txn_month", "transactions_before", "revenue_before")
        .join(_select_metrics(totals, "after"), "txn_month", "full")
        .fillna(0)
        .withColumn("change", change)
    )
