"""Customer history: a snapshot followed by full-row updates that may be late or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from churnsift.functions.dates import month_label
from churnsift.functions.money import exact_sum
from churnsift.operators.cleaning import fill_constant
from churnsift.operators.duplicates import dedup_keep_first
from churnsift.operators.relational import revise, union_all
from churnsift.operators.timelines import collapse_periods, join_as_of
from churnsift.plans.cleaning import CUSTOMER_FILLS
from churnsift.sources.files import join_path
from churnsift.sources.incremental import SnapshotTable
from churnsift.sources.schemas import CUSTOMER_UPDATES, RAW_CUSTOMERS

# Snapshot rows are treated as versions with a null updated_at and update_id.
VERSION_SCHEMA = StructType(
    [*RAW_CUSTOMERS, CUSTOMER_UPDATES["updated_at"], CUSTOMER_UPDATES["update_id"]]
)
NO_RECORD = "No record"


def latest_versions(versions: DataFrame, *within: str) -> DataFrame:
    """Return the latest version per customer, or per customer and the ``within`` columns.

    Timestamp ties go to the highest update id, so the result is independent of arrival order.
    """
    return dedup_keep_first(versions, ["customer_id", *within], _latest_first_order())


def version_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming versions that become current (``sign`` 1) and those they replace (-1)."""
    sign = col("sign")
    candidates = union_all(
        latest_versions(versions).withColumn("sign", lit(value))
        for versions, value in ((existing, -1), (incoming, 1))
    )
    # Break ties in favour of the existing version, so that redeliveries are ignored.
    row_num = row_number().over(
        Window.partitionBy("customer_id").orderBy(*_latest_first_order(), sign)
    )
    return (
        candidates.withColumn("wins", row_num == 1)
        .filter(col("wins") == (sign == 1))
        .drop("wins")
    )


class CustomerStore:
    """A persistent table of each customer's latest raw version.

    An upsert rewrites only the small ``recent`` table, which holds the customers updated since the
    last `compact`. It neither reads nor writes the base table, ``settled``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.settled = SnapshotTable(
            spark, join_path(folder, "settled"), VERSION_SCHEMA
        )
        self.recent = SnapshotTable(spark, join_path(folder, "recent"), VERSION_SCHEMA)

    def seed(self, raw_customers: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        self.settled.update(lambda _: raw_customers, version=0)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Stale and redelivered versions have no effect."""
        self.recent.update(lambda recent: _upsert_versions(recent, updates))

    def compact(self) -> None:
        """Merge ``recent`` into ``settled`` without changing the result of `read`."""
        self.settled.update(
            lambda settled: _upsert_versions(settled, self.recent.read())
        )
        self.recent.update(lambda recent: recent.filter(lit(False)))

    def read(self) -> DataFrame:
        """Return one row per customer, with the timestamp and id of the update it came from."""
        return _upsert_versions(self.settled.read(), self.recent.read())


def plan_history(raw_customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 plan and churn status history, without gaps or overlaps."""
    versions = _union_versions(raw_customers, latest_versions(updates, "updated_at"))
    return collapse_periods(
        versions, "customer_id", "updated_at", ["plan", "is_churned"]
    )


def revenue_by_plan_at_purchase(
    raw_customers: DataFrame, updates: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute monthly revenue by the customer's plan as of the end of the purchase date."""
    dated_updates = updates.withColumn("txn_date", col("updated_at").cast("date"))
    plans = _union_versions(
        raw_customers, latest_versions(dated_updates, "txn_date")
    ).select("customer_id", "txn_date", "plan")
    daily_purchases = transactions.groupBy("customer_id", "txn_date").agg(
        count("*").alias("n"), exact_sum("amount").alias("spend")
    )
    return (
        join_as_of(daily_purchases, plans, "customer_id", "txn_date", "plan")
        .fillna({"plan": NO_RECORD})
        .groupBy(month_label(col("txn_date")).alias("txn_month"), "plan")
        .agg(
            F.sum("n").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            F.sum("spend").cast("double").alias("revenue"),
        )
    )


def _union_versions(raw_customers: DataFrame, updates: DataFrame) -> DataFrame:
    return fill_constant(
        union_all([raw_customers, updates]), {"plan": CUSTOMER_FILLS["plan"]}
    )


def _upsert_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return revise(existing, updates, ["customer_id"], latest_versions)


def _latest_first_order() -> list[Column]:
    return [desc_nulls_last("updated_at"), desc_nulls_last("update_id")]
