"""Recovery drill that checks, on real storage, that an interrupted run is safe to rerun."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from churnsift.functions.money import exact_sum, zero_if_null
from churnsift.operators.relational import union_all
from churnsift.plans.run import full_run, open_run, run_manifest
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.scratch import materialize


class _InjectedFailure(Exception):
    pass


def run_recovery_drill(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    target: str,
    generated_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Inject a failure after the customers table is written, then rerun to completion twice.

    Returns monthly control totals of the stored tables after each completed run, by ``run_no``.
    """
    spark = raw_transactions.sparkSession
    run_pipeline = partial(
        full_run, raw_customers, raw_transactions, target, generated_at, settings
    )

    with suppress(_InjectedFailure):
        run_pipeline(on_stored=_inject_failure)
    if run_manifest(spark, target).is_published():
        raise RuntimeError(f"the interrupted run in {target} is presented as complete")

    run_totals = []
    for run_no in (1, 2):
        run_pipeline()
        monthly = _monthly_control_totals(**open_run(spark, target))
        # Materialize now, because the next run overwrites the source files.
        run_totals.append(materialize(monthly.select(lit(run_no).alias("run_no"), "*")))
    return union_all(run_totals)


def _inject_failure(stored: str) -> None:
    raise _InjectedFailure(f"stopped after storing the {stored}")


def _monthly_control_totals(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute monthly control totals that expose missing or duplicate rows in either table."""
    id_counts = customers.groupBy("customer_id").agg(count("*").alias("copies"))
    return (
        transactions.groupBy("customer_id", "txn_month")
        .agg(count("*").alias("n"), exact_sum("amount").alias("spend"))
        .join(id_counts, "customer_id", "left")
        .groupBy("txn_month")
        .agg(
            F.sum("n").alias("transactions"),
            F.sum("spend").cast("double").alias("revenue"),
            zero_if_null(F.sum(col("n") * col("copies"))).alias("matched_transactions"),
        )
    )
