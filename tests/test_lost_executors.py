"""Results survive the loss of everything that executors hold: cached blocks and shuffle output."""

import pytest
from pyspark.sql import DataFrameWriter

from churnsift.jobs import churn, deliveries, publishing, quality, streams
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark):
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    for rdd_id in context.getPersistentRDDs().keys():
        environment.blockManager().master().removeRdd(rdd_id, True)
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())


@pytest.mark.parametrize(
    "job",
    [
        publishing.export_sorted_ledger,
        churn.churn_by_spend_decile,
        quality.feed_drift,
        deliveries.customer_plan_history,
        streams.stream_dedup_transactions,
        streams.stream_activity_spells,
    ],
)
def test_a_loss_before_every_write_changes_nothing(
    spark, awkward_dir, like_a_cluster, monkeypatch, job
):
    def after_a_loss(write):
        def losing(writer, *args, **options):
            simulate_executor_loss(spark)
            return write(writer, *args, **options)

        return losing

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, after_a_loss(getattr(DataFrameWriter, name))
        )
    result = job(spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward_dir, job.__name__)
