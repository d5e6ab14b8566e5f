"""Streams and merges give the same result however input is cut, and whenever they fail."""

import shutil
from itertools import count

import pytest

from churnsift.jobs import deliveries, inputs, streams
from churnsift.jobs.catalog import get_module_jobs
from churnsift.operators.deliveries import split_into_batches
from churnsift.operators.relational import union_all
from churnsift.plans.customer_versions import CustomerStore
from churnsift.plans.feed import TransactionStore
from churnsift.plans.restatement import PublishedTrend, totals_before_and_after
from churnsift.sources import incremental, keyed
from churnsift.sources.schemas import RAW_TRANSACTIONS
from churnsift.sources.tables import create_literal_df
from churnsift.streaming.base import STATE_STORE_DEFAULTS, StreamJob, read_stream
from churnsift.streaming.customers import PlanChurnStream, PurchaseAfterChurnStream
from churnsift.streaming.transactions import ActivitySessionStream, DedupStream
from tests import datasets
from tests.compare import assert_matches_sql

pytestmark = pytest.mark.slow

INCREMENTAL_JOBS = [
    *get_module_jobs(streams).values(),
    deliveries.merge_transaction_feed,
    deliveries.upsert_customers,
]


def split_input_table(spark, data_dir, table):
    return split_into_batches(
        inputs.read(spark, data_dir, table), streams.ARRIVAL_ORDER_COLUMNS[table]
    )


def deliver_and_read_stream(part, inbox):
    part.write.mode("append").parquet(str(inbox))
    return read_stream(part.sparkSession, str(inbox), part.schema)


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_one_delivery_gives_the_same_result_as_several(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir, deliveries=1), awkward_dir, job.__name__)


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_crashes_around_commits_lose_and_repeat_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    """Every table write crashes once, by turns just before and just after it is marked complete."""
    touch = incremental.touch
    crashed = set()
    turns = count()

    def crash_once(session, marker):
        if marker in crashed or "inbox" in marker:
            return touch(session, marker)
        crashed.add(marker)
        if next(turns) % 2:
            touch(session, marker)
        raise OSError("simulated crash")

    for module in (incremental, keyed):
        monkeypatch.setattr(module, "touch", crash_once)
    result = None
    while result is None:
        try:
            result = job(spark, awkward_dir, str(tmp_path), deliveries=2)
        except Exception as error:
            assert "simulated crash" in str(error)
            if len(crashed) >= 12:
                monkeypatch.undo()
    assert len(crashed) >= 2
    assert_matches_sql(result, awkward_dir, job.__name__)


@pytest.mark.parametrize("job", get_module_jobs(streams).values())
def test_rows_added_after_an_interrupted_or_a_finished_backfill_count(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    backfill = streams.backfill
    start = StreamJob.start

    def over_the_first(thirds):
        def shortened(stream_job, logs, deliveries):
            logs = {
                n: union_all(split_into_batches(log, n)[:thirds])
                for n, log in logs.items()
            }
            return backfill(stream_job, logs, deliveries)

        monkeypatch.setattr(streams, "backfill", shortened)

    over_the_first(1)
    monkeypatch.setattr(StreamJob, "start", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job(spark, awkward_dir, str(tmp_path), deliveries=2)
    monkeypatch.setattr(StreamJob, "start", start)
    for thirds in (2, 3):
        over_the_first(thirds)
        result = job(spark, awkward_dir, str(tmp_path), deliveries=1)
    assert_matches_sql(result, awkward_dir, job.__name__)


def test_a_batch_stores_only_its_own_customers_spells_and_none_may_slip_in_behind(
    spark, tmp_path
):
    def spells(rows):
        log = create_literal_df(spark, rows, RAW_TRANSACTIONS)
        result = streams.backfill(job, {"ingest_seq": log}, deliveries=1)
        return {
            (row.customer_id, str(row.first_date)): row.ended
            for row in result.collect()
        }

    job = ActivitySessionStream(spark, str(tmp_path))
    history = datasets.EXAMPLE_TRANSACTIONS
    assert not spells(history)["C5", "2023-12-31"]
    before = set(job.spells.read().inputFiles())
    ended = spells([*history, (20, "T20", "C4", "2024-03-01", 1.0, "Addon", "Web")])
    assert [spell for spell in ended if not ended[spell]] == [("C4", "2024-03-01")]
    after = set(job.spells.read().inputFiles())
    assert before < after
    assert {
        row.customer_id for row in spark.read.parquet(*after - before).collect()
    } == {"C4"}
    with pytest.raises(ValueError, match="below ingest_seq 20"):
        spells([(15, "T15", "C4", "2024-03-01", 1.0, "Addon", "Web")])


def test_a_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    first, *later = (
        part.coalesce(1)
        for part in split_input_table(spark, awkward_dir, "raw_transactions")
    )
    job = DedupStream(spark, str(tmp_path / "job"))
    query = job.start(
        deliver_and_read_stream(first, tmp_path / "inbox"), processingTime="0 seconds"
    )
    try:
        for part in later:
            deliver_and_read_stream(part, tmp_path / "inbox")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), awkward_dir, "stream_dedup_transactions")
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_a_delivery_sent_again_adds_nothing(spark, awkward_dir, tmp_path):
    job = DedupStream(spark, str(tmp_path / "job"))
    for _ in range(2):
        raw = inputs.read(spark, awkward_dir, "raw_transactions")
        job.start(deliver_and_read_stream(raw, tmp_path / "inbox")).awaitTermination()
    assert_matches_sql(job.result(), awkward_dir, "stream_dedup_transactions")


def test_tables_without_their_checkpoint_are_not_continued(spark, worked_dir, tmp_path):
    streams.stream_dedup_transactions(
        spark, worked_dir, str(tmp_path / "job"), deliveries=1
    )
    without_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "job", tmp_path / "copy", ignore=without_checkpoint)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        streams.stream_dedup_transactions(
            spark, worked_dir, str(tmp_path / "copy"), deliveries=1
        )


def test_updates_may_arrive_newest_first(spark, awkward_dir, tmp_path):
    raw_customers = inputs.read(spark, awkward_dir, "raw_customers")
    job = PlanChurnStream(spark, str(tmp_path / "job"))
    store = CustomerStore(spark, str(tmp_path / "store"))
    job.seed(raw_customers)
    store.seed(raw_customers)
    parts = split_input_table(spark, awkward_dir, "customer_updates")
    for part in [*reversed(parts), parts[-1]]:
        job.start(deliver_and_read_stream(part, tmp_path / "inbox")).awaitTermination()
        store.upsert(part)
    assert_matches_sql(job.result(), awkward_dir, "stream_churn_by_plan")
    assert_matches_sql(store.read(), awkward_dir, "upsert_customers")


@pytest.mark.parametrize("early", ["transaction_feed", "customer_updates"])
def test_either_stream_of_a_match_may_be_far_ahead(spark, awkward_dir, tmp_path, early):
    parts = {
        "transaction_feed": split_input_table(spark, awkward_dir, "transaction_feed"),
        "customer_updates": split_input_table(spark, awkward_dir, "customer_updates")[
            ::-1
        ],
    }
    parts["customer_updates"].append(parts["customer_updates"][0])
    sources = [
        deliver_and_read_stream(own[0].limit(0), tmp_path / table)
        for table, own in parts.items()
    ]
    job = PurchaseAfterChurnStream(spark, str(tmp_path / "job"))
    for table in sorted(parts, key=lambda name: name != early):
        for part in parts[table]:
            deliver_and_read_stream(part, tmp_path / table)
            job.start(*sources).awaitTermination()
    assert_matches_sql(job.result(), awkward_dir, "stream_purchases_after_churn")


def test_a_reopened_store_keeps_its_thresholds_and_files(
    spark, awkward_dir, worked_dir, tmp_path
):
    TransactionStore(spark, str(tmp_path)).seed(
        inputs.read(spark, awkward_dir, "raw_transactions")
    )
    store = TransactionStore(spark, str(tmp_path))
    history_files = set(store.read().inputFiles())
    store.seed(inputs.read(spark, worked_dir, "raw_transactions"))
    parts = split_input_table(spark, awkward_dir, "transaction_feed")
    for part in [*parts, parts[0]]:
        store.merge(part)
    assert history_files < set(store.read().inputFiles())
    assert_matches_sql(store.read(), awkward_dir, "merge_transaction_feed")


def test_a_store_must_be_seeded_before_merging(spark, awkward_dir, tmp_path):
    feed = inputs.read(spark, awkward_dir, "transaction_feed")
    with pytest.raises(RuntimeError, match="seed"):
        TransactionStore(spark, str(tmp_path)).merge(feed)


def test_a_repeated_refresh_leaves_the_same_trend(spark, awkward_dir, tmp_path):
    tables = [
        inputs.read(spark, awkward_dir, t)
        for t in ("raw_transactions", "transaction_feed")
    ]
    before, after = totals_before_and_after(*tables)
    trend = PublishedTrend(spark, str(tmp_path))
    trend.publish(before)
    assert {row.change for row in trend.read().collect()} == {"same"}
    for _ in range(2):
        trend.refresh(after)
        assert_matches_sql(trend.read(), awkward_dir, "restate_monthly_trend")
