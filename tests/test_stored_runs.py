"""Tests for completed runs: settings, recommendations, refreshes and comparisons."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from churnsift import Settings
from churnsift.jobs import churn, engagement, publishing, quality
from churnsift.jobs.inputs import SettingsConflictError
from churnsift.plans.comparison import compare_runs
from churnsift.plans.run import load_completed_run, open_run
from churnsift.sources.manifest import IncompleteOutputError
from churnsift.sources.scratch import get_checkpoint_dir
from churnsift.sources.tables import MissingColumnError
from tests import datasets
from tests.compare import assert_same_rows, collect_rows

AS_OF = date(2025, 1, 1)
RECEIVED_AT = datetime(2024, 2, 1)
HISTORICAL_TABLES = {
    "raw_customers": datasets.EXAMPLE_CUSTOMERS,
    "raw_transactions": datasets.EXAMPLE_TRANSACTIONS,
}
CSV_LINES = [
    "transaction_id,customer_id,txn_date,amount,product_type,channel",
    "T20,C1,2024-03-01,1,Addon,Web",
    "T30,C20,2024-03-01,7.5,Addon,Web",
    "cut,short",
]
INCREMENTAL_TABLES = {
    "transaction_feed": [
        (1, RECEIVED_AT, "T8", "C1", "2024-01-05", 5.0, "Addon", "Web"),
        (2, RECEIVED_AT, "T20", "C7", "2024-01-05", None, "Addon", "Web"),
        (3, RECEIVED_AT, "T21", "C7", "2024-02-05", 5000.0, "Addon", "Web"),
    ],
    "transaction_lines": [(i, "a.csv", line) for i, line in enumerate(CSV_LINES)],
    "customer_updates": [
        (1, RECEIVED_AT, "C7", "18", "M", "Alder", "2022-01-01", "Basic", 0),
        (2, RECEIVED_AT, "C8", "25", "F", "cedar", "2022-01-01", "Pro", 0),
        (3, RECEIVED_AT, "C5", "91", "F", "Birch", "2023-01-01", "Free", 1),
    ],
    "customer_imports": [
        ("C20", " 40 ", "Alder", "2023-05-05", "Pro", "1", None),
        ("C21", "40", "Alder", "5 May", "Pro", "1", None),
    ],
}


@pytest.fixture(scope="module")
def finished(spark, worked_dir, tmp_path_factory):
    """Run with a non-default as-of date; return the output path and any leaked scratch tables."""
    scratch_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    output_dir = tmp_path_factory.mktemp("run")
    existing_tables = set(scratch_dir.glob("churnsift-*/table-*"))
    publishing.full_run(spark, worked_dir, str(output_dir), Settings(as_of=AS_OF))
    return output_dir, set(scratch_dir.glob("churnsift-*/table-*")) - existing_tables


@pytest.fixture
def run_dir(finished, tmp_path):
    return str(shutil.copytree(finished[0], tmp_path / "run"))


def read_text_output(run_dir):
    return "".join(
        path.read_text("utf-8") for path in sorted(Path(run_dir, "text").glob("*.txt"))
    )


def test_full_run_cleans_up_intermediate_tables(finished):
    assert not finished[1]


@pytest.mark.parametrize("name", ["transaction_id", "ingest_seq", "amount"])
def test_missing_column_is_reported_and_previous_run_is_preserved(
    spark, run_dir, tmp_path, name
):
    data_dir = datasets.write(tmp_path / "data", **HISTORICAL_TABLES)
    path = Path(data_dir, "raw_transactions.parquet")
    pq.write_table(pq.read_table(path).drop_columns(name), tmp_path / "narrow.parquet")
    missing_column_dir = tmp_path / "narrow"
    shutil.copytree(
        data_dir, missing_column_dir, ignore=shutil.ignore_patterns(path.name)
    )
    shutil.copy(tmp_path / "narrow.parquet", missing_column_dir / path.name)
    with pytest.raises(MissingColumnError, match=f"no column {name}"):
        publishing.full_run(spark, str(missing_column_dir), run_dir)
    assert open_run(spark, run_dir)["transactions"].count() == 7
    assert not quality.check_schema(spark, str(missing_column_dir)).isEmpty()


def test_jobs_use_stored_settings_and_reject_conflicts(spark, run_dir):
    features = (
        engagement.customer_features(spark, run_dir)
        .filter("customer_id = 'C1'")
        .first()
    )
    assert (features.tenure_days, features.recency_days) == (1461, 1066)
    conflicting_settings = {
        "as_of": Settings(),
        "kept_ages": Settings(AS_OF, kept_ages=(0, 99)),
    }
    for name, settings in conflicting_settings.items():
        with pytest.raises(SettingsConflictError, match=name):
            churn.churn_by_plan(spark, run_dir, settings)


def test_recommendations_are_stored_with_run_and_cleared_on_rerun(
    spark, run_dir, worked_dir
):
    lines = publishing.report_text(spark, run_dir).collect()
    assert read_text_output(run_dir).splitlines() == [row.line for row in lines]
    assert not spark.read.parquet(f"{run_dir}/tested_recommendations").isEmpty()

    targets = sorted(publishing.recommend_from_run(spark, run_dir).collect())
    assert [row[:-1] for row in targets] == [
        (1, "plan", "Pro", 2, 50.0, 33.3),
        (2, "age_group", "55+", 1, 100.0, 33.3),
        (3, "month", "2022-01", 1, 100.0, 50.0),
        (4, "frequency", "frequent", 2, 50.0, 33.3),
    ]
    assert all(
        row.segment in row.advice and row.advice in read_text_output(run_dir)
        for row in targets
    )
    publishing.full_run(spark, worked_dir, run_dir)
    assert read_text_output(run_dir) == ""


def test_refresh_is_committed_only_on_success(spark, run_dir, worked_dir, tmp_path):
    data_dir = datasets.write(
        tmp_path / "data", **HISTORICAL_TABLES, **INCREMENTAL_TABLES
    )
    metrics = collect_rows(publishing.refresh_run(spark, data_dir, run_dir))
    assert "DUPLICATE transaction_ids: 5 rows" in {row[3] for row in metrics}
    refresh_dir = load_completed_run(spark, run_dir).folder
    for name, status in (("lines", "bad_shape"), ("imports", "bad_date")):
        quarantined_df = spark.read.parquet(f"{refresh_dir}/{name}/quarantine")
        assert [row.status for row in quarantined_df.collect()] == [status]

    bad_feed = [(9, RECEIVED_AT, "T99", "C1", "2024-02-30", 5.0, "Addon", "Web")]
    bad_dir = datasets.write(
        tmp_path / "broken", **HISTORICAL_TABLES, transaction_feed=bad_feed
    )
    with pytest.raises(ValueError, match="Malformed date"):
        publishing.refresh_run(spark, bad_dir, run_dir)
    tables = open_run(spark, run_dir)
    customer_ids = sorted(row.customer_id for row in tables["customers"].collect())
    assert customer_ids == ["C1", "C2", "C20", "C4", "C6", "C7", "C8"]
    new_df = (
        tables["transactions"]
        .filter("txn_month > '2024'")
        .select("transaction_id", "amount")
    )
    assert dict(collect_rows(new_df)) == {"T20": 25.0, "T30": 7.5}

    assert_same_rows(
        collect_rows(publishing.refresh_run(spark, data_dir, run_dir)), metrics
    )
    publishing.full_run(spark, worked_dir, run_dir)
    assert load_completed_run(spark, run_dir).folder == run_dir


def test_large_refresh_does_not_shuffle_unique_transactions(
    spark, run_dir, tmp_path, like_large_tables, monkeypatch, plans
):
    monkeypatch.setattr("churnsift.sources.tables.MIN_ROWS_PER_FILE", 1)
    publishing.refresh_run(
        spark,
        datasets.write(tmp_path / "data", **HISTORICAL_TABLES, **INCREMENTAL_TABLES),
        run_dir,
    )
    shuffle_by_id = "Exchange hashpartitioning(transaction_id"
    [dedup_plan] = [plan for plan in plans if shuffle_by_id in plan]
    assert "BroadcastHashJoin" in dedup_plan.split(shuffle_by_id)[1]
    assert not [plan for plan in plans if "REBALANCE" in plan]
    stored_df = open_run(spark, run_dir)["transactions"]
    new_df = stored_df.filter("txn_month > '2024'").select("transaction_id", "amount")
    assert (stored_df.count(), dict(collect_rows(new_df))) == (
        9,
        {"T20": 25.0, "T30": 7.5},
    )


def test_compare_runs_reports_row_level_differences(spark, run_dir, tmp_path):
    data_dir = datasets.write(
        tmp_path / "data", **HISTORICAL_TABLES, **INCREMENTAL_TABLES
    )
    # Median age drops from 24.95 to 21.45. The outlier threshold shifts but keeps the same amounts.
    assert_same_rows(
        collect_rows(publishing.compare_runs(spark, data_dir)),
        [
            ("customers", "C4", "changed", "age", None, None),
            ("customers", "C6", "changed", "age", None, None),
            ("customers", "C5", "removed", None, None, None),
            ("customers", "C7", "added", None, None, None),
            ("customers", "C8", "changed", "city,plan", None, None),
            ("transactions", "T20", "added", None, None, 25.0),
        ],
    )
    assert compare_runs(spark, run_dir, run_dir).isEmpty()
    with pytest.raises(IncompleteOutputError):
        compare_runs(spark, run_dir, data_dir)
