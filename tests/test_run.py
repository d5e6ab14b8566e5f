"""End-to-end tests for pipeline outputs, reruns and recovery from interrupted runs."""

import csv
import shutil
from datetime import date, datetime

import pytest

from churnsift.jobs import (
    churn,
    cleaning,
    deliveries,
    engagement,
    inputs,
    publishing,
    revenue,
)
from churnsift.plans.report import SECTIONS, open_report, report_manifest
from churnsift.plans.run import full_run, open_run
from churnsift.sources.manifest import IncompleteOutputError
from churnsift.sources.schemas import (
    CUSTOMER_IMPORTS,
    RAW_TRANSACTIONS,
    TYPED_CUSTOMERS,
)
from tests import datasets
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_records,
    fetch_sql_result,
)

NOON = datetime(2024, 1, 2, 12)


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "valueless_dir", "empty_dir"]
)
def test_manifest_matches_stored_outputs(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    manifest_df = publishing.full_run(spark, data_dir, str(tmp_path), generated_at=NOON)
    assert_matches_sql(manifest_df.drop("location"), data_dir, "run_totals")
    for output in manifest_df.collect():
        columns, expected = fetch_sql_result(data_dir, output.output_name)
        actual = (
            collect_rows(spark.read.parquet(output.location).select(columns))
            if expected
            else []
        )
        assert_same_rows(actual, expected)
    sections = sorted(
        collect_rows(report_manifest(spark, str(tmp_path / "report")).read())
    )
    assert sections == [(n, s.title, s.name, NOON) for n, s in enumerate(SECTIONS, 1)]


def test_rerun_fully_overwrites_previous_run(
    spark, awkward_dir, worked_dir, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    publishing.full_run(spark, awkward_dir, str(tmp_path))
    manifest_df = publishing.full_run(spark, worked_dir, str(tmp_path))
    assert_matches_sql(manifest_df.drop("location"), worked_dir, "run_totals")


def test_failed_run_is_incomplete_until_rerun(spark, worked_dir, tmp_path):
    output_dir = tmp_path / "run"
    with pytest.raises(IncompleteOutputError):
        open_run(spark, str(output_dir))
    publishing.full_run(spark, worked_dir, str(output_dir))
    table_dir = output_dir / "tables" / "transactions"
    stale_partition = shutil.copytree(
        table_dir / "txn_month=2022-01", tmp_path / "debris"
    )

    malformed_row = (13, "T13", "C1", "2022-02-30", 10.0, "Addon", "Web")
    malformed_dir = datasets.write(
        tmp_path / "broken",
        raw_customers=datasets.EXAMPLE_CUSTOMERS[:2],
        raw_transactions=[*datasets.EXAMPLE_TRANSACTIONS, malformed_row],
    )
    with pytest.raises(Exception, match="Malformed date"):
        publishing.full_run(spark, malformed_dir, str(output_dir))
    # Simulate the partial output left by a process killed mid-write.
    shutil.copytree(stale_partition, table_dir / "txn_month=1999-01")
    shutil.copytree(
        stale_partition, table_dir / "_temporary" / "0" / "task_0" / "txn_month=1999-02"
    )
    with pytest.raises(IncompleteOutputError):
        open_run(spark, str(output_dir))

    publishing.full_run(spark, worked_dir, str(output_dir))
    for name, stored_df in open_run(spark, str(output_dir)).items():
        assert_matches_sql(stored_df, worked_dir, f"clean_{name}")


def test_run_interrupted_after_customers_does_not_scan_transactions(
    spark, worked_dir, tmp_path, plans
):
    def interrupt(output_name):
        raise InterruptedError(output_name)

    with pytest.raises(InterruptedError, match="customers"):
        full_run(
            *inputs.read_raw_tables(spark, worked_dir),
            str(tmp_path),
            NOON,
            on_stored=interrupt,
        )
    assert plans and not [plan for plan in plans if "transaction_id" in plan]


def test_analyses_reuse_clean_tables_from_completed_run(spark, awkward_dir, tmp_path):
    publishing.full_run(spark, awkward_dir, str(tmp_path))
    for job in (
        churn.churn_cube,
        revenue.join_transactions,
        engagement.customer_features,
    ):
        assert_matches_sql(job(spark, str(tmp_path)), awkward_dir, job.__name__)


def test_text_report_is_written_in_order(spark, worked_dir, like_a_cluster, tmp_path):
    lines = publishing.report_text(
        spark, worked_dir, str(tmp_path), generated_at=NOON
    ).collect()
    text = "".join(
        path.read_text("utf-8") for path in sorted((tmp_path / "text").glob("*.txt"))
    )
    assert text.splitlines() == [row.line for row in lines]

    header, *tables, recommendations = (
        block.splitlines() for block in text.split("\n\n")
    )
    assert header[1] == "Generated 2024-01-02 12:00:00"
    assert [table[0] for table in tables] == [section.title for section in SECTIONS]
    assert tables[0][-1] == "NEGATIVE amounts: 1 rows"
    assert [line.split() for line in tables[3][2:]] == [
        ["status", "customers", "avg_txn_amount", "total_spend"],
        ["Retained", "2", "18.33", "55.00"],
        ["Churned", "2", "26.67", "80.01"],
    ]
    assert len({len(line) for table in tables[1:] for line in table[1:]}) == 1
    assert recommendations[2].startswith("1. Customers")


def test_empty_sections_are_published(spark, empty_dir, tmp_path):
    assert publishing.publish_report(spark, empty_dir, str(tmp_path)).isEmpty()
    report = open_report(spark, str(tmp_path))
    assert list(report) == [section.name for section in SECTIONS]
    assert all(df.isEmpty() for df in report.values())


@pytest.mark.parametrize(
    "job",
    [
        publishing.store_clean_tables,
        publishing.publish_report,
        publishing.export_sorted_ledger,
        cleaning.quarantine_rejected_rows,
        engagement.customer_features,
        deliveries.load_transaction_files,
        deliveries.customer_plan_history,
        deliveries.restate_monthly_trend,
    ],
)
def test_jobs_overwrite_previous_outputs(spark, awkward_dir, worked_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, worked_dir, str(tmp_path)), worked_dir, job.__name__)


def test_sql_arguments_are_bound_as_parameters(spark, worked_dir):
    def count_customers(city):
        statement = "SELECT count(*) FROM customers WHERE city = :city"
        query = {"statement": statement, "arguments": {"city": city}}
        return publishing.run_sql(spark, worked_dir, **query).first()[0]

    assert count_customers("Alder") == 2
    # A synthetic SQL injection payload, which must be treated as a literal.
    assert count_customers("' OR '' = '") == 0


def test_exported_ledger_is_sorted_for_external_csv_reader(
    spark, awkward_dir, like_a_cluster, tmp_path
):
    publishing.export_sorted_ledger(spark, awkward_dir, str(tmp_path))
    files, records = sorted((tmp_path / "ledger").glob("*.csv")), []
    for path in files:
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    numeric_fields = [
        {"position": int(r["position"]), "amount": float(r["amount"])} for r in records
    ]
    expected = sorted(fetch_sql_records(awkward_dir, "export_sorted_ledger"))
    assert len(files) > 1
    assert [r | n for r, n in zip(records, numeric_fields)] == [
        row._asdict() for row in expected
    ]


def test_quarantined_rows_retain_all_columns(spark, worked_dir, tmp_path):
    cleaning.quarantine_rejected_rows(spark, worked_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "transactions"))
    reasons = {7: "negative_amount", 8: "above_fence"} | dict.fromkeys(
        [10, 11, 12], "duplicate"
    )
    expected = [
        (*datasets.EXAMPLE_TRANSACTIONS[seq - 1], reason)
        for seq, reason in reasons.items()
    ]
    assert quarantine_df.columns == [*RAW_TRANSACTIONS.names, "reason"]
    assert_same_rows(collect_rows(quarantine_df), expected)


def test_malformed_lines_retain_raw_text_and_source_file(spark, awkward_dir, tmp_path):
    deliveries.load_transaction_files(spark, awkward_dir, str(tmp_path))
    statuses = {
        row.line_id: row.status
        for row in fetch_sql_records(awkward_dir, "load_transaction_files")
    }
    lines = datasets.make_edge_case_tables()["transaction_lines"]
    expected = [
        (*line, statuses[line[0]])
        for line in lines
        if statuses.get(line[0], "ok") != "ok"
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))), expected
    )


def test_import_deduplicates_new_customers_and_quarantines_raw_rejects(spark, tmp_path):
    imports = {
        ("N1", "30", "Alder", "2022-01-05", "Pro", "0", None): "new",
        (" N1 ", "3e1", "Alder ", "2022-01-05", "Pro", " 0", "again"): "new",
        ("N1", "31", "Alder", "5 Jan", "Pro", "0", None): "bad_date",
        ("N2", "30", "Alder", "2022-01-05", "Pro", "0", None): "conflict",
        ("N2", "30", None, "2022-01-05", "Pro", "0", None): "conflict",
        ("N3", "30", "Alder", "2022-01-05", "Pro", "yes", None): "bad_flag",
        (" ", "30", "Alder", "never", "Pro", "0", None): "missing_id",
        ("C1", "30", "Alder", "2022-01-05", "Pro", "0", None): "known",
    }
    data_dir = datasets.write(
        tmp_path / "data",
        raw_customers=datasets.EXAMPLE_CUSTOMERS,
        customer_imports=imports,
    )
    result_df = deliveries.load_customer_imports(spark, data_dir, str(tmp_path))
    assert sorted(row.status for row in result_df.collect()) == sorted(imports.values())

    new_df = spark.read.parquet(str(tmp_path / "customers"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert new_df.schema == TYPED_CUSTOMERS
    assert collect_rows(new_df) == [
        ("N1", 30.0, None, "Alder", date(2022, 1, 5), "Pro", 0)
    ]
    assert quarantine_df.columns == [*CUSTOMER_IMPORTS.names, "status"]
    expected = [
        (*row, status)
        for row, status in imports.items()
        if status not in ("new", "known")
    ]
    assert_same_rows(collect_rows(quarantine_df), expected)
