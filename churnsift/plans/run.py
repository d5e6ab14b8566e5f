"""The end-to-end pipeline: validate, clean, store, analyse and publish.

A run writes the following layout to its target folder::

    tables/customers, tables/transactions    the cleaned tables
    cleaning_audit                           counts of rows removed and kept by cleaning
    report/<section>, report/manifest        findings and analyses, with the run's timestamp
    _run.json                                the run's settings and fitted thresholds
    manifest                                 every output with its row count and control total

The manifest is invalidated first and published last. An interrupted run therefore leaves the
target marked as incomplete, and a rerun overwrites every output without any cleanup.

Downstream jobs may add recommendations and a text report. Refreshes write the same layout,
alternating between the `REFRESH_FOLDERS`; `load_completed_run` resolves the current one.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from churnsift.execution import run_concurrently
from churnsift.functions.money import sum_or_zero
from churnsift.operators.cleaning import Thresholds
from churnsift.operators.relational import union_all
from churnsift.plans import warehouse
from churnsift.plans.cleaning import clean_customers, cleaning_audit, fit_transactions
from churnsift.plans.quality import quality_report
from churnsift.plans.report import publish_report, build_report_tables
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.files import join_path, exists, read_text, write_text
from churnsift.sources.manifest import Manifest
from churnsift.sources.scratch import intermediates
from churnsift.sources.tables import create_literal_df, write_table

logger = logging.getLogger(__name__)

MANIFEST_SCHEMA = "position int, output_name string, n_rows bigint, control_total double, location string"
TABLES_FOLDER = "tables"
REPORT_FOLDER = "report"
AUDIT_FOLDER = "cleaning_audit"
RUN_METADATA_FILE = "_run.json"
TEXT_FOLDER = "text"
TARGETS_FOLDER = "recommendations"
FINDINGS_FOLDER = "tested_recommendations"
REFRESH_FOLDERS = ("refresh_a", "refresh_b")
# Effectively unlimited: more months than the supported date range contains.
ALL_MONTHS = 120_000


class Output(NamedTuple):
    """A run output: its name, path within the target, and column summed as its control total."""

    name: str
    path: str
    control_column: str


OUTPUTS = (
    Output("quality_report", f"{REPORT_FOLDER}/quality_report", "n_rows"),
    Output("clean_customers", f"{TABLES_FOLDER}/customers", "age"),
    Output("clean_transactions", f"{TABLES_FOLDER}/transactions", "amount"),
    Output("cleaning_audit", AUDIT_FOLDER, "duplicates_removed"),
    Output("churn_by_plan", f"{REPORT_FOLDER}/churn_by_plan", "churned"),
    Output("churn_by_age_group", f"{REPORT_FOLDER}/churn_by_age_group", "customers"),
    Output(
        "spend_by_churn_status", f"{REPORT_FOLDER}/spend_by_churn_status", "total_spend"
    ),
    Output("monthly_trend", f"{REPORT_FOLDER}/monthly_trend", "total_revenue"),
    Output("revenue_by_city", f"{REPORT_FOLDER}/revenue_by_city", "total_revenue"),
)


@dataclass(frozen=True)
class Run:
    """Metadata for a completed run: its output folder, settings and thresholds.

    A full run and all its ``refreshes`` share a ``lineage`` ID.
    """

    folder: str
    settings: Settings
    thresholds: Thresholds
    lineage: str
    refreshes: int


def full_run(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    target: str,
    generated_at: datetime,
    settings: Settings = DEFAULTS,
    on_stored: Callable[[str], None] = partial(logger.info, "Stored %s"),
    refreshing: Run | None = None,
) -> DataFrame:
    """Run the full pipeline, write its outputs to ``target`` and return the manifest.

    Quality findings neither fail the run nor affect cleaning; a malformed date does fail it.
    ``on_stored`` is called after each of ``customers``, ``transactions`` and ``report`` is written.
    If ``refreshing`` is given, that run's thresholds are reused and the trend covers all months.
    """
    spark = raw_transactions.sparkSession
    raw_tables = (raw_customers, raw_transactions)
    manifest = run_manifest(spark, target)
    manifest.withdraw()
    _clear_stale_recommendations(spark, target)
    prev_thresholds = refreshing and refreshing.thresholds
    report_settings = (
        replace(settings, trend_months=ALL_MONTHS) if refreshing else settings
    )

    def store_and_notify(name: str, df: DataFrame) -> DataFrame:
        stored = warehouse.store_table(name, df, join_path(target, TABLES_FOLDER))
        on_stored(name)
        return stored

    with intermediates(spark):
        # Write the small table first, so a failure here occurs before the large one is processed.
        customers = store_and_notify(
            "customers", clean_customers(raw_customers, settings)
        )
        fitted = fit_transactions(
            raw_transactions, settings, thresholds=prev_thresholds, in_place=True
        )
        findings, transactions = run_concurrently(
            spark,
            [
                lambda: quality_report(*raw_tables, settings, fitted.count_ids()),
                lambda: store_and_notify("transactions", fitted.clean()),
            ],
        )

        sections = build_report_tables(
            findings, customers, transactions, report_settings
        )
        audit_counts = cleaning_audit(raw_transactions, fitted, customers)
        report, audit = run_concurrently(
            spark,
            [
                lambda: publish_report(
                    sections, join_path(target, REPORT_FOLDER), generated_at
                ),
                lambda: write_table(audit_counts, join_path(target, AUDIT_FOLDER)),
            ],
        )
    on_stored("report")

    run = Run(target, settings, fitted.thresholds, uuid.uuid4().hex, 0)
    if refreshing:
        run = replace(refreshing, folder=target, refreshes=refreshing.refreshes + 1)
    write_text(
        spark,
        join_path(target, RUN_METADATA_FILE),
        json.dumps(asdict(run), default=str, indent=2),
    )
    tables = {"clean_customers": customers, "clean_transactions": transactions}
    return manifest.publish(
        _collect_manifest_entries({**report, **tables, "cleaning_audit": audit}, target)
    )


def run_manifest(spark: SparkSession, target: str) -> Manifest:
    """Return the manifest of the run in ``target``, which serves as its completion marker."""
    return Manifest(spark, target, MANIFEST_SCHEMA)


def is_run_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a run, complete or not, has written cleaned tables to ``folder``."""
    return exists(spark, join_path(folder, TABLES_FOLDER, "customers"))


def load_completed_run(spark: SparkSession, target: str) -> Run:
    """Load a run's metadata as of its latest completed refresh.

    Raises ``IncompleteOutputError`` if the original run is incomplete.
    """
    run_manifest(spark, target).require()
    original = _read_run_metadata(spark, target)
    folders = [join_path(target, name) for name in REFRESH_FOLDERS]
    refresh_runs = [
        _read_run_metadata(spark, f)
        for f in folders
        if run_manifest(spark, f).is_published()
    ]
    lineage_runs = [
        run for run in (original, *refresh_runs) if run.lineage == original.lineage
    ]
    return max(lineage_runs, key=lambda run: run.refreshes)


def open_run(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the cleaned tables of the run that `load_completed_run` resolves for ``target``."""
    return warehouse.read_warehouse_tables(
        spark, join_path(load_completed_run(spark, target).folder, TABLES_FOLDER)
    )


def _read_run_metadata(spark: SparkSession, folder: str) -> Run:
    metadata = json.loads(read_text(spark, join_path(folder, RUN_METADATA_FILE)))
    values = {
        k: tuple(v) if isinstance(v, list) else v
        for k, v in metadata["settings"].items()
    }
    settings = Settings(**values | {"as_of": date.fromisoformat(values["as_of"])})
    thresholds = Thresholds(**metadata["thresholds"])
    return Run(folder, settings, thresholds, metadata["lineage"], metadata["refreshes"])


def _clear_stale_recommendations(spark: SparkSession, target: str) -> None:
    """Truncate the recommendations and text report left in ``target`` by a previous run."""
    for name in (TEXT_FOLDER, TARGETS_FOLDER, FINDINGS_FOLDER):
        if exists(spark, join_path(target, name)):
            empty_df = create_literal_df(spark, [], "line string")
            empty_df.write.mode("overwrite").text(join_path(target, name))


def _collect_manifest_entries(
    tables: Mapping[str, DataFrame], target: str
) -> list[tuple]:
    entries = union_all(
        tables[output.name].agg(
            lit(position).alias("position"),
            lit(output.name).alias("output_name"),
            count("*").alias("n_rows"),
            sum_or_zero(output.control_column).alias("control_total"),
            lit(join_path(target, output.path)).alias("location"),
        )
        for position, output in enumerate(OUTPUTS, 1)
    )
    return sorted(entries.collect())
