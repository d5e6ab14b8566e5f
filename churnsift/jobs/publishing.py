"""Jobs that run the full pipeline and write, query, export and report on the cleaned tables."""

from collections.abc import Mapping
from dataclasses import fields, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from churnsift.execution import run_concurrently
from churnsift.jobs import inputs
from churnsift.operators.profiling import profile_columns
from churnsift.plans import (
    cleaning,
    comparison,
    export,
    quality,
    refresh,
    report,
    run,
    warehouse,
)
from churnsift.plans.recommendations import retention_recommendations
from churnsift.plans.recovery import run_recovery_drill
from churnsift.plans.report_text import render_report_lines, write_lines
from churnsift.plans.targets import find_retention_targets
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources import tables
from churnsift.sources.files import join_path
from churnsift.sources.scratch import intermediates

# Pre-aggregate by customer to avoid join skew from high-volume accounts.
LARGE_PURCHASES_BY_PLAN_AND_CHANNEL = """
    WITH per_customer AS (
        SELECT customer_id,
               channel,
               count(*) AS n,
               count_if(amount >= :large) AS n_large,
               sum(CAST(amount AS DECIMAL(38, 3))) AS spend
        FROM transactions
        GROUP BY customer_id, channel
    )
    SELECT plan,
           channel,
           sum(n) AS transactions,
           sum(n_large) AS large_transactions,
           count(*) AS customers,
           CAST(round(sum(spend), 2) AS DOUBLE) AS revenue
    FROM per_customer JOIN customers USING (customer_id)
    GROUP BY plan, channel
"""
LARGE_PURCHASE_ARGUMENTS = {"large": 1000}


def full_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Validate, clean, store, analyse and publish the data; return the output manifest."""
    raw_tables = inputs.read_raw_tables(spark, data_dir)
    output_dir = inputs.resolve_output_dir(spark, target)
    return run.full_run(*raw_tables, output_dir, generated_at or _utc_now(), settings)


def rerun_after_stop(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Interrupt, restart and repeat a run to test recovery; return metrics on the stored tables."""
    raw_tables = inputs.read_raw_tables(spark, data_dir)
    output_dir = inputs.resolve_output_dir(spark, target)
    return run_recovery_drill(*raw_tables, output_dir, _utc_now(), settings)


def publish_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Publish the quality summary and the five analyses as titled tables; return their metrics."""
    output_dir = inputs.resolve_output_dir(spark, target)
    with intermediates(spark):
        sections, _ = _publish_report(
            spark, data_dir, output_dir, settings, generated_at or _utc_now()
        )
    return report.report_metrics(sections)


def report_text(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Publish the report and write a plain-text version that includes the tested recommendations.

    If ``data_dir`` is a completed run, its report and tables are reused and the output is written
    to the run directory by default.
    """
    settings = inputs.resolve_settings(spark, data_dir, settings)
    if inputs.should_read_from_run(spark, data_dir):
        output_dir = target or run.load_completed_run(spark, data_dir).folder
        clean_tables = run.open_run(spark, data_dir)
        sections, generated_at = _read_stored_report(spark, data_dir)
    else:
        output_dir = inputs.resolve_output_dir(spark, target)
        generated_at = generated_at or _utc_now()
        sections, clean_tables = _publish_report(
            spark, data_dir, output_dir, settings, generated_at
        )
    findings = retention_recommendations(**clean_tables, as_of=settings.as_of)
    recommendations = tables.write_table(
        findings, join_path(output_dir, run.FINDINGS_FOLDER)
    ).select(
        col("priority").alias("position"),
        concat_ws(" ", "finding", "recommendation").alias("advice"),
    )
    lines = render_report_lines(sections, recommendations, generated_at)
    return write_lines(lines, join_path(output_dir, run.TEXT_FOLDER))


def recommend_from_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the four retention targets and the text report to a completed run's directory.

    If ``data_dir`` contains raw tables, the full pipeline is run first, writing to ``target``.
    """
    settings = inputs.resolve_settings(spark, data_dir, settings)
    if not inputs.should_read_from_run(spark, data_dir):
        target = inputs.resolve_output_dir(spark, target)
        full_run(spark, data_dir, target, settings)
        data_dir = target
    run_dir = run.load_completed_run(spark, data_dir).folder
    sections, generated_at = _read_stored_report(spark, data_dir)
    with intermediates(spark):
        recommendations = find_retention_targets(**run.open_run(spark, data_dir))
        recommendations = tables.write_table(
            recommendations, join_path(run_dir, run.TARGETS_FOLDER)
        )
        write_lines(
            render_report_lines(sections, recommendations, generated_at),
            join_path(run_dir, run.TEXT_FOLDER),
        )
    return recommendations


def refresh_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Refresh the run in ``target`` with all incremental inputs and return its report metrics.

    If ``target`` has no run yet, one is first built from the raw tables.
    """
    raw_tables = inputs.read_raw_tables(spark, data_dir)
    target = inputs.resolve_output_dir(spark, target)
    incremental_tables = [
        inputs.read(spark, data_dir, field.name)
        for field in fields(refresh.IncrementalInputs)
    ]
    generated_at = generated_at or _utc_now()
    if not run.is_run_folder(spark, target):
        run.full_run(*raw_tables, target, generated_at)
    refresh.refresh_run(
        *raw_tables,
        refresh.IncrementalInputs(*incremental_tables),
        target,
        generated_at
    )
    return report.report_metrics(_read_stored_report(spark, target)[0])


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    new_iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return a row-level diff of runs before and after applying the feed, updates and new IQR bounds.

    The two runs are written to ``old`` and ``new`` under ``target``.
    """
    old_dir, new_dir = (
        join_path(inputs.resolve_output_dir(spark, target), name)
        for name in ("old", "new")
    )
    customers, transactions = inputs.read_raw_tables(spark, data_dir)
    feed = inputs.read(spark, data_dir, "transaction_feed")
    updates = inputs.read(spark, data_dir, "customer_updates")
    new_settings = replace(settings, iqr_multiplier=new_iqr_multiplier)
    updated_tables = (
        refresh.apply_customer_updates(customers, updates),
        refresh.concat_transaction_logs(ingest_seq=transactions, feed_seq=feed),
    )
    runs = [
        lambda: run.full_run(customers, transactions, old_dir, _utc_now(), settings),
        lambda: run.full_run(*updated_tables, new_dir, _utc_now(), new_settings),
    ]
    run_concurrently(spark, runs)
    return comparison.compare_runs(spark, old_dir, new_dir)


def store_clean_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write both cleaned tables, overwriting earlier versions, and profile the stored data."""
    stored_tables = _store_clean_tables(spark, data_dir, target, settings)
    profiles = quality.union_table_results(
        {name: profile_columns(df) for name, df in stored_tables.items()}
    )
    return profiles.select(
        "table_name",
        "column_name",
        "n_rows",
        col("n_missing").alias("n_null"),
        "n_distinct",
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    statement: str = LARGE_PURCHASES_BY_PLAN_AND_CHANNEL,
    arguments: Mapping[str, Any] = LARGE_PURCHASE_ARGUMENTS,
) -> DataFrame:
    """Write the cleaned customers and transactions, then query them using SQL with named parameters."""
    return tables.run_sql(
        spark,
        _store_clean_tables(spark, data_dir, target, settings),
        statement,
        arguments,
    )


def export_sorted_ledger(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export all cleaned transactions as globally sorted CSV files and read them back."""
    ledger_dir = join_path(inputs.resolve_output_dir(spark, target), "ledger")
    with intermediates(spark):
        transactions = inputs.transactions(
            spark, data_dir, settings, *export.LEDGER_COLUMNS
        )
        return export.export_ledger(transactions, ledger_dir)


def _publish_report(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: Settings,
    generated_at: datetime,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Publish the report and return its sections and the underlying cleaned tables."""
    raw_customers, raw_transactions = inputs.read_raw_tables(spark, data_dir)
    fitted = cleaning.fit_transactions(
        raw_transactions, settings, inputs.DATED_SPEND_COLUMNS
    )
    findings = quality.quality_report(
        raw_customers, raw_transactions, settings, fitted.count_ids()
    )
    customers = cleaning.clean_customers(raw_customers, settings)
    clean_tables = {"customers": customers, "transactions": fitted.clean()}
    sections = report.build_report_tables(findings, **clean_tables, settings=settings)
    return report.publish_report(sections, folder, generated_at), clean_tables


def _read_stored_report(
    spark: SparkSession, target: str
) -> tuple[dict[str, DataFrame], datetime]:
    """Return a completed run's report sections and their generation timestamp."""
    report_dir = join_path(
        run.load_completed_run(spark, target).folder, run.REPORT_FOLDER
    )
    generated_at = report.report_manifest(spark, report_dir).read().first().generated_at
    return report.open_report(spark, report_dir), generated_at


def _store_clean_tables(
    spark: SparkSession, data_dir: str, target: str | None, settings: Settings
) -> dict[str, DataFrame]:
    raw_customers, raw_transactions = inputs.read_raw_tables(spark, data_dir)
    customers = cleaning.clean_customers(raw_customers, settings)
    with intermediates(spark):
        transactions = cleaning.clean_transactions(raw_transactions, settings)
        return warehouse.write_warehouse_tables(
            customers, transactions, inputs.resolve_output_dir(spark, target)
        )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
