"""Build and publish the report: one table per section, plus a manifest of the section order."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from churnsift.execution import run_concurrently
from churnsift.operators.ordering import with_row_number
from churnsift.operators.relational import SortKeys, union_all
from churnsift.plans import churn, revenue
from churnsift.plans.quality import finding_order
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.files import join_path
from churnsift.sources.manifest import Manifest
from churnsift.sources.tables import scan_table, write_tables

MANIFEST_SCHEMA = (
    "section_no int, title string, name string, generated_at timestamp_ntz"
)


@dataclass(frozen=True)
class Section:
    """A report section: its table name, title, label column, measure columns and sort order."""

    name: str
    title: str
    label: str
    measures: tuple[str, ...]
    order: Callable[[], SortKeys]


SECTIONS = (
    Section(
        "quality_report", "DATA QUALITY SUMMARY", "message", ("n_rows",), finding_order
    ),
    Section(
        "churn_by_plan",
        "Churn Rate by Plan Type",
        "plan",
        ("total_customers", "churned", "churn_rate_pct"),
        lambda: [desc("churn_rate_pct"), "plan"],
    ),
    Section(
        "churn_by_age_group",
        "Churn Rate by Age Group",
        "age_group",
        ("customers", "churned", "churn_rate_pct"),
        lambda: ["age_group"],
    ),
    Section(
        "spend_by_churn_status",
        "Average Spend: Churned vs Retained",
        "status",
        ("customers", "avg_txn_amount", "total_spend"),
        lambda: ["is_churned"],
    ),
    Section(
        "monthly_trend",
        "Monthly Transaction Volume Trend",
        "txn_month",
        ("transactions", "total_revenue", "active_customers"),
        lambda: ["txn_month"],
    ),
    Section(
        "revenue_by_city",
        "Top Cities by Revenue",
        "city",
        ("customers", "total_revenue", "avg_spend"),
        lambda: [desc("total_revenue"), "city"],
    ),
)


def build_report_tables(
    findings: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Return the quality findings and the five analyses of the cleaned tables, by section name."""
    spend, trend = run_concurrently(
        findings.sparkSession,
        [
            lambda: revenue.BuyerSpend.of(customers, transactions).stored(),
            lambda: revenue.monthly_trend(transactions, settings.trend_months),
        ],
    )
    return {
        "quality_report": findings,
        "churn_by_plan": churn.churn_by_plan(customers),
        "churn_by_age_group": churn.churn_by_age_group(customers),
        "spend_by_churn_status": spend.by_churn_status(),
        "monthly_trend": trend,
        "revenue_by_city": spend.by_city(),
    }


def publish_report(
    tables: Mapping[str, DataFrame], folder: str, generated_at: datetime
) -> dict[str, DataFrame]:
    """Overwrite the report in ``folder`` with the output of `build_report_tables`.

    Returns the tables as read back from storage.
    """
    spark = tables[SECTIONS[0].name].sparkSession
    manifest = report_manifest(spark, folder)
    manifest.withdraw()
    published = write_tables(tables, folder)
    manifest.publish(
        (i, s.title, s.name, generated_at) for i, s in enumerate(SECTIONS, 1)
    )
    return published


def report_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Return the report manifest in ``folder``, which records section order and generation time."""
    return Manifest(spark, folder, MANIFEST_SCHEMA)


def open_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables of a fully published report, keyed by section name."""
    entries = report_manifest(spark, folder).read().collect()
    return {
        entry.name: scan_table(spark, join_path(folder, entry.name))
        for entry in sorted(entries)
    }


def numbered_sections(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the report tables in order, with ``section_no``, ``title`` and ``row_no`` added."""

    def number_section(section_no: int, section: Section) -> DataFrame:
        return with_row_number(
            tables[section.name], section.order(), "row_no"
        ).withColumns(
            {
                "section_no": lit(section_no),
                "title": lit(section.title),
                "row_no": col("row_no").cast("int"),
            }
        )

    spark = tables[SECTIONS[0].name].sparkSession
    return run_concurrently(
        spark, (partial(number_section, *entry) for entry in enumerate(SECTIONS, 1))
    )


def report_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all report metrics to long format: one row per section, section row and measure."""
    return union_all(
        df.unpivot(
            ["section_no", "title", "row_no", col(section.label).alias("row_label")],
            [
                col(measure).cast("double").alias(measure)
                for measure in section.measures
            ],
            "measure",
            "value",
        )
        for section, df in zip(SECTIONS, numbered_sections(tables))
    )
