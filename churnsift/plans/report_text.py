"""Render the report as plain text, for readers without a query tool."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    greatest,
    length,
    lit,
    regexp_replace,
    repeat,
)

from churnsift.operators.relational import union_all
from churnsift.plans.report import SECTIONS, Section, numbered_sections
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import create_literal_df

LINE_ORDER = ("section_no", "row_no")
LABEL_WIDTH = 24
METRIC_WIDTH = 20
SEPARATOR_LINE = "-" * (LABEL_WIDTH + 3 * METRIC_WIDTH)


def render_report_lines(
    tables: Mapping[str, DataFrame], recommendations: DataFrame, generated_at: datetime
) -> DataFrame:
    """Render one ``line`` per heading, table row and recommendation, to be sorted by `LINE_ORDER`.

    ``recommendations`` must have ``position`` and ``advice`` columns. Heading lines have a
    ``row_no`` below 1. All rows are included, and long labels are never truncated.
    """
    recommendations_section_no = len(SECTIONS) + 1
    headings = {
        0: ["Customer behaviour report", f"Generated {generated_at:%Y-%m-%d %H:%M:%S}"]
    }
    headings |= {i: _format_heading(section) for i, section in enumerate(SECTIONS, 1)}
    headings[recommendations_section_no] = ["", "Recommendations", SEPARATOR_LINE]
    heading_lines = create_literal_df(
        recommendations.sparkSession,
        [
            (i, *row)
            for i, lines in headings.items()
            for row in enumerate(lines, 1 - len(lines))
        ],
        "section_no int, row_no int, line string",
    )
    table_lines = [
        df.select(*LINE_ORDER, _format_row(section, df).alias("line"))
        for section, df in zip(SECTIONS, numbered_sections(tables))
    ]
    recommendation_lines = recommendations.select(
        lit(recommendations_section_no).alias("section_no"),
        col("position").alias("row_no"),
        format_string("%s. %s", "position", "advice").alias("line"),
    )
    lines = union_all([heading_lines, *table_lines, recommendation_lines])
    return lines.withColumn("line", regexp_replace("line", r"\R", " "))


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with text files whose names sort in line order, and return the lines."""
    lines = materialize(lines).orderBy(*LINE_ORDER)
    lines.select("line").write.mode("overwrite").text(folder)
    return lines


def _format_heading(section: Section) -> list[str]:
    header = section.label.ljust(LABEL_WIDTH)
    header += "".join(measure.rjust(METRIC_WIDTH) for measure in section.measures)
    return ["", section.title, SEPARATOR_LINE] + (
        [] if _is_prose(section) else [header]
    )


def _format_row(section: Section, df: DataFrame) -> Column:
    label = coalesce(section.label, lit("-"))
    if _is_prose(section):
        return label
    cells = [label, _padding(label, LABEL_WIDTH)]
    for measure, data_type in df.select(*section.measures).dtypes:
        decimals = 0 if data_type == "bigint" else 1 if measure.endswith("_pct") else 2
        formatted = coalesce(format_number(measure, decimals), lit("-"))
        cells += [_padding(formatted, METRIC_WIDTH), formatted]
    return concat(*cells)


def _is_prose(section: Section) -> bool:
    """Return whether the section's labels are sentences that already include their metrics."""
    return section.label == "message"


def _padding(text: Column, width: int) -> Column:
    return repeat(lit(" "), greatest(width - length(text), lit(1)))
