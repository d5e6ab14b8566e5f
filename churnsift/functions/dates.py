"""Calendar arithmetic and period labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_format, datediff, lit, month, trunc


def days_until(day: Column, as_of: date) -> Column:
    """Return the signed number of days from ``day`` to ``as_of``, e.g. for tenure or recency."""
    return datediff(lit(as_of), day)


def offset_date(start: Column, days: Column | int) -> Column:
    """Return the date ``days`` days after ``start``."""
    return date_add(start, lit(days).cast("int"))


def month_label(day: Column) -> Column:
    """Format a date as its calendar month, such as ``2022-01``."""
    return date_format(day.cast("date"), "yyyy-MM")


def quarter_label(day: Column) -> Column:
    """Format a date as its calendar quarter, such as ``2022Q1``."""
    return date_format(day.cast("date"), "yyyy'Q'Q")


def month_start(day: Column) -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than the month label."""
    return trunc(day, "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def quarter_start(day: date, offset: int = 0) -> date:
    """Return the first day of the calendar quarter ``offset`` quarters from that of ``day``."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 + offset, 4)
    return date(year, quarter * 3 + 1, 1)
