"""Strict conversions between strings and typed values.

Spark's casts are lenient: they accept ``1d`` and ``NaN`` as numbers and ``2022-1`` as a date.
These expressions validate the format first, and behave the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, nanvl, raise_error, trim, when

DECIMAL_PATTERN = (
    r"\A[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
)
INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as a value greater than any number."""
    return nanvl(number, lit(None))


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def try_number(text: Column) -> Column:
    """Trim and parse an ASCII decimal string as a double, returning null if invalid."""
    return _cast_if_matches(trim(text), DECIMAL_PATTERN, "double")


def try_int(text: Column) -> Column:
    """Trim and parse an ASCII integer string as a 32-bit int, returning null if invalid."""
    return _cast_if_matches(trim(text), INTEGER_PATTERN, "int")


def try_date(text: Column) -> Column:
    """Parse a calendar date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def parse_date(text: Column) -> Column:
    """Parse a date like `try_date`, but fail the job on malformed input. Nulls are preserved."""
    error_expr = raise_error(concat(lit("Malformed date, expected yyyy-MM-dd: "), text))
    return when(text.isNotNull(), coalesce(try_date(text), error_expr))


def truncate_int(number: Column) -> Column:
    """Truncate a number to an integer: 43.5 becomes 43."""
    return number.cast("int")


def to_text(value: Column) -> Column:
    """Cast a value to string for export. Dates are formatted as ``yyyy-MM-dd``."""
    return value.cast("string")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))
