"""Helpers for referencing columns with arbitrary names and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType, NumericType

from churnsift.functions.parsing import nan_to_null, try_number


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def nan_as_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, so that missing values are always null."""
    return nan_to_null(column(name)) if is_floating(df, name) else column(name)


def numeric_value(df: DataFrame, name: str) -> Column:
    """Cast the column to double, returning null for NaN and non-numeric values."""
    if isinstance(df.schema[name].dataType, NumericType):
        return nan_as_null(df, name).cast("double")
    return try_number(column(name).cast("string"))
