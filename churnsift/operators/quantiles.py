"""Medians, quartiles and outlier fences of a whole column."""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from churnsift.operators.selection import (
    RankedValues,
    double_at_least,
    double_at_most,
    to_fraction,
    nearest_double,
    order_statistics,
)

# The rank error of an approximate quantile is at most 1/5000 of the row count.
SKETCH_ACCURACY = 5000


@dataclass(frozen=True)
class Fences:
    """Quartiles and the Tukey fences ``k`` interquartile ranges (IQR) beyond them.

    For empty input, the quartiles are None and the fences exclude nothing.
    """

    q1: float | None = None
    q3: float | None = None
    lower: float = -math.inf
    upper: float = math.inf

    @classmethod
    def around(cls, q1: Fraction, q3: Fraction, k: float) -> "Fences":
        """Compute fences from two quartiles using exact arithmetic."""
        margin = to_fraction(k) * (q3 - q1)
        return cls(
            float(q1),
            float(q3),
            double_at_least(q1 - margin),
            double_at_most(q3 + margin),
        )

    @classmethod
    def of(cls, values: RankedValues, k: float) -> "Fences":
        """Compute fences from the exact, interpolated quartiles of ``values``."""
        return (
            cls.around(values.quantile(0.25), values.quantile(0.75), k)
            if values
            else cls()
        )

    def excludes(self, value: Column) -> Column:
        """Return whether a value lies strictly outside the fences."""
        return (value < self.lower) | (value > self.upper)


def iqr_fences(df: DataFrame, col_name: str, k: float = 3) -> Fences:
    """Compute the exact quartiles and outlier fences of a column's non-missing values."""
    return order_statistics(df, col_name, lambda values: Fences.of(values, k))


def exact_median(df: DataFrame, col_name: str) -> float | None:
    """Return the median of the non-missing values, averaging the middle two for an even count."""
    return order_statistics(
        df, col_name, lambda values: nearest_double(values.quantile(0.5))
    )


def estimated_quartiles(value: Column) -> Column:
    """Aggregate to an array of the three approximate quartiles, using one small sketch."""
    return percentile_approx(value, [0.25, 0.5, 0.75], SKETCH_ACCURACY)


def fence_columns(q1: Column, q3: Column, k: float) -> list[Column]:
    """Build ``lower_fence`` and ``upper_fence`` from quartile columns; exact for decimal inputs."""
    margin = (q3 - q1) * lit(Decimal(str(k)))
    return [
        (q1 - margin).cast("double").alias("lower_fence"),
        (q3 + margin).cast("double").alias("upper_fence"),
    ]
