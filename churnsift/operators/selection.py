"""Exact order statistics of a whole column, without sorting or collecting its values.

Spark's ``percentile`` merges every distinct value into one task. This module instead builds a
histogram with logarithmic bins, which locates the bin containing any rank. Only the bins that a
result depends on are then refined, until the result is exact. Monetary columns take two scans, and
each scan shuffles and collects a bounded number of bins regardless of the row count.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from churnsift.functions.columns import numeric_value

Answer = TypeVar("Answer")

# A first-pass bin is 1/128 wide on the natural log scale, a relative width of about 0.8%.
BINS_PER_LOG_UNIT = 128
# Shifts the bin index of the smallest positive double above 0, which is reserved for zero.
BIN_OFFSET = 100_000
# Maximum number of bins split per refinement pass, and the number of sub-bins for each.
MAX_SPLITS_PER_PASS = 32
SUB_BINS_PER_SPLIT = 8192

MAX_DOUBLE = sys.float_info.max


def to_fraction(number: float) -> Fraction:
    """Convert a double to a fraction via its decimal representation, so 0.1 is exactly 1/10."""
    return Fraction(str(number))


def nearest_double(number: Fraction | None) -> float | None:
    """Return the finite double closest to a fraction."""
    return None if number is None else float(max(-MAX_DOUBLE, min(number, MAX_DOUBLE)))


def double_at_most(limit: Fraction) -> float:
    """Return the largest double whose decimal value is at most ``limit``.

    Comparing a column with it matches exact decimal arithmetic at no extra cost.
    """
    nearest = nearest_double(limit)
    return (
        nearest if to_fraction(nearest) <= limit else math.nextafter(nearest, -math.inf)
    )


def double_at_least(limit: Fraction) -> float:
    """Return the smallest double whose decimal value is at least ``limit``."""
    return -double_at_most(-limit)


def log_bin(value: Column) -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``. Doubles span under 400,000 bins."""
    magnitude = least(F.abs(value), lit(MAX_DOUBLE))
    bin_index = floor(log(magnitude) * BINS_PER_LOG_UNIT) + BIN_OFFSET
    return when(value > 0, bin_index).when(value < 0, -bin_index).otherwise(0)


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


class _Histogram:
    """Sorted, disjoint bins. A lookup that returns an estimate records its bin in ``too_wide``."""

    def __init__(self, bins: Iterable[_Bin]) -> None:
        self.bins = sorted(bins)
        self.starts = list(accumulate((bin_.size for bin_ in self.bins), initial=0))
        self.too_wide: list[_Bin] = []

    def value_at(self, rank: int) -> Fraction:
        index = bisect_right(self.starts, rank) - 1
        low, high, size = bin_ = self.bins[index]
        offset = rank - self.starts[index]
        if low == high or offset == 0:
            return to_fraction(low)
        if offset < size - 1:
            self.too_wide.append(bin_)
        return to_fraction(low) + (to_fraction(high) - to_fraction(low)) * Fraction(
            offset, size - 1
        )

    def count_up_to(self, limit: float) -> int:
        index = bisect_right(self.bins, limit, key=lambda bin_: bin_.high)
        if index == len(self.bins) or limit < self.bins[index].low:
            return self.starts[index]
        low, high, size = bin_ = self.bins[index]
        self.too_wide.append(bin_)
        return self.starts[index] + 1 + int((size - 2) * ((limit - low) / (high - low)))


@dataclass(frozen=True)
class RankedValues:
    """A histogram-backed sorted view of a column's non-missing values, or of a range of them."""

    _histogram: _Histogram
    _ranks: range

    def __len__(self) -> int:
        return len(self._ranks)

    def quantile(self, probability: float) -> Fraction | None:
        """Return the interpolated value at position ``probability * (n - 1)``, or None if empty."""
        if not 0 <= probability <= 1:
            raise ValueError(f"a probability lies from 0 to 1: {probability}")
        if not self._ranks:
            return None
        position = to_fraction(probability) * (len(self) - 1)
        lower = self._histogram.value_at(self._ranks[math.floor(position)])
        upper = self._histogram.value_at(self._ranks[math.ceil(position)])
        return lower + (upper - lower) * (position % 1)

    def value_at(self, rank: int) -> float:
        """Return the value at a zero-based rank."""
        return float(self._histogram.value_at(self._ranks[rank]))

    def between(self, low: float = -math.inf, high: float = math.inf) -> "RankedValues":
        """Return a view of the values from ``low`` to ``high`` inclusive."""
        start = self._histogram.count_up_to(math.nextafter(low, -math.inf))
        stop = self._histogram.count_up_to(high)
        ranks = range(max(start, self._ranks.start), min(stop, self._ranks.stop))
        return RankedValues(self._histogram, ranks)


def order_statistics(
    df: DataFrame, col_name: str, statistic_fn: Callable[[RankedValues], Answer]
) -> Answer:
    """Compute an exact statistic over the sorted values of a column.

    Nulls, NaNs and non-numeric strings are ignored. ``df`` is scanned a few times, so it should
    be a stored table or cheap to recompute.

    ``statistic_fn`` must have no side effects. It is called after every scan, initially on
    estimates, so that dependent statistics (quartiles, a fence, the median inside the fence) share
    their scans. The result is returned once it no longer depends on any estimate.
    """
    value = col("value")
    values_df = (
        df.select(numeric_value(df, col_name).alias("value"))
        .filter(value.isNotNull())
        .withColumn("value", greatest(lit(-MAX_DOUBLE), least(value, lit(MAX_DOUBLE))))
    )
    bins = set(_count_bins(values_df, log_bin(value)))
    while True:
        histogram = _Histogram(bins)
        result = statistic_fn(RankedValues(histogram, range(histogram.starts[-1])))
        if not histogram.too_wide:
            return result
        bins_to_split = list(dict.fromkeys(histogram.too_wide))[:MAX_SPLITS_PER_PASS]
        bins = bins.difference(bins_to_split).union(
            _count_bins(values_df, _sub_bin_index(value, bins_to_split))
        )


def _sub_bin_index(value: Column, bins: Sequence[_Bin]) -> Column:
    """Return the index of the value's equal-width sub-bin, or null if it is outside all ``bins``."""
    index_exprs = []
    for index, (low, high, _) in enumerate(bins):
        sub_bin = floor((value - low) / (high - low) * (SUB_BINS_PER_SPLIT - 1))
        index_exprs.append(
            when(value.between(low, high), index * SUB_BINS_PER_SPLIT + sub_bin)
        )
    return coalesce(*index_exprs)


def _count_bins(values: DataFrame, bin_number: Column) -> list[_Bin]:
    bin_rows = (
        values.groupBy(bin_number.alias("bin"))
        .agg(F.min("value"), F.max("value"), count("*"))
        .collect()
    )
    return [_Bin(*row[1:]) for row in bin_rows if row.bin is not None]
