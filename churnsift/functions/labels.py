"""Binning, category labels and string formatting."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    pmod,
    when,
)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none matches."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value; null if out of range."""
    if len(edges) != len(labels) + 1:
        raise ValueError(
            f"{len(labels)} labels need {len(labels) + 1} edges, not {len(edges)}"
        )
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"edges must rise: {edges}")
    bins = zip(pairwise(edges), labels)
    return coalesce(
        *(when((value > lo) & (value <= hi), label) for (lo, hi), label in bins)
    )


def floor_to_multiple(count: Column, width: int) -> Column:
    """Round a count down to a multiple of ``width``."""
    return count - pmod(count, lit(width))


def category_bitmask(category_index: Column) -> Column:
    """Encode a category index (0 to 63) as a bigint bitmask, for aggregation with ``bit_or``."""
    return call_function("shiftleft", lit(1).cast("long"), category_index.cast("int"))


def churn_status(is_churned: Column) -> Column:
    """Map a flag of 1 to ``Churned`` and anything else, including null, to ``Retained``."""
    return when(is_churned == 1, "Churned").otherwise("Retained")


def format_text(template: str, *values: Column | str) -> Column:
    """Format columns with a printf template. ``%05d`` pads numbers but never truncates them."""
    return format_string(template, *values)
