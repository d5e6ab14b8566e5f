"""Exact sums, means and rates.

Amounts are stored as doubles, but their sums are exact decimals. A floating-point sum depends on
how the rows are partitioned, which can change a rounded result by a cent between runs.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)

# Scale 3, because a median-imputed amount can include half a cent.
MONEY_TYPE = "decimal(38,3)"
# Default decimal scale for the generic table operators.
DEFAULT_SCALE = 6
# Relative tolerance of a few ULPs, to allow for floating-point error such as in 0.1 + 0.2.
_ROUNDING_TOLERANCE = 2.0**-50


def exact_decimal(number: Column, scale: int, precision: int = 38) -> Column:
    """Cast a double to a decimal, failing the job on overflow or loss of precision."""
    decimal = number.try_cast(f"decimal({precision},{scale})")
    is_within_tolerance = (
        F.abs(decimal.cast("double") - number) <= F.abs(number) * _ROUNDING_TOLERANCE
    )
    error_prefix = lit(f"Not a decimal of {precision} digits and scale {scale}: ")
    error_expr = raise_error(concat(error_prefix, number.cast("string")))
    return when(is_within_tolerance, decimal).when(number.isNotNull(), error_expr)


def exact_sum(amount: Column | str) -> Column:
    """Aggregate: return the exact sum as `MONEY_TYPE`, or null if there are no non-null amounts.

    Each amount is split into whole thousands and a remainder in thousandths. Both parts are
    integer-valued, so they sum exactly, and the split avoids overflow over trillions of rows. This
    is twice as fast as casting every amount to a decimal. Use `exact_decimal` for values with more
    than three decimal places.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    thousands = rint(amount / 1000)
    thousandths = rint((amount - thousands * 1000) * 1000).try_cast("long")
    thousands_subtotal = F.sum(thousands).try_cast("decimal(30,0)") * 1000
    total = (thousands_subtotal + F.sum(thousandths) * lit(Decimal("0.001"))).cast(
        MONEY_TYPE
    )
    error_expr = raise_error("An amount is infinite, or too large to add up exactly")
    return when(F.sum(thousands).isNotNull(), coalesce(total, error_expr))


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate: return the exact, unrounded sum as a double, or 0 if there are no amounts."""
    return zero_if_null(exact_sum(amount)).cast("double")


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0, e.g. for a count or sum with no matching rows."""
    return coalesce(number, lit(0))


def round_money(total: Column, digits: int = 2) -> Column:
    """Round an amount half up and cast it to double."""
    return F.round(total, digits).cast("double")


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Return ``total / count`` rounded half up, or null if the count is 0.

    Uses integer division to avoid double rounding: decimal division would round to six places
    first, turning 1.0049996 into 1.01.
    """
    scale_factor = 10**digits
    scaled_mean = call_function(
        "div", F.abs(total).cast(MONEY_TYPE) * (2 * scale_factor) + count, count * 2
    )
    return when(
        count > 0, when(total < 0, -scaled_mean).otherwise(scaled_mean) / scale_factor
    )


def rate_pct(part: Column, total: Column, digits: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up: 1 of 16 is 6.3."""
    return rounded_mean(part.cast(MONEY_TYPE) * 100, total, digits)


def ratio(part: Column, total: Column) -> Column:
    """Return ``part / total`` as an unrounded double, or null if ``total`` is 0 or null."""
    return try_divide(part.cast("double"), total.cast("double"))
