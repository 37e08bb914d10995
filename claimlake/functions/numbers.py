"""Numeric helpers. By convention, NaN is treated as missing and division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nanvl,
    pmod,
    try_divide,
    try_mod,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return nanvl(column, lit(None).cast("double"))


def is_finite(column: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(column) < float("inf")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of a column, or 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def mean(column: Column | str, places: int | None = None) -> Column:
    """Compute a column's mean from its exact sum, so the result is independent of row order."""
    if places is not None:
        return rounded_ratio(F.sum(column), count(column), places)
    return ratio(F.sum(column), count(column))


def rounded_quotient(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    *,
    half_even: bool = False
) -> Column:
    """Divide two decimal or integer columns and return a decimal rounded to ``places``.

    Dividing and then rounding causes double rounding, which gives wrong results near a tie, so the
    exact remainder determines the rounding direction instead. Ties round away from zero, or to the
    nearest even digit if ``half_even`` is set.
    """
    scale_factor = lit(Decimal(10**places))
    dividend = F.abs(numerator) * scale_factor
    divisor = F.abs(denominator)
    remainder = try_mod(dividend, divisor)
    quotient = try_divide(dividend - remainder, divisor).cast("decimal(32,0)")
    tie_rounds_up = quotient % 2 == 1 if half_even else lit(True)
    rounds_up = (remainder * 2 > divisor) | ((remainder * 2 == divisor) & tie_rounds_up)
    magnitude = (quotient + rounds_up.cast("int")) / scale_factor
    is_negative = (_to_column(numerator) < 0) != (_to_column(denominator) < 0)
    return when(is_negative, -magnitude).otherwise(magnitude)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    *,
    half_even: bool = False
) -> Column:
    """Return ``rounded_quotient`` cast to double."""
    return rounded_quotient(numerator, denominator, places, half_even=half_even).cast(
        "double"
    )
