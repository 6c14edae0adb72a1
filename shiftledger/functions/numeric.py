"""Arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on row order and can miss an exact rounding tie by a few ULPs.
_TIE_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through."""
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_half_away_from_zero(value: Column | str) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return (as_column(value) + F.signum(value) * (0.5 + _TIE_TOLERANCE)).try_cast(
        "long"
    )


def clip_at_zero(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def divide_if_positive(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return F.when(divisor > 0, as_column(dividend) / divisor)
