"""Unit conversions and deterministic rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when

from schoolsignal.functions.columns import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this is exact for any bigint."""
    return call_function("div", as_column(dividend), lit(divisor))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Round the exact ratio of two integers to ``decimals`` places, half away from zero.

    Integer arithmetic keeps 29/200 from rounding down just because the nearest double lies below
    0.145. The result is a double, and null unless the denominator is positive.
    """
    scale = 10**decimals
    num = as_column(numerator).cast("bigint")
    denom = as_column(denominator).cast("bigint")
    rounding_offset = when(num < 0, -denom).otherwise(denom)
    return when(
        denom > 0,
        integer_divide(num * (2 * scale) + rounding_offset, denom * 2) / scale,
    )


def percentage(part: ColumnOrName, total: ColumnOrName, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in ``rounded_ratio``."""
    return rounded_ratio(as_column(part) * 100, total, decimals)


def kilobits_to_megabits(kilobits: ColumnOrName) -> Column:
    """Convert kilobits to megabits, rounded half up to 2 decimals."""
    return F.round(as_column(kilobits) / 10) / 100


def bytes_to_gigabytes(byte_count: ColumnOrName) -> Column:
    """Convert bytes to the reports' "GB" unit: integer-divide by 1000, then divide by 1024**2."""
    return integer_divide(byte_count, 1000) / 1024**2


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale a value with 2 decimals to a whole number so that medians compare exactly."""
    return rint(as_column(value) * 100)
