"""Two modes for rounding published metrics to one decimal place.

Means and percentages are exact fractions and round half away from zero. The preference score is a
double and rounds by its binary value. Spark's ``round`` on doubles matches neither in all cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, signum, when


def divide_toward_zero(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def tenths(numerator: Column, denominator: Column | int) -> Column:
    """Return a ratio of integers in whole tenths, or null if the denominator is not positive.

    Rounds half away from zero: 2300 / 80 is 28.75 and returns 288.
    """
    num = numerator.cast("bigint")
    denom = lit(denominator).cast("bigint")
    rounding_offset = when(num < 0, -denom).otherwise(denom)
    return when(denom > 0, divide_toward_zero(num * 20 + rounding_offset, denom * 2))


def round_fraction(numerator: Column, denominator: Column | int) -> Column:
    """Round a ratio of integers to one decimal place, half away from zero."""
    return tenths(numerator, denominator) / 10.0


def round_binary(value: Column) -> Column:
    """Round a double's exact binary value to one decimal, ties to even, like Python's ``round``.

    0.35 is stored slightly below 0.35 and must round to 0.3, yet ``0.35 * 10`` is exactly 3.5.
    Computing the product as ``8x + 2x`` recovers the rounding error, whose sign breaks such ties.
    """
    times_eight, times_two = value * 8.0, value * 2.0
    scaled = times_eight + times_two
    error = times_two - (scaled - times_eight)
    correction = when(F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 4).otherwise(
        0.0
    )
    return rint(scaled + correction) / 10.0
