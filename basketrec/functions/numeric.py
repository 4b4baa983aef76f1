"""Validation, rounding and arithmetic helpers for numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark sorts NaN above infinity, so one comparison covers both."""
    return F.abs(column) < math.inf


def is_positive(column: str) -> Column:
    """Check that a value is finite and positive, using two comparisons to allow Parquet predicate pushdown."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def nan_to_null(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, matching NumPy and pandas."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 2
) -> Column:
    """Return the rounded ratio, or null when ``denominator`` is zero."""
    return round_half_even(F.try_divide(numerator, denominator), decimals)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two integers using exact arithmetic, rounding the quotient half to even."""
    remainder = F.pmod(dividend, divisor)
    quotient = F.call_function("div", dividend - remainder, divisor)
    round_up = (2 * remainder > divisor) | (
        (2 * remainder == divisor) & (quotient % 2 != 0)
    )
    return quotient + round_up.cast("long")


def quantize_score(column: str) -> Column:
    """Quantize a score to units of 1e-9 so that floating-point noise does not affect ranking."""
    return F.rint(F.col(column) * 1e9)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
