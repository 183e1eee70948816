"""Exact rounding and safe division.

Published metrics are rounded to two decimal places, half away from zero. Floating point rounds some values
incorrectly (23 / 160 is 14.375%, which becomes 14.37) and decimal division is slow, so rounding uses integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and return a double rounded to two decimal places. The denominator must be positive."""
    numerator = numerator.cast("long")
    denominator = denominator.cast("long")
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return (
        F.call_function("div", numerator * 200 + rounding_offset, denominator * 2) / 100
    )


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for integers, rounded to two decimal places, or 0 if ``total`` is not positive."""
    return F.when(total > 0, rounded_ratio(part.cast("long") * 100, total)).otherwise(
        0.0
    )


def to_hundredths(value: Column) -> Column:
    """Convert a value with two decimal places to integer hundredths so it can be summed exactly."""
    return F.rint(value * 100).cast("long")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` unrounded, or 0 if ``total`` is null or not positive."""
    return F.when(total > 0, part * 100.0 / total).otherwise(0.0)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percent change from ``previous``, or null if ``previous`` is not positive."""
    return F.when(previous > 0, (current - previous) * 100.0 / previous)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
