"""Percentage expressions.

Market metrics round half up (``round``) and profiles round half to even (``bround``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, unrounded, or null if the denominator is 0.

    Multiplying first leaves only one inexact floating-point operation, so an exact tie such as
    23 of 80 evaluates to 28.75 and is rounded as a tie.
    """
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded half up to one decimal place, as used in market reports."""
    return F.round(percent(numerator, denominator), 1)
