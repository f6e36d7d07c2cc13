"""Exact medians and quartiles without holding a group's values in memory.

Spark's exact ``percentile`` merges all distinct values of a group into one task's heap. This module
instead counts the rows per value and uses running totals to assign each value a range of ranks. A
quantile is then an ordinary aggregate that selects the value at a given rank::

    compute_distribution(postings, ["search_category"], F.col("salary_min")).summarise(
        median=quantile(0.5), salaries=value_count()
    )
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.ordering import running_totals
from vacantia.scratch import checkpoint_and_count

# Box-plot fences lie this many interquartile ranges outside the quartiles (Tukey, 1977).
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Distribution:
    """Frequency distribution of values within each group.

    ``counts`` has ``size`` rows containing the grouping keys, ``value`` and ``occurrences``.
    Missing values share one row with a null ``value``. ``weight`` is 0 on that row and equals
    ``occurrences`` elsewhere.

    ``ranked`` adds ``weight_before``, the zero-based rank of the value's first occurrence, and the
    count and sum of the group's values, ``weight_total`` and ``amount_total``.
    """

    keys: Sequence[str]
    size: int
    counts: DataFrame
    ranked: DataFrame

    def summarise(self, **metrics: Column) -> DataFrame:
        """Return one row per group, with each aggregate aliased to its keyword name."""
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        return self.ranked.groupBy(*self.keys).agg(*aggregates)


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value: Column, **extra_aggs: Column
) -> Distribution:
    """Count values per group in one pass, along with any ``extra_aggs`` to be summed later."""
    counts, size = checkpoint_and_count(
        df.groupBy(*keys, value.alias("value")).agg(
            F.count("*").alias("occurrences"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
    )
    weighted = counts.withColumn("weight", F.nvl2("value", "occurrences", F.lit(0)))
    amounts = {"weight": F.col("weight"), "amount": _weighted_value()}
    ranked = running_totals(weighted, keys, ["value"], amounts, size)
    return Distribution(keys, size, weighted, ranked)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_count() -> Column:
    """Count the group's rows, including those with a null value."""
    return sum_or_zero("occurrences")


def value_count(condition: Column | None = None) -> Column:
    """Count the group's non-null values, optionally filtered by ``condition``."""
    return sum_or_zero(
        "weight" if condition is None else F.when(condition, F.col("weight"))
    )


def mean() -> Column:
    """Return the mean of the non-null values."""
    return F.try_divide(F.sum(_weighted_value()), F.sum("weight"))


def sample_std() -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    deviation = F.col("value") - F.try_divide("amount_total", "weight_total")
    sum_of_squares = F.when(F.count("value") == 1, 0.0).otherwise(
        F.sum(deviation * deviation * F.col("weight"))
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.sum("weight") - 1))


def value_at(rank: Column) -> Column:
    """Return the value at a zero-based rank in ascending order."""
    return F.max(F.when(F.col("weight_before") <= rank, F.col("value")))


def lower_median() -> Column:
    """Return the median without interpolation, taking the lower middle value for even counts."""
    return value_at((F.col("weight_total") - 1) / 2)


def interpolated_at(position: Column) -> Column:
    """Return the value at a possibly fractional rank, using linear interpolation."""
    return interpolate(value_at(position), value_at(F.ceil(position)), F.max(position))


def quantile(fraction: float) -> Column:
    """Return the value at position ``fraction * (n - 1)``, using linear interpolation."""
    return interpolated_at((F.col("weight_total") - 1) * fraction)


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Interpolate linearly between ``low`` and ``high`` by the fractional part of ``position``."""
    return low + (high - low) * (position - F.floor(position))


def fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences for outlier detection."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def _weighted_value() -> Column:
    return F.col("value").cast("double") * F.col("weight")
