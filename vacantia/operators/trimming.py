"""Trim outliers by applying the interquartile range (IQR) rule until convergence.

A group's retained values are always a contiguous range of its sorted values. Values are therefore
ranked only once, and each group's state is the half-open rank interval ``[start, stop)``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.columns import as_double
from vacantia.functions.postings import city
from vacantia.operators import quantiles
from vacantia.operators.shaping import count_by, make_struct
from vacantia.operators.skew import lookup_join, rows_per_task
from vacantia.scratch import checkpoint, checkpoint_and_count

_QUARTILES = (0.25, 0.75)
_RANGE_FIELDS = ("rounds", "start", "stop")


def salary_outlier_trimming(postings: DataFrame) -> DataFrame:
    """Apply ``trim_outliers`` to salaries by category and city to remove pay in other units."""
    with_city = postings.withColumn("city", city())
    return trim_outliers(with_city, ["search_category", "city"], "salary_min")


def trim_outliers(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's trimming rounds, outlier counts and statistics of the retained values.

    Only rounds that remove values are counted. Groups whose distinct values fit in one task are
    trimmed to convergence within a single row. The few larger groups stay distributed and need
    two aggregations per iteration.
    """
    value = as_double(df, column)
    distribution = quantiles.compute_distribution(
        df.filter(value.isNotNull()), keys, value
    )
    values = checkpoint(
        distribution.ranked.select(*keys, "value", "weight", "weight_before")
    )
    size = distribution.size
    max_task_rows = rows_per_task(df.sparkSession)
    if size <= max_task_rows:
        return _describe(
            lookup_join(values, _trim_small_groups(values, keys), keys, size), keys
        )

    with_counts = lookup_join(values, count_by(values, *keys, name="cells"), keys, size)
    is_small_group = F.col("cells") <= max_task_rows
    ranges = _trim_small_groups(with_counts.filter(is_small_group), keys).unionByName(
        _trim_large_groups(with_counts.filter(~is_small_group), keys)
    )
    return _describe(lookup_join(values, ranges, keys, size), keys)


def _quantile_position(start: Column, stop: Column, fraction: float) -> Column:
    return start + (stop - start - 1) * fraction


def _describe(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    start, stop = F.col("start"), F.col("stop")
    retained_value = F.when(
        F.col("weight_before").between(start, stop - 1), F.col("value")
    )
    stats = values.groupBy(*keys, *_RANGE_FIELDS).agg(
        (stop - start).alias("kept_rows"),
        start.alias("removed_low"),
        (F.sum("weight") - stop).alias("removed_high"),
        F.min(retained_value).alias("kept_min"),
        quantiles.interpolated_at(_quantile_position(start, stop, 0.5)).alias(
            "kept_median"
        ),
        (F.sum(retained_value * F.col("weight")) / (stop - start)).alias("kept_mean"),
        F.max(retained_value).alias("kept_max"),
    )
    return stats.drop("start", "stop")


def _trim_small_groups(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram = F.col("cells")
    zero = F.lit(0).cast("bigint")

    def value_at(rank: Column) -> Column:
        return F.array_max(
            F.filter(histogram, lambda x: x["weight_before"] <= rank)["value"]
        )

    def count_where(condition: Callable[[Column], Column]) -> Column:
        matching = F.filter(histogram, lambda x: condition(x["value"]))
        return F.aggregate(matching["weight"], zero, lambda acc, weight: acc + weight)

    def compute_quartile(state: Column, fraction: float) -> Column:
        position = _quantile_position(state["start"], state["stop"], fraction)
        return quantiles.interpolate(
            value_at(position), value_at(F.ceil(position)), position
        )

    def trim_range(state: Column, quartiles: Column) -> Column:
        low, high = quantiles.fences(quartiles[0], quartiles[1])
        start = F.greatest(state["start"], count_where(lambda value: value < low))
        stop = F.least(state["stop"], count_where(lambda value: value <= high))
        has_outliers = stop - start < state["stop"] - state["start"]
        rounds = state["rounds"] + has_outliers.cast("int")
        return make_struct(rounds=rounds, start=start, stop=stop, shrank=has_outliers)

    def iterate(state: Column, _: Column) -> Column:
        # Mapping over a one-element array avoids recomputing the quartiles per histogram entry.
        wrapped = F.array(
            F.array(*(compute_quartile(state, fraction) for fraction in _QUARTILES))
        )
        next_state = F.transform(
            wrapped, lambda quartiles: trim_range(state, quartiles)
        )[0]
        return F.when(state["shrank"], next_state).otherwise(state)

    groups = values.groupBy(*keys).agg(
        F.collect_list(F.struct("value", "weight", "weight_before")).alias("cells"),
        F.sum("weight").alias("stop"),
    )
    # Every iteration but the last removes an entry, so the histogram's length bounds their number.
    initial_state = make_struct(rounds=0, start=zero, stop=F.col("stop"), shrank=True)
    trimmed = groups.select(
        *keys, F.aggregate(histogram, initial_state, iterate).alias("range")
    )
    return trimmed.select(*keys, *(f"range.{name}" for name in _RANGE_FIELDS))


def _trim_large_groups(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    start = F.col("start")
    stop = F.col("stop")
    value = F.col("value")
    low, high = quantiles.fences(
        *(
            quantiles.interpolated_at(_quantile_position(start, stop, fraction))
            for fraction in _QUARTILES
        )
    )
    new_start = F.greatest(start, quantiles.value_count(value < F.col("low")))
    new_stop = F.least(stop, quantiles.value_count(value <= F.col("high")))
    has_outliers = new_stop - new_start < stop - start
    next_state = make_struct(
        rounds=F.col("rounds") + has_outliers.cast("int"),
        start=new_start,
        stop=new_stop,
        shrank=has_outliers,
    )

    values, size = checkpoint_and_count(values)
    active = values.groupBy(*keys).agg(
        F.lit(0).alias("rounds"),
        F.min("weight_before").alias("start"),
        F.sum("weight").alias("stop"),
    )
    converged = []
    while not active.isEmpty():
        with_ranges = lookup_join(values, active, keys, size).groupBy(
            *keys, *_RANGE_FIELDS
        )
        bounds = with_ranges.agg(low.alias("low"), high.alias("high"))
        with_bounds = lookup_join(values, bounds, keys, size).groupBy(
            *keys, *_RANGE_FIELDS
        )
        state = checkpoint(
            with_bounds.agg(next_state.alias("next")).select(*keys, "next.*")
        )
        converged.append(state.filter(~F.col("shrank")).drop("shrank"))
        active = state.filter("shrank").drop("shrank")
    return reduce(DataFrame.unionByName, converged, active)
