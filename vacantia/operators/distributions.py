"""Summary statistics for histograms, box plots, scatter plots and segment comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.columns import as_double, nan_to_null
from vacantia.operators import quantiles
from vacantia.operators.ordering import running_totals
from vacantia.operators.pairs import complete_pairs
from vacantia.operators.profiling import column_distributions
from vacantia.operators.shaping import (
    aggregate_rows,
    count_by,
    add_missing_column_rows,
    make_struct,
)
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint_and_count

TOP_SCORE = 10


def histogram(frame: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Count ``occurrences`` in equal-width bins between the column's minimum and maximum.

    Empty bins are included. Each bin includes its lower edge; the last also includes its upper
    edge. If all values are equal, the bins cover that value +/- 0.5.
    """
    values = frame.select(as_double(frame, column).alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return frame.sparkSession.createDataFrame(
            [],
            "bin_number int, lower_edge double, upper_edge double, occurrences bigint",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(index * (high - low) / bins + low)

    # Floating-point division can be off by one bin, so correct it against the reported edges.
    value, index = F.col("value"), F.col("id")
    raw_bin = F.floor((value - low) * bins / (high - low))
    correction = (
        F.when(value < bin_edge(raw_bin), -1)
        .when(value >= bin_edge(raw_bin + 1), 1)
        .otherwise(0)
    )
    counts = count_by(
        values, F.least(raw_bin + correction, F.lit(bins - 1)).alias("id"), name="found"
    )
    return (
        frame.sparkSession.range(bins, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            (index + 1).cast("int").alias("bin_number"),
            bin_edge(index).alias("lower_edge"),
            bin_edge(index + 1).alias("upper_edge"),
            F.coalesce("found", F.lit(0)).alias("occurrences"),
        )
    )


def kpi_distributions(frame: DataFrame, kpis: Sequence[str]) -> DataFrame:
    """Count responses per KPI and score from 0 to 10, and add each KPI's mean and median.

    Values are rounded to the nearest score. Out-of-range values affect only the mean and median.
    """
    value = F.col("value")
    in_range = value.between(-0.5, TOP_SCORE + 0.5)
    nearest_score = F.when(in_range, F.least(F.floor(value + 0.5), F.lit(TOP_SCORE)))
    scores = range(TOP_SCORE + 1)
    stats = column_distributions(frame, kpis).summarise(
        counts=F.array(
            *(quantiles.value_count(nearest_score == score) for score in scores)
        ),
        mean_score=quantiles.mean(),
        median_score=quantiles.quantile(0.5),
    )
    counts = F.coalesce("counts", F.array_repeat(F.lit(0).cast("bigint"), len(scores)))
    return add_missing_column_rows(stats, kpis).select(
        F.col("column_name").alias("kpi"),
        F.posexplode(counts).alias("score", "responses"),
        "mean_score",
        "median_score",
    )


def boxplot_stats(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each column that has values."""
    return _compute_boxplot_stats(column_distributions(frame, columns))


def grouped_boxplot(frame: DataFrame, by: str, column: str) -> DataFrame:
    """Compute a column's box plot statistics per group, ranked by ascending median."""
    distribution = quantiles.compute_distribution(frame, [by], as_double(frame, column))
    stats, group_count = checkpoint_and_count(_compute_boxplot_stats(distribution))
    ordered = running_totals(
        stats, [], ["median_value", by], {"boxes": F.lit(1)}, group_count
    )
    median_order = (F.col("boxes_before") + 1).cast("int").alias("median_order")
    return ordered.select(by, median_order, *stats.columns[1:]).orderBy("median_order")


def boxplot_outliers(distribution: quantiles.Distribution) -> DataFrame:
    """Return distinct values strictly outside each group's fences, with side, fence and count."""
    low, high = quantiles.fences(quantiles.quantile(0.25), quantiles.quantile(0.75))
    fences = distribution.summarise(low=low, high=high)
    is_low = F.col("value") < F.col("low")
    return (
        lookup_join(distribution.counts, fences, distribution.keys, distribution.size)
        .filter(is_low | (F.col("value") > F.col("high")))
        .select(
            *distribution.keys,
            F.col("value").alias("outlier_value"),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("low")).otherwise(F.col("high")).alias("fence"),
            "occurrences",
        )
    )


def scatter_density(
    frame: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 40
) -> DataFrame:
    """Bin each column pair into a 2D grid and return the point count and means per cell.

    Each axis has equal-width bins from its minimum to its maximum, numbered from 1. On a constant
    axis, all points fall in the middle bin. Raises ValueError for unknown columns.
    """

    def assign_bin(axis: str) -> Column:
        low = F.col(f"min({axis})")
        high = F.col(f"max({axis})")
        index = F.floor(F.try_divide(bins * (F.col(axis) - low), high - low))
        bin_number = F.least(F.coalesce(index, F.lit(bins // 2)) + 1, F.lit(bins))
        return bin_number.cast("int").alias(f"bin_{axis}")

    points = complete_pairs(frame, pairs)
    # The ranges are safe to broadcast: one row per column pair.
    ranges = points.groupBy("pair").agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    cells = (
        points.join(F.broadcast(ranges), "pair")
        .groupBy("pair", assign_bin("x"), assign_bin("y"))
        .agg(
            F.count("*").alias("points"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
    )
    x_name, y_name = (F.lit(list(names))[F.col("pair")] for names in zip(*pairs))
    return cells.select(
        x_name.alias("column_x"), y_name.alias("column_y"), *cells.columns[1:]
    )


def segment_means(frame: DataFrame, segment: str, kpis: Sequence[str]) -> DataFrame:
    """Compute each KPI's response count and mean per segment, excluding rows with no segment."""
    kpi_stats = [
        make_struct(
            kpi=kpi,
            responses=F.count(as_double(frame, kpi)),
            mean_score=F.bround(F.avg(as_double(frame, kpi)), 2),
        )
        for kpi in kpis
    ]
    return aggregate_rows(
        frame.filter(nan_to_null(frame, segment).isNotNull()), kpi_stats, [segment]
    )


def _compute_boxplot_stats(distribution: quantiles.Distribution) -> DataFrame:
    quartiles = distribution.summarise(
        value_count=quantiles.value_count(),
        q1=quantiles.quantile(0.25),
        median_value=quantiles.quantile(0.5),
        q3=quantiles.quantile(0.75),
    ).filter(F.col("value_count") > 0)
    value = F.col("value")
    low, high = quantiles.fences(F.col("q1"), F.col("q3"))
    inlier = F.when(value.between(low, high), value)
    return (
        lookup_join(
            distribution.counts, quartiles, distribution.keys, distribution.size
        )
        .groupBy(*quartiles.columns)
        .agg(
            F.least(F.min(inlier), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier), "q3").alias("whisker_high"),
            quantiles.value_count(value < low).alias("outliers_low"),
            quantiles.value_count(value > high).alias("outliers_high"),
        )
    )
