"""Ranking and window operations that stay distributed when group sizes are skewed."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.operators.shaping import count_by, null_safe_join
from vacantia.operators.skew import rows_per_task
from vacantia.scratch import checkpoint


def ascending(*columns: Column | str) -> list[Column]:
    """Return the library's tie-break order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending_by(column: str, *tie_breakers: Column | str) -> list[Column]:
    """Return a sort order of ``column`` descending, then the tie-breakers ascending."""
    return [F.desc(column), *ascending(*tie_breakers)]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in the ``place`` column.

    Spark applies a row-number filter in each input task before the shuffle (a partial
    WindowGroupLimit in the plan). A hot key therefore shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(place, row_number).filter(F.col(place) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Handles skew like ``top_per_key``."""
    return top_per_key(df, keys, order, 1, place="_place").drop("_place")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
    max_group_rows: int,
) -> DataFrame:
    """Add each measure's sum over the group's preceding rows and over the whole group.

    The new columns are ``<name>_before`` and ``<name>_total``. ``order`` must be unique within a
    group, and ``max_group_rows`` is a measured upper bound on the size of the largest group.

    A plain window is used if every group fits in one task. Otherwise the rows are range-partitioned
    into task-sized slices. Each slice computes local running totals and adds the totals of the
    preceding slices, so the per-group window processes only one row per slice.
    """
    task_limit = rows_per_task(df.sparkSession)
    if max_group_rows > task_limit:
        df = checkpoint(df)
        row_count, max_count = (
            count_by(df, *keys, name="_n").agg(F.sum("_n"), F.max("_n")).first()
        )
        if row_count and max_count > task_limit:
            return _running_totals_by_slice(
                df, keys, order, measures, math.ceil(row_count / task_limit)
            )
    return df.withColumns(_window_sums(keys, order, measures))


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    offset: int,
    max_group_rows: int,
) -> DataFrame:
    """Add ``position`` (1-based), ``group_rows`` and ``neighbour``, the value ``offset`` rows ahead.

    See ``running_totals`` for the shared arguments. If a group may be too large for a window, rows
    are numbered in slices and the lead value is found by a self-join on the row number.
    """
    if max_group_rows <= rows_per_task(df.sparkSession):
        window = Window.partitionBy(*keys).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            F.row_number().over(window).cast("bigint").alias("position"),
            F.count("*").over(full_window).alias("group_rows"),
            F.lead(value, offset).over(window).alias("neighbour"),
        )
    running_counts = running_totals(
        df, keys, order, {"_rows": F.lit(1)}, max_group_rows
    )
    numbered_df = checkpoint(
        running_counts.select(
            *df.columns,
            (F.col("_rows_before") + 1).alias("position"),
            F.col("_rows_total").alias("group_rows"),
        )
    )
    shifted_position = (F.col("position") - offset).alias("position")
    lead_df = numbered_df.select(*keys, shifted_position, value.alias("neighbour"))
    return null_safe_join(numbered_df, lead_df, [*keys, "position"], "left")


def _running_totals_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
    num_partitions: int,
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    slice_totals = {
        f"_slice_{name}": F.sum(measure) for name, measure in measures.items()
    }
    offsets = _window_sums(
        keys, ["_slice"], {name: F.col(name) for name in slice_totals}
    )
    slice_offsets = (
        partitioned_df.groupBy(*slice_keys)
        .agg(*(total.alias(name) for name, total in slice_totals.items()))
        .withColumns(offsets)
        .drop(*slice_totals)
    )
    local_sums = _window_sums(slice_keys, order, measures)
    sums = {}
    for name in measures:
        sums[f"{name}_before"] = (
            F.col(f"_slice_{name}_before") + local_sums[f"{name}_before"]
        )
        sums[f"{name}_total"] = F.col(f"_slice_{name}_total")
    return (
        null_safe_join(partitioned_df, slice_offsets, slice_keys)
        .withColumns(sums)
        .drop("_slice", *offsets)
    )


def _window_sums(
    keys: Sequence[str], order: Sequence[str], measures: Mapping[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, measure in measures.items():
        sums[f"{name}_before"] = F.sum(measure).over(running_window) - measure
        sums[f"{name}_total"] = F.sum(measure).over(full_window)
    return sums
