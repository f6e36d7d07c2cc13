"""A mergeable quantile sketch stored as counts per log bucket (DDSketch; Masson et al., 2019).

Quantile estimates have a relative error of at most ``RELATIVE_ERROR``. Merging sums the counts, so
results are independent of partitioning, and sketches of crawls or sources can be stored and
combined. Each group has at most about 2,000 buckets, regardless of its row count.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, notably zero, are clamped to this value before bucketing.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return counts ``n`` per group and ``bucket`` of a non-negative ``value``, ignoring nulls."""
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(MIN_INDEXABLE_VALUE)))
        / log(BUCKET_GROWTH_FACTOR)
    )
    non_null_df = df.filter(F.col("value").isNotNull())
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one column per named quantile."""
    group_window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "reached": F.sum("n").over(group_window.orderBy("bucket")),
            "total": F.sum("n").over(group_window),
        }
    )
    bucket_value = (
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(
                F.when(F.col("reached") >= quantile * F.col("total"), bucket_value)
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
