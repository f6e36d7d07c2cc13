"""Skew-aware joins that keep partitions balanced when a hot key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.shaping import count_by, null_safe_join
from vacantia.scratch import checkpoint, checkpoint_and_count

ROWS_PER_TASK_SETTING = "spark.vacantia.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# A hot key must have over 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that an operator assigns to a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if its measured row count is within the per-task limit.

    Adaptive query execution would also choose a broadcast, but only after shuffling the large side.
    """
    return F.broadcast(df) if row_count <= rows_per_task(df.sparkSession) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run a null-safe ``inner`` or ``left`` join to a lookup table with at most one row per key.

    ``df`` should be cheap to rescan, and ``max_rows`` is a measured upper bound on its row count.
    If that exceeds the per-task limit, rows are counted per key to detect skew. Hot keys then use
    a broadcast join, and only the remaining rows are shuffled.
    """
    skew_threshold = max(rows_per_task(df.sparkSession), max_rows / MAX_HOT_KEYS)
    if max_rows > skew_threshold:
        key_counts = count_by(df, *keys, name="_rows")
        hot_keys, hot_key_count = checkpoint_and_count(
            key_counts.filter(F.col("_rows") > skew_threshold).drop("_rows")
        )
        if hot_key_count:
            return _skew_join(
                df, checkpoint(lookup_df), keys, F.broadcast(hot_keys), how
            )
    return null_safe_join(df, lookup_df, keys, how)


def _skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str,
) -> DataFrame:
    hot_rows, other_rows = (
        null_safe_join(df, hot_keys, keys, join_type) for join_type in ("semi", "anti")
    )
    hot_lookup_df = F.broadcast(null_safe_join(lookup_df, hot_keys, keys, "semi"))
    return null_safe_join(other_rows, lookup_df, keys, how).union(
        null_safe_join(hot_rows, hot_lookup_df, keys, how)
    )
