"""DataFrame reshaping helpers: unpivoting, literal rows and grand totals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.columns import quoted_col


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a literal that is sent to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Build a small literal DataFrame with schema ``fields``, e.g. ``name: string, size: int``."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{fields}>>"))
    )


def make_struct(**fields: Column | str | float | None) -> Column:
    """Build a named struct. Plain Python values, including strings, become literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def explode_structs(
    df: DataFrame, structs: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per struct, retaining the ``keep`` columns."""
    return df.select(*keep, F.inline(F.array(*structs)))


def aggregate_rows(
    df: DataFrame, structs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row per group and struct of aggregates."""
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )


def to_long_form(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` to ``column_name, value`` rows, so one aggregation covers many columns."""
    wide_df = df.select(*keep, *(value.alias(name) for name, value in values.items()))
    return wide_df.unpivot(
        list(keep), [quoted_col(name) for name in values], "column_name", "value"
    )


def add_missing_column_rows(stats: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each name missing from ``stats.column_name``."""
    rows = [{"column_name": name} for name in column_names]
    expected = constant_rows(stats.sparkSession, rows, "column_name: string")
    return expected.join(stats, "column_name", "left")


def count_by(df: DataFrame, *keys: Column | str, name: str = "postings") -> DataFrame:
    """Return the row count per group in a column called ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def grand_total(df: DataFrame, column: Column | str) -> Column:
    """Return the sum of ``column`` over all of ``df`` as a scalar subquery.

    This avoids an unpartitioned window, which would shuffle every row to a single task.
    """
    return df.agg(F.sum(column)).scalar()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        quoted_col(key).eqNullSafe(quoted_col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
