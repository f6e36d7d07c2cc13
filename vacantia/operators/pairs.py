"""Reshape column pairs to long form so one aggregation can compute a full correlation matrix."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vacantia.functions.columns import as_double, columns_of_type, require_columns
from vacantia.operators.shaping import constant_rows

# Takes rows of ``pair, x, y`` and returns ``pair, pair_count, coefficient``.
CorrelationMeasure = Callable[[DataFrame], DataFrame]


def complete_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``pair, x, y`` rows where both values are present; ``pair`` indexes into ``pairs``."""
    return paired_values(df, pairs).dropna()


def paired_values(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``pair, x, y`` rows like ``complete_pairs``, but keep rows with missing values."""
    names = sorted({name for pair in pairs for name in pair})
    require_columns(df, names)
    numeric_df = df.select(
        *(as_double(df, n).alias(f"c{i}") for i, n in enumerate(names))
    )
    stack_args = [
        f"{i}, c{names.index(x)}, c{names.index(y)}" for i, (x, y) in enumerate(pairs)
    ]
    return numeric_df.selectExpr(
        f"stack({len(pairs)}, {', '.join(stack_args)}) AS (pair, x, y)"
    )


def varies(column: str) -> Column:
    """Return an aggregate that checks whether the column has at least two distinct values."""
    return F.min(column) < F.max(column)


def correlation_coefficient(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Return sum_xy / sqrt(sum_xx * sum_yy), clamped to [-1, 1] for rounding; null if undefined."""
    ratio = F.try_divide(sum_xy, F.sqrt(sum_xx * sum_yy))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] | None,
    measure: CorrelationMeasure,
    lower_only: bool,
) -> DataFrame:
    """Return ``column_a, column_b, pair_count, coefficient`` for every column pair.

    ``columns`` defaults to the numeric columns. Each pair is computed once and mirrored.
    ``lower_only`` keeps only the entries below the diagonal.
    """
    columns = list(columns or columns_of_type(df, NumericType))
    diagonal = [(name, name) for name in columns]
    off_diagonal = list(combinations(columns, 2))
    results = (
        complete_pairs(df, diagonal)
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(varies("x"), 1.0).alias("coefficient"),
        )
    )
    if off_diagonal:
        corr_df = measure(complete_pairs(df, off_diagonal))
        results = results.unionByName(
            corr_df.withColumn("pair", F.col("pair") + len(diagonal))
        )

    pair_index = {frozenset(pair): i for i, pair in enumerate(diagonal + off_diagonal)}
    cells = [
        {"column_a": a, "column_b": b, "pair": pair_index[frozenset((a, b))]}
        for row, a in enumerate(columns)
        for b in (columns[:row] if lower_only else columns)
    ]
    matrix = constant_rows(
        df.sparkSession, cells, "column_a: string, column_b: string, pair: int"
    )
    return matrix.join(results, "pair", "left").drop("pair").fillna(0, ["pair_count"])
