"""Pearson and Spearman correlation. Nulls are dropped pairwise, before ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.ordering import running_totals
from vacantia.operators.pairs import (
    correlation_matrix,
    correlation_coefficient,
    paired_values,
    varies,
)
from vacantia.operators.shaping import constant_rows, count_by
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint_and_count

# Spanish labels for published reports, each with an exclusive upper bound on abs(coefficient).
STRENGTH_LABELS = (
    (0.2, "muy débil"),
    (0.4, "débil"),
    (0.6, "moderada"),
    (0.8, "fuerte"),
)
STRONGEST_LABEL = "muy fuerte"


def corr_matrix_pearson(
    frame: DataFrame, columns: Sequence[str] | None = None, lower_only: bool = False
) -> DataFrame:
    """Compute the Pearson correlation of each column pair; null if either column is constant."""
    return correlation_matrix(frame, columns, _pearson, lower_only)


def corr_matrix_spearman(
    frame: DataFrame, columns: Sequence[str] | None = None, lower_only: bool = False
) -> DataFrame:
    """Compute the Spearman correlation of each column pair, using average ranks for ties."""
    return correlation_matrix(frame, columns, _spearman, lower_only)


def compare_correlations(
    frame: DataFrame, pairs: Sequence[tuple[str, str]], threshold: float = 0.1
) -> DataFrame:
    """Compute the Pearson and Spearman coefficients for each pair and recommend one to report.

    Spearman is recommended when they differ by at least ``threshold``, which indicates that
    outliers or nonlinearity distort Pearson. Labels are null when the coefficients are undefined.
    Raises ValueError for unknown columns.
    """
    joint_counts, row_count = _joint_counts(paired_values(frame, pairs))
    non_null_counts = joint_counts.dropna()
    pair_rows = [
        {"pair": i, "column_x": x, "column_y": y} for i, (x, y) in enumerate(pairs)
    ]
    correlations = (
        constant_rows(
            frame.sparkSession,
            pair_rows,
            "pair: int, column_x: string, column_y: string",
        )
        .join(
            joint_counts.groupBy("pair").agg(F.sum("weight").alias("n_total")),
            "pair",
            "left",
        )
        .join(
            _weighted_pearson(non_null_counts).toDF("pair", "n_validos", "pearson"),
            "pair",
            "left",
        )
        .join(
            _weighted_spearman(non_null_counts, row_count).toDF(
                "pair", "ranked", "spearman"
            ),
            "pair",
            "left",
        )
    )
    abs_diff = F.abs(F.col("pearson") - F.col("spearman"))
    is_close = abs_diff < threshold
    recommended = F.when(is_close, F.col("pearson")).when(~is_close, F.col("spearman"))
    direction = F.when(recommended > 0, "positiva").when(recommended <= 0, "negativa")
    advice = F.when(
        is_close, "Report Pearson: the relation is close to linear"
    ).otherwise("Report Spearman: outliers or a curve distort Pearson")
    explanation = F.format_string(
        "%s (Pearson %.3f, Spearman %.3f, a gap of %.3f).",
        advice,
        "pearson",
        "spearman",
        abs_diff,
    )
    return correlations.select(
        "column_x",
        "column_y",
        "pearson",
        "spearman",
        abs_diff.alias("diferencia"),
        F.when(is_close, "pearson").when(~is_close, "spearman").alias("recomendacion"),
        recommended.alias("valor_recomendado"),
        _strength_label(recommended).alias("fuerza"),
        direction.alias("direccion"),
        F.coalesce("n_validos", F.lit(0)).alias("n_validos"),
        F.coalesce("n_total", F.lit(0)).alias("n_total"),
        F.when(abs_diff.isNotNull(), explanation).alias("interpretacion"),
    )


def _strength_label(coefficient: Column) -> Column:
    label = F.when(coefficient.isNull(), None)
    for upper_bound, name in STRENGTH_LABELS:
        label = label.when(F.abs(coefficient) < upper_bound, name)
    return label.otherwise(STRONGEST_LABEL)


def _pearson(values: DataFrame) -> DataFrame:
    # Rounding can leave a constant column with a tiny variance, so its range is checked instead.
    coefficient = correlation_coefficient(
        F.covar_pop("x", "y"), F.var_pop("x"), F.var_pop("y")
    )
    return values.groupBy("pair").agg(
        F.count("*").alias("pair_count"),
        F.when(varies("x") & varies("y"), coefficient).alias("coefficient"),
    )


def _spearman(values: DataFrame) -> DataFrame:
    return _weighted_spearman(*_joint_counts(values))


def _joint_counts(values: DataFrame) -> tuple[DataFrame, int]:
    """Return the row count per ``pair, x, y`` as ``weight``, along with the number of groups."""
    return checkpoint_and_count(count_by(values, "pair", "x", "y", name="weight"))


def _weighted_pearson(joint_counts: DataFrame) -> DataFrame:
    weight = F.col("weight")
    means = joint_counts.groupBy("pair").agg(
        *(
            (F.sum(weight * F.col(name)) / F.sum(weight)).alias(f"mean_{name}")
            for name in "xy"
        )
    )
    x, y = (F.col(name) - F.col(f"mean_{name}") for name in "xy")
    coefficient = correlation_coefficient(
        F.sum(weight * x * y), F.sum(weight * x * x), F.sum(weight * y * y)
    )
    # The means are safe to broadcast: one row per column pair.
    return (
        joint_counts.join(F.broadcast(means), "pair")
        .groupBy("pair")
        .agg(F.sum(weight), F.when(varies("x") & varies("y"), coefficient))
    )


def _weighted_spearman(joint_counts: DataFrame, max_rows: int) -> DataFrame:
    """Compute Spearman by ranking distinct values, not rows: rank x, sum by y, then rank y."""
    weight, rank = F.col("weight"), F.col("rank")
    x_values = joint_counts.groupBy("pair", "x").agg(F.sum(weight).alias("weight"))
    x_ranks = _with_centred_ranks(x_values, "x", max_rows).select("pair", "x", "rank")
    y_values = (
        lookup_join(joint_counts, x_ranks, ["pair", "x"], max_rows)
        .groupBy("pair", "y")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * rank).alias("x_ranks"),
            F.sum(weight * rank * rank).alias("x_squares"),
        )
    )
    coefficient = correlation_coefficient(
        F.sum(F.col("x_ranks") * rank), F.sum("x_squares"), F.sum(weight * rank * rank)
    )
    return (
        _with_centred_ranks(y_values, "y", max_rows)
        .groupBy("pair")
        .agg(F.sum(weight).alias("pair_count"), coefficient.alias("coefficient"))
    )


def _with_centred_ranks(counts: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Add each value's average ``rank`` within its pair, centred on zero."""
    cumulative = running_totals(
        counts, ["pair"], [column], {"weight": F.col("weight")}, max_rows
    )
    return cumulative.withColumn(
        "rank", F.col("weight_before") + (F.col("weight") - F.col("weight_total")) / 2
    )
