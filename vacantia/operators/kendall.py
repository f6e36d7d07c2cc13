"""Compute Kendall's tau-b (Kendall, 1945) without materialising row pairs.

Encode y as order-preserving integers. For two rows with different codes, the most significant
differing bit determines which has the greater y. For each bit, rows are grouped by the bits above
it, and running totals ordered by x count the concordant and discordant pairs. This takes one pass
per bit over the (x, y) frequency table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.ordering import running_totals
from vacantia.operators.pairs import correlation_matrix, correlation_coefficient
from vacantia.operators.shaping import nested_literal, count_by
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint_and_count

# The approximation bins each column at 2 ** CUT_BITS quantiles (relative error 1 / SKETCH_ACCURACY).
CUT_BITS = 8
SKETCH_ACCURACY = 4000


def corr_matrix_kendall(
    frame: DataFrame, columns: Sequence[str] | None = None, lower_only: bool = False
) -> DataFrame:
    """Compute exact tau-b for every column pair. The cost grows with column cardinality."""
    return correlation_matrix(frame, columns, _exact_tau, lower_only)


def approx_kendall_matrix(
    frame: DataFrame, columns: Sequence[str] | None = None, lower_only: bool = False
) -> DataFrame:
    """Approximate tau-b from all rows with a fixed-size shuffle, within 0.02 for continuous columns.

    Values are replaced by quantile bins. A frequent value gets its own bin, so real ties stay
    exact, and only the few row pairs that share a bin are treated as ties.
    """
    return correlation_matrix(frame, columns, _binned_tau, lower_only)


def _exact_tau(values: DataFrame) -> DataFrame:
    counts, row_count = checkpoint_and_count(
        count_by(values, "pair", "x", "y", name="weight")
    )
    y_values = counts.select("pair", "y").distinct()
    codes = running_totals(
        y_values, ["pair"], ["y"], {"values": F.lit(1)}, row_count
    ).select(
        "pair",
        "y",
        F.col("values_before").alias("code"),
        F.length(F.bin(F.col("values_total") - 1)).alias("bits"),
    )
    return _weighted_tau(lookup_join(counts, codes, ["pair", "y"], row_count))


def _binned_tau(values: DataFrame) -> DataFrame:
    cut_count = 2**CUT_BITS
    probabilities = nested_literal(
        [i / cut_count for i in range(1, cut_count)], "array<double>"
    )
    cut_exprs = [
        F.concat(
            F.array(F.min(column)),
            F.percentile_approx(column, probabilities, SKETCH_ACCURACY),
        )
        for column in ("x", "y")
    ]
    # Collects only one row per column pair.
    cut_rows = values.groupBy("pair").agg(*cut_exprs).toDF("pair", "x", "y").collect()
    for column in ("x", "y"):
        values = _with_bins(
            values, column, {row["pair"]: row[column] for row in cut_rows}
        )
    counts = count_by(values, "pair", "x", F.col("y").alias("code"), name="weight")
    return _weighted_tau(counts.withColumn("bits", F.lit(CUT_BITS + 1)))


def _with_bins(
    values: DataFrame, column: str, cuts: dict[int, list[float]]
) -> DataFrame:
    """Replace a column with its bin index: even for a cut point, odd for the interval above it."""
    cuts_by_pair = [cuts.get(pair) for pair in range(max(cuts, default=0) + 1)]
    pair_cuts = F.get(nested_literal(cuts_by_pair, "array<array<double>>"), "pair")
    value, cut_index = F.col(column), F.col("_cut")
    # Binary search for the last cut point <= value, using one projection per step.
    values = values.withColumn("_cut", F.lit(0))
    for bit in reversed(range(CUT_BITS)):
        next_index = cut_index + 2**bit
        values = values.withColumn(
            "_cut",
            F.when(F.get(pair_cuts, next_index) <= value, next_index).otherwise(
                cut_index
            ),
        )
    is_above_cut = value > F.get(pair_cuts, cut_index)
    return values.withColumn(column, cut_index * 2 + is_above_cut.cast("int")).drop(
        "_cut"
    )


def _weighted_tau(counts: DataFrame) -> DataFrame:
    """Compute tau-b from ``pair, x, code, bits, weight`` rows; ``bits`` is the code's bit width."""
    weight, bit = F.col("weight"), F.col("bit")
    is_bit_set = F.getbit("code", bit) == 1
    bit_counts, row_count = checkpoint_and_count(
        counts.withColumn("bit", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)))
        .groupBy(
            "pair",
            (F.col("bits") - 1 - bit).alias("depth"),
            F.expr("shiftright(code, bit + 1)").alias("leading_bits"),
            "x",
        )
        .agg(
            F.sum(F.when(is_bit_set, 0).otherwise(weight)).alias("low"),
            F.sum(F.when(is_bit_set, weight).otherwise(0)).alias("high"),
        )
    )
    # Cast to double because products of counts overflow 64-bit integers at a few billion rows.
    low = F.col("low").cast("double")
    high = F.col("high").cast("double")
    totals = running_totals(
        bit_counts,
        ["pair", "depth", "leading_bits"],
        ["x"],
        {"low": low, "high": high},
        row_count,
    )
    low_before = F.col("low_before")
    high_before = F.col("high_before")
    # Depth 0 has no leading bits, so one group holds each of the column pair's rows exactly once.
    root_weight = F.when(F.col("depth") == 0, F.col("low") + F.col("high"))
    tau = correlation_coefficient(
        F.sum(high * low_before - low * high_before),
        F.sum(root_weight * (low_before + high_before)),
        F.sum(high * F.col("low_total")),
    )
    return totals.groupBy("pair").agg(
        F.sum(root_weight).alias("pair_count"), tau.alias("coefficient")
    )
