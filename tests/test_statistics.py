"""Tests for the statistical operators against NumPy and pandas reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, collect_sorted_rows, table
from vacantia.operators import correlation, distributions, kendall, regression, trimming
from vacantia.plans import statistics
from vacantia.schema import ATTRIBUTE_COLUMNS, POSTING_NUMERIC_COLUMNS


def tau_b(x, y):
    """Compute Kendall's tau-b by brute force over all pairs of rows."""
    dx, dy = (np.sign(values[:, None] - values).astype(np.int8) for values in (x, y))
    denominator = np.sqrt(float(np.count_nonzero(dx)) * np.count_nonzero(dy))
    return (dx * dy).sum() / denominator if denominator else np.nan


MEASURES = {
    correlation.corr_matrix_pearson: lambda x, y: x.corr(y),
    correlation.corr_matrix_spearman: lambda x, y: x.rank().corr(y.rank()),
    kendall.corr_matrix_kendall: lambda x, y: tau_b(x.to_numpy(), y.to_numpy()),
}


def brute_force_matrix(pdf, corr_fn):
    rows = []
    for a in pdf:
        for b in pdf:
            pairs_pdf = pdf[pdf[a].notna() & pdf[b].notna()]
            is_defined = min(pairs_pdf[a].nunique(), pairs_pdf[b].nunique()) > 1
            rows.append(
                (
                    a,
                    b,
                    len(pairs_pdf),
                    float(corr_fn(pairs_pdf[a], pairs_pdf[b])) if is_defined else None,
                )
            )
    return rows


def make_numeric_df(spark, pdf):
    return table(
        spark, ", ".join(f"`{name}` double" for name in pdf), pdf.to_dict("records")
    )


def assert_close_to_tau_b(matrix_df, pdf):
    expected = sorted(brute_force_matrix(pdf, MEASURES[kendall.corr_matrix_kendall]))
    for actual, (*cell, coefficient) in zip(
        sorted(collect_rows(matrix_df)), expected, strict=True
    ):
        assert actual == (*cell, pytest.approx(coefficient, abs=0.02))


@pytest.fixture(scope="module")
def mixed_columns():
    rng = np.random.default_rng(3)
    base = rng.normal(size=90)
    pdf = pd.DataFrame(
        {
            "smooth.x": base,
            "curved": np.exp(3 * base + rng.normal(size=90)),
            "tied": np.round(rng.normal(size=90) - base),
            "constant": 0.1,
            "blank": np.nan,
        }
    )
    return pdf.mask(rng.random(pdf.shape) < 0.15)


@pytest.mark.parametrize("matrix", MEASURES)
def test_correlation_matrices_match_reference(
    spark, either_path, mixed_columns, matrix
):
    actual = collect_rows(matrix(make_numeric_df(spark, mixed_columns)))
    assert_same_rows(actual, brute_force_matrix(mixed_columns, MEASURES[matrix]))


def test_lower_triangle_has_each_pair_once(spark):
    df = table(
        spark, "a int, b int, c int, note string", [(1, 2, 3, ""), (2, 1, 4, "")]
    )
    lower_df = correlation.corr_matrix_pearson(df, lower_only=True)
    assert collect_sorted_rows(lower_df) == [
        ("b", "a", 2, -1.0),
        ("c", "a", 2, 1.0),
        ("c", "b", 2, -1.0),
    ]


def test_approx_kendall_is_within_tolerance_with_heavy_ties_and_sparse_overlap(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=4000)
    pdf = pd.DataFrame(
        {
            "smooth": base,
            "noisy": np.exp(base + rng.normal(size=4000)),
            "nearly_constant": np.where(rng.random(4000) < 0.005, base, 0.0),
            "only_at_the_top": np.where(base > 2.6, -base, np.nan),
            "constant": 1.0,
        }
    )
    assert_close_to_tau_b(
        kendall.approx_kendall_matrix(make_numeric_df(spark, pdf)), pdf
    )


@pytest.mark.parametrize("data_set", ["awkward", "sf0.01"])
def test_approx_kendall_is_within_tolerance_on_postings(spark, data_folder, data_set):
    folder = data_folder(data_set)
    pdf = pd.read_parquet(
        f"{folder}/postings.parquet", columns=list(POSTING_NUMERIC_COLUMNS)
    )
    assert_close_to_tau_b(statistics.approx_kendall_matrix(spark, folder), pdf)


def test_spearman_is_recommended_when_an_outlier_distorts_pearson(spark):
    rows = [(n, 2 * n, -n if n < 19 else -9999, 1) for n in range(20)]
    df = table(spark, "x int, linear int, outlier int, constant int", rows)
    pairs = [("x", "linear"), ("x", "outlier"), ("x", "constant")]
    comparison_df = correlation.compare_correlations(df, pairs)
    assert collect_sorted_rows(
        comparison_df, "column_y", "recomendacion", "fuerza", "direccion"
    ) == [
        ("constant", None, None, None),
        ("linear", "pearson", "muy fuerte", "positiva"),
        ("outlier", "spearman", "muy fuerte", "negativa"),
    ]


def test_unknown_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match=r"No such columns: \['y'\]"):
        correlation.compare_correlations(table(spark, "x int", []), [("x", "y")])


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_importance_matches_least_squares(spark, data_folder, data_set):
    folder = data_folder(data_set)
    columns = [*ATTRIBUTE_COLUMNS, "satisfaction"]
    pdf = pd.read_parquet(f"{folder}/kpi_scores.parquet", columns=columns).dropna()
    z_scores = ((pdf - pdf.mean()) / pdf.std()).to_numpy()
    weights = np.linalg.lstsq(z_scores[:, :-1], z_scores[:, -1])[0].tolist()
    ranked = sorted(zip(ATTRIBUTE_COLUMNS, weights), key=lambda entry: -abs(entry[1]))
    expected = [
        (
            name,
            weight,
            abs(weight),
            rank,
            "positive" if weight >= 0 else "negative",
            len(pdf),
        )
        for rank, (name, weight) in enumerate(ranked, start=1)
    ]
    assert_same_rows(
        collect_rows(statistics.driver_importance(spark, folder)), expected
    )


def test_importance_ignores_scale_and_breaks_ties_by_name(spark):
    rows = [(a * 1000 + 7, b, c, a - b) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    df = table(spark, "a int, b int, c int, y int", [*rows, (None, 5, 5, 5)])
    ranking_df = regression.driver_importance(df, "y", ["c", "b", "a"])
    assert collect_rows(
        ranking_df, "attribute", "importance_rank", "direction", "rows_used"
    ) == [
        ("a", 1, "positive", 8),
        ("b", 2, "negative", 8),
        ("c", 3, "positive", 8),
    ]


@pytest.mark.parametrize("second_feature", ["3 * a + 1", "4"])
def test_importance_is_null_with_collinear_or_constant_features(spark, second_feature):
    df = table(spark, "a int, y int", [(1, 2), (2, 1), (3, 7)])
    ranking_df = regression.driver_importance(
        df.withColumn("b", F.expr(second_feature)), "y", "ab"
    )
    assert collect_rows(ranking_df) == [
        (name, None, None, None, None, 3) for name in "ab"
    ]


@pytest.mark.parametrize(
    "values", [[n / 10 for n in range(31)], [7.0, 7.0], [-3.0, 0.0, 1e6]]
)
def test_histogram_counts_match_bin_edges(spark, values):
    df = table(spark, "x double", [(value,) for value in [*values, None, float("nan")]])
    bins = sorted(collect_rows(distributions.histogram(df, "x", bins=30)))
    assert [bin_number for bin_number, *_ in bins] == list(range(1, 31))
    assert sum(count for *_, count in bins) == len(values)
    for bin_number, lower, upper, count in bins:
        assert count == sum(
            lower <= v < upper or (bin_number == 30 and v == upper) for v in values
        )


def test_boxplot_whiskers_never_fall_inside_iqr(spark, either_path):
    groups = {"skewed": [1, 1, 1, 100], None: [*range(30), -99], "blank": [None]}
    df = table(
        spark, "g string, x int", [(g, x) for g, xs in groups.items() for x in xs]
    )
    assert collect_rows(distributions.grouped_boxplot(df, "g", "x")) == [
        ("skewed", 1, 4, 1.0, 1.0, 25.75, 1.0, 25.75, 0, 1),
        (None, 2, 31, 6.5, 14.0, 21.5, 0.0, 29.0, 1, 0),
    ]


def reference_iqr_trim(values):
    inliers = np.array(values)
    iterations = 0
    low_count = 0
    high_count = 0
    while True:
        q1, q3 = np.percentile(inliers, [25, 75])
        is_low = inliers < q1 - 1.5 * (q3 - q1)
        is_high = inliers > q3 + 1.5 * (q3 - q1)
        if not (is_low | is_high).any():
            stats = [inliers.min(), np.median(inliers), inliers.mean(), inliers.max()]
            return iterations, len(inliers), low_count, high_count, *map(float, stats)
        iterations = iterations + 1
        low_count = low_count + int(is_low.sum())
        high_count = high_count + int(is_high.sum())
        inliers = inliers[~(is_low | is_high)]


def test_trimming_iterates_until_convergence(spark, either_path):
    rng = random.Random(5)
    groups = {
        "many repetitions": [2.0**n for n in range(40)],
        "both tails": [float(round(rng.gauss(0, 9) ** 3)) for _ in range(120)],
        "on the fence": [0.0, 2.0, 3.0, 4.0, 7.0],
        "tied": [5.0] * 9 + [4.0, 6.0],
        "single": [1.0],
        None: [1.0, 2.0, 3.0, 50.0, 900.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = trimming.trim_outliers(
        table(spark, "key string, x double", rows), ["key"], "x"
    )
    expected = [(key, *reference_iqr_trim(values)) for key, values in groups.items()]
    assert max(iterations for _, iterations, *_ in expected) > 5
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("data_set", ["awkward", "sf0.01", "odd"])
def test_salary_outlier_trimming_matches_reference(spark, data_folder, data_set):
    folder = data_folder(data_set)
    groups = {}
    salaries_pdf = pd.read_parquet(f"{folder}/postings.parquet").dropna(
        subset="salary_min"
    )
    for row in salaries_pdf.itertuples():
        city = (
            None
            if row.location_name is None
            else row.location_name.split(",")[0].strip()
        )
        groups.setdefault((row.search_category, city), []).append(row.salary_min)
    expected = [(*key, *reference_iqr_trim(values)) for key, values in groups.items()]
    assert_same_rows(
        collect_rows(statistics.salary_outlier_trimming(spark, folder)), expected
    )
