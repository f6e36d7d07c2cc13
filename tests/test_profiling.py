"""Tests for the profilers on schemas other than the raw table's, with pandas as the reference."""

import pytest

from tests.helpers import (
    assert_same_rows,
    collect_single_row,
    collect_rows,
    collect_sorted_rows,
    table,
)
from vacantia.operators import overview, profiling
from vacantia.sources.datasets import read_kpi_scores

NAN = float("nan")


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, 2.5, "a", True),
        (1, 2.5, "a", True),
        (1, NAN, "b", None),
        (None, 7.0, None, False),
        (None, None, "a", False),
    ]
    return table(
        spark, "`order.key` int, `unit price` double, kind string, paid boolean", rows
    )


def test_numeric_describe_matches_pandas(orders):
    summary_pdf = orders.toPandas().describe().T
    expected = [
        (name, int(count), *stats) for name, count, *stats in summary_pdf.itertuples()
    ]
    assert_same_rows(collect_rows(overview.numeric_describe(orders)), expected)


def test_nan_counts_as_missing(orders):
    assert collect_rows(overview.null_profile(orders)) == [
        ("order.key", 2, 40.0),
        ("unit price", 2, 40.0),
        ("kind", 1, 20.0),
        ("paid", 1, 20.0),
    ]


def test_repeated_null_keys_count_as_duplicates(orders):
    counts = collect_single_row(overview.duplicate_counts(orders, key="order.key"))
    assert counts == {
        "total_rows": 5,
        "distinct_ids": 2,
        "duplicate_ids": 3,
        "duplicate_rows": 1,
    }


def test_eda_report_omits_sections_without_applicable_columns(orders):
    report_df = overview.eda_report(orders.select("paid"), key="paid")
    sections = {section for (section,) in collect_rows(report_df, "section")}
    assert sections == {"shape", "missing", "duplicates"}


def test_value_counts_includes_nulls_only_for_requested_columns(orders):
    counts_df = profiling.value_counts(
        orders, ["order.key", "kind"], n=2, keep_null=["order.key"]
    )
    assert collect_sorted_rows(counts_df) == [
        ("kind", 1, "a", None, 3, 4, 2),
        ("kind", 2, "b", None, 1, 4, 2),
        ("order.key", 1, None, 1.0, 3, 3, 1),
        ("order.key", 2, None, None, 2, 3, 1),
    ]


def test_presence_crosstab_omits_unobserved_combinations(orders):
    crosstab_df = profiling.presence_crosstab(
        orders.where("kind = 'a'"), "kind", "paid"
    )
    assert collect_sorted_rows(crosstab_df) == [(True, "false", 1), (True, "true", 2)]


def test_duplicate_counts_uses_deep_equality_for_nested_values(spark):
    rows = [
        (1, [1, None], {"a": 1}),
        (1, [None, 1], {"a": 1}),
        (1, [None, 1], {"a": 1}),
    ]
    df = table(spark, "id int, numbers array<int>, tags map<string, int>", rows)
    assert collect_single_row(overview.duplicate_counts(df))["duplicate_rows"] == 1


def test_eda_report_on_kpi_scores_matches_pandas(spark, data_folder):
    scores_df = read_kpi_scores(spark, data_folder("sf0.01"))
    scores_pdf = scores_df.toPandas()
    report_rows = collect_rows(overview.eda_report(scores_df, key="response_id"))
    metrics = {
        (column, metric, item): value for _, column, metric, item, value in report_rows
    }
    assert metrics[None, "duplicate_rows", None] == scores_pdf.duplicated().sum()
    assert (
        metrics[None, "duplicate_ids", None]
        == scores_pdf.response_id.duplicated().sum()
    )
    assert metrics["pay", "nulls", None] == scores_pdf.pay.isna().sum()
    assert metrics["pay", "std", None] == pytest.approx(scores_pdf.pay.std())
    assert (
        metrics["segment", "top", scores_pdf.segment.mode()[0]]
        == scores_pdf.segment.value_counts().max()
    )
