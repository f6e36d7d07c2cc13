"""Boundary value tests for the salary checks against hand-calculated results."""

import pytest

from tests.helpers import make_posting, postings, collect_rows, collect_sorted_rows
from vacantia.operators import quality, salary_checks

BOUNDS = [(0, 5), (30.5, 61), (12000, 1), (17093, None), (17094, 17094)]
BOUNDS += [(150000, None), (200000, None)]


@pytest.fixture(scope="module")
def salaries(spark):
    rows = [
        make_posting(n, salary_min=low, salary_max=high)
        for n, (low, high) in enumerate(BOUNDS)
    ]
    return postings(
        spark, *rows, make_posting("none", search_category="hr-jobs", salary_max=9)
    )


def test_salary_outlier_thresholds_are_exclusive(salaries):
    low_rows = collect_sorted_rows(
        salary_checks.low_salary_rows(salaries), "id", "min_max_ratio"
    )
    assert low_rows == [("0", None), ("1", 2.0)]
    assert collect_rows(salary_checks.high_salary_rows(salaries), "id") == [("6",)]
    highest_df = salary_checks.extreme_values(salaries, "salary_min", 2, highest=True)
    assert collect_rows(highest_df) == [(1, 200000), (2, 150000)]


def test_detects_misparsed_thousands_separators(salaries):
    assert collect_rows(salary_checks.non_integer_values(salaries)) == [(30.5, 1)]
    assert collect_rows(salary_checks.rescale_check(salaries)) == [(0, 30500, 2)]


def test_salary_equal_to_floor_counts_as_annual(salaries):
    expected_metrics = 7, 4, *map(pytest.approx, (400 / 7, 396217.5 / 7, 367094 / 3))
    impact_rows = collect_sorted_rows(salary_checks.floor_impact(salaries))
    assert impact_rows == [("it-jobs", *expected_metrics), (None, *expected_metrics)]
    assert collect_rows(salary_checks.floor_by_category(salaries)) == [("it-jobs", 4)]
    assert collect_rows(salary_checks.threshold_sensitivity(salaries)) == [
        (16576, 3, 4, 12000, 17093),
        (17094, 4, 3, 17093, 17094),
    ]


def test_zero_is_a_round_value(salaries):
    assert collect_rows(salary_checks.round_value_share(salaries)) == [
        (7, 7, 3, pytest.approx(300 / 7))
    ]


def test_equal_or_missing_bounds_are_not_inverted(salaries):
    assert collect_rows(quality.inverted_range(salaries)) == [(1, 4)]
    assert collect_rows(quality.paired_presence(salaries)) == [
        ("salary", 4, 3, 1, 0),
        ("coordinates", 0, 0, 0, 8),
    ]
