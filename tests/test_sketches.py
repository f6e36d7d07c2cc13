"""Tests for approximate aggregates against exact results from DuckDB."""

import pytest

from tests.helpers import collect_rows, run_sql
from vacantia.plans import profiles, sql

pytestmark = pytest.mark.parametrize("data_set", ["awkward", "odd", "sf0.1"])


def test_approx_medians_are_input_values_within_rank_tolerance(
    spark, data_folder, data_set
):
    folder = data_folder(data_set)
    query = """
        SELECT search_category, list(salary_min) FROM postings WHERE salary_min >= 17094 GROUP BY 1
        UNION ALL SELECT NULL, list(length(description)) FROM postings WHERE description NOT NULL"""
    values_by_category = dict(zip(*run_sql(query, folder).to_pydict().values()))
    medians = collect_rows(profiles.approx_medians(spark, folder))
    assert len(medians) == len(values_by_category)
    for measure, category, count, median in medians:
        values = values_by_category[category]
        assert (measure, count) == (
            "salary_min" if category else "description_length",
            len(values),
        )
        assert median in values
        assert sum(value <= median for value in values) >= 0.49 * count
        assert sum(value >= median for value in values) >= 0.49 * count


def test_approx_distinct_counts_are_within_five_percent(spark, data_folder, data_set):
    folder = data_folder(data_set)
    query = f"""
        SELECT {sql.utc_date_trunc("extracted_at", "month")} AS month, search_category, count(*),
               count(DISTINCT id), count(DISTINCT title), count(DISTINCT {sql.COMPANY_KEY})
        FROM postings GROUP BY CUBE (month, search_category)"""
    exact = {
        row[:2]: row[2:] for row in zip(*run_sql(query, folder).to_pydict().values())
    }
    estimates = collect_rows(profiles.approx_distinct_counts(spark, folder))
    assert len(estimates) == len(exact)
    for month, category, row_count, *approx_counts in estimates:
        exact_row_count, *exact_counts = exact[month, category]
        assert row_count == exact_row_count
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
