"""Tests for boundary conditions, denominators and sort order in the market analyses."""

from datetime import datetime, timedelta

import pytest

from tests.helpers import (
    RUN_TIMESTAMP,
    collect_single_row,
    make_posting,
    postings,
    make_postings_df,
    collect_rows,
    collect_sorted_rows,
)
from vacantia.operators import (
    companies,
    freshness,
    geography,
    salaries,
    volume,
    wording,
)


def test_salary_presence_uses_inclusive_floor_and_lower_median(spark):
    salary_values = [None, 0.0, 17093.0, 17094.0, 20000.5, 30000.0, 40000.0]
    rows = [
        make_posting(i, salary_min=amount) for i, amount in enumerate(salary_values)
    ]
    df = postings(spark, make_posting("x", search_category="hr-jobs"), *rows)
    assert collect_rows(salaries.salary_presence(df)) == [
        ("it-jobs", 7, 6, 85.7, 2, 26774.0, 20001.0),
        ("hr-jobs", 1, 0, 0.0, 0, None, None),
    ]
    assert salaries.salary_presence(df, floor=1).first()["excluded_non_annual"] == 1


def test_tied_categories_share_rank_and_null_medians_rank_last(spark):
    salary_by_category = {"a": 30000.0, "b": 50000.0, "c": None}
    df = postings(
        spark,
        *(
            make_posting(c, search_category=c, salary_min=s)
            for c, s in salary_by_category.items()
        )
    )
    agreement_df = salaries.rank_agreement(df)
    ranks = collect_sorted_rows(
        agreement_df, "search_category", "presence_rank", "pay_rank"
    )
    assert ranks == [("a", 1, 2), ("b", 1, 1), ("c", 3, 3)]


def test_city_share_denominator_includes_cities_outside_top_n(spark):
    locations = ["Madrid", " Madrid , X", "Vigo, Y", "Lugo", "España", None]
    df = make_postings_df(spark, "location_name", locations)
    assert collect_rows(geography.city_ranking(df, n=2)) == [
        ("Madrid", 2, 50.0),
        ("Lugo", 1, 25.0),
    ]
    share_with_country_df = geography.top_city_share(df, cities=["Madrid", "Vigo"], n=1)
    assert collect_single_row(share_with_country_df) == {
        "city": "Madrid",
        "postings": 2,
        "located_rows": 5,
        "pct_madrid_vigo": 40.0,
    }


def test_duplicate_id_counts_once_in_ranking_but_twice_in_concentration(spark):
    df = postings(
        spark,
        make_posting(1, company="Acme"),
        make_posting(1, company="Acme", source_page="p2"),
        make_posting(1, company="ACME ", search_category="hr-jobs"),
        make_posting(2, company="Ac-me"),
        make_posting(3),
    )
    assert collect_rows(companies.top_companies(df)) == [
        ("acme", "Acme", 2, 2, 66.7),
        ("ac-me", "Ac-me", 1, 1, 33.3),
    ]
    assert collect_rows(companies.company_concentration(df, tops=[1, 5])) == [
        (2, 4, 75.0, 100.0, 1)
    ]


def test_only_descriptions_exactly_at_length_limit_count_as_truncated(spark):
    df = make_postings_df(
        spark, "description", ["x" * 499, "🚀" * 500, "x" * 501, None]
    )
    assert collect_rows(wording.description_truncation(df)) == [(1, 1, 25.0)]
    assert collect_rows(wording.description_length(df)) == [(1, 500.0, 500, 499, 501)]


@pytest.mark.parametrize(
    "titles, matches",
    [
        (["Juriste H/F", "CHARGÉE", "confirméh/f"], 3),
        (["ph/fx", "x_h/f", "charge", None], 0),
    ],
)
def test_title_pattern_matches_french_titles(spark, titles, matches):
    df = make_postings_df(spark, "title", titles)
    assert collect_rows(wording.title_pattern_count(df)) == [(matches,)]


def test_staleness_threshold_is_exclusive(spark):
    ages = [timedelta(7), timedelta(7, 1), timedelta(-1)]
    df = make_postings_df(
        spark, "created", [*(RUN_TIMESTAMP - age for age in ages), None]
    )
    counts = collect_single_row(
        freshness.posting_staleness(df, as_of=RUN_TIMESTAMP, days=[7])
    )
    assert counts == {
        "older_than_7d": 1,
        "total": 4,
        "earliest": RUN_TIMESTAMP - timedelta(7, 1),
    }
    with pytest.raises(ValueError, match="time zone"):
        freshness.posting_staleness(df, as_of=datetime(2026, 1, 1))


def test_categories_sort_by_count_descending_and_page_counts_aggregate_across_runs(
    spark,
):
    earlier_posting = make_posting(1, extracted_at=RUN_TIMESTAMP - timedelta(1))
    df = postings(
        spark,
        make_posting(1, search_category="hr-jobs"),
        make_posting(1),
        earlier_posting,
    )
    assert collect_rows(volume.category_frequency(df)) == [
        ("it-jobs", 2, 1, 1, 66.7),
        ("hr-jobs", 1, 1, 1, 33.3),
    ]
    page_counts = collect_rows(volume.page_counts(df, by_run=False))
    assert page_counts == [("hr-jobs", "p1", 1), ("it-jobs", "p1", 2)]
