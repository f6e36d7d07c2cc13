"""Check column profiles and location, company, page and week counts against hand-computed values."""

from datetime import date, timedelta

import pytest

from tests.helpers import (
    make_posting,
    postings,
    make_postings_df,
    collect_rows,
    collect_sorted_rows,
    table,
    utc,
)
from vacantia.operators import (
    companies,
    distributions,
    freshness,
    geography,
    profiling,
    quality,
    volume,
    wording,
)


@pytest.fixture(scope="module")
def ads(spark):
    tenerife = "Santa Cruz de Tenerife, Canarias"
    return postings(
        spark,
        make_posting(1, location_name=tenerife, company="Acme", title="Vendeur H/F"),
        make_posting(
            2,
            location_name=tenerife,
            company="Acme",
            title="Chargé",
            category_tag="it-jobs",
        ),
        make_posting(3, location_name=tenerife, title="Tech/Finance", source_page="p5"),
        make_posting(
            4, location_name="España", company="AC-ME", category_tag="hr-jobs"
        ),
        make_posting(5, location_name="Madrid", company=" madrid", source_page="p10"),
        make_posting(6),
    )


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("a", 4), (None, 99), ("b", None)]
    return table(spark, "segment string, score int", rows)


def test_location_granularity_and_employer_counts(ads):
    assert collect_rows(geography.location_granularity(ads)) == [
        ("city_and_region", 3, 50.0),
        *(
            (level, 1, 16.7)
            for level in ("country_level", "missing", "region_or_city_only")
        ),
    ]
    assert collect_rows(geography.coarse_locations(ads, n=1)) == [("España", 1, 2)]
    assert collect_rows(geography.location_employers(ads)) == [("Acme", 2), (None, 1)]


def test_french_gender_marker_requires_word_boundaries(ads):
    assert collect_rows(
        wording.title_pattern_locations(ads), "company", "postings"
    ) == [("Acme", 2)]


def test_detects_company_spelling_variants_and_invalid_names(ads):
    assert collect_rows(companies.spelling_variants(ads)) == [
        ("acme", 2, ["AC-ME", "Acme"], 3)
    ]
    assert collect_rows(companies.non_company_values(ads)) == [(" madrid", "madrid", 1)]


def test_page_counts_are_zero_filled_and_null_tag_is_mismatch(ads):
    assert collect_rows(volume.page_matrix(ads)) == [("it-jobs", 4, 0, 0, 0, 1, 1)]
    assert collect_rows(quality.column_mismatch(ads)) == [(5, 6)]


def test_partially_null_column_is_not_constant(spark):
    rows = [
        (1, "", "x", 5, None),
        (1, "", None, 5, None),
        (2, "a", "x", 5, 1),
        (2, "A", "x", 6, 2),
    ]
    df = table(
        spark, "run int, blank string, gappy string, five int, nothing int", rows
    )
    assert collect_sorted_rows(quality.constant_columns(df, by="run")) == [
        (1, "blank", "constant", "", 2),
        (1, "five", "constant", None, 2),
        (1, "nothing", "all_null", None, 2),
        (2, "gappy", "constant", "x", 2),
    ]


def test_weeks_start_on_monday_and_staleness_cutoff_is_exclusive(spark):
    monday = utc("2026-07-06")
    cutoff = monday - timedelta(days=90)
    second = timedelta(seconds=1)
    timestamps = [monday, monday - second, cutoff, cutoff - second, None]
    df = make_postings_df(spark, "created", timestamps)
    expected_counts = [
        (date(2026, 4, 6), 2),
        (date(2026, 6, 29), 1),
        (date(2026, 7, 6), 1),
    ]
    assert collect_rows(freshness.weekly_counts(df)) == expected_counts
    assert collect_rows(freshness.relative_staleness(df)) == [
        (monday, cutoff, 1, 5, 20.0)
    ]


def test_nulls_and_invalid_dates_are_unparseable(spark):
    raw_values = ["2026-01-02T03:04:05Z", "2026-02-30T00:00:00Z", "2026-01-02", None]
    df = table(spark, "created string", zip(raw_values))
    valid_ts = utc("2026-01-02 03:04:05")
    assert collect_rows(profiling.timestamp_parse_audit(df)) == [
        (4, 3, 1, valid_ts, valid_ts)
    ]


def test_summary_stats_and_column_coverage(scores):
    expected_summary = "score", 5, 21.8, 3.0, 43.17, 1.0, 99.0, 16.7
    assert collect_rows(profiling.summary_stats(scores, ["score"])) == [
        expected_summary
    ]
    coverage = profiling.column_coverage(scores, ["segment"], n=1)
    assert collect_rows(coverage) == [("segment", 83.3, 2, ["a"])]


def test_group_profiles_round_half_to_even(scores):
    presence = [("a", 4, 4, 100.0), ("b", 1, 0, 0.0), (None, 1, 1, 100.0)]
    aggregates = [(2, 2, 1, 4), (None,) * 4, (99,) * 4]
    assert (
        collect_sorted_rows(profiling.group_presence(scores, "segment", "score"))
        == presence
    )
    stats = collect_sorted_rows(profiling.group_stats(scores, "segment", "score"))
    assert stats == [counts + values for counts, values in zip(presence, aggregates)]
    means = collect_sorted_rows(
        distributions.segment_means(scores, "segment", ["score"])
    )
    assert means == [("a", "score", 4, 2.5), ("b", "score", 0, None)]


def test_out_of_range_score_counts_in_mean_and_boxplot_but_not_histogram(scores):
    histogram = collect_rows(distributions.kpi_distributions(scores, ["score"]))
    assert histogram == [("score", n, int(1 <= n <= 4), 21.8, 3.0) for n in range(11)]
    boxplot_df = distributions.boxplot_stats(scores, ["score"])
    assert collect_rows(boxplot_df) == [("score", 5, 2, 3, 4, 1, 4, 0, 1)]
    outliers = distributions.boxplot_outliers(
        profiling.column_distributions(scores, ["score"])
    )
    assert collect_rows(outliers) == [("score", 99, "high", 7, 1)]


def test_scatter_density_bins_points_and_rejects_unknown_columns(spark):
    points = table(
        spark, "a int, b int", [(0, 5), (1, 5), (2, 5), (80, 5), (999, None)]
    )
    assert collect_sorted_rows(distributions.scatter_density(points, [("a", "b")])) == [
        ("a", "b", 1, 21, 2, 0.5, 5.0),
        ("a", "b", 2, 21, 1, 2.0, 5.0),
        ("a", "b", 40, 21, 1, 80.0, 5.0),
    ]
    with pytest.raises(ValueError, match="No such columns"):
        distributions.scatter_density(points, [("a", "c")])
