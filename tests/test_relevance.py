"""Tests for keyword demand and employer rankings against hand-calculated results."""

from datetime import date

import pytest

from tests.helpers import (
    make_posting,
    postings,
    collect_rows,
    collect_sorted_rows,
    table,
    utc,
)
from vacantia.operators import relevance
from vacantia.operators.skew import ROWS_PER_TASK_SETTING
from vacantia.schema import COMPANY_LABELS_SCHEMA, RELEVANCE_TERMS_SCHEMA
from vacantia.session import temporary_settings


@pytest.fixture(scope="module")
def terms(spark):
    return table(
        spark,
        RELEVANCE_TERMS_SCHEMA,
        [("IA", "ai"), ("AI", "ai"), ("protección", "gdpr")],
    )


@pytest.fixture(scope="module")
def ads(spark):
    return postings(
        spark,
        make_posting(1, title="IA y PROTECCION", company="Acme"),
        make_posting(1, title="IA y PROTECCION", company="Acme", source_page="p2"),
        make_posting(2, title="Media", description="ai".ljust(500), company="Beta"),
        make_posting(3, title="Trainer", category_label="AI jobs", company="Beta"),
        make_posting(
            4,
            title="ai lead",
            company=" AGENCY",
            extracted_at=utc("2026-06-30 23:59:59"),
        ),
    )


def test_terms_match_whole_words_in_title_or_description(ads, terms):
    assert collect_sorted_rows(
        relevance.relevance_filter(ads, terms), "id", "concepts", "in_title"
    ) == [
        *[("1", ["ai", "gdpr"], True)] * 2,
        ("2", ["ai"], False),
        ("4", ["ai"], True),
    ]


def test_prevalence_counts_rows_and_includes_category_label(ads, terms):
    assert collect_sorted_rows(relevance.term_prevalence(ads, terms)) == [
        ("AI", 2, 40.0, 1, 20.0, 20.0),
        ("IA", 2, 40.0, 0, 0.0, 20.0),
        ("protección", 2, 40.0, 0, 0.0, 20.0),
    ]


def test_trend_counts_distinct_ids_and_includes_unmatched_concepts(ads, terms):
    trend_df = relevance.concept_trend(ads, terms).drop(
        "search_category", "pct_mentioning"
    )
    assert collect_sorted_rows(trend_df) == [
        (date(2026, 6, 1), "ai", 1, 1),
        (date(2026, 6, 1), "gdpr", 1, 0),
        (date(2026, 7, 1), "ai", 3, 1),
        (date(2026, 7, 1), "gdpr", 3, 1),
    ]


def test_ranking_excludes_company_with_any_agency_label(spark, ads, terms):
    labels_df = table(
        spark, COMPANY_LABELS_SCHEMA, [("Agency", True), ("agency", False)]
    )
    assert collect_rows(relevance.relevant_employer_ranking(ads, terms, labels_df)) == [
        ("acme", 1, 100.0)
    ]


def test_resolved_ranking_merges_name_variants_and_allows_ties(
    spark, terms, either_path
):
    rows = [
        (1, "Acme Data", "IA"),
        (1, "ACME-DATA", "protección"),
        (2, "Acme Data SL", "AI"),
    ]
    rows += [
        (3, "Acme Data", None),
        (4, "Beta", "ai"),
        (5, "Beta", "ai"),
        (6, "Gamma", "ai"),
    ]
    rows += [
        (7, "Delta", "cook"),
        (8, "Top Staff", "ai"),
        (9, "Top Staff Iberia", "cook"),
    ]
    rows += [(10, " ", "ai"), (11, None, "ai")]
    postings_df = postings(
        spark, *(make_posting(n, company=name, title=title) for n, name, title in rows)
    )
    labels_df = table(
        spark, COMPANY_LABELS_SCHEMA, [("top staff iberia ", True), ("Beta", False)]
    )
    assert collect_sorted_rows(
        relevance.resolved_employer_ranking(postings_df, terms, labels_df)
    ) == [
        ("Acme Data", 3, 2, ["ai", "gdpr"], False, 1, 40.0),
        ("Beta", 2, 2, ["ai"], False, 1, 40.0),
        ("Delta", 1, 0, [], False, None, None),
        ("Gamma", 1, 1, ["ai"], False, 3, 20.0),
        ("Top Staff", 2, 1, ["ai"], True, None, None),
    ]


def test_resolved_ranking_handles_null_shared_and_duplicate_ids(
    spark, terms, either_path
):
    rows = [(None, "Solo", "ai"), ("1", "Beta", "ai"), ("1", "Beta", "protección")]
    rows += [
        ("1", "Beta", None),
        ("", "Beta", ""),
        ("2", "", "ai"),
        ("2", "Agency", "ai"),
    ]
    rows += [("1", "Acme", "cook"), ("1", "ACME", "ai"), (None, "Acme", "protección")]
    rows += [("3", "Top", "ai"), ("4", "Top", "ai"), (None, "T.O.P.", None)]
    postings_df = table(spark, "id string, company string, title string", rows * 2)
    labels_df = table(
        spark,
        COMPANY_LABELS_SCHEMA,
        [("agency", True), ("t.o.p.", True), (None, True)] * 2,
    )
    assert collect_sorted_rows(
        relevance.resolved_employer_ranking(postings_df, terms, labels_df)
    ) == [
        ("Acme", 1, 1, ["ai", "gdpr"], False, 1, 50.0),
        ("Agency", 1, 1, ["ai"], True, None, None),
        ("Beta", 2, 1, ["ai", "gdpr"], False, 1, 50.0),
        ("Solo", 0, 0, ["ai"], False, None, None),
        ("Top", 2, 2, ["ai"], True, None, None),
    ]


def test_postings_with_one_name_variant_are_shuffled_only_twice(
    spark, terms, stages_of
):
    postings_df = postings(
        spark, *(make_posting(n, company="Acme", title="ai") for n in range(1000))
    )
    labels_df = table(spark, COMPANY_LABELS_SCHEMA, [])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = stages_of(
            lambda: relevance.resolved_employer_ranking(postings_df, terms, labels_df)
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2100


def test_skewed_name_variant_skips_join_shuffle(spark, terms, stages_of):
    rows = [
        make_posting(n, company="Acme", title="ai y protección") for n in range(1000)
    ]
    postings_df = postings(spark, *rows)
    labels_df = table(spark, COMPANY_LABELS_SCHEMA, [("acme", True)])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_TASK_SETTING: "1500",
    }
    with temporary_settings(spark, settings):
        stages = stages_of(
            lambda: relevance.resolved_employer_ranking(postings_df, terms, labels_df)
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1100
