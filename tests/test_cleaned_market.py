"""Tests for staging impact and downstream tables, using hand-computed expected values."""

import random
from datetime import date, timedelta

from tests.helpers import (
    RUN_TIMESTAMP,
    files,
    make_page_json,
    make_page_filename,
    make_posting,
    postings,
    collect_sorted_rows,
    table,
    utc,
)
from vacantia.jobs.staging import build_dashboard
from vacantia.operators import geography, opacity, staging, staging_audit
from vacantia.schema import COMPANY_LABELS_SCHEMA
from vacantia.sources import pages


def test_staging_impact_computes_metrics_per_stage(spark):
    rows = [make_posting(1, salary_min=5.0, company="A")] * 3 + [
        make_posting(2, title="Job for testing")
    ]
    impact_df = staging_audit.staging_impact(postings(spark, *rows))
    assert impact_df.count() == 24
    assert collect_sorted_rows(
        impact_df.filter("finding IN ('with_salary', 'madrid_barcelona')")
    ) == [
        ("deduplicated", "madrid_barcelona", 0, 0, None, None),
        ("deduplicated", "with_salary", 1, 2, 50.0, -25.0),
        ("raw", "madrid_barcelona", 0, 0, None, None),
        ("raw", "with_salary", 3, 4, 75.0, 0.0),
        ("staged", "madrid_barcelona", 0, 0, None, None),
        ("staged", "with_salary", 1, 1, 100.0, 25.0),
    ]


def test_lineage_assigns_one_outcome_per_record(spark):
    page_2_records = [{}, {"id": "1", "created": "soon"}, {"id": "1"}]
    page_2_records.append({"id": "2", "title": "job for testing"})
    landing_files = {
        make_page_filename(category="a-trial"): make_page_json({"id": "1"}),
        make_page_filename(10): make_page_json(
            {"id": "1"}, {"id": "2"}, {"id": "3", "salary_min": 12}
        ),
        make_page_filename(2): make_page_json(*page_2_records),
    }
    lineage_df = staging_audit.record_lineage(
        pages.validate_files(files(spark, landing_files))
    )
    assert [row[3:] for row in collect_sorted_rows(lineage_df)] == [
        ("out_of_scope", None, None),
        ("duplicate", make_page_filename(2), 2),
        ("duplicate", make_page_filename(2), 3),
        ("staged_pay_withheld", make_page_filename(10), 2),
        ("missing_id", None, None),
        ("bad_created", None, None),
        ("staged", make_page_filename(2), 2),
        ("test_record", make_page_filename(2), 3),
    ]


def test_subtotals_are_exact_and_distinct_from_null_groups(spark, tmp_path):
    rows = [
        make_posting(
            1,
            location_name="Vigo, Galicia",
            company="A",
            salary_min=30000.0,
            created=RUN_TIMESTAMP,
        ),
        make_posting(
            2,
            location_name="España",
            company=" a",
            salary_min=20000.0,
            created=RUN_TIMESTAMP,
        ),
        make_posting(
            3,
            location_name="España",
            salary_min=9.0,
            created=RUN_TIMESTAMP - timedelta(days=31),
        ),
    ]
    build_dashboard(postings(spark, make_posting(9)), str(tmp_path))
    mart_df = build_dashboard(postings(spark, *rows, *rows), str(tmp_path))
    by_city_df = mart_df.filter("NOT by_category AND NOT by_month")
    assert collect_sorted_rows(by_city_df, "by_city", *mart_df.columns[5:]) == [
        (False, None, 3, 1, 3, 20000.0, 1),
        (True, "Vigo", 1, 1, 1, 30000.0, 0),
        (True, None, 2, 1, 2, 20000.0, 1),
    ]


def test_dashboard_prunes_description_when_no_tiebreak_is_needed(
    spark, tmp_path, executed_plans
):
    rows = [make_posting(1, description="a"), make_posting(1, description="b")]
    rows += [
        make_posting(2, title="a", company="A"),
        make_posting(2, title="b", company="B"),
    ]
    postings(spark, *rows).write.parquet(str(tmp_path / "raw"))
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    plans = executed_plans(lambda: build_dashboard(raw_df, str(tmp_path)))
    assert "location_name" in plans and "description" not in plans
    assert "row_number(), 3, Partial" in plans


def test_dashboard_deduplication_breaks_ties_on_description(spark, tmp_path):
    def make_row(posting_id, description, location):
        return make_posting(posting_id, description=description, location_name=location)

    rows = [
        make_row(1, "b", "Lugo"),
        make_row(1, "a", "Vigo"),
        make_row(2, None, "Lugo"),
        make_row(2, "", "Vigo"),
    ]
    rows += [make_row(3, "b", "Lugo")] * 5 + [
        make_row(3, "a", "Vigo"),
        make_row(4, None, "Vigo"),
    ]
    mart_df = build_dashboard(postings(spark, *rows), str(tmp_path))
    assert set(collect_sorted_rows(mart_df.filter("by_city"), "city", "postings")) == {
        ("Vigo", 4)
    }


def test_staging_column_subset_selects_same_rows_as_full_staging(spark, either_path):
    rng = random.Random(3)
    choices = {
        "id": [None, "", *map(str, range(150))],
        "extracted_at": [None, RUN_TIMESTAMP],
        "search_category": [None, "it-jobs"],
        "source_page": [None, "p9", "p10"],
        "title": [None, "job for testing"],
        "description": [None, "", "a"],
        "company": [None, "", "A"],
        "location_name": [None, "Vigo"],
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(600)
    ]
    raw_df = postings(spark, *rows, *rows[:200])
    projected_df = staging.stage_postings(raw_df, ["location_name", "source_page"])
    assert "description" not in projected_df.columns
    assert collect_sorted_rows(projected_df) == collect_sorted_rows(
        staging.stage_postings(raw_df), *projected_df.columns
    )


def test_companies_are_not_shuffled_once_per_subtotal(spark, tmp_path, stages_of):
    raw_df = postings(
        spark, *(make_posting(n, company=f"Firm {n}") for n in range(1000))
    )
    stages = stages_of(lambda: build_dashboard(raw_df, str(tmp_path)))
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 2 * 1000


def test_subtotals_count_distinct_non_null_companies(spark, tmp_path, either_path):
    rows = [
        make_posting(1, company="A", location_name="Vigo", created=RUN_TIMESTAMP),
        make_posting(2, company="a", location_name="Vigo", search_category=None),
        make_posting(3, company="A"),
        make_posting(4, company=""),
        make_posting(5, location_name=""),
    ]
    mart_df = build_dashboard(postings(spark, *rows), str(tmp_path))
    by_city_df = mart_df.filter("NOT by_category AND NOT by_month")
    assert collect_sorted_rows(by_city_df, "by_city", "city", "companies") == [
        (False, None, 2),
        (True, "", 0),
        (True, "Vigo", 1),
        (True, None, 2),
    ]


def test_opacity_trend_compares_to_employers_and_previous_month(spark):
    def make_row(posting_id, month, company, salary=None):
        run_timestamp = utc(f"2026-0{month}-01")
        return make_posting(
            posting_id, extracted_at=run_timestamp, company=company, salary_min=salary
        )

    rows = [
        make_row(1, 1, "Agency"),
        make_row(1, 1, "Agency"),
        make_row(2, 1, "Firm", 1.0),
        make_row(3, 1, "Firm"),
    ]
    rows += [
        make_row(1, 2, "Agency", 1.0),
        make_row(4, 2, "Both"),
        make_row(5, 2, " "),
        make_row(2, 3, "Firm"),
    ]
    labels = [
        ("agency", True),
        ("Agency", None),
        ("FIRM", False),
        ("Both", True),
        ("Both", False),
    ]
    labels_df = table(spark, COMPANY_LABELS_SCHEMA, labels)
    trend_df = opacity.salary_opacity_trend(postings(spark, *rows), labels_df)
    assert collect_sorted_rows(trend_df.drop("search_category")) == [
        (date(2026, 1, 1), "employer", 2, 1, 50.0, 0.0, None),
        (date(2026, 1, 1), "intermediary", 1, 1, 100.0, 50.0, None),
        (date(2026, 2, 1), "intermediary", 1, 0, 0.0, None, -100.0),
        (date(2026, 2, 1), "undecided", 1, 1, 100.0, None, None),
        (date(2026, 2, 1), "unnamed", 1, 1, 100.0, None, None),
        (date(2026, 3, 1), "employer", 1, 1, 100.0, 0.0, None),
    ]


def test_unqualified_location_resolves_to_most_common_region_or_itself(spark):
    locations = ["Vigo, Pontevedra, Galicia", "Vigo, Lugo", "Vigo", "Vigo, ", "Galicia"]
    locations += ["Lugo, Galicia", "Lugo", "vigo", ", Lugo", "", "España", None]
    rows = [
        make_posting(n, location_name=name, salary_min=n * 10000.0)
        for n, name in enumerate(locations)
    ]
    assert collect_sorted_rows(
        geography.regional_distribution(postings(spark, *rows))
    ) == [
        ("Galicia", 6, 2, 60.0, 40000.0),
        ("Lugo", 2, 2, 20.0, 80000.0),
        (None, 2, 0, 20.0, 70000.0),
    ]
