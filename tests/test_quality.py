"""Tests for the data quality checks, each using the defect it is meant to detect."""

from datetime import timedelta

import pytest

from tests.helpers import (
    RUN_TIMESTAMP,
    files,
    make_page_json,
    make_page_filename,
    make_posting,
    postings,
    collect_rows,
    collect_sorted_rows,
)
from vacantia.operators import duplicates, extraction, history, json_profiling, quality
from vacantia.sources.pages import filter_page_files, explode_page_records


@pytest.fixture(scope="module")
def repeats(spark):
    return postings(
        spark,
        *(make_posting("paged twice", source_page=page) for page in ("p1", "p2")),
        *(
            make_posting("two categories", search_category=name)
            for name in ("it-jobs", "hr-jobs")
        ),
        make_posting("collision", title="x"),
        make_posting("collision", description="x"),
        *(
            make_posting("two runs", extracted_at=run)
            for run in (RUN_TIMESTAMP, RUN_TIMESTAMP + timedelta(1))
        ),
    )


def test_duplicates_are_classified_by_cause(repeats):
    assert collect_sorted_rows(duplicates.duplicate_classes(repeats))[0] == (
        RUN_TIMESTAMP,
        7,
        4,
        3,
        1,
        2,
    )
    assert collect_rows(duplicates.category_overlap(repeats)) == [
        ("hr-jobs + it-jobs", 1, 1)
    ]
    assert collect_sorted_rows(duplicates.pagination_overlap(repeats)) == [
        ("it-jobs", "p1", 3),
        ("it-jobs", "p2", 1),
    ]
    assert dict(
        collect_rows(duplicates.duplicate_identity(repeats), "id", "identical")
    ) == {
        "paged twice": True,
        "two categories": False,
        "collision": False,
    }


def test_salary_check_percentage_is_null_without_salaries(repeats):
    report = {
        name: metrics
        for name, *metrics in collect_rows(quality.quality_report(repeats))
    }
    assert len(report) == 12
    assert report["repeated_id"] == [3, 8, 37.5]
    assert report["below_floor"] == [0, 0, None]


def test_quality_report_uses_custom_thresholds(spark):
    fields = {
        "description": "abc",
        "location_name": "France",
        "created": RUN_TIMESTAMP - timedelta(2),
    }
    df = postings(spark, make_posting(1, salary_min=50000.0, **fields))
    thresholds = {"floor": 60000, "high_salary": 40000, "stale_days": 1, "ceiling": 3}
    default_failures, strict_failures = (
        set(
            collect_rows(
                quality.quality_report(df, **kwargs).filter("failing > 0"), "check_name"
            )
        )
        for kwargs in ({}, {"country": "France", **thresholds})
    )
    expected = {
        "below_floor",
        "high_salary",
        "stale",
        "truncated_description",
        "country_only",
    }
    assert {name for (name,) in strict_failures - default_failures} == expected


def test_pagination_stop_reason_depends_on_last_page(spark):
    raw_files = {
        make_page_filename(1, "it-jobs"): make_page_json({}, count=999),
        make_page_filename(2, "it-jobs"): make_page_json({}, count=100),
        make_page_filename(1, "hr-jobs"): make_page_json({}, count=10),
        make_page_filename(2, "hr-jobs"): "",
        make_page_filename(5, "legal-jobs"): make_page_json({}),
    }
    pages_df = filter_page_files(files(spark, raw_files))
    audit_df = extraction.pagination_audit(pages_df)
    assert dict(collect_rows(audit_df, "search_category", "stop_reason")) == {
        "it-jobs": "exhausted",
        "hr-jobs": "incomplete",
        "legal-jobs": "capped",
    }
    integrity_df = extraction.extraction_integrity(
        pages_df, ["hr-jobs", "legal-jobs"], max_pages=2
    )
    assert collect_sorted_rows(
        integrity_df, "search_category", "missing_pages", "complete"
    ) == [
        ("hr-jobs", "", True),
        ("legal-jobs", "1,2", False),
    ]


def test_drift_skips_runs_without_records(spark, either_path):
    def make_run_filename(second):
        return make_page_filename(stamp=f"20260101_0000{second:02d}")

    raw_files = {
        make_run_filename(second): make_page_json({"old": None}, {})
        for second in range(30)
    }
    raw_files |= {
        make_run_filename(30): make_page_json(),
        make_run_filename(31): make_page_json({"new": 1}),
    }
    drift_df = json_profiling.field_presence_drift(
        explode_page_records(filter_page_files(files(spark, raw_files)))
    )
    rows = [
        (run.second, key, prev_run.second, *rest)
        for run, key, prev_run, *rest in collect_sorted_rows(drift_df)
    ]
    assert rows == [
        *((second, "old", second - 1, 50.0, 50.0, "stayed") for second in range(1, 30)),
        (31, "new", 29, 100.0, 0.0, "appeared"),
        (31, "old", 29, 0.0, 50.0, "vanished"),
    ]


def test_weekly_churn_compares_with_previous_non_empty_week(spark):
    ids_by_week = {0: "abc", 1: "bd", 5: "abe"}
    rows = [
        make_posting(posting_id, extracted_at=RUN_TIMESTAMP + timedelta(weeks=week))
        for week, ids in ids_by_week.items()
        for posting_id in ids * 2
    ]
    churn_rows = collect_sorted_rows(history.weekly_turnover(postings(spark, *rows)))
    assert [row[2:] for row in churn_rows] == [
        (3, 3, 0, 0, 0),
        (2, 1, 1, 0, 2),
        (3, 1, 1, 1, 1),
    ]
