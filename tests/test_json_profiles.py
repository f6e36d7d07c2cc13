"""Tests for raw JSON profiling, using hand-computed results for one synthetic page."""

import pytest

from tests.helpers import (
    files,
    make_page_json,
    make_page_filename,
    collect_rows,
    collect_sorted_rows,
)
from vacantia.operators import json_profiling
from vacantia.sources import pages

RECORDS = [
    {"id": "1", "title": "é" * 60, "salary_min": 5, "salary_is_predicted": "1"},
    {"id": "1", "title": None, "salary_min": None, "salary_is_predicted": 1},
    {"id": 2, "title": "", "salary_min": "9", "salary_is_predicted": True},
    {"id": None, "title": {}, "salary_min": 7},
    {"id": "4", "salary_is_predicted": "1"},
]


def make_records_df(spark, *records):
    return pages.explode_page_records(
        pages.filter_page_files(
            files(spark, {make_page_filename(): make_page_json(*records)})
        )
    )


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(spark, *RECORDS)


def test_key_with_null_value_counts_as_present(records):
    assert collect_sorted_rows(json_profiling.key_consistency(records)) == [
        ("id", 5, 5, "always"),
        ("salary_is_predicted", 4, 5, "sometimes"),
        ("salary_min", 4, 5, "sometimes"),
        ("title", 4, 5, "sometimes"),
    ]


def test_empty_object_counts_as_present_but_empty_string_does_not(records):
    states_df = json_profiling.field_states(records, ["title"])
    assert collect_rows(states_df) == [("it-jobs", "title", 2, 1, 1, 1, 5)]
    assert collect_sorted_rows(
        json_profiling.field_presence(states_df, ["title", "unseen"])
    ) == [
        ("title", 2, 1, 1, 1, 5, 40.0),
        ("unseen", 0, 0, 0, 0, 0, 0.0),
    ]


def test_predicted_flag_accepts_three_json_types_and_requires_salary_key(records):
    assert collect_rows(json_profiling.salary_flag_split(records)) == [(4, 3, 1)]
    assert collect_sorted_rows(json_profiling.value_type_census(records)) == [
        ("boolean", "true", 1),
        ("null", None, 1),
        ("number", "1", 1),
        ("string", "1", 1),
    ]


def test_sample_records_preserves_file_order_and_truncates_titles(records):
    sample_df = json_profiling.sample_records(records, n=3)
    assert collect_rows(sample_df, "result_pos", "title", "salary_min") == [
        (0, "é" * 50, 5.0),
        (1, None, None),
        (2, "", None),
    ]


def test_area_rollup_stops_at_first_non_string_level(spark):
    def make_record(posting_id, *area, **fields):
        return {"id": posting_id, "location": {"area": area}, **fields}

    raw_records = [
        make_record("1", "ES", "Madrid", salary_min=1),
        make_record("1", "ES", "Madrid"),
    ]
    raw_records += [make_record("2", "ES", 7, "Centro"), make_record(None, "ES")]
    assert collect_sorted_rows(
        json_profiling.area_rollup(make_records_df(spark, *raw_records))
    ) == [
        (1, "ES", 3, 2, 1),
        (2, "ES > Madrid", 2, 1, 1),
    ]
