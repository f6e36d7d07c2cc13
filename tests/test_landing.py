"""Tests for landing, archiving and reading files. All data, valid or malformed, is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.helpers import (
    RUN_TIMESTAMP,
    files,
    write_files,
    make_page_json,
    make_page_filename,
    collect_rows,
    collect_sorted_rows,
    table,
    utc,
)
from vacantia.jobs.landing import land_extraction_runs, profile_landing_folder
from vacantia.jobs.publishing import output_table
from vacantia.schema import PAGE_RESPONSES_SCHEMA
from vacantia.sources import archive, catalogue, landing, listing, pages

# Synthetic files with edge-case names and contents.
EDGE_CASE_FILES = {
    "plain.json": '{\r\n  "título": "🚀"\n}\n\n',
    "blank.json": "",
    "a (1)+%41.json": "\ufeff x",
    "not_really.gz": "text",
    "discarded/deeper/b.json": "b",
    "day=1/c.json": "c",
    "_x.json": "underscore",
    ".x.tmp": "dot",
    "x._COPYING_": "half a copy",
}


def read_folder_contents(folder):
    file_paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): path.read_bytes().decode() for path in file_paths
    }


def test_files_round_trip_byte_for_byte(spark, tmp_path):
    landing_dir = str(tmp_path / "with space")
    written_df = landing.write_files(files(spark, EDGE_CASE_FILES), landing_dir)
    assert len(collect_rows(written_df)) == len(EDGE_CASE_FILES)
    assert read_folder_contents(landing_dir) == EDGE_CASE_FILES
    scanned_df = landing.scan_raw_pages(spark, landing_dir + "/", subfolders=True)
    assert sorted(collect_rows(scanned_df)) == sorted(EDGE_CASE_FILES.items())


def test_listing_is_batched_and_excludes_partial_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FILES_PER_BATCH", 3)
    landing_dir = write_files(
        tmp_path, EDGE_CASE_FILES | {listing.UNFINISHED_NAME.format("0" * 32): "half"}
    )
    top_level_paths = sorted((path,) for path in EDGE_CASE_FILES if "/" not in path)
    file_listing = listing.list_files(spark, landing_dir)
    assert sorted(collect_rows(file_listing.files, "file_path")) == top_level_paths
    assert (file_listing.count, len(file_listing.files.inputFiles())) == (7, 3)
    assert file_listing.digest() == listing.list_files(spark, landing_dir).digest()
    assert (
        file_listing.digest()
        != listing.list_files(
            spark, write_files(landing_dir, {"blank.json": "{}"})
        ).digest()
    )


def test_validation_rejects_trailing_content_including_end_sentinel(spark):
    suffixes = [
        "",
        f',"{pages._END_SENTINEL}"',
        f',"{pages._END_SENTINEL}",null',
        ",1",
        "]",
    ]
    contents = {
        make_page_filename(page): make_page_json({"id": "1"}) + suffix
        for page, suffix in enumerate(suffixes, 1)
    }
    reasons = collect_sorted_rows(
        pages.validate_files(files(spark, contents)), "file_path", "reason"
    )
    assert [reason for _, reason in reasons] == [None, *["unreadable"] * 4]


def test_landed_file_is_never_overwritten(spark, tmp_path):
    landing_dir = write_files(tmp_path, {"a.json": "first"})
    landing.write_files(files(spark, {"a.json": "first"}), landing_dir).collect()
    with pytest.raises(PythonException, match="exists with other content"):
        landing.write_files(files(spark, {"a.json": "second"}), landing_dir).collect()
    assert read_folder_contents(landing_dir) == {"a.json": "first"}


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a path within"):
        landing.write_files(
            files(spark, {"../a.json": ""}), str(tmp_path / "inner")
        ).collect()
    assert read_folder_contents(tmp_path) == {}


def test_pagination_stops_at_gaps_failures_and_reported_total(spark, tmp_path):
    def make_response(category, page, status=200, count=999, num_results=2):
        return (
            RUN_TIMESTAMP,
            category,
            page,
            status,
            make_page_json(*[{"id": page}] * num_results, count=count),
        )

    responses = [make_response("it-jobs", page) for page in (1, 1, 2, 3, 4, 5, 6)]
    responses += [
        make_response("hr-jobs", 1),
        make_response("hr-jobs", 2, count=100),
        make_response("hr-jobs", 3),
    ]
    responses += [
        make_response("legal-jobs", 1),
        make_response("legal-jobs", 2, 500),
        make_response("legal-jobs", 3),
    ]
    responses += [
        make_response("consultancy-jobs", 1, num_results=0),
        make_response("consultancy-jobs", 2),
    ]
    responses += [make_response("other-jobs", 1)]
    earlier_run = {make_page_filename(stamp="20260101_000000"): "untouched"}
    landing_dir = write_files(tmp_path / "landing", earlier_run)
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        manifest_df = land_extraction_runs(
            table(spark, PAGE_RESPONSES_SCHEMA, responses), landing_dir, output_dir
        )

    last_pages = {"it-jobs": 5, "hr-jobs": 2, "legal-jobs": 1}
    expected_files = {
        make_page_filename(page, category): payload
        for _, category, page, _, payload in responses
        if page <= last_pages.get(category, 0)
    }
    assert read_folder_contents(landing_dir) == expected_files | earlier_run
    assert collect_sorted_rows(manifest_df, "file_path") == [
        (name,) for name in sorted(expected_files)
    ]
    assert collect_sorted_rows(
        output_table(spark, output_dir, "results_per_run").read()
    ) == [
        (RUN_TIMESTAMP, category, count, 2 * count)
        for category, count in sorted(last_pages.items())
    ]


def test_profiling_counts_records_without_modifying_landing_folder(spark, tmp_path):
    contents = {
        make_page_filename(): make_page_json(
            {"title": "x"}, {"title": None}, {"title": ""}
        ),
        make_page_filename(category="hr-jobs"): make_page_json({}),
        f"discarded/{make_page_filename()}": make_page_json({"title": "ignored"}),
    }
    landing_dir = write_files(tmp_path / "landing", contents)
    output_dir = str(tmp_path / "output")
    profile_df = profile_landing_folder(spark, landing_dir, output_dir)
    assert collect_rows(profile_df.filter("field_path = 'title'")) == [
        ("title", 1, 1, 1, 1, 4, 25.0)
    ]
    counts_df = output_table(spark, output_dir, "record_counts").read()
    assert collect_sorted_rows(counts_df) == [("hr-jobs", 1), ("it-jobs", 3), (None, 4)]
    assert read_folder_contents(landing_dir) == contents


def test_archive_handles_late_duplicate_and_partial_runs(spark, tmp_path):
    first_page = {make_page_filename(1): " {} \n"}
    late_page = {make_page_filename(2): ""}
    other_run = {make_page_filename(1, stamp="20260101_000000"): "not JSON"}
    for batch in (
        first_page,
        other_run,
        first_page | late_page,
        other_run,
        {"notes.txt": ""},
    ):
        archive.archive_raw_pages(
            pages.filter_page_files(files(spark, batch)), str(tmp_path)
        )
    assert collect_sorted_rows(archive.read_archive(spark, str(tmp_path))) == [
        (utc("2026-01-01"), "it-jobs", 1, "not JSON"),
        (RUN_TIMESTAMP, "it-jobs", 1, " {} \n"),
        (RUN_TIMESTAMP, "it-jobs", 2, ""),
    ]
    restored_files = dict(
        collect_rows(archive.read_archive_as_files(spark, str(tmp_path)))
    )
    assert restored_files == first_page | late_page | other_run


def test_catalogues_are_read_from_reference_subfolder(spark, tmp_path):
    payload = make_page_json({"tag": "it-jobs", "label": "IT"}, {"label": 1})
    contents = {
        "reference/board_categories_2026-01-05.json": payload,
        make_page_filename(): payload,
    }
    catalogue_df = catalogue.read_category_catalogue(
        spark, write_files(tmp_path, contents)
    )
    assert collect_sorted_rows(catalogue_df.drop("catalogue_date")) == [
        (0, "it-jobs", "IT", True),
        (1, None, None, False),
    ]


def test_file_prefix_and_run_timestamp_can_be_overridden(spark):
    files_df = files(
        spark, {make_page_filename().replace("board", "a.b"): make_page_json({"id": 7})}
    )
    flattened_df = pages.flatten_postings(
        pages.explode_page_records(pages.filter_page_files(files_df, prefix="a.b"))
    )
    prepared_df = pages.prepare_load(flattened_df, extracted_at=utc("2020-01-01"))
    assert collect_rows(prepared_df, "id", "extracted_at", "reason") == [
        ("7", utc("2020-01-01"), None)
    ]
    assert pages.filter_page_files(files_df).isEmpty()
