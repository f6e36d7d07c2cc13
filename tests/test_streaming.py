"""Tests for streaming jobs with late data, restarts and crashes. Malformed payloads are deliberately synthetic."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    RUN_TIMESTAMP,
    write_files,
    make_page_json,
    make_page_filename,
    make_posting,
    postings,
    collect_rows,
    collect_sorted_rows,
    utc,
)
from vacantia.schema import POSTING_COLUMNS
from vacantia.scratch import unique_name
from vacantia.sources import folders
from vacantia.sources.landing import stream_raw_pages
from vacantia.sources.raw_table import LoadRefused, create_raw_table
from vacantia.sources.tables import AppendOnlyRunTable, VersionedTable
from vacantia.streaming import dedupe, ingest, monitors, spells
from vacantia.streaming.runner import stream_postings


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows, runs a job until caught up and returns its output path."""

    def run_job(start_query, *rows):
        input_path = str(tmp_path / "inbox")
        output_path = str(tmp_path / "output")
        postings(spark, *rows).coalesce(1).write.parquet(input_path, mode="append")
        start_query(
            stream_postings(spark, input_path, max_files_per_batch=1), output_path
        ).awaitTermination()
        return output_path

    return run_job


def crash_after(monkeypatch, target, method_name):
    """Patch a write method to raise after succeeding, so Spark replays the batch on restart."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("The job was stopped.")

    monkeypatch.setattr(target, method_name, write_then_fail)


def test_ingest_loads_each_file_once_including_late_arrivals(spark, tmp_path):
    folder = tmp_path / "landing"
    table_name = unique_name("raw")
    location = str(tmp_path / "raw")
    write_files(
        folder,
        {
            make_page_filename(1): make_page_json({"id": "1"}, {"id": "1"}, {}),
            make_page_filename(2): "broken",
        },
    )
    assert (
        ingest.incremental_ingest(spark, str(folder), table_name, location).count() == 2
    )

    late_filename = make_page_filename(stamp="20260101_000000")
    write_files(
        folder, {late_filename: make_page_json({"id": "2"}), make_page_filename(3): ""}
    )
    write_files(folder / "discarded", {late_filename: make_page_json({"id": "3"})})
    os.utime(folder / late_filename, (0, 86_400))
    for _ in range(2):
        raw_df = ingest.incremental_ingest(
            spark, str(folder), table_name, location, max_files_per_batch=2
        )
    assert raw_df.columns == list(POSTING_COLUMNS)
    loaded_rows = collect_sorted_rows(raw_df, "id", "extracted_at")
    assert loaded_rows == [
        ("1", RUN_TIMESTAMP),
        ("1", RUN_TIMESTAMP),
        ("2", utc("2026-01-01")),
    ]
    assert collect_sorted_rows(
        ingest.read_rejects(spark, location), "file_path", "reason"
    ) == [
        (make_page_filename(1), "missing_id"),
        (make_page_filename(2), "unreadable"),
        (make_page_filename(3), "unreadable"),
    ]


def test_ingest_does_not_reparse_files_after_crash(spark, tmp_path, monkeypatch):
    records = [
        {"id": "1", "salary_min": 1, "created": "2026-07-01T00:00:00Z"},
        {"id": "1"},
        {},
    ]
    folder = write_files(
        tmp_path / "landing",
        {make_page_filename(): make_page_json(*records), "_x.json": "{}", "y": "z"},
    )
    target = unique_name("raw"), str(tmp_path / "raw")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, folders, "move")
        ingest.incremental_ingest(spark, folder, *target)

    write_files(
        folder, {make_page_filename(): "A second read would find this instead."}
    )
    raw_df = ingest.incremental_ingest(spark, folder, *target)
    expected_summary = RUN_TIMESTAMP, "it-jobs", "p1", 2, 1, 1, utc("2026-07-01")
    assert collect_rows(ingest.summarise_loaded_files(raw_df)) == [expected_summary]
    assert collect_sorted_rows(
        ingest.read_rejects(spark, target[1]), "file_path", "reason"
    ) == [
        ("_x.json", "stray_file"),
        (make_page_filename(), "missing_id"),
        ("y", "stray_file"),
    ]
    with pytest.raises(LoadRefused, match="filled by a stream"):
        create_raw_table(spark, *target)


def test_ingest_handles_empty_landing_folder(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    folder = str(tmp_path / "landing")
    location = str(tmp_path / "raw")
    assert ingest.incremental_ingest(
        spark, folder, unique_name("raw"), location
    ).isEmpty()
    assert ingest.read_rejects(spark, location).isEmpty()


def test_ingest_reads_file_listing_once_per_start(spark, tmp_path, stages_of):
    folder = tmp_path / "landing"
    target = (unique_name("raw"), str(tmp_path / "raw"))
    write_files(
        folder,
        {make_page_filename(n): make_page_json({"id": n}) for n in range(1, 101)}
        | {"notes.txt": "stray"},
    )
    for _ in range(2):
        # The streaming query runs its jobs in another thread, so their stages are not captured.
        stages = stages_of(
            lambda: ingest.incremental_ingest(spark, str(folder), *target)
        )
        assert 101 <= sum(stage.inputRecords() for stage in stages) < 110


def test_skipped_file_keeps_one_reject_record_after_deletion(spark, tmp_path):
    folder = tmp_path / "landing"
    target = (unique_name("raw"), str(tmp_path / "raw"))
    write_files(folder, {"gone.txt": "stray", ".hidden": "", make_page_filename(1): ""})
    ingest.incremental_ingest(spark, str(folder), *target)
    (folder / "gone.txt").unlink()
    write_files(
        folder,
        {
            make_page_filename(2): "",
            make_page_filename(3): make_page_json(
                {"id": None}, {"id": "1"}, {"id": "1"}
            ),
        },
    )
    assert (
        collect_rows(ingest.incremental_ingest(spark, str(folder), *target), "id")
        == [("1",)] * 2
    )
    assert collect_sorted_rows(
        ingest.read_rejects(spark, target[1]), "file_path", "reason"
    ) == [
        (".hidden", "stray_file"),
        (make_page_filename(1), "unreadable"),
        (make_page_filename(2), "unreadable"),
        (make_page_filename(3), "missing_id"),
        ("gone.txt", "stray_file"),
    ]


def test_page_stream_avoids_full_folder_listing_job(spark, tmp_path):
    # Spark launches a listing job for more than 32 paths. The folder exceeds that, but no batch does.
    folder = write_files(
        tmp_path / "landing",
        {make_page_filename(n): make_page_json() for n in range(1, 41)},
    )
    writer = stream_raw_pages(spark, folder, max_files_per_batch=20).writeStream.format(
        "noop"
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [20, 20]
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 2
    )


@pytest.mark.parametrize("subfolder", ["day=1", "old.json", "_spark_metadata"])
def test_page_stream_reads_only_top_level_json_files(spark, tmp_path, subfolder):
    top_level_files = {make_page_filename(): make_page_json(), "a b+%20[1].json": "{}"}
    ignored_files = {
        f"{subfolder}/{make_page_filename(2)}": make_page_json(),
        "notes.txt": "text",
    }
    folder = write_files(tmp_path / "_landing", top_level_files | ignored_files)
    streamed_rows = []
    writer = stream_raw_pages(spark, folder).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_rows(batch_df))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(streamed_rows) == sorted(top_level_files.items())


def test_ingest_processes_full_backlog_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "MAX_FILES_PER_BATCH", 2)
    folder = write_files(
        tmp_path / "landing",
        {make_page_filename(n): make_page_json({"id": n}) for n in range(1, 6)},
    )
    raw_df = ingest.incremental_ingest(
        spark, folder, unique_name("raw"), str(tmp_path / "raw")
    )
    assert collect_sorted_rows(raw_df, "id") == [(str(n),) for n in range(1, 6)]
    assert folders.child_names(spark, str(tmp_path / "raw/_batches")) == ["0", "1", "2"]


def test_dedupe_emits_each_posting_once_per_run_after_crash(
    spark, deliver, monkeypatch
):
    first_batch = [make_posting(1, title="first")] * 2 + [
        make_posting(2, title="job for testing")
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, AppendOnlyRunTable, "append_new")
        deliver(dedupe.start_dedupe, *first_batch)
    old_run = RUN_TIMESTAMP - timedelta(days=900)
    second_batch = [
        make_posting(1, title="again"),
        make_posting(1, extracted_at=old_run),
        make_posting(2, title="real"),
    ]
    deduped_df = dedupe.read_deduped(spark, deliver(dedupe.start_dedupe, *second_batch))
    assert collect_sorted_rows(deduped_df, "extracted_at", "id", "title") == [
        (old_run, "1", None),
        (RUN_TIMESTAMP, "1", "first"),
        (RUN_TIMESTAMP, "2", "real"),
    ]


def test_late_rows_update_past_weekly_counts(spark, deliver):
    past_week = utc("2023-01-02")
    start_query = monitors.start_weekly_counts
    deliver(
        start_query,
        make_posting(1, created=past_week, salary_min=20000.0),
        make_posting(2, created=RUN_TIMESTAMP),
        make_posting(3),
    )
    late_rows = [
        make_posting(4, created=past_week, salary_min=40000.0),
        make_posting(5, created=past_week, salary_min=9.0),
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, deliver(start_query, *late_rows)).read()
    ) == [
        (past_week.date(), "it-jobs", 3, 3, 30000.0),
        (RUN_TIMESTAMP.date(), "it-jobs", 1, 0, None),
    ]


def test_monitor_does_not_double_count_after_crash(spark, deliver, monkeypatch):
    stale_posting = make_posting(
        1, created=RUN_TIMESTAMP - timedelta(days=91), category_tag="it-jobs"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, VersionedTable, "upsert")
        deliver(monitors.start_run_monitor, stale_posting)
    output_path = deliver(
        monitors.start_run_monitor, make_posting(2, company="Acme", salary_min=9.0)
    )
    assert collect_rows(VersionedTable(spark, output_path).read()) == [
        (RUN_TIMESTAMP, 2, 1, 1, 1, 1, 1, 1, 0)
    ]


def test_late_observation_merges_two_listing_spells(spark, deliver):
    def make_observation(posting_id, days, seconds=0):
        return make_posting(
            posting_id, extracted_at=RUN_TIMESTAMP + timedelta(days, seconds)
        )

    def run_spells_job(*rows):
        spells_df = spells.read_listing_spells(
            spark, deliver(spells.start_listing_spells, *rows)
        )
        return [
            (posting_id, (start - RUN_TIMESTAMP).days, (end - RUN_TIMESTAMP).days, n)
            for posting_id, start, end, n in collect_sorted_rows(spells_df)
        ]

    unmerged_spells = [("2", 0, 0, 1), ("2", 30, 30, 1)]
    assert run_spells_job(
        make_observation(1, 0),
        make_observation(1, 0),
        make_observation(1, 60),
        make_observation(2, 0),
        make_observation(2, 30, 1),
    ) == [
        ("1", 0, 0, 1),
        ("1", 60, 60, 1),
        *unmerged_spells,
    ]
    assert run_spells_job(
        make_observation(1, 30), make_observation(1, 60), make_observation(1, 1)
    ) == [("1", 0, 60, 4), *unmerged_spells]


def test_compaction_leaves_one_row_per_posting_and_period(spark, deliver, monkeypatch):
    monkeypatch.setattr(spells, "COMPACTION_BATCHES", 3)
    for seconds in (0, 1, 1, 2):
        run_timestamp = RUN_TIMESTAMP + timedelta(seconds=seconds)
        output_path = deliver(
            spells.start_listing_spells, make_posting(1, extracted_at=run_timestamp)
        )
    spells_df = spells.read_listing_spells(spark, output_path)
    assert collect_rows(spells_df) == [("1", RUN_TIMESTAMP, run_timestamp, 3)]
    assert spark.read.parquet(*spells_df.inputFiles()).count() == 2


def test_query_with_trigger_interval_keeps_running(spark, tmp_path):
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "output")
    postings(spark, make_posting(1)).write.parquet(input_path)
    query = monitors.start_run_monitor(
        stream_postings(spark, input_path), output_path, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        postings(spark, make_posting(2)).write.parquet(input_path, mode="append")
        deadline = time.monotonic() + 60
        while collect_rows(monitors.read_totals(spark, output_path), "total_rows") != [
            (2,)
        ]:
            assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


def test_stream_postings_rejects_versioned_table(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(postings(spark, make_posting(1)))
    with pytest.raises(ValueError, match="holds a batch load"):
        stream_postings(spark, str(tmp_path))
