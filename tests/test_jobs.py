"""Tests for batch job outputs, failure recovery and idempotency."""

import json
from datetime import date, timedelta

import pytest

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
from vacantia.jobs import findings
from vacantia.jobs.current_postings import merge_postings, read_current_postings
from vacantia.jobs.history import build_posting_history, build_quarterly_report
from vacantia.jobs.market_report import publish_market_report
from vacantia.jobs.publishing import output_table
from vacantia.jobs.raw_load import (
    InvalidInputError,
    LoadReport,
    attempt_loads,
    read_rejects,
    reconcile_table,
    run_load,
)
from vacantia.jobs.staging import build_staging
from vacantia.scratch import unique_name
from vacantia.sources.raw_table import TableNotEmptyError, create_raw_table
from vacantia.sources.tables import AppendOnlyRunTable, VersionedTable

# Synthetic landing files with one error of each type; the malformed payloads are intentional.
INVALID_LANDING_FILES = {
    make_page_filename(1): make_page_json(
        {"id": "007"}, {"title": "no id"}, {"id": 8, "created": "yesterday"}
    ),
    make_page_filename(2): make_page_json({"id": "007", "salary_min": 12}),
    make_page_filename(3): '{"results": [{"id": "cut',
    make_page_filename(4): "",
    "notes.txt": "to do",
    f"discarded/{make_page_filename(5)}": make_page_json({"id": "discarded"}),
}


def fail(*_, **__):
    raise InterruptedError("The job was stopped.")


def test_load_accounts_for_every_file_and_record(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", INVALID_LANDING_FILES)
    table_name = unique_name("raw")
    location = str(tmp_path / "raw")
    assert run_load(spark, landing_dir, table_name, location) == LoadReport(
        rows_read=4,
        rows_prepared=2,
        columns_prepared=19,
        rows_loaded=2,
        records_rejected=2,
        files_rejected=3,
    )
    loaded_rows = collect_sorted_rows(
        spark.table(table_name), "id", "source_page", "extracted_at", "salary_min"
    )
    assert loaded_rows == [
        ("007", "p1", RUN_TIMESTAMP, None),
        ("007", "p2", RUN_TIMESTAMP, 12.0),
    ]
    rejects = sorted(collect_rows(read_rejects(spark, location)))
    assert [row[:3] for row in rejects] == [
        (make_page_filename(1), 1, "missing_id"),
        (make_page_filename(1), 2, "bad_created"),
        (make_page_filename(3), -1, "unreadable"),
        (make_page_filename(4), -1, "unreadable"),
        ("notes.txt", -1, "stray_file"),
    ]
    assert json.loads(rejects[0][-1]) == {"title": "no id"}
    mismatches_df = (
        reconcile_table(spark, landing_dir, table_name)
        .filter("NOT matches")
        .drop("matches")
    )
    assert collect_sorted_rows(mismatches_df) == [
        ("distinct_ids", "2", "1"),
        ("total_rows", "4", "2"),
        ("without_company", "4", "2"),
    ]


def test_load_supports_hadoop_only_filesystem(spark, tmp_path):
    write_files(tmp_path / "landing", INVALID_LANDING_FILES)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./jobs", tmp_path.as_uri()
    )
    report = run_load(
        spark, "viewfs://lake/jobs/landing", "remote_raw", "viewfs://lake/jobs/raw"
    )
    assert (report.rows_loaded, report.records_rejected, report.files_rejected) == (
        2,
        2,
        3,
    )


def test_strict_load_writes_nothing_on_invalid_input(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", INVALID_LANDING_FILES)
    table_name = unique_name("raw")
    with pytest.raises(InvalidInputError):
        run_load(spark, landing_dir, table_name, str(tmp_path / "raw"), strict=True)
    assert not (tmp_path / "raw").exists() and not spark.catalog.tableExists(table_name)


@pytest.mark.parametrize("hidden", ["_x.json", ".x.tmp", "x._COPYING_"])
def test_load_rejects_hidden_files(spark, tmp_path, hidden):
    landing_dir = write_files(
        tmp_path / "landing",
        {make_page_filename(): make_page_json({"id": "1"}), hidden: "{}"},
    )
    target = unique_name("raw"), str(tmp_path / "raw")
    with pytest.raises(InvalidInputError, match=hidden):
        run_load(spark, landing_dir, *target, strict=True)
    assert run_load(spark, landing_dir, *target).files_rejected == 1


def test_attempt_log_continues_after_rejected_loads(spark, tmp_path):
    raw_table = create_raw_table(spark, unique_name("raw"), str(tmp_path))
    first_df = postings(spark, make_posting(1), make_posting(1))
    second_df = postings(spark, make_posting(2, salary_min=1.0))
    attempts = [
        (first_df, False),
        (second_df, False),
        (second_df.drop("title"), True),
        (second_df, True),
    ]
    assert collect_rows(attempt_loads(raw_table, attempts)) == [
        (1, "loaded", 2, 1, 0),
        (2, "not_empty", 2, 1, 0),
        (3, "schema_mismatch", 2, 1, 0),
        (4, "loaded", 1, 1, 1),
    ]


def test_reload_requires_replace(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {make_page_filename(): make_page_json({"id": "1"})}
    )
    target = unique_name("raw"), str(tmp_path / "raw")
    run_load(spark, landing_dir, *target, strict=True)
    with pytest.raises(TableNotEmptyError):
        run_load(spark, landing_dir, *target)
    write_files(landing_dir, {make_page_filename(2): make_page_json({"id": "2"})})
    assert run_load(spark, landing_dir, *target, replace=True).rows_loaded == 2


def test_staging_reports_each_rule_and_is_idempotent(spark, tmp_path):
    raw_df = postings(
        spark,
        make_posting(1, source_page="p10", company="late"),
        make_posting(
            1, source_page="p9", company=" Acme", salary_min=17094.0, salary_max=1.0
        ),
        make_posting(2, title="JOB FOR TESTING"),
        make_posting(
            2,
            title="real, but not the first",
            extracted_at=RUN_TIMESTAMP + timedelta(1),
        ),
        make_posting("02", salary_min=17093.0, salary_max=50000.0),
    )
    staged_df = build_staging(raw_df, str(tmp_path))
    assert collect_sorted_rows(
        staged_df, "id", "company_key", "below_floor", "annual_salary_max"
    ) == [
        ("02", None, True, None),
        ("1", "acme", False, 1.0),
    ]
    rule_counts = collect_rows(
        output_table(spark, str(tmp_path), "rule_effects").read(), "rule", "rows"
    )
    assert dict(rule_counts) == {
        "repeated_id": 2,
        "test_record": 1,
        "company_key": 1,
        "below_floor": 1,
    }
    assert collect_sorted_rows(
        build_staging(staged_df, str(tmp_path))
    ) == collect_sorted_rows(staged_df)


def test_findings_resume_after_failure_and_refresh_after_success(
    spark, tmp_path, monkeypatch
):
    records = [{"id": "1", "salary_min": 50000}, {"id": "1", "salary_min": 20000}]
    contents = {
        make_page_filename(): make_page_json(*records),
        make_page_filename(category="a-trial"): make_page_json(*records),
    }
    landing_dir = write_files(tmp_path / "landing", contents)
    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(findings, "stage_postings", fail)
        findings.landing_to_findings(spark, landing_dir, output_dir)

    resumed_df = findings.landing_to_findings(spark, landing_dir, output_dir)
    assert collect_rows(resumed_df) == [("it-jobs", 2, 1, 1, 0, 50000.0, 50000.0)]
    assert len(output_table(spark, output_dir, "raw").published_versions()) == 1

    write_files(
        landing_dir,
        {make_page_filename(category="legal-jobs"): make_page_json(*records)},
    )
    assert collect_sorted_rows(
        findings.landing_to_findings(spark, landing_dir, output_dir)
    ) == [
        ("it-jobs", 2, 1, 1, 0, 50000.0, 50000.0),
        ("legal-jobs", 2, 0, 0, 0, None, None),
    ]


def test_restart_includes_pages_landed_after_failure(spark, tmp_path, monkeypatch):
    landing_dir = write_files(
        tmp_path / "landing", {make_page_filename(): make_page_json({"id": "1"})}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(findings, "salary_findings", fail)
        findings.landing_to_findings(spark, landing_dir, str(tmp_path / "output"))
    write_files(landing_dir, {make_page_filename(2): make_page_json({"id": "2"})})
    resumed_df = findings.landing_to_findings(
        spark, landing_dir, str(tmp_path / "output")
    )
    assert collect_rows(resumed_df, "raw_rows", "staged_rows") == [(2, 2)]


@pytest.mark.parametrize(
    "bystanders", [0, 100], ids=["into the base", "into the changes"]
)
@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 1, 0, 2)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order, bystanders):
    earlier_ts = RUN_TIMESTAMP - timedelta(days=40)
    batches = [
        [
            make_posting(1, extracted_at=earlier_ts, title="old", company="old"),
            make_posting(2, extracted_at=earlier_ts),
        ],
        [make_posting(1, source_page="p10", title="a later page")],
        [make_posting(1, source_page="p2", title="new"), make_posting(3)],
    ]
    unrelated_rows = [make_posting(f"other {i}") for i in range(bystanders)]
    merge_postings(postings(spark, *batches[order[0]], *unrelated_rows), str(tmp_path))
    for batch_index in order[1:]:
        merge_postings(postings(spark, *batches[batch_index]), str(tmp_path))

    current_rows = collect_sorted_rows(read_current_postings(spark, str(tmp_path)))
    assert len(current_rows) == 3 + bystanders
    assert [row[:6] for row in current_rows[:3]] == [
        ("1", earlier_ts, RUN_TIMESTAMP, 2, "new", None),
        ("2", earlier_ts, earlier_ts, 1, None, None),
        ("3", RUN_TIMESTAMP, RUN_TIMESTAMP, 1, None, None),
    ]
    base_versions = output_table(spark, str(tmp_path), "base").published_versions()
    assert len(base_versions) == (1 if bystanders else len(order))


def test_merge_compacts_changes_into_new_base(spark, tmp_path):
    batches = [
        [make_posting(i, title="first") for i in range(30)],
        [
            make_posting(i, title="second", extracted_at=RUN_TIMESTAMP + timedelta(1))
            for i in (0, 1)
        ],
        [
            make_posting(i, title="third", extracted_at=RUN_TIMESTAMP + timedelta(2))
            for i in (1, 2)
        ],
    ]
    for batch in batches:
        merge_postings(postings(spark, *batch), str(tmp_path))
    current_df = read_current_postings(spark, str(tmp_path))
    assert len(output_table(spark, str(tmp_path), "base").published_versions()) == 2
    assert current_df.count() == 30
    assert collect_sorted_rows(
        current_df.filter("runs_seen > 1"), "id", "runs_seen", "title"
    ) == [
        ("0", 2, "second"),
        ("1", 3, "third"),
        ("2", 2, "third"),
    ]


def test_failed_merge_leaves_table_readable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def read_current_rows():
        return collect_rows(
            read_current_postings(spark, str(tmp_path)), "runs_seen", "title"
        )

    merge_postings(postings(spark, make_posting(1, title="old")), str(tmp_path))
    update_df = postings(
        spark, make_posting(1, title="new", extracted_at=RUN_TIMESTAMP + timedelta(1))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", fail)
        merge_postings(update_df, str(tmp_path))
    assert read_current_rows() == [(1, "old")]
    merge_postings(update_df, str(tmp_path))
    assert read_current_rows() == [(2, "new")]


def test_retry_after_failed_ledger_write_does_not_double_count_runs(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyRunTable, "append_new", fail)
        merge_postings(postings(spark, make_posting(1)), str(tmp_path))
    merge_postings(postings(spark, make_posting(1)), str(tmp_path))
    assert collect_rows(read_current_postings(spark, str(tmp_path)), "runs_seen") == [
        (1,)
    ]


def test_merge_prunes_ledger_partitions_by_week(spark, tmp_path):
    earlier_ts = RUN_TIMESTAMP - timedelta(days=90)
    merge_postings(
        postings(spark, make_posting(1, extracted_at=earlier_ts)), str(tmp_path)
    )
    (old_partition_file,) = tmp_path.glob("sightings/*/*.parquet")
    old_partition_file.write_text(
        "Broken on purpose: reading this file would fail the merge."
    )
    merge_postings(postings(spark, make_posting(1)), str(tmp_path))
    current_df = read_current_postings(spark, str(tmp_path))
    assert collect_rows(current_df, "first_seen", "last_seen", "runs_seen") == [
        (earlier_ts, RUN_TIMESTAMP, 2)
    ]


def test_history_versions_every_change_including_reverts(spark, tmp_path, either_path):
    run_times = [RUN_TIMESTAMP + timedelta(days) for days in range(60)]
    titles = [None] * 30 + ["edited"] + [None] * 29
    rows = [
        make_posting(1, extracted_at=run_ts, title=title)
        for run_ts, title in zip(run_times, titles)
    ]
    rows += [
        make_posting(1, source_page="p2", title="same run"),
        make_posting(2, extracted_at=run_times[5]),
    ]
    history_df = build_posting_history(postings(spark, *rows), str(tmp_path))
    columns = "id", "version_number", "title", "valid_from", "valid_to", "runs_seen"
    assert collect_sorted_rows(history_df, *columns) == [
        ("1", 1, None, run_times[0], run_times[30], 30),
        ("1", 2, "edited", run_times[30], run_times[31], 1),
        ("1", 3, None, run_times[31], None, 29),
        ("2", 1, None, run_times[5], None, 1),
    ]


def test_overwriting_one_quarter_preserves_other_quarters(spark, tmp_path):
    def make_quarterly_postings(*row_counts):
        run_times = map(
            utc, ["2025-12-31 23:59:59", "2026-01-01 00:00:00", "2026-04-01 00:00:00"]
        )
        rows = [
            make_posting(i, extracted_at=run_ts)
            for run_ts, count in zip(run_times, row_counts)
            for i in range(count)
        ]
        return postings(spark, *rows)

    build_quarterly_report(make_quarterly_postings(1, 2, 3), str(tmp_path))
    report_df = build_quarterly_report(
        make_quarterly_postings(4, 9, 7), str(tmp_path), quarter=date(2026, 2, 14)
    )
    assert collect_sorted_rows(
        report_df, "quarter_start", "postings", "postings_change"
    ) == [
        (date(2025, 10, 1), 1, None),
        (date(2026, 1, 1), 9, 5),
        (date(2026, 4, 1), 3, 1),
    ]


@pytest.mark.parametrize("quarter", [None, date(2026, 5, 1)])
def test_overwritten_quarter_keeps_change_metrics_or_is_dropped_if_empty(
    spark, tmp_path, quarter
):
    def rebuild_report(*rows):
        report_df = build_quarterly_report(
            postings(spark, *rows), str(tmp_path), quarter
        )
        return collect_sorted_rows(
            report_df, "postings", "postings_change", "median_change"
        )

    q1_row = make_posting(1, extracted_at=utc("2026-01-01"), salary_min=20000.0)
    q2_rows = [
        make_posting(i, extracted_at=utc("2026-04-01"), salary_min=30000.0)
        for i in (1, 2)
    ]
    build_quarterly_report(postings(spark, q1_row, *q2_rows), str(tmp_path))
    assert rebuild_report(*q2_rows) == [(1, None, None), (2, 1, 10000.0)]
    assert rebuild_report(q2_rows[0] | {"title": "job for testing"}) == [
        (1, None, None)
    ]


def test_market_report_publishes_and_overwrites_fourteen_tables(spark, tmp_path):
    publish_market_report(postings(spark, make_posting(1)), str(tmp_path))
    rows = [make_posting(1, salary_min=1.0), make_posting(2), make_posting(3)]
    findings_df = publish_market_report(postings(spark, *rows), str(tmp_path))
    assert len({path.name for path in tmp_path.iterdir()} - {"findings"}) == 14
    page_counts_df = output_table(spark, str(tmp_path), "page_counts").read()
    assert collect_rows(page_counts_df) == [(RUN_TIMESTAMP, "it-jobs", "p1", 3)]
    findings_by_name = {row["finding"]: row for row in findings_df.collect()}
    assert (
        findings_by_name["with_salary"]["pct"] == 33.3
        and findings_by_name["top_2_companies"]["pct"] is None
    )
    assert "500" in findings_by_name["truncated"]["definition"]
