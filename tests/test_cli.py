"""In-process tests for every CLI command."""

import pytest

from tests.helpers import (
    RUN_TIMESTAMP,
    write_files,
    make_page_json,
    make_page_filename,
    make_posting,
    postings,
)
from vacantia import cli
from vacantia.jobs.publishing import output_table
from vacantia.scratch import unique_name


@pytest.fixture
def vacantia(spark, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_prints_available_analyses(vacantia, capsys):
    assert vacantia("list") == 0
    assert "salary_presence" in capsys.readouterr().out


def test_run_prints_and_publishes_analysis(
    spark, vacantia, data_folder, tmp_path, capsys
):
    assert (
        vacantia("run", "city_ranking", data_folder("sf0.001"), "--output", tmp_path)
        == 0
    )
    assert "Madrid" in capsys.readouterr().out
    assert output_table(spark, str(tmp_path), "city_ranking").read().count() == 15


def test_loaded_table_feeds_staging_and_rejects_second_load(spark, vacantia, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {make_page_filename(): make_page_json({"id": "1"}, {"id": "1"})},
    )
    load_args = "load", landing_dir, unique_name("raw"), tmp_path / "raw"
    assert vacantia(*load_args, "--reconcile") == 0
    assert vacantia(*load_args) == 1
    assert vacantia("stage", tmp_path / "raw", tmp_path) == 0
    assert output_table(spark, str(tmp_path), "staging").read().count() == 1


def test_ingested_table_feeds_batch_and_streaming_jobs(spark, vacantia, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {make_page_filename(): make_page_json({"id": "1"}, {"id": "2"}, {})},
    )
    assert vacantia("ingest", landing_dir, unique_name("raw"), tmp_path / "raw") == 0
    assert vacantia("stage", tmp_path / "raw", tmp_path) == 0
    assert vacantia("stream", "run-monitor", tmp_path / "raw", tmp_path / "runs") == 0
    assert output_table(spark, str(tmp_path), "staging").read().count() == 2
    assert output_table(spark, str(tmp_path), "runs").read().first()["total_rows"] == 2


@pytest.mark.parametrize("first, second", [("load", "ingest"), ("ingest", "load")])
def test_load_and_ingest_cannot_share_output_path(vacantia, tmp_path, first, second):
    landing_dir = write_files(
        tmp_path / "landing", {make_page_filename(): make_page_json({"id": "1"})}
    )
    assert vacantia(first, landing_dir, unique_name("raw"), tmp_path / "raw") == 0
    assert vacantia(second, landing_dir, unique_name("raw"), tmp_path / "raw") == 1


def test_stage_without_postings_fails_and_writes_no_output(vacantia, tmp_path):
    assert vacantia("stage", tmp_path, tmp_path / "clean") == 1
    assert not (tmp_path / "clean").exists()


@pytest.mark.parametrize(
    "command",
    [
        "merge",
        "history",
        "market",
        "quarters",
        *(f"stream {job}" for job in cli.STREAMS),
    ],
)
def test_postings_jobs_write_output(spark, vacantia, tmp_path, command):
    postings(spark, make_posting(1, created=RUN_TIMESTAMP)).write.parquet(
        str(tmp_path / "postings")
    )
    assert vacantia(*command.split(), tmp_path / "postings", tmp_path / "output") == 0
    assert any((tmp_path / "output").rglob("*.parquet"))


def test_landing_commands_run_end_to_end(vacantia, data_folder, tmp_path, capsys):
    responses_path = f"{data_folder('awkward')}/page_responses.parquet"
    landing_dir = tmp_path / "landing"
    assert (
        vacantia(
            "land", responses_path, landing_dir, tmp_path / "land", "--prefix", "site"
        )
        == 0
    )
    for command in ("archive", "profile", "findings"):
        assert (
            vacantia(command, landing_dir, tmp_path / command, "--prefix", "site") == 0
        )
        assert any((tmp_path / command).rglob("*.parquet"))
    write_files(
        landing_dir,
        {
            "reference/site_categories_2026-01-05.json": make_page_json(
                {"tag": "baking-jobs"}
            )
        },
    )
    assert vacantia("catalogue", landing_dir, "--prefix", "site") == 0
    assert vacantia("validate", landing_dir, "--prefix", "site") == 0
    stdout = capsys.readouterr().out
    assert (
        "baking-jobs" in stdout
        and "missing_id" in stdout
        and "stray_file" not in stdout
    )
