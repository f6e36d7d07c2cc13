"""Tests for table storage guarantees: atomic replacement, idempotent appends and load validation."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    make_posting,
    postings,
    collect_rows,
    collect_sorted_rows,
    table,
)
from vacantia.schema import POSTING_FIELDS
from vacantia.scratch import get_shared_dir, unique_name
from vacantia.sources import folders, raw_table
from vacantia.sources.tables import AppendOnlyRunTable, VersionedTable


@pytest.fixture
def raw(spark, tmp_path):
    return raw_table.create_raw_table(
        spark, unique_name("raw"), str(tmp_path / "raw table")
    )


def test_failed_write_or_audit_preserves_previous_version(spark, tmp_path):
    def fail_audit(_):
        raise ValueError("refused")

    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        versioned_table.replace(spark.range(2).select((1 / F.col("id")).alias("id")))
    with pytest.raises(ValueError, match="refused"):
        versioned_table.replace(spark.range(3), audit=fail_audit)
    assert versioned_table.read().count() == 1
    versioned_table.replace(spark.range(4))
    assert versioned_table.read().count() == 4
    assert len(versioned_table.published_versions()) == 2


def test_write_does_not_list_previous_versions(spark, tmp_path, monkeypatch):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(spark.range(1))
    monkeypatch.setattr(folders, "child_names", None)
    assert versioned_table.upsert(spark.range(2), ["id"]).count() == 2
    # Simulate the stale version hint left by a writer that stops right after publishing.
    folders.write_text(spark, f"{tmp_path}/_LATEST", "1")
    assert versioned_table.read().count() == 2


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for row_count in (1, 2):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(row_count))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table has been published"):
        VersionedTable(spark, str(tmp_path / "nothing")).read()


def test_upsert_replaces_by_key_including_null_keys(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for rows in ([("a", 1), ("b", 1), (None, 1)], [("b", 2), (None, 2), ("c", 2)]):
        versioned_table.upsert(table(spark, "key string, n int", rows), ["key"])
    assert collect_sorted_rows(versioned_table.read()) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        (None, 2),
    ]


def test_uncommitted_files_from_killed_append_are_ignored(spark, tmp_path):
    schema = "id string, extracted_at timestamp"
    run_table = AppendOnlyRunTable(spark, str(tmp_path), ["id", "extracted_at"], schema)
    run_table.append_new(postings(spark, make_posting(1)))
    # A job killed before it commits leaves the output of completed tasks under _temporary.
    (part_file,) = tmp_path.rglob("*.parquet")
    uncommitted_dir = (
        part_file.parent.parent
        / "_temporary/0/task_1_0001_m_000000"
        / part_file.parent.name
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-killed.parquet").write_bytes(part_file.read_bytes())

    run_table.append_new(postings(spark, make_posting(1), make_posting(2)))
    assert collect_sorted_rows(run_table.read(), "id") == [("1",), ("2",)]


def test_load_into_non_empty_table_requires_replace(spark, raw):
    assert raw_table.load_table(postings(spark), raw) == 0
    assert (
        raw_table.load_table(postings(spark, make_posting(1), make_posting(1)), raw)
        == 2
    )
    with pytest.raises(raw_table.TableNotEmptyError):
        raw_table.load_table(postings(spark, make_posting(2)), raw)
    assert collect_rows(raw.read(), "id") == [("1",), ("1",)]
    assert (
        raw_table.load_table(postings(spark, make_posting(2)), raw, replace=True) == 1
    )
    assert collect_rows(raw.read(), "id") == [("2",)]


def test_replace_preserves_column_order_types_and_descriptions(spark, raw):
    df = postings(spark, make_posting(1, title="t", company="c"))
    raw_table.load_table(df, raw)
    raw_table.load_table(df.select(df.columns[::-1]), raw, replace=True)
    assert raw.read().schema == raw_table.DESCRIBED_SCHEMA
    assert collect_rows(raw.read()) == collect_rows(df)
    assert spark.catalog.getTable(raw.name).description == raw_table.TABLE_DESCRIPTION


def test_schema_mismatch_error_lists_drifted_columns(spark, raw):
    drifted_df = postings(spark, make_posting(1)).withColumnsRenamed(
        {"title": "z", "company": "employer"}
    )
    with pytest.raises(raw_table.SchemaMismatchError) as exc_info:
        raw_table.load_table(drifted_df.withColumn("latitude", F.lit("north")), raw)
    assert exc_info.value.missing == ["company", "title"]
    assert exc_info.value.unexpected == ["employer", "z"]
    assert exc_info.value.mistyped == ["latitude"]
    assert raw.read().isEmpty()


def test_null_id_aborts_entire_replace(spark, raw):
    raw_table.load_table(postings(spark, make_posting(1)), raw)
    with pytest.raises(raw_table.MissingIdError):
        raw_table.load_table(
            postings(spark, make_posting(2), make_posting(3) | {"id": None}), raw, True
        )
    assert collect_rows(raw.read(), "id") == [("1",)]


def test_create_registers_existing_data_in_catalog(spark, raw):
    raw_table.load_table(postings(spark, make_posting(1)), raw)
    registered_table = raw_table.create_raw_table(
        spark, unique_name("raw"), raw.storage.root
    )
    with pytest.raises(raw_table.TableNotEmptyError):
        raw_table.load_table(postings(spark, make_posting(2)), registered_table)


def test_create_does_not_overwrite_table_with_same_name(spark, raw, tmp_path):
    raw_table.load_table(postings(spark, make_posting(1)), raw)
    assert (
        raw_table.create_raw_table(spark, raw.name, raw.storage.root).read().count()
        == 1
    )
    with pytest.raises(raw_table.LoadRefused, match="is stored at"):
        raw_table.create_raw_table(spark, raw.name, str(tmp_path / "elsewhere"))


def test_data_dictionary_reflects_current_catalog_schema(spark, raw):
    raw_table.load_table(
        postings(spark, make_posting(1, title=""), make_posting(2)), raw
    )
    spark.sql(f"ALTER TABLE {raw.name} ALTER COLUMN title COMMENT 'Edited by hand'")
    entries = {
        row[0]: row[1:]
        for row in collect_rows(raw_table.build_data_dictionary(spark, raw.name))
    }
    descriptions = {field.name: field.description for field in POSTING_FIELDS}
    assert list(entries) == list(descriptions)
    assert entries["id"] == (1, "string", True, descriptions["id"], 2, 2)
    assert entries["title"] == (2, "string", False, "Edited by hand", 1, 2)
    assert entries["created"] == (17, "timestamp", False, descriptions["created"], 0, 2)


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
