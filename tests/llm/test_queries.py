"""Tests for query parity with reference SQL, empty inputs and JVM-only execution plans."""

import re

import pytest

from tests.helpers import assert_matches_sql, run_sql, table
from tests.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, PAGES_SCHEMA
from vacantia.llm import queries
from vacantia.llm.__main__ import QUERIES, main

STATEMENTS = {
    "quality_verdicts": queries.QUALITY_MEASURES_SQL,
    "archive_round_trip": queries.ARCHIVE_ROUND_TRIP_SQL,
    "benchmark_overlap": queries.BENCHMARK_OVERLAP_SQL,
    "license_labels": queries.LICENSE_PHRASES_SQL,
}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty corpus")
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        table(spark, schema, []).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_folder, empty_folder, data_set, name):
    sql_columns = run_sql(STATEMENTS[name], empty_folder).column_names
    result_df = QUERIES[name](spark, data_folder(data_set)).select(sql_columns)
    assert_matches_sql(result_df, STATEMENTS[name], data_folder(data_set))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "personal_data_spans", "license_labels"]
)
def test_no_python_runs_on_executors(spark, data_folder, executed_plans, name):
    plans = executed_plans(
        lambda: QUERIES[name](spark, data_folder("sf0.001")).collect()
    )
    assert "documents.parquet" in plans
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


def test_cli_writes_query_result(spark, data_folder, tmp_path):
    main(["benchmark_overlap", data_folder("sf0.001"), f"{tmp_path}/overlap"])
    assert spark.read.parquet(f"{tmp_path}/overlap").count() == 200
