"""Tests for physical plan properties that determine scalability on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import write_files, make_page_json, make_page_filename, collect_rows
from vacantia.operators import ordering, skew
from vacantia.plans import all_plans
from vacantia.session import temporary_settings
from vacantia.sources import landing, pages

PLANS = all_plans()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(spark, data_folder, monkeypatch):
    """Return a function that captures the physical plans of an analysis's checkpoints, writes and result."""

    def explain(name):
        plans, df_class = [], type(spark.range(0))
        checkpoint = df_class.checkpoint
        write = df_class.write

        def record_plan(df):
            plans.append(physical_plan(df))
            return df

        monkeypatch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        monkeypatch.setattr(
            df_class, "write", property(lambda df: write.fget(record_plan(df)))
        )
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
            record_plan(PLANS[name](spark, data_folder("awkward")))
        return "\n".join(plans)

    return explain


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_cross_join_python_udf_or_repeated_json_parsing(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    if "raw_pages.parquet" in plan:
        assert plan.count("parseJson") <= 1


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, data_folder, name):
    PLANS[name](spark, data_folder("empty")).collect()


@pytest.mark.parametrize(
    "name", ["staging_build", "posting_history", "quarterly_report"]
)
def test_hot_ids_are_partially_deduplicated_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(name)
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("salary_presence", "search_category:string,salary_min:double"),
        ("city_ranking", "location_name:string"),
        ("extraction_integrity", "file_path:string"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan_of(name))) == {columns}


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("location_employers", "StringStartsWith"),
        ("salary_review_rows", "LessThan(salary_min"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in re.search(r"PushedFilters: \[(.*?)\]", plan_of(name))[1]


def test_load_avoids_shuffle_and_skips_discarded_files(spark, tmp_path):
    discarded_path = f"discarded/{make_page_filename()}"
    contents = {
        make_page_filename(): make_page_json({"id": "1"}),
        discarded_path: make_page_json({"id": "2"}),
        "notes.txt": "stray",
    }
    folder = write_files(tmp_path, contents)
    # The dangling symlink fails any listing of the subfolder; deleting notes.txt fails any read of it.
    (tmp_path / "discarded/link").symlink_to("nowhere")
    validated_df = pages.validate_files(landing.scan_raw_pages(spark, folder))
    (tmp_path / "notes.txt").unlink()
    assert "Exchange" not in physical_plan(validated_df)
    assert collect_rows(validated_df, "id", "reason") == [
        ("1", None),
        (None, "stray_file"),
    ]


@pytest.mark.parametrize(
    "name, scans",
    [
        ("top_companies", ["postings"]),
        ("compare_correlations", ["kpi_scores", "postings"]),
    ],
)
def test_each_table_is_scanned_once(spark, data_folder, executed_plans, name, scans):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = executed_plans(
            lambda: PLANS[name](spark, data_folder("awkward")).collect()
        )
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", plans)) == scans


def test_constant_columns_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of("constant_columns")


@pytest.fixture
def skewed(spark):
    """Yield 9,000 rows, a third of them sharing one key, with AQE and auto-broadcast joins disabled."""
    settings = {
        skew.ROWS_PER_TASK_SETTING: "300",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "30",
    }
    with temporary_settings(spark, settings):
        yield spark.range(9000, numPartitions=30).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def max_partition_rows(df):
    """Return the row count of the largest partition."""
    return max(
        Counter(
            row[-1] for row in collect_rows(df, "*", F.spark_partition_id())
        ).values()
    )


def test_running_totals_split_hot_key_across_partitions(skewed):
    totals_df = ordering.running_totals(
        skewed, ["key"], ["id"], {"rows": F.lit(1)}, 9000
    )
    assert max_partition_rows(totals_df) < 1500


def test_lookup_join_avoids_partition_skew(skewed):
    lookup_df = skewed.select("key").distinct().withColumn("double", F.col("key") * 2)
    assert max_partition_rows(skewed.join(lookup_df, "key")) >= 3000
    assert max_partition_rows(skew.lookup_join(skewed, lookup_df, ["key"], 9000)) <= 300
