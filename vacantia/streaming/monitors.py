"""Streaming aggregations over postings. State is one row of counters per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacantia.functions.postings import (
    age_counts,
    annual_salary,
    below_floor,
    is_mismatch_or_null,
)
from vacantia.functions.times import utc_period
from vacantia.sources.tables import VersionedTable
from vacantia.streaming.runner import start_upsert_stream


def weekly_totals(postings: DataFrame) -> DataFrame:
    """Aggregate counts and mean annual salary by publication week and category, batch or stream."""
    return (
        postings.filter(F.isnotnull("created"))
        .groupBy(utc_period("created", "week").alias("week_start"), "search_category")
        .agg(
            F.count("*").alias("postings"),
            F.count("salary_min").alias("with_salary"),
            F.avg(annual_salary()).alias("mean_annual_salary"),
        )
    )


def run_health(postings: DataFrame) -> DataFrame:
    """Compute completeness, validity and staleness metrics per run, batch or stream."""
    return postings.groupBy("extracted_at").agg(
        F.count("*").alias("total_rows"),
        F.count("salary_min").alias("with_salary"),
        F.count_if(below_floor()).alias("below_floor"),
        F.count_if(F.isnull("company")).alias("without_company"),
        F.count_if(is_mismatch_or_null()).alias("category_mismatch"),
        *age_counts("extracted_at"),
    )


def start_weekly_counts(
    postings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``weekly_totals``, updating past weeks as late data arrives."""
    keys = ["week_start", "search_category"]
    return start_upsert_stream(weekly_totals(postings), keys, output, interval)


def start_run_monitor(
    postings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``run_health`` as each run's rows arrive."""
    return start_upsert_stream(run_health(postings), ["extracted_at"], output, interval)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of ``start_weekly_counts`` or ``start_run_monitor``."""
    return VersionedTable(spark, output).read()
