"""Posting age and staleness metrics. Counts include duplicate rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.numbers import percent
from vacantia.functions.postings import age_counts, is_older_than
from vacantia.functions.times import days_before, utc_period
from vacantia.operators.shaping import count_by


def posting_staleness(
    postings: DataFrame,
    as_of: datetime = rules.REPORTING_TIME,
    days: Sequence[int] = rules.AGE_THRESHOLD_DAYS,
) -> DataFrame:
    """Count rows older than each threshold at ``as_of``, which must be timezone-aware."""
    if as_of.tzinfo is None:
        raise ValueError(
            "as_of needs a time zone, or the result would depend on the machine's."
        )
    return postings.agg(
        *age_counts(F.lit(as_of), days),
        F.count("*").alias("total"),
        F.min("created").alias("earliest"),
    )


def relative_staleness(postings: DataFrame, days: int = rules.STALE_DAYS) -> DataFrame:
    """Compute the percentage of rows published more than ``days`` before the latest posting."""
    max_created = postings.agg(F.max("created")).scalar()
    return (
        postings.select("created", is_older_than(days, max_created).alias("is_older"))
        .agg(
            F.max("created").alias("newest"),
            days_before(F.max("created"), days).alias("cutoff"),
            F.count_if("is_older").alias("older_rows"),
            F.count("*").alias("total_rows"),
        )
        .withColumn("pct_older", percent("older_rows", "total_rows"))
    )


def weekly_counts(frame: DataFrame, column: str = "created") -> DataFrame:
    """Count rows per UTC week (Monday to Sunday), sorted by week. Empty weeks are omitted."""
    week = utc_period(column, "week").alias("week_start")
    return count_by(frame.filter(F.isnotnull(column)), week).orderBy("week_start")
