"""Jobs that publish the posting history and quarterly market trends."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.times import utc_period
from vacantia.jobs.publishing import output_table, publish
from vacantia.operators.history import (
    posting_history,
    quarterly_metrics,
    with_quarterly_changes,
)


def build_posting_history(postings: DataFrame, output: str) -> DataFrame:
    """Publish and return the ``posting_history`` table."""
    return publish(posting_history(postings), output, "posting_history")


def build_quarterly_report(
    postings: DataFrame, output: str, quarter: date | None = None
) -> DataFrame:
    """Publish ``quarterly_report``, partitioned by quarter, and return the full table.

    Overwrites every quarter in ``postings``. If ``quarter`` is set, overwrites only the quarter
    containing that date and reads only that quarter and the previous one. An overwritten quarter
    with no non-test postings is dropped. If the previous quarter is missing from ``postings``,
    quarter-over-quarter changes use its stored metrics.
    """
    if quarter is not None:
        previous_start, start, next_start = (
            _quarter_start(quarter, offset) for offset in (-1, 0, 1)
        )
        extracted_at = F.col("extracted_at")
        postings = postings.filter(
            (extracted_at >= previous_start) & (extracted_at < next_start)
        )
    (input_quarters,) = postings.agg(
        F.collect_set(utc_period("extracted_at", "quarter"))
    ).first()
    should_overwrite = F.col("quarter_start").isin(
        input_quarters if quarter is None else [start.date()]
    )

    table = output_table(postings.sparkSession, output, "quarterly_report")
    metrics = quarterly_metrics(postings)
    empty_df = with_quarterly_changes(metrics).limit(0)
    stored_df = table.read(empty_df.schema) if table.current_version() else empty_df
    stored_metrics = stored_df.filter(
        ~F.col("quarter_start").isin(input_quarters)
    ).select(metrics.columns)
    updated_df = with_quarterly_changes(metrics.union(stored_metrics)).filter(
        should_overwrite
    )
    report = updated_df.unionByName(stored_df.filter(~should_overwrite))
    return table.replace(report, partition_by=["quarter_start"])


def _quarter_start(day: date, offset: int) -> datetime:
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 + offset, 4)
    return datetime(year, quarter * 3 + 1, 1, tzinfo=timezone.utc)
