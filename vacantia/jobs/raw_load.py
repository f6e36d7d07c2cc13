"""Batch load from a landing directory into the raw table."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.operators.shaping import constant_rows
from vacantia.operators.volume import load_verification, reconcile_load
from vacantia.sources import pages
from vacantia.sources.landing import scan_raw_pages
from vacantia.sources.raw_table import (
    LoadRefused,
    RawTable,
    create_raw_table,
    load_validated,
    load_table,
    read_current_load,
)
from vacantia.sources.tables import VersionedTable

log = logging.getLogger(__name__)


class InvalidInputError(LoadRefused):
    """Raised when a strict load finds an unexpected file, unreadable page or invalid record."""


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for a load. Every record read is either prepared or rejected."""

    rows_read: int
    rows_prepared: int
    columns_prepared: int
    rows_loaded: int
    records_rejected: int
    files_rejected: int


def run_load(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    location: str,
    strict: bool = False,
    replace: bool = False,
    prefix: str = rules.FILE_PREFIX,
) -> LoadReport:
    """Load the top-level page files in ``landing_dir`` into the raw table at ``location``.

    Files are parsed once, with no shuffle or caching. Invalid files and records are quarantined
    and can be inspected with ``read_rejects``. With ``strict``, an extra validation pass raises
    ``InvalidInputError`` on invalid input before anything is written. Loading into a non-empty
    table is rejected unless ``replace`` is set.
    """
    validated_df = pages.validate_files(scan_raw_pages(spark, landing_dir), prefix)
    if strict and (first_reject := pages.get_rejects(validated_df).first()):
        raise InvalidInputError(
            f"Nothing was loaded. One of the faults: {first_reject.asDict()}"
        )
    table = create_raw_table(spark, table_name, location)
    stored_df = load_validated(validated_df, table, replace)

    is_record = F.col("result_pos") >= 0
    rows_read, rows_prepared, files_rejected = stored_df.agg(
        F.count_if(is_record), F.count_if(F.isnull("reason")), F.count_if(~is_record)
    ).first()
    loaded_df = table.read()
    report = LoadReport(
        rows_read=rows_read,
        rows_prepared=rows_prepared,
        columns_prepared=len(loaded_df.columns),
        rows_loaded=loaded_df.count(),
        records_rejected=rows_read - rows_prepared,
        files_rejected=files_rejected,
    )
    log.info("Loaded %s: %s", table_name, report)
    return report


def attempt_loads(
    table: RawTable, loads: Iterable[tuple[DataFrame, bool]]
) -> DataFrame:
    """Attempt each ``(df, replace)`` load in order, continuing if one is rejected.

    Return an audit log with each attempt's outcome and the resulting table counts.
    """
    audit_log = []
    for attempt, (df, replace) in enumerate(loads, start=1):
        try:
            load_table(df, table, replace)
            outcome = "loaded"
        except LoadRefused as exc:
            log.info("Attempt %d on %s was refused. %s", attempt, table.name, exc)
            outcome = exc.outcome
        counts_df = load_verification(table.read()).select(
            F.col("total_rows").alias("table_rows"), "distinct_ids", "with_salary"
        )
        audit_log.append(
            {"attempt": attempt, "outcome": outcome, **counts_df.first().asDict()}
        )
    counts_schema = "table_rows: bigint, distinct_ids: bigint, with_salary: bigint"
    return constant_rows(
        table.storage.spark,
        audit_log,
        f"attempt: int, outcome: string, {counts_schema}",
    )


def read_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the rejects from a raw table's current load, including each record's raw JSON."""
    return pages.get_rejects(
        read_current_load(VersionedTable(spark, location)), "raw_record"
    )


def reconcile_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    prefix: str = rules.FILE_PREFIX,
) -> DataFrame:
    """Reconcile control totals for all records in the page files against the table."""
    records_df = pages.explode_page_records(
        pages.filter_page_files(scan_raw_pages(spark, landing_dir), prefix)
    )
    source_df = pages.prepare_load(pages.flatten_postings(records_df))
    return reconcile_load(source_df, spark.table(table_name))
