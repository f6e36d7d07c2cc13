"""Restartable pipeline that builds salary findings from a landing folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.jobs.publishing import output_table
from vacantia.operators.salaries import salary_levels
from vacantia.operators.shaping import count_by
from vacantia.operators.staging import scope_filter, stage_postings
from vacantia.sources import pages
from vacantia.sources.landing import read_files
from vacantia.sources.listing import list_files
from vacantia.sources.raw_table import (
    LoadRefused,
    read_current_load,
    write_audit_publish,
)
from vacantia.sources.tables import VersionedTable

log = logging.getLogger(__name__)

LAYERS = ("raw", "staging", "findings")


class RowCountMismatchError(LoadRefused):
    """Raised when the record counts of the raw layer and the page files differ."""


def landing_to_findings(
    spark: SparkSession,
    landing_folder: str,
    output: str,
    prefix: str = rules.FILE_PREFIX,
) -> DataFrame:
    """Publish the three ``LAYERS`` from the in-scope page files and return the findings.

    Each layer is stored with a digest of the folder listing. A restart resumes from the last
    completed layer only if the digest is unchanged; otherwise all layers are rebuilt.
    """
    raw, staging, findings = (output_table(spark, output, layer) for layer in LAYERS)
    listing = list_files(spark, landing_folder)
    source = f"{prefix} {listing.digest()}"
    if raw.source() != source:
        _load_and_verify(
            scope_filter(pages.filter_page_files(read_files(listing), prefix)),
            raw,
            source,
        )
    # Keep the position on the page as a tie-breaker for deduplicating by id.
    raw_df = pages.get_valid_postings(read_current_load(raw), "result_pos")
    staged_df = stage_postings(raw_df)
    if staging.source() != source:
        staging.replace(staged_df, source=source)
    return findings.replace(
        salary_findings(raw_df, staging.read(staged_df.schema)), source=source
    )


def salary_findings(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return raw and staged row counts per category, with salary statistics for staged rows."""
    salary_stats = salary_levels(staged_df, "search_category")
    return (
        count_by(raw_df, "search_category", name="raw_rows")
        .join(
            salary_stats.withColumnRenamed("total_postings", "staged_rows"),
            "search_category",
            "left",
        )
        .fillna(0, ["staged_rows", "with_salary_value", "excluded_non_annual"])
    )


def _load_and_verify(page_files: DataFrame, raw: VersionedTable, source: str) -> None:
    def verify_row_count(stored_df: DataFrame) -> None:
        expected = pages.explode_page_records(page_files).count()
        actual = stored_df.filter(F.col("result_pos") >= 0).count()
        if actual != expected:
            raise RowCountMismatchError(
                f"The pages hold {expected} records, but {actual} were stored."
            )
        log.info("All %d records are loaded or set aside", actual)

    write_audit_publish(
        pages.validate_pages(page_files), raw, audit=verify_row_count, source=source
    )
