"""Append-only archive of raw pages, so that every row can be traced to its source payload."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.sources.pages import PAGE_KEY, page_file_name
from vacantia.sources.tables import AppendOnlyRunTable

_ARCHIVE_SCHEMA = (
    "extracted_at timestamp, search_category string, page_number int, payload string"
)


def archive_raw_pages(pages: DataFrame, path: str) -> None:
    """Append new pages to the archive, even if their JSON is invalid. Existing pages are immutable."""
    AppendOnlyRunTable(pages.sparkSession, path, PAGE_KEY, _ARCHIVE_SCHEMA).append_new(
        pages
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived payloads, keyed by run, category and page."""
    return AppendOnlyRunTable(spark, path, PAGE_KEY, _ARCHIVE_SCHEMA).read()


def read_archive_as_files(
    spark: SparkSession, path: str, prefix: str = rules.FILE_PREFIX
) -> DataFrame:
    """Read the archive as landing file rows (``file_path, payload``) for profiling or reloading."""
    file_path = page_file_name(*PAGE_KEY, prefix).alias("file_path")
    return read_archive(spark, path).select(file_path, "payload")


def archive_inventory(archive: DataFrame) -> DataFrame:
    """Return the size in bytes and checksum of each archived payload."""
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return archive.select(*PAGE_KEY, payload_bytes, payload_checksum())


def payload_checksum() -> Column:
    """Return the SHA-256 hex digest of the payload's UTF-8 bytes."""
    return F.sha2("payload", 256).alias("payload_sha256")
