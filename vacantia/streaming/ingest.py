"""Incremental ingestion of page files into the raw table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.scratch import checkpoint
from vacantia.session import clone_session
from vacantia.sources import folders, pages
from vacantia.sources.landing import is_skipped_by_spark, stream_raw_pages
from vacantia.sources.listing import list_files
from vacantia.sources.raw_table import (
    STREAM_CHECKPOINT,
    LoadRefused,
    register_raw_table,
    write_audit_publish,
)
from vacantia.sources.tables import VersionedTable
from vacantia.streaming.runner import start

# Spark collects all file statuses for a batch at once, and again for the last batch on restart.
MAX_FILES_PER_BATCH = 20_000

# Readers of the table skip folders whose names start with an underscore.
_BATCHES = "_batches"
_REJECTS = "_set_aside/rejects"
_UNOPENED = "_set_aside/unopened"


def incremental_ingest(
    spark: SparkSession,
    landing_folder: str,
    table_name: str,
    location: str,
    max_files_per_batch: int | None = None,
    prefix: str = rules.FILE_PREFIX,
) -> DataFrame:
    """Ingest each file that has landed since the last call exactly once, and return the table.

    Rows match those of a batch load and take the run timestamp of their source file. Invalid files
    and records are quarantined without failing the job; see ``read_rejects``. Each file is read and
    parsed only once, so it must be written atomically, as ``write_files`` does. The entire backlog
    is processed in batches of ``max_files_per_batch`` (default ``MAX_FILES_PER_BATCH``).
    """
    if VersionedTable(spark, location).current_version():
        raise LoadRefused(
            f"{location} holds a batch load, which cannot be appended to."
        )
    register_raw_table(spark, table_name, location)
    _quarantine_skipped_files(spark, landing_folder, location, prefix)

    stream_session = clone_session(spark, _small_file_conf(spark))
    batch_size = max_files_per_batch or MAX_FILES_PER_BATCH
    files_df = stream_raw_pages(stream_session, landing_folder, batch_size)
    writer = pages.validate_pages(pages.filter_page_files(files_df, prefix)).writeStream
    append_writer = writer.foreachBatch(partial(_append_batch, location))
    start(
        append_writer, f"{location}/{STREAM_CHECKPOINT}", interval=None
    ).awaitTermination()
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def summarise_loaded_files(table: DataFrame) -> DataFrame:
    """Return load statistics for each page file in a raw table."""
    return table.groupBy("extracted_at", "search_category", "source_page").agg(
        F.count("*").alias("rows_loaded"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("salary_min").alias("with_salary"),
        F.max("created").alias("latest_posting"),
    )


def read_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Read all files and records quarantined by ``incremental_ingest`` so far."""
    skipped_df = VersionedTable(spark, f"{location}/{_UNOPENED}").read()
    return (
        spark.read.schema(skipped_df.schema)
        .parquet(f"{location}/{_REJECTS}")
        .union(skipped_df)
    )


def _quarantine_skipped_files(
    spark: SparkSession, landing_folder: str, location: str, prefix: str
) -> None:
    """Reject non-page and empty files based on the listing, since the stream misses some."""
    files_df = pages.with_file_provenance(
        list_files(spark, landing_folder).files, prefix
    )
    skipped_df = files_df.filter(F.isnull("extracted_at") | is_skipped_by_spark())
    # Validation and the upsert each evaluate their input twice, so checkpoint the few paths first.
    paths_df = checkpoint(skipped_df.select("file_path"))
    validated_df = pages.validate_files(
        paths_df.withColumn("payload", F.lit("")), prefix
    )
    table = VersionedTable(spark, f"{location}/{_UNOPENED}")
    table.upsert(pages.get_rejects(validated_df, "raw_record"), ["file_path"])
    folders.make_dirs(spark, f"{location}/{_REJECTS}")


def _append_batch(location: str, screened: DataFrame, number: int) -> None:
    """Stage a micro-batch in one pass, then move its files to the table and the rejects folder.

    Replays are idempotent: an already staged batch only has its remaining files moved.
    """
    spark = screened.sparkSession
    staging_table = VersionedTable(spark, f"{location}/{_BATCHES}/{number}")
    if not staging_table.current_version():
        write_audit_publish(screened, staging_table)
    target_dirs = {
        "rejected=false": location,
        "rejected=true": f"{location}/{_REJECTS}",
    }
    for partition, target_dir in target_dirs.items():
        source_dir = f"{staging_table.require_version()}/{partition}"
        for name in folders.child_names(spark, source_dir):
            folders.move(spark, f"{source_dir}/{name}", f"{target_dir}/{name}")


def _small_file_conf(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for reading many small files.

    By default Spark runs one listing task per file and reads only about 30 files per task. It also
    fetches each file's block locations, which does not help a task that reads hundreds of files.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": "64KB",
    }
