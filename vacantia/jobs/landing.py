"""Jobs that write provider responses to the landing folder and profile its contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.jobs.publishing import publish
from vacantia.operators.extraction import accepted_pages, extraction_summary
from vacantia.operators.json_profiling import field_presence, field_states
from vacantia.sources.archive import payload_checksum
from vacantia.sources.landing import scan_raw_pages, write_files
from vacantia.sources.pages import (
    page_file_name,
    filter_page_files,
    explode_page_records,
)


def land_extraction_runs(
    responses: DataFrame,
    landing_folder: str,
    output: str,
    prefix: str = rules.FILE_PREFIX,
) -> DataFrame:
    """Write each accepted response as a page file and return the ``manifest`` of those files.

    Also publishes ``results_per_run``. File names include the run timestamp to avoid collisions
    between runs. Landing the same run again leaves its files unchanged.
    """
    files = accepted_pages(responses).select(
        page_file_name("run_at", "category", "page_number", prefix).alias("file_path"),
        "run_at",
        "category",
        "page_number",
        "results_saved",
        payload_checksum(),
        "payload",
    )
    manifest = publish(write_files(files, landing_folder), output, "manifest")
    publish(extraction_summary(manifest), output, "results_per_run")
    return manifest


def profile_landing_folder(
    spark: SparkSession,
    landing_folder: str,
    output: str,
    prefix: str = rules.FILE_PREFIX,
) -> DataFrame:
    """Profile the raw records in one pass over the files and return the ``field_presence`` table.

    Also publishes ``field_states`` and ``record_counts``, whose grand total has a null category.
    """
    records = explode_page_records(
        filter_page_files(scan_raw_pages(spark, landing_folder), prefix)
    )
    states = publish(field_states(records), output, "field_states")
    counts = (
        states.filter(F.col("field_path") == "id")
        .rollup("search_category")
        .agg(F.sum("category_records").alias("records"))
    )
    publish(counts, output, "record_counts")
    return publish(field_presence(states), output, "field_presence")
