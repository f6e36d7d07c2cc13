"""Read and parse saved snapshots of the provider's category catalogue."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.variants import get_variant_at_path, json_string
from vacantia.schema import CATALOGUE_FILES_SCHEMA
from vacantia.sources import folders
from vacantia.sources.landing import scan_raw_pages
from vacantia.sources.pages import explode_page_records, with_envelope


def read_category_catalogue(
    spark: SparkSession, landing_folder: str, prefix: str = rules.FILE_PREFIX
) -> DataFrame:
    """Read and parse the multi-line JSON catalogues in ``<landing_folder>/reference``."""
    reference_folder = f"{landing_folder}/reference"
    if folders.exists(spark, landing_folder) and not folders.exists(
        spark, reference_folder
    ):
        return parse_category_catalogue(
            spark.createDataFrame([], CATALOGUE_FILES_SCHEMA)
        )
    relative_path = F.concat(F.lit("reference/"), "file_path")
    files = scan_raw_pages(spark, reference_folder).withColumn(
        "file_path", relative_path
    )
    return parse_category_catalogue(files, prefix=prefix)


def parse_category_catalogue(
    files: DataFrame,
    categories: Sequence[str] = rules.SCOPE_CATEGORIES,
    prefix: str = rules.FILE_PREFIX,
) -> DataFrame:
    """Parse valid catalogues into one row per entry, with the catalogue date and in-scope flag."""
    tag = json_string(get_variant_at_path("record", "tag"))
    return explode_page_records(_filter_catalogue_files(files, prefix)).select(
        "catalogue_date",
        F.col("result_pos").alias("entry_pos"),
        tag.alias("tag"),
        json_string(get_variant_at_path("record", "label")).alias("label"),
        F.coalesce(tag.isin(*categories), F.lit(False)).alias("in_scope"),
    )


def get_latest_labels(
    files: DataFrame,
    categories: Sequence[str] = rules.SCOPE_CATEGORIES,
    prefix: str = rules.FILE_PREFIX,
) -> DataFrame:
    """Return the first label for each in-scope category found in the latest valid catalogue."""
    is_valid = F.isnotnull("envelope.results")
    latest_date = with_envelope(_filter_catalogue_files(files, prefix)).agg(
        F.max(F.when(is_valid, F.col("catalogue_date")))
    )
    return (
        parse_category_catalogue(files, categories, prefix)
        .filter(F.col("in_scope") & (F.col("catalogue_date") == latest_date.scalar()))
        .groupBy(F.col("tag").alias("search_category"))
        .agg(F.min_by("label", "entry_pos").alias("catalogue_label"))
    )


def _filter_catalogue_files(files: DataFrame, prefix: str) -> DataFrame:
    pattern = rf"\Areference/{re.escape(prefix)}_categories_((?!0000)\d{{4}}-\d\d-\d\d)\.json\z"
    catalogue_date = F.regexp_extract("file_path", pattern, 1).try_cast("date")
    return files.withColumn("catalogue_date", catalogue_date).filter(
        F.isnotnull("catalogue_date")
    )
