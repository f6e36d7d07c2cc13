"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacantia import schema


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table, with one row per occurrence of a posting in an extraction run."""
    return _read(spark, data_dir, "postings", schema.POSTINGS_SCHEMA)


def read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of landing files, with one row per file."""
    return ensure_min_partitions(
        _read(spark, data_dir, "raw_pages", schema.RAW_PAGES_SCHEMA)
    )


def read_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of unvalidated provider responses."""
    return ensure_min_partitions(
        _read(spark, data_dir, "page_responses", schema.PAGE_RESPONSES_SCHEMA)
    )


def read_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots of the provider's category catalogue, with one row per file."""
    return _read(spark, data_dir, "catalogue_files", schema.CATALOGUE_FILES_SCHEMA)


def read_kpi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the workplace questionnaire responses."""
    return _read(spark, data_dir, "kpi_scores", schema.KPI_SCORES_SCHEMA)


def read_company_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels that classify company names as agencies or employers."""
    return _read(spark, data_dir, "company_labels", schema.COMPANY_LABELS_SCHEMA)


def read_title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels for the canonical role and seniority of job titles."""
    return _read(spark, data_dir, "title_labels", schema.TITLE_LABELS_SCHEMA)


def read_relevance_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually curated keywords for data, AI and governance roles."""
    return _read(spark, data_dir, "relevance_terms", schema.RELEVANCE_TERMS_SCHEMA)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it would use at most half the cores.

    Compressed text costs far more to parse than its size on disk suggests. A large input already
    has enough partitions and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def _read(
    spark: SparkSession, data_dir: str, name: str, columns: StructType | str
) -> DataFrame:
    return spark.read.schema(columns).parquet(f"{data_dir}/{name}.parquet")
