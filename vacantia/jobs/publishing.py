"""Helpers for writing job results as versioned tables under a shared output directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vacantia.sources.tables import VersionedTable

log = logging.getLogger(__name__)


def output_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> VersionedTable:
    """Return the named versioned table in a job's output directory."""
    return VersionedTable(spark, f"{output_dir}/{table_name}")


def publish(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite the named table with ``df`` and return the stored data."""
    published_df = output_table(df.sparkSession, output_dir, table_name).replace(df)
    log.info("Published %s in %s", table_name, output_dir)
    return published_df
