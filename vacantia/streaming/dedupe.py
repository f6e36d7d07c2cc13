"""Streaming deduplication of postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vacantia.operators.duplicates import OBSERVATION_KEY
from vacantia.operators.staging import dedupe_postings, drop_test_records
from vacantia.schema import POSTINGS_SCHEMA
from vacantia.sources.tables import AppendOnlyRunTable
from vacantia.streaming.runner import start

OUTPUT_COLUMNS = (
    *OBSERVATION_KEY,
    "search_category",
    "source_page",
    "title",
    "company",
    "salary_min",
)


def start_dedupe(
    postings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Drop test records and append each posting once per run, even if duplicates arrive late.

    Without a watermark, Spark's streaming ``dropDuplicates`` would keep unbounded state and shuffle
    every duplicate. This job deduplicates map-side before the shuffle and uses the output table as
    its only state: each batch is anti-joined against the affected weekly partitions.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        _get_output_table(batch_df.sparkSession, output).append_new(
            dedupe_postings(batch_df, OBSERVATION_KEY)
        )

    writer = (
        drop_test_records(postings)
        .select(*OUTPUT_COLUMNS)
        .writeStream.foreachBatch(append_batch)
    )
    return start(writer, f"{output}/checkpoint", interval)


def read_deduped(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated postings written so far."""
    return _get_output_table(spark, output).read()


def _get_output_table(spark: SparkSession, output: str) -> AppendOnlyRunTable:
    schema_ddl = ", ".join(
        f"{name} {POSTINGS_SCHEMA[name].dataType.typeName()}" for name in OUTPUT_COLUMNS
    )
    return AppendOnlyRunTable(spark, f"{output}/postings", OBSERVATION_KEY, schema_ddl)
