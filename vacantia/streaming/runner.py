"""Shared source, trigger and aggregate upsert sink for the streaming jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vacantia.schema import POSTINGS_SCHEMA
from vacantia.scratch import unique_name
from vacantia.session import clone_session
from vacantia.sources.landing import file_stream_reader
from vacantia.sources.tables import VersionedTable

# Rows are partially aggregated before the shuffle, so a few state stores are enough. Each store
# costs a commit per batch, and the partition count is fixed when a query first starts.
TOTALS_STATE_PARTITIONS = 8


def stream_postings(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw table rows from the Parquet files in a folder."""
    if VersionedTable(spark, folder).current_version():
        raise ValueError(
            f"{folder} holds a batch load. Stream from an ingested table instead."
        )
    return (
        file_stream_reader(spark, max_files_per_batch)
        .schema(POSTINGS_SCHEMA)
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``; if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_upsert_stream(
    aggregate_df: DataFrame, keys: Sequence[str], output: str, interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into the versioned table at ``output``.

    Each micro-batch contains the full totals of the groups it updated, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            VersionedTable(batch_df.sparkSession, output).upsert(batch_df, keys)
        finally:
            batch_df.unpersist()

    shuffle_conf = {"spark.sql.shuffle.partitions": str(TOTALS_STATE_PARTITIONS)}
    writer = _with_session_conf(aggregate_df, shuffle_conf).writeStream.outputMode(
        "update"
    )
    return start(writer.foreachBatch(upsert_batch), f"{output}/checkpoint", interval)


def _with_session_conf(stream_df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Rebind the stream to a cloned session with ``conf`` applied, using a global temp view."""
    spark = stream_df.sparkSession
    view = unique_name("stream")
    stream_df.createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, conf).table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
