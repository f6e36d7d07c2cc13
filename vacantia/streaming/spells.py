"""Infer how long postings stay listed from observations, as the provider never reports closures.

Observations are sessionized into spells: sequences with no gap longer than ``gap_days``. Time is
bucketed into periods of exactly that length, so all observations of an id within one period belong
to the same spell, regardless of arrival order. The stream only writes these per-period fragments,
which are merged on read. A late observation can therefore bridge two spells without retractions.

Fragments merge by the set union of their runs, so the stream is stateless and batch replays are
idempotent. Appended fragments are compacted periodically.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacantia.functions.times import SECONDS_PER_DAY, days_before
from vacantia.sources import folders
from vacantia.sources.tables import VersionedTable
from vacantia.streaming.runner import start

MAX_GAP_DAYS = 30

# Every COMPACTION_BATCHES batches, compact if appended fragments exceed this share of the total.
COMPACTION_BATCHES = 16
MAX_APPENDED_SHARE = 0.25

_FRAGMENTS = "id string, period bigint, runs array<timestamp>"


def start_listing_spells(
    postings: DataFrame,
    output: str,
    interval: str | None = None,
    gap_days: int = MAX_GAP_DAYS,
) -> StreamingQuery:
    """Append each batch's fragments. Apart from compaction, cost depends only on batch size."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        fragment_dirs = _get_fragment_dirs(spark, output)
        build_spell_fragments(batch_df, gap_days).write.parquet(
            fragment_dirs[0], mode="append"
        )
        if (batch_id + 1) % COMPACTION_BATCHES == 0:
            appended_df = _read(spark, fragment_dirs[:1])
            all_df = _read(spark, fragment_dirs)
            if appended_df.count() > MAX_APPENDED_SHARE * all_df.count():
                VersionedTable(spark, f"{output}/compacted").replace(
                    _compact_fragments(all_df)
                )

    writer = postings.select("id", "extracted_at").writeStream.foreachBatch(
        append_batch
    )
    return start(writer, f"{output}/checkpoint", interval)


def read_listing_spells(
    spark: SparkSession, output: str, gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Read all spells so far, including open ones. ``gap_days`` must match the stream's value."""
    fragments_df = _compact_fragments(
        _read(spark, _get_fragment_dirs(spark, output))
    ).select(
        "id",
        "period",
        F.array_min("runs").alias("first_seen"),
        F.array_max("runs").alias("last_seen"),
        F.size("runs").alias("runs_seen"),
    )
    return merge_fragments_into_spells(fragments_df, gap_days)


def build_spell_fragments(
    postings: DataFrame, gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Collect the distinct run timestamps for each id and period into ``runs``."""
    period = F.floor(
        F.unix_seconds("extracted_at") / (gap_days * SECONDS_PER_DAY)
    ).alias("period")
    # The set is bounded by the runs in one period, regardless of the id's row count or lifetime.
    return postings.groupBy("id", period).agg(
        F.collect_set("extracted_at").alias("runs")
    )


def merge_fragments_into_spells(
    fragments_df: DataFrame, gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Merge each id's adjacent fragments into spells. The window has one row per period."""
    period_window = Window.partitionBy("id").orderBy("period")
    follows_gap = F.lag("last_seen").over(period_window) < days_before(
        "first_seen", gap_days
    )
    return (
        fragments_df.withColumn("follows_gap", follows_gap)
        .withColumn("spell", F.count_if("follows_gap").over(period_window))
        .groupBy("id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("runs_seen").alias("runs_seen"),
        )
        .drop("spell")
    )


def _get_fragment_dirs(spark: SparkSession, output: str) -> list[str]:
    """Return the append folder, which rotates on each compaction, then any compacted folder."""
    compacted_dir = VersionedTable(spark, f"{output}/compacted").current_version()
    append_dir = f"{output}/appended/{compacted_dir.rpartition('/')[2] if compacted_dir else 'first'}"
    folders.make_dirs(spark, append_dir)
    return [append_dir, compacted_dir] if compacted_dir else [append_dir]


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(_FRAGMENTS).parquet(*paths)


def _compact_fragments(fragments_df: DataFrame) -> DataFrame:
    observations_df = fragments_df.withColumn("run", F.explode("runs"))
    return observations_df.groupBy("id", "period").agg(
        F.collect_set("run").alias("runs")
    )
