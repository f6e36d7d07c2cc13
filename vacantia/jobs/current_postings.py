"""Incrementally maintain a table with the latest state of each posting.

Each run updates only a small fraction of all postings, so a full rewrite would be wasteful. The
table is merge-on-read: a ``base`` snapshot plus later ``changes``, which are compacted into a new
base once they grow large enough. In both cases, a merge commits by publishing a single version.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.jobs.publishing import output_table, publish
from vacantia.operators.history import (
    OBSERVATION_COLUMNS,
    order_within_run,
    posting_observations,
)
from vacantia.operators.ordering import first_per_key
from vacantia.operators.skew import broadcast_if_small
from vacantia.schema import POSTINGS_SCHEMA, STATE_COLUMNS
from vacantia.scratch import checkpoint, checkpoint_and_count, unique_name
from vacantia.sources import folders
from vacantia.sources.tables import AppendOnlyRunTable, VersionedTable

# Compact once the changes could exceed this fraction of the base row count.
MAX_CHANGED_FRACTION = 0.1

# Category and page are stored as tie-breakers for late-arriving files from the same run.
_STORED_SCHEMA = (
    StructType([POSTINGS_SCHEMA[name] for name in OBSERVATION_COLUMNS])
    .add("first_seen", "timestamp")
    .add("runs_seen", "long")
)


def merge_postings(postings: DataFrame, output: str) -> None:
    """Upsert raw postings into the current-state table, creating it on the first call.

    Rows may be out of order, late or duplicated, and a run may be split across calls. To keep run
    counts correct, the ``sightings`` ledger records each (id, run) pair once, and only observations
    missing from it are counted. The lookup reads only the weeks covered by the incoming rows.

    Each published version references the observations it counted, which are appended to the ledger
    after the commit. A merge that fails at any point leaves the table readable and is safe to retry.
    """
    spark = postings.sparkSession
    base = output_table(spark, output, "base")
    stored = _Stored.read(spark, output) if base.current_version() else None
    if stored:
        _record_sightings(spark, output, stored.changes_table.source() or base.source())

    batch_df, batch_size = checkpoint_and_count(posting_observations(postings))
    increment = unique_name("increments/merge")
    new_counts = publish(
        _get_sightings_ledger(spark, output).unseen(batch_df), output, increment
    ).select(
        "id", F.col("extracted_at").alias("first_seen"), F.lit(1).alias("runs_seen")
    )
    if stored is None:
        target = base
        merged_df = _summarise(batch_df, new_counts)
    else:
        ids = broadcast_if_small(batch_df.select("id").distinct(), batch_size)
        should_compact = (
            batch_size + stored.changes.count()
            > MAX_CHANGED_FRACTION * stored.base.count()
        )
        target = base if should_compact else stored.changes_table
        existing_df = stored.current() if should_compact else stored.changes
        matched_df = checkpoint(stored.of(ids).current())
        updated_df = _summarise(
            batch_df.unionByName(matched_df.select(batch_df.columns)),
            new_counts.unionByName(matched_df.select(new_counts.columns)),
        )
        merged_df = updated_df.unionByName(existing_df.join(ids, "id", "anti"))
    target.replace(merged_df, source=increment)
    _record_sightings(spark, output, increment)


def read_current_postings(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per id with its first and last seen times, run count and latest state."""
    last_seen = F.col("extracted_at").alias("last_seen")
    current_df = _Stored.read(spark, output).current()
    return current_df.select("id", "first_seen", last_seen, "runs_seen", *STATE_COLUMNS)


@dataclass(frozen=True)
class _Stored:
    base: DataFrame
    changes: DataFrame
    changes_table: VersionedTable

    @classmethod
    def read(cls, spark: SparkSession, output: str) -> "_Stored":
        # Changes are stored per base version, so a new base starts with none.
        version = output_table(spark, output, "base").require_version()
        base = spark.read.schema(_STORED_SCHEMA).parquet(version)
        table = output_table(spark, output, f"changes/{version.rpartition('/')[2]}")
        return cls(
            base,
            table.read(_STORED_SCHEMA) if table.current_version() else base.limit(0),
            table,
        )

    def of(self, ids: DataFrame) -> "_Stored":
        base, changes = (df.join(ids, "id", "semi") for df in (self.base, self.changes))
        return _Stored(base, changes, self.changes_table)

    def current(self) -> DataFrame:
        return self.changes.unionByName(self.base.join(self.changes, "id", "anti"))


def _get_sightings_ledger(spark: SparkSession, output: str) -> AppendOnlyRunTable:
    schema = "id string, extracted_at timestamp"
    return AppendOnlyRunTable(
        spark, f"{output}/sightings", ["id", "extracted_at"], schema
    )


def _record_sightings(spark: SparkSession, output: str, increment: str) -> None:
    marker_path = f"{output}/{increment}/_RECORDED"
    if increment and not folders.exists(spark, marker_path):
        _get_sightings_ledger(spark, output).append_new(
            output_table(spark, output, increment).read()
        )
        folders.create_marker(spark, marker_path)


def _summarise(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    latest_df = first_per_key(
        candidates, ["id"], [F.desc("extracted_at"), *order_within_run()]
    )
    observation_stats = counts.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"), F.sum("runs_seen").alias("runs_seen")
    )
    return latest_df.join(observation_stats, "id")
