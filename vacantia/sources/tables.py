"""Versioned and append-only Parquet tables that tolerate failed or retried writes.

Neither deletes data. Both assume a single writer at a time.
"""

import re
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.functions.times import utc_period
from vacantia.operators.shaping import null_safe_join
from vacantia.operators.skew import broadcast_if_small
from vacantia.scratch import checkpoint_and_count
from vacantia.sources import folders

_VERSION_PATTERN = re.compile(r"v\d{8}")
_PUBLISHED_MARKER = "_PUBLISHED"
_SOURCE_FILE = "_SOURCE"
_LATEST_HINT_FILE = "_LATEST"


@dataclass(frozen=True)
class VersionedTable:
    """A table in which each write creates a full snapshot.

    Spark's overwrite mode deletes the old files before writing the new ones, so a failure loses
    the data. Here each write goes to a new version folder and becomes visible only once it is
    marked as published. Earlier versions are retained for in-flight readers and rollback.
    """

    spark: SparkSession
    root: str

    def current_version(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        paths_newest_first = map(self._folder, range(self._last_number(), 0, -1))
        return next(filter(self._is_published, paths_newest_first), None)

    def published_versions(self) -> list[str]:
        """Return all published version paths, oldest first. All but the last may be expired."""
        return list(filter(self._is_published, self._version_folders()))

    def source(self) -> str:
        """Return the ``source`` given to ``replace`` for the current version; empty if none."""
        version = self.current_version()
        return (
            folders.read_text(self.spark, f"{version}/{_SOURCE_FILE}")
            if version
            else ""
        )

    def require_version(self) -> str:
        """Return the path of the latest published version, or raise ``FileNotFoundError``."""
        if version := self.current_version():
            return version
        raise FileNotFoundError(f"No table has been published at {self.root}.")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.require_version())

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
        source: str = "",
    ) -> DataFrame:
        """Write and publish ``df`` as a new version, and return the stored rows.

        ``audit`` runs on the stored rows before publishing. If it raises, the table is unchanged.
        """
        version_number = self._last_number() + 1
        version = self._folder(version_number)
        df.write.parquet(version, partitionBy=list(partition_by))
        stored_df = (
            self.spark.read.schema(df.schema).parquet(version).select(df.columns)
        )
        if audit:
            audit(stored_df)
        if source:
            folders.write_text(self.spark, f"{version}/{_SOURCE_FILE}", source)
        folders.create_marker(self.spark, f"{version}/{_PUBLISHED_MARKER}")
        folders.write_text(
            self.spark, f"{self.root}/{_LATEST_HINT_FILE}", str(version_number)
        )
        return stored_df

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``updates_df`` on ``keys``, keeping existing rows that have no match.

        ``updates_df`` is evaluated twice, so checkpoint it if it is expensive to compute.
        """
        if self.current_version():
            unchanged_df = null_safe_join(
                self.read(updates_df.schema), updates_df.select(*keys), keys, "anti"
            )
            updates_df = updates_df.unionByName(unchanged_df)
        return self.replace(updates_df, partition_by)

    def _last_number(self) -> int:
        """Return the highest version number, published or not. The hint file avoids a listing."""
        version_number = self._hinted_number()
        if not version_number:
            return max(
                (int(version[-8:]) for version in self._version_folders()), default=0
            )
        while folders.exists(self.spark, self._folder(version_number + 1)):
            version_number += 1
        return version_number

    def _hinted_number(self) -> int:
        try:
            return int(
                folders.read_text(self.spark, f"{self.root}/{_LATEST_HINT_FILE}")
            )
        except (ValueError, Py4JJavaError):
            # The hint file does not exist yet or is being rewritten concurrently.
            return 0

    def _folder(self, version_number: int) -> str:
        return f"{self.root}/v{version_number:08d}"

    def _version_folders(self) -> list[str]:
        names = folders.child_names(self.spark, self.root)
        return [
            f"{self.root}/{name}" for name in names if _VERSION_PATTERN.fullmatch(name)
        ]

    def _is_published(self, version: str) -> bool:
        return folders.exists(self.spark, f"{version}/{_PUBLISHED_MARKER}")


@dataclass(frozen=True)
class AppendOnlyRunTable:
    """An append-only table with a unique key that includes the run timestamp, ``extracted_at``.

    It is partitioned by run week, so an append lists and reads only the affected partitions,
    regardless of how much history is stored.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    columns: str

    def read(self) -> DataFrame:
        """Read all rows. The result is empty before the first append."""
        folders.make_dirs(self.spark, self.path)
        return self._read(self.path).drop("run_week")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not stored yet, projected to the table's columns."""
        df = df.select(*StructType.fromDDL(self.columns).names)
        if (candidate_keys_df := self._keys_near(df)) is None:
            return df
        existing_keys_df, key_count = checkpoint_and_count(candidate_keys_df)
        return df.join(
            broadcast_if_small(existing_keys_df, key_count), list(self.keys), "anti"
        )

    def append_new(self, df: DataFrame) -> None:
        """Idempotently append the rows with new keys. ``df`` must already be unique by key."""
        df = self.unseen(df).withColumn("run_week", utc_period("extracted_at", "week"))
        # Hadoop defaults every job to attempt id 0. Without a unique id, its committer would also
        # commit files left behind by a killed job, duplicating their rows.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(self.path, mode="append", partitionBy="run_week")

    def _keys_near(self, df: DataFrame) -> DataFrame | None:
        """Return stored keys in the weeks and time range of ``df``, or None if no week overlaps."""
        existing_partitions = set(folders.child_names(self.spark, self.path))
        if not existing_partitions:
            return None
        run_micros = F.unix_micros("extracted_at")
        week = utc_period("extracted_at", "week")
        weeks, min_ts, max_ts = df.agg(
            F.collect_set(week), F.min(run_micros), F.max(run_micros)
        ).first()
        affected_partitions = existing_partitions & {
            f"run_week={start}" for start in weeks
        }
        if not affected_partitions:
            return None
        pruned_df = self._read(
            *(f"{self.path}/{name}" for name in sorted(affected_partitions))
        )
        return pruned_df.filter(run_micros.between(min_ts, max_ts)).select(*self.keys)

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(*paths)
