"""List a folder into a Parquet manifest, so no process holds the full listing in memory."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.scratch import new_work_dir
from vacantia.sources import folders

FILES_PER_BATCH = 100_000

# Temp files for in-progress writes are the library's only internal files in a landing folder.
UNFINISHED_NAME = ".{}.part"
_UNFINISHED = re.compile(r"\.[0-9a-f]{32}\.part")
_MANIFEST = "file_path string, size long, modified long"


@dataclass(frozen=True)
class FileListing:
    """A folder's manifest (``file_path, size, modified``), with its file count and total size."""

    folder: str
    files: DataFrame
    count: int
    total_bytes: int

    def digest(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten."""
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), *self.files.columns)) for seed in (0, 1)
        )
        return "".join(
            f"{(part or 0) % 2**64:016x}" for part in self.files.agg(*hashes).first()
        )


def list_files(
    spark: SparkSession, folder: str, subfolders: bool = False
) -> FileListing:
    """List the folder's files, including hidden ones, recursing if ``subfolders`` is set.

    Entries are streamed from the file system and written in batches of ``FILES_PER_BATCH``.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    manifest_dir = new_work_dir(spark, "listing")
    count = 0
    total_bytes = 0
    folders.make_dirs(spark, manifest_dir)
    for batch in batched(
        _walk(spark, folders.qualify_path(spark, folder), subfolders), FILES_PER_BATCH
    ):
        paths, sizes, mtimes = zip(*batch)
        arrow_table = pa.table({"file_path": paths, "size": sizes, "modified": mtimes})
        spark.createDataFrame(arrow_table).coalesce(1).write.parquet(
            manifest_dir, mode="append"
        )
        count = count + len(batch)
        total_bytes = total_bytes + sum(sizes)
    return FileListing(
        folder, spark.read.schema(_MANIFEST).parquet(manifest_dir), count, total_bytes
    )


def _walk(
    spark: SparkSession, folder: str, subfolders: bool
) -> Iterator[tuple[str, int, int]]:
    is_local = folder.startswith("file:")
    entries = _list_local_dir(folder) if is_local else folders.list_dir(spark, folder)
    for entry in entries:
        if not entry.is_folder:
            if not _UNFINISHED.fullmatch(entry.name):
                yield entry.name, entry.size, entry.modified
        elif subfolders:
            for path, size, modified in _walk(
                spark, f"{folder}/{entry.name}", subfolders
            ):
                yield f"{entry.name}/{path}", size, modified


def _list_local_dir(folder: str) -> Iterator[folders.FileStatus]:
    """List a local folder like ``folders.list_dir``, but without its per-file JVM calls."""
    with os.scandir(re.sub("^file:/+", "/", folder)) as entries:
        for entry in entries:
            status = entry.stat()
            mtime_ms = status.st_mtime_ns // 10**6
            yield folders.FileStatus(
                entry.name, entry.is_dir(), status.st_size, mtime_ms
            )
