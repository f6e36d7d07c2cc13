"""Read and write landing folder files as ``file_path`` and ``payload`` rows."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vacantia.scratch import checkpoint
from vacantia.sources import folders
from vacantia.sources.listing import UNFINISHED_NAME, FileListing, list_files

_WHOLE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_URI_PATTERN = re.compile(r"(?P<scheme>[^:]+):(?://(?P<host>[^/]*))?(?P<path>.*)")
_BYTES_PER_TASK = 64 * 2**20


def scan_raw_pages(
    spark: SparkSession, folder: str, subfolders: bool = False
) -> DataFrame:
    """Return the relative path and full text of every file in the folder, regardless of name."""
    return read_files(list_files(spark, folder, subfolders))


def read_files(listing: FileListing) -> DataFrame:
    """Read the listed files in parallel into ``file_path`` and ``payload`` columns.

    A file is opened only if a query uses its payload, so filters on ``file_path`` avoid the read.
    """
    spark = listing.files.sparkSession
    try:
        file_system, root = _resolve_arrow_path(spark, listing.folder)
    except (OSError, pa.ArrowException):
        return _read_through_hadoop(listing)

    @F.arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        def read_bytes(path: str) -> bytes:
            with file_system.open_input_file(f"{root}/{path}") as file:
                return file.read()

        return pa.array(map(read_bytes, paths.to_pylist()), pa.binary())

    min_partitions = min(spark.sparkContext.defaultParallelism, listing.count)
    num_partitions = max(min_partitions, listing.total_bytes // _BYTES_PER_TASK + 1)
    paths_df = checkpoint(listing.files.select("file_path").repartition(num_partitions))
    return paths_df.withColumn("payload", read_contents("file_path").cast("string"))


def stream_raw_pages(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream each top-level JSON file once, except those matching ``is_skipped_by_spark``.

    Spark is given the folder path, so it also lists subfolders. With a glob, it would look up each
    match individually and collect the results on every start, even for files already processed.
    """
    reader = file_stream_reader(spark, max_files_per_batch).option(
        "pathGlobFilter", "*.json"
    )
    # Only a glob stops Spark from using a file sink's metadata log as the folder listing.
    pattern = "/*.json" if folders.exists(spark, f"{folder}/_spark_metadata") else ""
    return _load_whole_files(spark, reader, folder, pattern).filter(
        ~F.col("file_path").contains("/")
    )


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those a week late."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def is_skipped_by_spark() -> Column:
    """Return a predicate for empty or hidden files, which Spark's file sources silently skip."""
    return (F.col("size") == 0) | F.col("file_path").rlike(
        r"(^|/)[._]|\._COPYING_(/|\z)"
    )


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each ``payload`` byte for byte to its ``file_path`` and return the non-payload columns.

    Writing is a side effect of evaluating the result, so materialize it or consume it only once.
    Writes are atomic and never overwrite. An existing file with identical content is skipped,
    which makes task retries idempotent; one with different content fails the job.
    """
    file_system, root = _resolve_arrow_path(files_df.sparkSession, folder)

    # Spark's built-in writers generate their own file names and append a newline.
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, payload in zip(batch["file_path"].to_pylist(), batch["payload"]):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(
                        f"{path!r} is not a path within the landing folder."
                    )
                write_atomically(f"{root}/{path}", payload.as_buffer())
            yield batch.drop_columns("payload")

    def write_atomically(target: str, content: pa.Buffer) -> None:
        if file_system.get_file_info(target).is_file:
            with file_system.open_input_file(target) as existing_file:
                if not existing_file.read_buffer().equals(content):
                    raise FileExistsError(f"{target} exists with other content.")
            return
        parent = target.rpartition("/")[0]
        file_system.create_dir(parent)
        temp_path = f"{parent}/{UNFINISHED_NAME.format(uuid.uuid4().hex)}"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(content)
        file_system.move(temp_path, target)

    folders.make_dirs(files_df.sparkSession, folder)
    return files_df.mapInArrow(write_batches, files_df.drop("payload").schema)


def _read_through_hadoop(listing: FileListing) -> DataFrame:
    """Read from file systems Arrow does not support. Spark skips hidden files, giving nulls."""
    spark = listing.files.sparkSession
    payloads_df = _load_whole_files(spark, spark.read, listing.folder)
    payload = (
        F.when(F.col("size") == 0, "").otherwise(F.col("payload")).alias("payload")
    )
    return listing.files.join(payloads_df, "file_path", "left").select(
        "file_path", payload
    )


def _load_whole_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    pattern: str = "",
) -> DataFrame:
    # Recursive lookup disables partition discovery for subfolders named like a=b.
    files_df = (
        reader.format("binaryFile")
        .schema(_WHOLE_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder + pattern)
    )
    depth = (
        _URI_PATTERN.match(folders.qualify_path(spark, folder))["path"]
        .rstrip("/")
        .count("/")
    )
    rel_path = F.regexp_replace(
        "_metadata.file_path", f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return files_df.select(
        F.url_decode(F.replace(rel_path, F.lit("+"), F.lit("%2B"))).alias("file_path"),
        F.col("content").cast("string").alias("payload"),
    )


def _resolve_arrow_path(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    uri_match = _URI_PATTERN.match(folders.qualify_path(spark, folder))
    if uri_match["scheme"] == "file":
        return arrow_fs.LocalFileSystem(), uri_match["path"]
    return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri_match[0]))
