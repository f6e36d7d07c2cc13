"""Two-level capture index: sorted, compressed blocks with a sparse block directory.

Each entry is a line containing a key and a JSON object. Entries are range-partitioned by key into
shards. A shard is a file of gzip blocks with a sidecar directory that stores each block's first
key, last key and byte range. A small manifest table lists the shards. A lookup binary-searches the
manifest and the matching directory, then reads only the blocks that may contain the key. Host names
are reversed, so captures of a domain and its subdomains sort together and support prefix scans.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.batches import rows_to_batches, batches_to_rows
from vacantia.llm.gzip_members import Folder, MemberReader, MemberWriter, MemberLocation
from vacantia.llm.urls import host_key, url_key

ENTRIES_PER_BLOCK = 1000
ENTRIES_PER_SHARD = 2_000_000
# Cap the shard count because the manifest is broadcast. Past this limit, shards grow instead.
MAX_SHARDS = 20_000

_KEY_RANGE_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
# Delimiters that can follow the host in a key, introducing a path, subdomain or port.
_HOST_TERMINATORS = "),:"


class KeyRange(NamedTuple):
    """Key range of a block or shard, with the location of the block or the shard's directory."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int

    @property
    def place(self) -> MemberLocation:
        """The file and byte range of the gzip member."""
        return MemberLocation(self.file, self.offset, self.length)


def write_index(
    captures: DataFrame,
    row_count: int,
    folder: str,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> None:
    """Index ``row_count`` captures by ``url``. Writing the shard manifest commits the index.

    Entries are range-partitioned by key and content, so a hot key can span multiple shards.
    """
    spark = captures.sparkSession
    num_shards = min(
        max(row_count // ENTRIES_PER_SHARD, spark.sparkContext.defaultParallelism),
        MAX_SHARDS,
    )
    (
        captures.select(_escape_key(url_key(F.col("url"))), F.to_json(F.struct("*")))
        .toDF("key", "entry")
        .repartitionByRange(num_shards, "key", "entry")
        .sortWithinPartitions("key", "entry")
        .mapInArrow(
            partial(_write_shard, Folder.at(spark, folder), entries_per_block),
            _KEY_RANGE_SCHEMA,
        )
        .write.parquet(f"{folder}/shards")
    )


def look_up(urls: DataFrame, folder: str, schema: str) -> DataFrame:
    """Return each indexed row matching the key of any ``url`` once, parsed with ``schema``."""
    keys_df = urls.select(_escape_key(url_key(F.col("url"))))
    return _parse_entries(_search(keys_df, folder, as_prefix=False), schema)


def look_up_domains(urls: DataFrame, folder: str, schema: str) -> DataFrame:
    """Return the distinct indexed rows for the host of any ``url``, including its subdomains."""
    hosts_df = urls.select(_escape_key(host_key(F.col("url"))).alias("host")).filter(
        F.col("host") != ""
    )
    prefixes = F.explode(
        F.array(
            *(F.concat("host", F.lit(terminator)) for terminator in _HOST_TERMINATORS)
        )
    )
    return _parse_entries(
        _search(hosts_df.select(prefixes), folder, as_prefix=True).distinct(), schema
    )


def find_overlapping_ranges(
    ranges: Sequence[KeyRange], low: str, high: str
) -> Sequence[KeyRange]:
    """Binary-search sorted ``ranges`` for those overlapping ``low`` to ``high``, inclusive."""
    start = bisect_left(ranges, low, key=attrgetter("last_key"))
    return ranges[
        start : bisect_right(ranges, high, start, key=attrgetter("first_key"))
    ]


def _escape_key(key: Column) -> Column:
    """Percent-encode spaces and newlines in the key, since the index uses them as delimiters."""
    return F.replace(
        F.replace(key, F.lit(" "), F.lit("%20")), F.lit("\n"), F.lit("%0a")
    )


def _parse_entries(entries_df: DataFrame, schema: str) -> DataFrame:
    return entries_df.select(F.inline(F.array(F.from_json("entry", schema))))


def _key_bounds(key: str, as_prefix: bool) -> tuple[str, str]:
    return key, key[:-1] + chr(ord(key[-1]) + 1) if as_prefix else key


def _search(keys_df: DataFrame, folder: str, as_prefix: bool) -> DataFrame:
    spark = keys_df.sparkSession
    index_folder = Folder.at(keys_df.sparkSession, folder)
    shards = sorted(
        map(KeyRange._make, spark.read.parquet(f"{folder}/shards").collect())
    )
    find_blocks = partial(
        _find_blocks, index_folder, spark.sparkContext.broadcast(shards), as_prefix
    )
    # Sort the keys so each task reads only a few block directories. Then repartition by block so
    # each block is read once and a hot key's blocks are spread across tasks.
    return (
        keys_df.toDF("key")
        .distinct()
        .orderBy("key")
        .mapInArrow(find_blocks, "key string, file string, offset long, length long")
        .repartition(max(len(shards), 1), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(partial(_read_blocks, index_folder, as_prefix), "entry string")
    )


def _write_shard(
    folder: Folder, entries_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    directory = []
    with MemberWriter(folder, "index/{}.cdxj.gz") as writer:
        for block in batched(batches_to_rows(batches), entries_per_block):
            lines = "".join(f"{row['key']} {row['entry']}\n" for row in block)
            directory.append(
                (block[0]["key"], block[-1]["key"], *writer.add(lines.encode()))
            )
    if directory:
        with MemberWriter(folder, "index/{}.directory.gz") as writer:
            location = writer.add(json.dumps(directory).encode())
        yield from rows_to_batches(
            [(directory[0][0], directory[-1][1], *location)], KeyRange._fields
        )


def _find_blocks(
    folder: Folder,
    shards: Broadcast,
    as_prefix: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=2)
        def read_directory(shard: KeyRange) -> list[KeyRange]:
            return [KeyRange(*block) for block in json.loads(reader.read(shard.place))]

        matches = (
            (row["key"], *block.place)
            for row in batches_to_rows(batches)
            for shard in find_overlapping_ranges(
                shards.value, *_key_bounds(row["key"], as_prefix)
            )
            for block in find_overlapping_ranges(
                read_directory(shard), *_key_bounds(row["key"], as_prefix)
            )
        )
        yield from rows_to_batches(matches, ["key", *MemberLocation._fields])


def _read_blocks(
    folder: Folder, as_prefix: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=1)
        def read_block(location: MemberLocation) -> tuple[Sequence[str], ...]:
            lines = reader.read(location).decode().split("\n")[:-1]
            return tuple(zip(*(line.split(" ", 1) for line in lines)))

        def find_entries(key: str, *location) -> Sequence[str]:
            (keys, entries), (low, high) = read_block(
                MemberLocation(*location)
            ), _key_bounds(key, as_prefix)
            return entries[bisect_left(keys, low) : bisect_right(keys, high)]

        matches = (
            (entry,)
            for row in batches_to_rows(batches)
            for entry in find_entries(*row.values())
        )
        yield from rows_to_batches(matches, ["entry"])
