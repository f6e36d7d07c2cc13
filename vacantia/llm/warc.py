"""Write pages to WARC 1.1 archives with a capture index, and read them back by URL.

    records/   .warc.gz files, with each record compressed separately to allow byte-range reads
    index/     the blocks and directories of ``capture_index``
    shards/    the table that lists them, written last to commit the archive

Each task archives its own input partition, so writing the pages needs no shuffle. Failed task
attempts may leave orphaned files, but no index entry references them.
"""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import lru_cache, partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vacantia.llm import capture_index
from vacantia.llm.batches import batches_to_rows, slice_batches
from vacantia.llm.columns import null_to_empty
from vacantia.llm.gzip_members import Folder, MemberReader, MemberWriter, MemberLocation
from vacantia.operators.skew import lookup_join, rows_per_task
from vacantia.scratch import checkpoint, checkpoint_and_count
from vacantia.sources import folders

# Below this size, storing the payload takes less space than referencing it.
MIN_REVISIT_BYTES = 100

_LOCATION_SCHEMA = "struct<file: string, offset: long, length: long>"
_WRITE_RESULT_SCHEMA = (
    "page_id long, url string, payload_digest string, refers_to long, payload_bytes long,"
    f" place {_LOCATION_SCHEMA}"
)
_INDEX_SCHEMA = f"{_WRITE_RESULT_SCHEMA}, payload_place {_LOCATION_SCHEMA}"
_READ_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_BYTES_PER_BATCH = 2**22
_BYTES_PER_TASK = 2**27

# Values defined by the WARC and HTTP standards.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    entries_per_block: int = capture_index.ENTRIES_PER_BLOCK,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new folder and build the index.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest id become ``response`` records
    and the rest become ``revisit`` records. Rows with a null id are always responses. A null URL is
    archived as ``about:blank`` and looked up as null. Other columns are ignored, and empty input
    produces an empty archive.
    """
    spark = pages.sparkSession
    if folders.exists(spark, f"{folder}/shards"):
        raise FileExistsError(f"{folder} already holds an archive.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_records, Folder.at(spark, folder), date)
    written, record_count = checkpoint_and_count(
        _with_revisit_refs(pages, min_revisit_bytes).mapInArrow(
            write_partition, _WRITE_RESULT_SCHEMA
        )
    )

    # Store the payload location in each revisit entry so readers can skip a second lookup.
    responses = written.where(F.col("refers_to").isNull())
    locations = responses.groupBy("payload_digest").agg(
        F.min("place").alias("payload_place")
    )
    revisits = lookup_join(
        written.where("refers_to IS NOT NULL"),
        locations,
        ["payload_digest"],
        record_count,
    )
    entries = checkpoint(responses.unionByName(revisits, allowMissingColumns=True))
    capture_index.write_index(entries, record_count, folder, entries_per_block)


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Return the index entries for all captures of each ``url``, without opening any WARC file.

    URLs are matched on ``url_key``, which ignores scheme, ``www.``, case and fragment. Each capture
    is returned once even if requested repeatedly. URLs that were not archived produce no rows.
    """
    return capture_index.look_up(urls, folder, _INDEX_SCHEMA)


def find_domain_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Like ``find_captures``, but match all captures from each ``url``'s host and its subdomains.

    A bare hostname such as ``example.org`` is accepted and matches all ports. Null URLs produce no
    rows.
    """
    return capture_index.look_up_domains(urls, folder, _INDEX_SCHEMA)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id, url, record_type, refers_to, payload`` for each row of ``find_captures``.

    Records are read by byte range. A revisit resolves to the payload of the original response,
    whose page id is ``refers_to``. The job fails if a payload does not match its header's digest.
    """
    spark = captures.sparkSession
    entries = checkpoint(captures)
    # Index entries are much smaller than their records, so size tasks by the bytes they will read.
    total_bytes = entries.agg(F.sum("payload_bytes")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        entries.repartitionByRange(num_partitions, "place")
        .sortWithinPartitions("place")
        .mapInArrow(
            partial(_read_records, Folder.at(spark, folder)),
            from_arrow_schema(_READ_RESULT_SCHEMA),
        )
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is ``None``."""
    fields = {name: value for name, value in headers.items() if value is not None}
    lines = [
        f"{name}: {value}"
        for name, value in (fields | {"Content-Length": len(block)}).items()
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one WARC record into its headers and content block."""
    header_bytes, _, rest = data.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name: value.strip() for name, value in (line.split(":", 1) for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or rest[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("These bytes are not exactly one WARC record.")
    return headers, rest[: -len(_BLANK_LINE)]


def _with_revisit_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload and digest and, for revisits, the id of the original page."""
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("payload_digest", F.sha2("payload", 256))
    duplicate_digests, digest_count = checkpoint_and_count(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where(F.col("original") < F.col("last"))
        .drop("last")
    )
    if digest_count <= rows_per_task(pages.sparkSession):
        joined = payloads.join(F.broadcast(duplicate_digests), "payload_digest", "left")
    else:
        joined = lookup_join(
            payloads, duplicate_digests, ["payload_digest"], pages.count(), "left"
        )
    refers_to = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    metadata_cols = ["page_id", "url", "payload_digest", refers_to.alias("refers_to")]
    return joined.select(*metadata_cols, "payload")


def _record_id(page_id: int | None, digest: str) -> str:
    """Derive the record id from the page id and digest, or generate a random one for a null id.

    Deterministic ids let a revisit reference its response without reading it.
    """
    record_uuid = (
        uuid.uuid4()
        if page_id is None
        else uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}.{digest}")
    )
    return f"<{record_uuid.urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    digest = page["payload_digest"]
    original_id = page["refers_to"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if original_id is None:
        return format_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    return format_record(headers | revisit_headers, http_header)


def _write_records(
    folder: Folder, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def format_warcinfo() -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        return format_record(
            headers, b"software: vacantia\r\nformat: WARC File Format 1.1\r\n"
        )

    with MemberWriter(folder, "records/{}.warc.gz", format_warcinfo) as writer:
        for batch in slice_batches(batches, "payload"):
            locations = [
                writer.add(_format_page_record(page, date))
                for page in batch.to_pylist()
            ]
            location_array = pa.StructArray.from_arrays(
                list(zip(*locations)), MemberLocation._fields
            )
            sizes = pc.binary_length(batch["payload"]).cast(pa.int64())
            metadata = batch.drop_columns("payload").append_column(
                "payload_bytes", sizes
            )
            yield metadata.append_column("place", location_array)


def _read_records(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with MemberReader(folder) as record_reader, MemberReader(folder) as original_reader:
        read_original = lru_cache(maxsize=1)(original_reader.read)
        pages, buffered_bytes = [], 0
        for capture in batches_to_rows(batches):
            headers, block = parse_record(
                record_reader.read(MemberLocation(**capture["place"]))
            )
            if headers["WARC-Type"] == "revisit":
                _, block = parse_record(
                    read_original(MemberLocation(**capture["payload_place"]))
                )
            pages.append(_parse_page(headers, block) | {"url": capture["url"]})
            buffered_bytes += len(block)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(pages, _READ_RESULT_SCHEMA)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _READ_RESULT_SCHEMA)


def _parse_page(headers: Mapping[str, str], response: bytes) -> dict:
    payload = response.partition(_BLANK_LINE)[2]
    if (
        headers["WARC-Payload-Digest"]
        != f"sha256:{hashlib.sha256(payload).hexdigest()}"
    ):
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} is damaged."
        )
    raw_ids = {
        "page_id": headers.get("Page-ID"),
        "refers_to": headers.get("Refers-To-Page-ID"),
    }
    parsed_ids = {name: int(text) for name, text in raw_ids.items() if text}
    return parsed_ids | {"record_type": headers["WARC-Type"], "payload": payload}
