"""Extracts the main text of web pages by diffing each against its nearest neighbours on the site.

Pages with adjacent URLs in sort order are assumed to share a template. Their lines are aligned by
longest common subsequence (LCS), and the shared lines are removed.

Diffing misses boilerplate that varies between pages, such as adverts and comments, and would
remove a sentence that two articles share. Markup therefore takes precedence: lines marked as
boilerplate are removed even if they are not shared, and a marked article is kept intact.

Pages are matched on their line hashes. Their text is shuffled only once, in compressed form.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.llm.batches import sizes_to_offsets, sliced_udf, make_struct_array
from vacantia.llm.columns import null_to_empty
from vacantia.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING,
    LIKELY_FURNITURE,
    LINK,
    MAIN,
    TITLE,
    WRAPPED,
    Line,
    extract_text_lines,
)
from vacantia.llm.urls import host_key, path_key
from vacantia.operators.shaping import nested_literal
from vacantia.scratch import checkpoint

# A line is removed if it appears in all of this many nearest pages. With only one, a page next to
# a revision of itself would lose its article.
NEIGHBOURS = 2
_PAGES_PER_BLOCK = 64
# Duplicates of a page are salted across this many join keys to avoid skew.
_NUM_SALTS = 1024
_LINE_HASH_DTYPE = np.dtype("<u8")

# Headings that start a reader comments section, in four languages.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Filters based on weaker markup signals apply only if they retain at least this fraction of the text.
_MIN_MAIN_TEXT_FRACTION = 1 / 3


def extract_main_text(pages: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Return ``page_id, url, text, n_shared_lines`` for each ``page_id, url, html`` row.

    ``text`` is all of the page's remaining blocks, separated by blank lines. ``n_shared_lines``
    counts the lines also found in the nearest pages on the same host.

    Null or empty html produces empty text. Pages on a host with identical lines count as one, so
    duplicates do not remove each other's text, and ties on URL are broken by content. Extraction
    falls back to markup alone if a page has no host, is the only page on its host, or would be
    empty after diffing. Other columns are ignored, and empty input produces empty output.
    """
    keyed_pages = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        host_key(F.col("url")).alias("host"),
        F.pmod(F.hash("page_id", "url"), F.lit(_NUM_SALTS)).alias("salt"),
    )
    shared_lines_udf = sliced_udf(_find_shared_lines, "array<int>")
    shared_lines = _with_nearest_outlines(
        _deduplicate_outlines(keyed_pages), neighbours
    ).select(
        F.xxhash64("host", "outline").alias("content"),
        shared_lines_udf("outline", "nearest").alias("shared"),
        "salts",
    )
    shared_lines = shared_lines.withColumn("salt", F.explode("salts")).drop("salts")

    pack_udf = sliced_udf(
        _parse_and_pack_pages, "struct<outline: binary, lines: binary>"
    )
    packed = keyed_pages.withColumn("page", pack_udf("html")).select(
        "page_id",
        "url",
        "salt",
        F.xxhash64("host", "page.outline").alias("content"),
        "page.lines",
    )
    return packed.join(shared_lines, ["content", "salt"], "left").select(
        "page_id",
        "url",
        sliced_udf(_extract_main_texts, "string")("lines", "shared").alias("text"),
        F.coalesce(F.array_size("shared"), F.lit(0))
        .cast("long")
        .alias("n_shared_lines"),
    )


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common_values = set(left.tolist()) & set(right.tolist())
    left_indices = [
        i for i, value in enumerate(left.tolist()) if value in common_values
    ]
    right_values = right[
        [i for i, value in enumerate(right.tolist()) if value in common_values]
    ]
    return [
        left_indices[i] for i in _iter_lcs_indices(left[left_indices], right_values, 0)
    ]


def select_main_lines(lines: Sequence[Line], shared: set[int]) -> list[str]:
    """Return the main text lines, given the indices of the lines shared with the nearest pages."""
    candidates = [
        (i, line) for i, line in enumerate(lines) if not _is_boilerplate(line.place)
    ]
    candidates[1:] = takewhile(
        lambda entry: not _is_comments_heading(entry[1]), candidates[1:]
    )
    content_lines = [
        line for i, line in candidates if i not in shared or line.place & ARTICLE
    ]
    remaining = content_lines or [line for _, line in candidates]
    remaining = _select_if_large_enough(
        [line for line in remaining if not line.place & WRAPPED], remaining
    )
    remaining = _select_if_large_enough(_filter_by_flag(remaining, MAIN), remaining)
    return [line.text for line in _filter_by_flag(remaining, ARTICLE)]


def _filter_by_flag(lines: list[Line], flag: int) -> list[Line]:
    """Return flagged lines (plus the page title if they lack one), or all lines if none match."""
    flagged = [line for line in lines if line.place & flag]
    if not flagged or any(line.place & TITLE for line in flagged):
        return flagged or lines
    return [line for line in lines if line.place & (flag | TITLE)]


def _select_if_large_enough(subset: list[Line], all_lines: list[Line]) -> list[Line]:
    subset_chars, total_chars = (
        sum(len(line.text) for line in lines) for lines in (subset, all_lines)
    )
    return (
        subset if subset_chars >= _MIN_MAIN_TEXT_FRACTION * total_chars else all_lines
    )


def _is_comments_heading(line: Line) -> bool:
    return bool(line.place & HEADING and _COMMENTS_HEADING.fullmatch(line.text))


def _is_boilerplate(flags: int) -> bool:
    """Detect marked boilerplate, headers except content headings, and bare links outside articles."""
    if flags & HEADER and not (flags & (ARTICLE | MAIN) and flags & HEADING):
        return True
    if flags & LINK and not flags & (ARTICLE | HEADING):
        return True
    return bool(flags & (FURNITURE | LIKELY_FURNITURE))


def _deduplicate_outlines(keyed_pages: DataFrame) -> DataFrame:
    """Return one row per host and outline (sequence of line hashes), with its smallest path."""
    outline_udf = sliced_udf(_compute_page_outlines, "binary")
    return checkpoint(
        keyed_pages.filter(F.col("host") != "")
        .withColumn("outline", outline_udf("html"))
        .filter(F.length("outline") > 0)
        .groupBy("host", "outline")
        .agg(
            F.min(path_key(F.col("url"))).alias("path"),
            F.collect_set("salt").alias("salts"),
        )
    )


def _with_nearest_outlines(outlines: DataFrame, neighbours: int) -> DataFrame:
    """Add ``nearest``, the outlines of the same-host pages with the longest common path prefix.

    A window partitioned by host alone would put a large site in one task. Instead, pages are ranked
    globally and split into blocks, and those near a boundary are replicated to the adjacent block.
    """

    def block_id(offset: int) -> Column:
        return F.floor((F.col("rank") + offset) / max(_PAGES_PER_BLOCK, neighbours))

    block_window = Window.partitionBy("block", "host").orderBy("rank")
    neighbour_window = block_window.rowsBetween(-neighbours, neighbours)
    block_ids = F.array_distinct(
        F.array(block_id(-neighbours), block_id(0), block_id(neighbours))
    )

    def distance_sort_key(other: Column) -> Column:
        segment_matches = F.zip_with(
            "steps", other["steps"], lambda left, right: left.eqNullSafe(right)
        )
        first_mismatch = F.array_position(F.array_append(segment_matches, False), False)
        return F.struct(
            -first_mismatch,
            F.abs(other["rank"] - F.col("rank")),
            other["outline"].alias("of"),
        )

    candidates = F.filter("around", lambda other: other["rank"] != F.col("rank"))
    return (
        _with_global_rank(outlines, ["host", "path", "outline"])
        .withColumn("block", F.explode(block_ids))
        .withColumn("steps", F.split("path", "[/?]"))
        .withColumn(
            "around",
            F.collect_list(F.struct("rank", "steps", "outline")).over(neighbour_window),
        )
        .filter(F.col("block") == block_id(0))
        .withColumn(
            "nearest", F.sort_array(F.transform(candidates, distance_sort_key))["of"]
        )
        .withColumn("nearest", F.slice("nearest", 1, neighbours))
    )


def _with_global_rank(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Add a global ``rank`` ordered by ``sort_columns``, collecting only one row per partition."""
    numbered = checkpoint(
        df.orderBy(*sort_columns).withColumns(
            {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("part").agg(F.min("number"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 0)
    preceding_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id], preceding_rows = (
            preceding_rows - first_id,
            preceding_rows + row_count,
        )
    rank = F.col("number") + nested_literal(offsets, "array<long>")[F.col("part")]
    return numbered.withColumn("rank", rank).drop("part", "number")


def _compute_outline(lines: Sequence[Line]) -> bytes:
    return b"".join(xxhash.xxh3_64_digest(line.text.encode()) for line in lines)


def _compute_page_outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_outline(extract_text_lines(html)) for html in pages.to_pylist()],
        pa.binary(),
    )


def _parse_and_pack_pages(pages: pa.Array) -> pa.Array:
    parsed = [extract_text_lines(html) for html in pages.to_pylist()]
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [
        compress(json.dumps(lines, ensure_ascii=False).encode()) for lines in parsed
    ]
    return make_struct_array(
        outline=pa.array(map(_compute_outline, parsed), pa.binary()),
        lines=pa.array(packed),
    )


def _extract_main_texts(packed: pa.Array, shared: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = []
    for page, shared_indices in zip(packed.to_pylist(), shared.to_pylist()):
        lines = list(map(Line._make, json.loads(decompress(page))))
        texts.append("\n\n".join(select_main_lines(lines, set(shared_indices or ()))))
    return pa.array(texts, pa.string())


def _find_shared_lines(outlines: pa.Array, nearest: pa.Array) -> pa.Array:
    def find_shared_indices(outline: bytes, others: list[bytes]) -> list[int]:
        hashes = np.frombuffer(outline, _LINE_HASH_DTYPE)
        matches = [
            set(
                longest_common_subsequence(
                    hashes, np.frombuffer(other, _LINE_HASH_DTYPE)
                )
            )
            for other in others
        ]
        return sorted(set.intersection(*matches)) if matches else []

    return pa.array(
        map(find_shared_indices, outlines.to_pylist(), nearest.to_pylist()),
        pa.list_(pa.int32()),
    )


def _iter_lcs_indices(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_mid = left[prefix_len : len(left) - suffix_len]
    right_mid = right[prefix_len : len(right) - suffix_len]
    yield from range(offset, offset + prefix_len)
    if len(left_mid) == 1 and left_mid[0] in right_mid:
        yield offset + prefix_len
    elif len(left_mid) > 1 and len(right_mid):
        half = len(left_mid) // 2
        upper, lower = left_mid[:half], left_mid[half:]
        split = np.argmax(
            _lcs_lengths(upper, right_mid)
            + _lcs_lengths(lower[::-1], right_mid[::-1])[::-1]
        )
        yield from _iter_lcs_indices(upper, right_mid[:split], offset + prefix_len)
        yield from _iter_lcs_indices(
            lower, right_mid[split:], offset + prefix_len + half
        )
    yield from range(offset + len(left) - suffix_len, offset + len(left))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] == right[:min_len], False).argmin())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    Bit-parallel: each DP row is one integer, with a zero bit where the length grows (Hyyrö, 2004).
    """

    @lru_cache(maxsize=1024)
    def get_match_mask(value: int) -> int:
        return int.from_bytes(
            np.packbits(right == value, bitorder="little").tobytes(), "little"
        )

    row = all_ones = (1 << len(right)) - 1
    for value in left.tolist():
        matched = row & get_match_mask(value)
        row = ((row + matched) | (row - matched)) & all_ones
    increments = np.frombuffer(
        (row ^ all_ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return sizes_to_offsets(
        np.unpackbits(increments, count=len(right), bitorder="little")
    )
