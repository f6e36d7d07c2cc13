"""Executor-side array utilities: size-bounded Arrow batch slicing and 64-bit word hashing."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the text, so slice batches to bound memory.
SLICE_BYTES = 2**18
_ROW_OVERHEAD_BYTES = 128

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Table for ``bytes.translate`` that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
SPACE = ord(" ")

# The increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to batch slices sized by the first column."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in _iter_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic, or pushing down a filter on the result evaluates the UDF twice.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def with_streamed_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_col``, replacing any of the same name.

    Unlike a UDF, which must return a whole batch at once, this yields each slice as soon as it is
    computed. Use it when the output is larger than the input.
    """
    output_fields = StructType.fromDDL(output_schema)
    input_idx = df.columns.index(input_col)
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    batch_cols = positional_df.columns + output_fields.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_cols[input_idx]):
            yield pa.record_batch(
                [*batch.columns, *func(batch.column(input_idx))], names=batch_cols
            )

    result_df = positional_df.mapInArrow(
        append_columns, StructType([*positional_df.schema, *output_fields])
    )
    col_mapping = dict(zip(df.columns + output_fields.names, batch_cols))
    return result_df.select(*col_mapping.values()).toDF(*col_mapping)


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``col_name``."""
    for batch in batches:
        for row_slice in _iter_slices(batch[col_name]):
            yield batch[row_slice]


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dicts, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch[start : start + chunk_size].to_pylist()


def rows_to_batches(
    rows: Iterable[tuple], col_names: Sequence[str], batch_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Convert narrow rows of non-null integers and strings to record batches."""
    for chunk in batched(rows, batch_size):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], names=list(col_names)
        )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def to_lowercase_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase, space-pad, concatenate and translate texts. Return the bytes and text offsets."""
    encoded = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    joined = (b" " + b"  ".join(encoded) + b" ").translate(translation_table)
    return np.frombuffer(joined, np.uint8), sizes_to_offsets(
        [len(text) + 2 for text in encoded]
    )


def hash_words(
    texts: pa.Array, translation_table: bytes = NORMALISATION_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into that array.

    Texts are split on spaces after lowercasing and applying ``translation_table``.
    """
    data, text_offsets = to_lowercase_bytes(texts, translation_table)
    boundaries = np.flatnonzero(np.diff(data != SPACE)) + 1
    word_starts = boundaries[::2]
    word_sizes = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte chunks, so most words need only one read.
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=(1,))
    chunk_offsets = sizes_to_offsets((word_sizes + 7) >> 3)
    word_idx = offsets_to_parent_indices(chunk_offsets)
    byte_offsets = (np.arange(len(word_idx)) - chunk_offsets[word_idx]) << 3
    excess_bits = (np.maximum(byte_offsets + 8 - word_sizes[word_idx], 0) << 3).view(
        np.uint64
    )
    chunks = uint64_windows[word_starts[word_idx] + byte_offsets] << excess_bits
    prefix_sums = np.cumsum(
        mix64(chunks + (byte_offsets.view(np.uint64) + 1) * GOLDEN_GAMMA)
    )
    hashes = np.diff(prefix_sums[chunk_offsets[1:] - 1], prepend=np.uint64(0))
    return hashes, np.searchsorted(word_starts, text_offsets)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(
        np.diff(cumulative_sizes // SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))
