"""Byte-level BPE with a finite-state transducer encoder and a UTF-8 state machine decoder.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the BPE encoding of
its own bytes (Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer that picks
token boundaries and allows only such pairs therefore has one accepting path. It is determinised by
tracking all candidate paths at once and buffering tokens until the candidates agree on them.

Encoding and decoding are map-only, with no shuffle. Only the vocabulary is broadcast.
"""

import base64
import marshal
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vacantia.llm.batches import sizes_to_offsets, with_streamed_columns

# Pre-tokenizer pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY = 1_000_000
PACKED_ID_DTYPE = np.dtype("<u4")

# Per-worker caches are cleared when they reach these limits. The limits do not affect results.
MAX_CACHED_TRANSITIONS = 500_000
MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 64
_IDS_PER_DECODING_STEP = 4096
# The latest ``marshal`` version in which equal values always serialise to identical bytes.
_CANONICAL_FORMAT = 2
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Maps each UTF-8 lead byte to its continuation byte count and the valid range of the next byte.
_CONTINUATION = range(0x80, 0xC0)
_UTF8_LEAD_BYTES = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, _CONTINUATION)),
    **dict.fromkeys(range(0xE0, 0xF0), (2, _CONTINUATION)),
    **dict.fromkeys(range(0xF0, 0xF5), (3, _CONTINUATION)),
    0xE0: (2, range(0xA0, 0xC0)),
    0xED: (2, range(0x80, 0xA0)),
    0xF0: (3, range(0x90, 0xC0)),
    0xF4: (3, range(0x80, 0x90)),
}

# A candidate path: its pending (not yet emitted) packed ids and the prefix of its current token.
Guess = tuple[bytes, bytes]


def read_ranks(filename: str, vocab_dir: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file in ``vocab_dir`` (default ``$TOKENIZER_DIR``)."""
    with open(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as vocab_file:
        entries = (line.split() for line in vocab_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Encode the full ``text`` into ``token_ids``, replacing any existing column of that name.

    The ids are an ``array<int>`` or, if ``packed``, a binary value of little-endian unsigned 32-bit
    integers, as expected by training data loaders. No special tokens are added. Null or empty text
    produces no ids. Rows are encoded independently, so duplicates are preserved and empty input
    produces empty output.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, ranks, pattern)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer_bc.value.encode(texts, packed)]

    output_schema = f"token_ids {_id_type(packed)}"
    return with_streamed_columns(docs, "text", encode_batch, output_schema)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode array or packed ``token_ids`` into ``decoded``, replacing any column of that name.

    Null decodes to an empty string. Invalid UTF-8 (e.g. at the end of a truncated sequence), null
    ids and out-of-vocabulary ids are replaced with U+FFFD.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df, ranks, SPLIT_PATTERN)
    return with_streamed_columns(
        encoded_df,
        "token_ids",
        lambda rows: [tokenizer_bc.value.decode(rows)],
        "decoded string",
    )


def round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Encode and decode in one pass, without sending the ids to the JVM and back in between."""
    tokenizer_bc = _broadcast_tokenizer(docs, ranks, pattern)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts, packed)
        return [ids, tokenizer_bc.value.decode(ids)]

    output_schema = f"token_ids {_id_type(packed)}, decoded string"
    return with_streamed_columns(docs, "text", encode_and_decode, output_schema)


class Tokenizer:
    """Worker-side BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks) or max(tokens_by_rank) >= MAX_VOCABULARY:
            raise ValueError(
                f"Ranks must differ from each other and lie below {MAX_VOCABULARY}."
            )
        self._pattern = regex.compile(pattern)
        self._pieces = _PieceEncodingCache(Transducer(ranks))
        self._unknown_id = max(tokens_by_rank) + 1
        decode_table = [
            tokens_by_rank.get(rank, _REPLACEMENT)
            for rank in range(self._unknown_id + 1)
        ]
        self._tokens = pa.array(decode_table, pa.binary())

    def encode(self, texts: pa.Array, packed: bool) -> pa.Array:
        """Encode each text as token ids."""
        split = self._pattern.findall
        encode_piece = self._pieces.__getitem__
        encoded = [
            b"".join(map(encode_piece, split(text or ""))) for text in texts.to_pylist()
        ]
        if packed:
            return pa.array(encoded, pa.binary())
        offsets = sizes_to_offsets(
            [len(ids) // PACKED_ID_DTYPE.itemsize for ids in encoded]
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), "<i4")
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        texts = (
            "".join(self.decode_stream(_iter_id_chunks(row))) if row.is_valid else ""
            for row in rows
        )
        return pa.array(texts, pa.string())

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of ids incrementally, buffering bytes when a chunk ends mid-character."""
        pending_bytes = b""
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk).astype(np.uint64), self._unknown_id)
            tokens = self._tokens.take(ids)
            data = (
                pending_bytes
                + tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
            complete_len = len(data) - _count_incomplete_utf8_bytes(data)
            yield data[:complete_len].decode(errors="replace")
            pending_bytes = data[complete_len:]
        yield pending_bytes.decode(errors="replace")


class Transducer:
    """Finite-state transducer from bytes to token ids. States are built lazily on first use."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_moves: int = MAX_CACHED_TRANSITIONS
    ):
        self._ranks = dict(ranks)
        self._max_moves = max_moves
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._tokens = {packed_id: token for token, packed_id in self._ids.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece as packed ids. A piece already in the vocabulary is not split."""
        return self._ids.get(piece) or b"".join(self.run(piece))

    def run(self, data: Iterable[int]) -> Iterator[bytes]:
        """Yield the packed ids finalised by each input byte, then flush any pending ids."""
        state = 0
        for byte in data:
            emitted, state = self._moves.get(state << 8 | byte) or self._add_move(
                state, byte
            )
            yield emitted
        yield self._endings[state]

    def _forget(self) -> None:
        self._moves: dict[int, tuple[bytes, int]] = {}
        # Serialising states and interning id sequences halves memory usage.
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._endings: list[bytes] = []
        self._runs: dict[bytes, bytes] = {}
        self._number([(b"", b"")])

    def _number(self, candidates: list[Guess]) -> int:
        serialised, (final_output, _) = (
            marshal.dumps(candidates, _CANONICAL_FORMAT),
            candidates[-1],
        )
        state_id = self._numbers.setdefault(serialised, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialised)
            self._endings.append(final_output)
        return state_id

    def _add_move(self, state: int, byte: int) -> tuple[bytes, int]:
        prev_candidates = marshal.loads(self._states[state])
        if len(self._moves) >= self._max_moves:
            self._forget()
            state = self._number(prev_candidates)
        extended = [
            (pending_ids, prefix + bytes([byte]))
            for pending_ids, prefix in prev_candidates
        ]
        candidates = [
            candidate for candidate in extended if candidate[1] in self._beginnings
        ]
        candidates.append((self._end_token(extended), b""))

        first, last, common_len = min(candidates)[0], max(candidates)[0], 0
        while (
            common_len < len(first)
            and first[common_len : common_len + 4] == last[common_len : common_len + 4]
        ):
            common_len += 4
        next_state = self._number(
            [(pending_ids[common_len:], prefix) for pending_ids, prefix in candidates]
        )
        emitted = self._runs.setdefault(first[:common_len], first[:common_len])
        transition = self._moves[state << 8 | byte] = emitted, next_state
        return transition

    def _end_token(self, candidates: Sequence[Guess]) -> bytes:
        """Return the packed ids of the only candidate with a valid token boundary here."""
        *longer_candidates, (pending_ids, token) = [
            candidate for candidate in candidates if candidate[1] in self._ids
        ]
        for candidate_ids, candidate_token in longer_candidates:
            previous = [self._tokens[candidate_ids[-4:]]] if candidate_ids else []
            if self._survive_merging([*previous, candidate_token]):
                return candidate_ids + self._ids[candidate_token]
        return pending_ids + self._ids[token]

    def _survive_merging(self, tokens: list[bytes]) -> bool:
        """Check whether BPE (lowest rank first, then leftmost) rebuilds ``tokens`` from bytes."""
        data, get_rank = b"".join(tokens), self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while (min_rank := min(pair_ranks, default=inf)) < inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return parts == tokens


class _PieceEncodingCache(dict):
    """Cache of transducer output for recent pieces, since most pieces are frequent words."""

    def __init__(self, transducer: Transducer):
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self._transducer.encode(piece.encode())
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes that form an incomplete UTF-8 sequence.

    UTF-8 is self-synchronising, so the last three bytes determine the decoder's final state.
    """
    consumed = 0
    remaining = 0
    valid_range = _CONTINUATION
    for byte in data[-3:]:
        if remaining and byte in valid_range:
            consumed = consumed + 1
            remaining = remaining - 1
            valid_range = _CONTINUATION
        else:
            consumed, (remaining, valid_range) = 1, _UTF8_LEAD_BYTES.get(
                byte, (0, _CONTINUATION)
            )
    return consumed if remaining else 0


def _iter_id_chunks(row: pa.Scalar) -> Iterator[Sequence[int]]:
    is_list = pa.types.is_list(row.type)
    ids = (
        row.values.fill_null(-1)
        if is_list
        else np.frombuffer(row.as_buffer(), PACKED_ID_DTYPE)
    )
    for start in range(0, len(ids), _IDS_PER_DECODING_STEP):
        yield ids[start : start + _IDS_PER_DECODING_STEP]


def _broadcast_tokenizer(
    df: DataFrame, ranks: Mapping[bytes, int], pattern: str
) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Tokenizer(ranks, pattern))


def _id_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"
