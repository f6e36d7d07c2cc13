"""Test the BPE transducer against tiktoken, and decoding against Python's UTF-8 decoder."""

import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from vacantia.llm import bpe, queries
from vacantia.llm.tables import read_documents

RANKS = bpe.read_ranks(bpe.DEFAULT_VOCABULARY)
TOKENIZER = bpe.Tokenizer(RANKS)
BOUNDARY_BYTES = b"a\x80\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"


def make_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


reference_encode = make_tiktoken_encoder(RANKS)


def unpack_ids(ids):
    return np.frombuffer(ids, bpe.PACKED_ID_DTYPE).tolist()


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from(" \n\x1c\x85'sa1")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(text):
    ids = TOKENIZER.encode(pa.array([text]), packed=False)
    assert ids.to_pylist() == [reference_encode(text)]
    assert TOKENIZER.decode(ids).to_pylist() == [text]


@pytest.mark.parametrize("seed", range(20))
def test_transducer_handles_random_ranks_with_small_cache(seed):
    rng = random.Random(seed)
    merged = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, 25)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = bpe.Transducer(ranks, max_moves=7)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    for size in range(1, 60):
        piece = "".join(rng.choices("ab", k=size))
        assert unpack_ids(transducer.encode(piece.encode())) == tiktoken_encode(piece)


@pytest.mark.parametrize(
    "piece", ["a" * 3000, "=" * 3000, "internationalisation" * 150]
)
def test_transducer_emits_tokens_incrementally(piece):
    *emitted, buffered = bpe.Transducer(RANKS).run(piece.encode())
    assert unpack_ids(b"".join([*emitted, buffered])) == reference_encode(piece)
    assert len(unpack_ids(buffered)) < 12


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(BOUNDARY_BYTES)), st.integers(1, 4))
def test_decode_stream_matches_batch_decoding_on_invalid_utf8(data, step):
    ids = [RANKS[bytes([byte])] for byte in data]
    pieces = TOKENIZER.decode_stream(
        ids[i : i + step] for i in range(0, len(ids), step)
    )
    assert "".join(pieces) == bytes(data).decode(errors="replace")


def test_decode_stream_emits_character_on_final_byte():
    chunks = [[RANKS[bytes([byte])]] for byte in "a🚀".encode()]
    assert list(TOKENIZER.decode_stream(chunks)) == ["a", "", "", "", "🚀", ""]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    encoded_df = bpe.encode(
        make_edge_case_documents(spark, "token_ids", "decoded"), RANKS, packed=packed
    )
    rows = collect_rows(bpe.decode(encoded_df, RANKS), "text", "token_ids", "decoded")
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded in rows:
        assert (unpack_ids(ids) if packed else ids) == reference_encode(text or "")
        assert decoded == (text or "")


def test_handles_unknown_ids_and_empty_input(spark):
    rows = [(None,), ([RANKS[b"a"], 10**6, -1, None],), ([RANKS[b"\xf0"]],)]
    decoded_df = bpe.decode(table(spark, "token_ids array<int>", rows), RANKS)
    assert collect_rows(decoded_df, "decoded") == [("",), ("a" + "�" * 3,), ("�",)]
    assert collect_rows(bpe.round_trip(make_documents(spark, []), RANKS)) == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_corpus_digests_match_reference(spark, data_folder):
    def compute_digests(text):
        ids = np.array(reference_encode(text), bpe.PACKED_ID_DTYPE)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    texts = collect_rows(
        read_documents(spark, data_folder("sf0.001")), "doc_id", "text"
    )
    actual = collect_rows(queries.token_round_trip(spark, data_folder("sf0.001")))
    assert sorted(actual) == sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    )
