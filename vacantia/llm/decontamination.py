"""Detect and remove benchmark contamination by streaming documents through a suffix automaton.

The automaton accepts every contiguous word sequence of every benchmark item (Blumer et al., 1987),
so one pass over a document finds the longest match ending at each word, without a shuffle.

A benchmark too large for one automaton is split into blocks, with one pass per block. The earlier
passes checkpoint only their hits, which are joined back to the documents for the final pass.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.batches import NORMALISATION_TABLE, SPACE, sliced_udf
from vacantia.llm.columns import row_key, with_struct_fields
from vacantia.scratch import checkpoint, unique_name

MIN_WORDS = 10
# An automaton uses about 600 bytes of memory per word in each worker.
WORDS_PER_AUTOMATON = 500_000

_HITS_DDL = "item_ids: array<string>, spans: array<struct<start: long, end: long>>"
_OVERLAP_DDL = f"struct<n_words: long, n_hit: long, {_HITS_DDL}, remainder: string>"
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.string(),
    }
)

Item = tuple[str, list[bytes]]
Span = tuple[int, int]


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = MIN_WORDS,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Add or replace the benchmark overlap columns ``n_words, n_hit, item_ids, spans``.

    ``items`` must have ``item_id`` and ``text``. Matching ignores ASCII case and punctuation. A
    match must be at least ``min_words`` long or cover an entire item. ``spans`` holds the ranges
    of matched words (0-based, end exclusive), ``n_hit`` is their total length, and ``item_ids``
    lists the matched items in lexicographic order.

    Null text has no words, and an item with no words never matches. Item ids are deduplicated,
    and a null id is reported as an empty string. Each document row is processed independently.
    Benchmarks over ``words_per_automaton`` words take multiple passes but give the same result.
    """
    overlap_col = unique_name("overlap")
    annotated_df = _with_overlaps(
        docs, _broadcast_automata(items, min_words, words_per_automaton), overlap_col
    )
    return with_struct_fields(
        annotated_df, F.col(overlap_col), ["n_words", "n_hit", "item_ids", "spans"]
    ).drop(overlap_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = MIN_WORDS,
    max_coverage: float = 0.5,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Replace each span reported by ``find_overlaps`` with a newline.

    A document is dropped if the spans cover more than ``max_coverage`` of its words. Removing a
    span can create a new match from the surrounding text, so removal repeats until none remain.
    Text without matches (including null text) and all other columns are unchanged.
    """
    automata = _broadcast_automata(items, min_words, words_per_automaton)
    overlap_col = unique_name("overlap")
    overlap = F.col(overlap_col)

    def remove_matches(df: DataFrame) -> DataFrame:
        return df.withColumn("text", F.coalesce(overlap["remainder"], "text")).drop(
            overlap_col
        )

    retained_df = _with_overlaps(docs, automata, overlap_col).filter(
        overlap["n_hit"] <= max_coverage * overlap["n_words"]
    )
    if len(automata) == 1:
        return remove_matches(retained_df)
    # A task rescans edited text only with its own automaton, so recheck against the others here.
    clean_df = retained_df.filter(overlap["n_hit"] == 0)
    while not (
        edited_df := checkpoint(
            remove_matches(retained_df.filter(overlap["n_hit"] > 0))
        )
    ).isEmpty():
        retained_df = _with_overlaps(edited_df, automata, overlap_col)
        clean_df = clean_df.union(retained_df.filter(overlap["n_hit"] == 0))
    return clean_df.drop(overlap_col)


class SuffixAutomaton:
    """A word-level generalised suffix automaton over benchmark items.

    Each state represents the word sequences that share the same end positions. These are suffixes
    of one another, and the state's suffix link points to the state of the next shorter suffix.
    """

    def __init__(self, items: Sequence[Item], min_words: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._append(state, word)
        self._mark_windows(items, min_words)

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[Span, set[str]]]:
        """Yield the span and item ids of each benchmark window that occurs in ``words``."""
        for end, state, length in self.longest_matches(words, self._shortest_window):
            state = self._next_marked[state]
            while state:
                for window_size, item_ids in self._windows[state].items():
                    if window_size <= length:
                        yield (end - window_size, end), item_ids
                state = self._next_marked[self._link[state]]

    def longest_matches(
        self, words: Sequence[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` for the longest match ending at each word.

        Matches shorter than ``min_length`` are skipped.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary, state, length = transitions[0], 0, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, state, length

    def _append(self, last_state: int, word: bytes) -> int:
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._new_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Follow the transition on ``word``, cloning the target if it also has longer sequences."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _new_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _mark_windows(self, items: Sequence[Item], min_words: int) -> None:
        """Mark window states with item ids and link each state to its nearest marked suffix.

        A window is ``min_words`` consecutive words of an item, or the whole item if it is shorter.
        """
        states = range(len(self._moves))
        states_by_length = sorted(states[1:], key=self._longest.__getitem__)
        window_state = list(states)
        for state in states_by_length:
            if self._longest[self._link[state]] >= min_words:
                window_state[state] = window_state[self._link[state]]

        self._windows: dict[int, dict[int, set[str]]] = {}
        self._shortest_window = min([min_words, *(len(words) for _, words in items)])
        for item_id, words in items:
            window_size = min(min_words, len(words))
            for _, state, _ in self.longest_matches(words, window_size):
                item_ids_by_size = self._windows.setdefault(window_state[state], {})
                item_ids_by_size.setdefault(window_size, set()).add(item_id)

        self._next_marked = [0] * len(states)
        for state in states_by_length:
            marked_ancestor = self._next_marked[self._link[state]]
            self._next_marked[state] = (
                state if state in self._windows else marked_ancestor
            )


def _broadcast_automata(
    items: DataFrame, min_words: int, words_per_automaton: int
) -> list[Broadcast]:
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    blocks = _iter_item_blocks(items, words_per_automaton)
    sc = items.sparkSession.sparkContext
    return [sc.broadcast(SuffixAutomaton(block, min_words)) for block in blocks]


def _with_overlaps(
    docs: DataFrame, automata: Sequence[Broadcast], output_col: str
) -> DataFrame:
    """Add a struct column with each document's overlaps across all automata."""
    *earlier_automata, last_automaton = automata
    null_hits = F.lit(None).cast(f"array<struct<{_HITS_DDL}>>")
    if not earlier_automata:
        return docs.withColumn(output_col, _compute_overlap(last_automaton, null_hits))

    # Run each pass as a separate job so that no worker holds two automata at once.
    def checkpoint_hits(automaton: Broadcast) -> DataFrame:
        overlaps_df = docs.select(
            row_key().alias("row_key"),
            _compute_overlap(automaton, null_hits).alias("own"),
        )
        hits_struct = F.struct("own.item_ids", "own.spans").alias("hits")
        return checkpoint(
            overlaps_df.filter("own.n_hit > 0").select("row_key", hits_struct)
        )

    join_key = unique_name("key")
    hits_df = reduce(DataFrame.union, map(checkpoint_hits, earlier_automata))
    prior_hits_df = (
        hits_df.groupBy("row_key").agg(F.collect_set("hits")).toDF(join_key, output_col)
    )
    joined_df = docs.join(prior_hits_df, row_key() == F.col(join_key), "left").drop(
        join_key
    )
    return joined_df.withColumn(
        output_col, _compute_overlap(last_automaton, F.col(output_col))
    )


def _iter_item_blocks(items: DataFrame, max_words: int) -> Iterator[list[Item]]:
    """Yield at least one block, each with up to ``max_words`` words or a single oversized item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    texts_df = items.filter(F.col("text").isNotNull()).select(
        item_id, F.col("text").cast("binary")
    )
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    block, block_size = [], 0
    # Fetch items to the driver one partition at a time, with roughly one block per partition.
    for item_id, text in texts_df.repartition(
        total_bytes // (8 * max_words) + 1
    ).toLocalIterator():
        if words := bytes(text).translate(NORMALISATION_TABLE).split():
            if block and block_size + len(words) > max_words:
                yield block
                block, block_size = [], 0
            block.append((item_id, words))
            block_size += len(words)
    yield block


def _compute_overlap(automaton: Broadcast, prior_hits_col: Column) -> Column:
    """Match ``text`` against the automaton and merge in the hits from earlier passes."""

    def match_batch(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        return pa.array(
            map(match_text, texts.to_pylist(), prior_hits.to_pylist()),
            _OVERLAP_ARROW_TYPE,
        )

    def match_text(text: bytes | None, prior_hits: list[dict] | None) -> tuple:
        words = (text or b"").translate(NORMALISATION_TABLE).split()
        spans = [
            (span["start"], span["end"])
            for hits in prior_hits or ()
            for span in hits["spans"]
        ]
        item_ids = {
            item_id for hits in prior_hits or () for item_id in hits["item_ids"]
        }
        for span, window_item_ids in automaton.value.matches(words):
            spans.append(span)
            item_ids |= window_item_ids
        merged = _merge_spans(spans)
        n_hit = sum(end - start for start, end in merged)
        return (
            len(words),
            n_hit,
            sorted(item_ids),
            merged,
            clean_text(text, merged) if merged else None,
        )

    def clean_text(text: bytes, spans: list[Span]) -> str:
        # Removing a span can create a new match from the text on either side.
        while spans:
            text = _remove_spans(text, spans)
            matches = automaton.value.matches(
                text.translate(NORMALISATION_TABLE).split()
            )
            spans = _merge_spans(span for span, _ in matches)
        return text.decode(errors="replace")

    return sliced_udf(match_batch, _OVERLAP_DDL)(
        F.col("text").cast("binary"), prior_hits_col
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    in_word = np.frombuffer(text.translate(NORMALISATION_TABLE), np.uint8) != SPACE
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    slice_starts = [0, *(word_ends[end - 1] for _, end in spans)]
    slice_ends = [*(word_starts[start] for start, _ in spans), len(text)]
    return b"\n".join(text[start:end] for start, end in zip(slice_starts, slice_ends))
