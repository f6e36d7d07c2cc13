"""Test decontamination, checking the suffix automaton against a brute-force n-gram search."""

import random

import pytest

from tests.helpers import collect_rows, collect_sorted_rows, table
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
)
from vacantia.llm.decontamination import SuffixAutomaton, decontaminate, find_overlaps


def brute_force_matches(words, items, min_words):
    return {
        (start, start + size, item_id)
        for item_id, item in items
        for size in [min(min_words, len(item))]
        for offset in range(len(item) - size + 1)
        for start in range(len(words))
        if words[start : start + size] == item[offset : offset + size]
    }


@pytest.mark.parametrize("seed", range(60))
def test_automaton_matches_brute_force_search(seed):
    rng, min_words = random.Random(seed), 1 + seed % 6
    items = [
        (str(n), rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 12)))
        for n in range(6)
    ]
    words = rng.choices([b"a", b"b", b"c", b"x"], weights=[5, 5, 5, 1], k=150)
    matches = SuffixAutomaton(items, min_words).matches(words)
    actual = {(*span, item_id) for span, item_ids in matches for item_id in item_ids}
    assert actual == brute_force_matches(words, items, min_words)


@pytest.mark.parametrize("words_per_automaton", [1000, 12])
def test_find_overlaps_handles_ngrams_short_items_case_and_punctuation(
    spark, words_per_automaton
):
    long_item = "one two three four five six seven eight nine ten eleven"
    rows = [
        (10, long_item),
        (9, "Été!"),
        (9, "Été"),
        (None, "no id"),
        (7, None),
        (8, "?"),
    ]
    texts = [
        "So: ONE, two three four five six seven eight nine ten; Été.",
        "one two three four five six seven eight nine x ten eleven été",
        "no_id",
    ]
    items = with_extra_columns(table(spark, BENCHMARK_SCHEMA, rows), "doc_id")
    overlaps_df = find_overlaps(
        make_documents(spark, texts), items, words_per_automaton=words_per_automaton
    )
    assert collect_sorted_rows(
        overlaps_df, "doc_id", "n_words", "n_hit", "item_ids", "spans"
    ) == [
        (0, 12, 11, ["10", "9"], [{"start": 1, "end": 12}]),
        (1, 13, 0, [], []),
        (2, 2, 2, [""], [{"start": 0, "end": 2}]),
    ]


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    passage = generate_text(12, 1)
    prefix = "Größe " + generate_text(20, 2)
    suffix = generate_text(20, 3)
    texts = [f"{prefix} {passage.upper()}. {suffix}", f"See {passage}", prefix, None]
    clean_df = decontaminate(
        make_documents(spark, texts), table(spark, BENCHMARK_SCHEMA, [(1, passage)])
    )
    expected = [(0, f"{prefix} \n. {suffix}"), (2, prefix), (3, None)]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == expected


@pytest.mark.parametrize("words_per_automaton", [1000, 2])
def test_removes_matches_created_by_earlier_removals(spark, words_per_automaton):
    items = table(spark, BENCHMARK_SCHEMA, [(1, "inner item"), (2, "outer halves")])
    nested = ["outer inner item halves", "inner outer halves item"]
    docs = make_documents(
        spark, [f"{generate_text(20, 0)} {suffix}" for suffix in nested]
    )
    clean_df = decontaminate(docs, items, words_per_automaton=words_per_automaton)
    assert collect_rows(clean_df, "text") == [(f"{generate_text(20, 0)} \n",)] * 2


def test_sharded_automata_match_single_automaton_on_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "row_key", "own", "hits")
    items = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (5, generate_text(15, 5)),
            (6, generate_text(50, 6)),
            (8, generate_text(12, 8)),
        ],
    )
    for operator in (find_overlaps, decontaminate):
        sharded_df = operator(docs, items, words_per_automaton=12)
        unsharded_df = operator(docs, items)
        assert sharded_df.columns == unsharded_df.columns
        assert collect_sorted_rows(sharded_df) == collect_sorted_rows(unsharded_df)


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, "n_hit", "spans", "item_id")
    items = table(spark, BENCHMARK_SCHEMA, [(1, " ".join(LONG_TEXT.split()[-15:]))])
    hits = collect_sorted_rows(
        find_overlaps(docs, items).filter("n_hit > 0"), "doc_id", "n_words", "n_hit"
    )
    assert hits == [(4, 60_000, 15)]
    assert collect_sorted_rows(
        decontaminate(docs, items.limit(0))
    ) == collect_sorted_rows(docs)
    assert collect_rows(decontaminate(make_documents(spark, []), items)) == []
