"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_rows, collect_sorted_rows, table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from vacantia.llm import near_duplicates
from vacantia.llm.batches import GOLDEN_GAMMA, mix64, hash_words
from vacantia.llm.linking import find_connected_components
from vacantia.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from vacantia.llm.shingles import prob_minhash, probability_jaccard, weighted_shingles


def weights_of(text):
    tokens = text.split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    pairs = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    return sum(
        count / sum(n * max(a / weight_a, b / weight_b) for (a, b), n in pairs.items())
        for (weight_a, weight_b), count in pairs.items()
        if weight_a and weight_b
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((labels[src], labels[dst]))
        labels = {
            node: smaller if label == larger else label
            for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts):
    shingle_sets = list(map(weights_of, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if reference_probability_jaccard(shingle_sets[a], shingle_sets[b]) > 0.8 - 1e-9
    ]
    return reference_connected_components(ids, edges)


def test_word_hashes_match_iff_normalized_words_match():
    texts = [
        "Ab, abc abcdefgh abcdefghi",
        None,
        "",
        "ab é É abcdefghj hgfedcba abcdefgh",
    ]
    hashes, offsets = hash_words(pa.array(texts))
    tokens = "ab abc abcdefgh abcdefghi ab é é abcdefghj hgfedcba abcdefgh".split()
    assert offsets.tolist() == [0, 4, 4, 4, 10]
    assert [hashes.tolist().index(word_hash) for word_hash in hashes] == [
        tokens.index(token) for token in tokens
    ]


@pytest.mark.parametrize("seed", range(5))
def test_signatures_approximate_probability_jaccard(seed):
    texts = [
        generate_text(150, seed * 2 + n, ["a", "a", "a", "b", "c"]) for n in (0, 1)
    ]
    shingle_sets = weighted_shingles(pa.array(texts), 5)
    expected = reference_probability_jaccard(*map(weights_of, texts))
    assert probability_jaccard(shingle_sets[0], shingle_sets[1]) == pytest.approx(
        expected
    )
    signature_a, signature_b = prob_minhash(shingle_sets, 20_000)
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.015)


def test_early_termination_does_not_change_signature():
    shingle_sets = weighted_shingles(
        pa.array([generate_text(80, 1, "abc"), "", "short"]), 5
    )
    hashes, weights = shingle_sets[0]
    bits = mix64(hashes[:, None] + np.arange(1, 500, dtype=np.uint64) * GOLDEN_GAMMA)
    arrival_times = (
        np.cumsum(-np.log(((bits >> 24) + 0.5) / 2**40), axis=1) / weights[:, None]
    )
    registers = ((bits & 0xFFFFFF) * 16) >> 24
    min_indices = [
        np.where(registers == register, arrival_times, np.inf).min(axis=1).argmin()
        for register in range(16)
    ]
    signatures = prob_minhash(shingle_sets, 16).tolist()
    assert signatures == [
        hashes[min_indices].tolist(),
        [0] * 16,
        shingle_sets[2].hashes.tolist() * 16,
    ]


@pytest.mark.parametrize(
    "search",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(block_size=4),
        NearDuplicateConfig(shingles_per_load=2),
    ],
)
def test_clusters_match_brute_force(spark, search):
    rng, texts = random.Random(0), []
    for base_seed in range(6):
        # Each text mutates an earlier version, producing chains and pairs near the threshold.
        versions = [words(100, base_seed)]
        for _ in range(20):
            edited = list(rng.choice(versions))
            for i in rng.sample(range(100), rng.randint(0, 4)):
                edited[i] = f"x{rng.randrange(10**6)}"
            versions.append(edited)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(100, 'boilerplate')} {generate_text(size, size)}"
        for size in range(6, 60)
    ]
    texts += [
        f"{generate_text(30, seed)} {'spam ' * 500}" for seed in ("one", "another")
    ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    clusters_df = near_duplicate_classes(make_documents(spark, texts), search)
    assert 50 < len(set(expected.values())) < 130
    assert dict(collect_rows(clusters_df)) == expected


def test_large_cluster_avoids_all_pairs_search_despite_leading_outlier(
    spark, monkeypatch
):
    base_text, tile_dfs = generate_text(100, 0), []
    texts = [generate_text(80, 0), *(f"{base_text} copy{n}" for n in range(2000))]

    def spy_open_tiles(*args, wrapped=near_duplicates._open_tiles):
        tile_dfs.append(wrapped(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_open_tiles", spy_open_tiles)
    clusters_df = near_duplicate_classes(
        make_documents(spark, texts), NearDuplicateConfig(block_size=32)
    )
    assert Counter(collect_rows(clusters_df, "class_id")) == {(0,): 1, (1,): 2000}
    assert tile_dfs[0].count() < 2 * len(texts)


def test_long_texts_use_smaller_tiles(spark, monkeypatch):
    base_text = generate_text(20_000, 0)
    max_tile_sizes = []
    texts = [f"{base_text} copy{n}" for n in range(64)]

    def spy_verify(tiles_df, *args, wrapped=near_duplicates._verify):
        max_tile_sizes.append(
            max(Counter(collect_rows(tiles_df, "tile")).values(), default=0)
        )
        return wrapped(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    clusters_df = near_duplicate_classes(
        make_documents(spark, texts), NearDuplicateConfig(block_size=64)
    )
    assert collect_rows(clusters_df, "class_id") == [(0,)] * 64
    assert max(max_tile_sizes) < 32


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(104, 0),
        generate_text(84, 0),
        generate_text(104, 1),
        generate_text(83, 1),
    ]
    clusters_df = near_duplicate_classes(
        make_documents(spark, [*texts, texts[3].upper() + "!"])
    )
    assert collect_sorted_rows(clusters_df) == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 3)]


def test_connected_components_span_partitions(spark, either_path):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in range(100, 130)),
        (201, 200),
    ]
    components_df = find_connected_components(table(spark, "a long, b long", edges))
    nodes = {node for edge in edges for node in edge}
    assert sorted(collect_rows(components_df)) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(
        spark, "class_id", "node", "root", "signature", "count"
    )
    assert collect_sorted_rows(near_duplicate_classes(docs_df)) == [
        *[(1, 1), (2, 1), (3, 3), (4, 4)],
        *[(5, 5), (5, 5), (6, 6), (6, 6), (None, None)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (None,),
    ]
