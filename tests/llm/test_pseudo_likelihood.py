"""Tests for the context-window network's gradients, probabilities and training."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_rows, collect_sorted_rows
from tests.llm.corpus import make_documents, make_edge_case_documents
from vacantia.llm import pseudo_likelihood
from vacantia.llm.pseudo_likelihood import ModelConfig

# A synthetic language in which predicting the middle word requires both left and right context.
PHRASES = ["a same c", "a other d", "b other c", "b same d"]
KNOWN_WORDS = ["a", "b", "c", "d", "same", "other"]


def generate_sentences(count, seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=count))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents(
        spark, [generate_sentences(2000, seed) for seed in range(100)]
    )
    return pseudo_likelihood.train(docs_df, ModelConfig(window=1), epochs=2)


def log_probabilities(model, text):
    return model.network.log_probabilities(model.network.windows(pa.array([text])))


def middle_word_probability(model, text):
    return np.exp(log_probabilities(model, text)[1])


def test_gradient_matches_finite_differences():
    config = ModelConfig(classes=3, context_words=2, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=sum(rows * columns for rows, columns in config.layers))
    context_ids = rng.integers(4 * config.symbols, size=(4, 9))
    targets = rng.integers(3, size=9)

    def loss(flat_weights):
        embeddings, output, bias = config.split(flat_weights)
        logits = np.maximum(embeddings[context_ids].sum(axis=0), 0) @ output.T + bias.T
        return np.sum(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(9), targets]
        )

    numerical_grads = [
        (loss(weights + step) - loss(weights)) / 1e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    layer_grads = pseudo_likelihood.compute_gradients(
        config.split(weights), context_ids, targets
    )
    assert np.concatenate([grad.ravel() for grad in layer_grads]) == pytest.approx(
        numerical_grads, abs=1e-3
    )


def test_prediction_uses_left_and_right_context(model):
    for phrase in PHRASES:
        assert middle_word_probability(model, phrase) > 0.9
    assert middle_word_probability(model, "a other c") < 0.1


def test_word_probabilities_sum_to_one_for_fixed_context(model):
    probabilities = [
        middle_word_probability(model, f"c {word} same")
        for word in [*KNOWN_WORDS, "unseen"]
    ]
    assert sum(probabilities) == pytest.approx(1, abs=1e-4)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    text = generate_sentences(100, "held out")
    shuffled = " ".join(random.Random(0).sample(text.split(), 300))
    scored_df = pseudo_likelihood.score(
        make_documents(spark, [text, shuffled]).coalesce(1), model
    )
    original_row, shuffled_row = scored_df.orderBy("doc_id").collect()
    assert (
        original_row.n_tokens == 300
        and original_row.perplexity * 5 < shuffled_row.perplexity
    )
    assert original_row.log_likelihood == pytest.approx(
        log_probabilities(model, text).sum()
    )


def test_out_of_vocabulary_probabilities_are_proportional_to_counts(spark, either_path):
    counts = {
        "the": 90,
        "of": 50,
        "tied": 50,
        "seldom": 7,
        "twice": 2,
        "once": 1,
        "unseen": 0,
    }
    train_df = make_documents(spark, [f"{word} " * n for word, n in counts.items()])
    model = pseudo_likelihood.train(train_df, ModelConfig(vocabulary=2, classes=3))
    mixed_text = "the seldom twice unseen seldom"
    scored_df = pseudo_likelihood.score(
        make_documents(spark, [*counts, *[mixed_text] * 40]), model
    )
    log_likelihoods = [
        log_likelihood
        for _, log_likelihood in sorted(
            collect_rows(scored_df, "doc_id", "log_likelihood")
        )
    ]

    probabilities = dict(zip(counts, np.exp(log_likelihoods)))
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-4)
    ratios = [
        probabilities[word] / probabilities["once"]
        for word in ("seldom", "twice", "unseen")
    ]
    assert ratios == pytest.approx([7, 2, 1], rel=1e-4)
    expected = log_probabilities(model, mixed_text).sum() + np.log(7 * 2 * 7)
    assert log_likelihoods[len(counts) :] == pytest.approx([expected] * 40)


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = make_edge_case_documents(
        spark, "perplexity", "word", "weight", "row", "scores"
    )
    for train_df in (docs_df, make_documents(spark, [])):
        scored_df = pseudo_likelihood.score(docs_df, pseudo_likelihood.train(train_df))
        rows = collect_sorted_rows(
            scored_df, "doc_id", "n_tokens", "log_likelihood", "perplexity"
        )
        assert rows[:2] == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
        assert [row[1] for row in rows[2:]] == [1, 60_000, 60, 60, 60, 70, 63]
        assert all(
            log_likelihood <= 0 and 1 <= perplexity < np.inf
            for *_, log_likelihood, perplexity in rows[2:]
        )
