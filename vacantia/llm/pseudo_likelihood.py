"""Pseudo-log-likelihood scoring with a fixed-window masked language model (Salazar et al., 2020).

The network masks one token and predicts it from the context on both sides: it sums the
position-specific context embeddings, then applies a ReLU and a softmax output layer. As in
class-based language models, the softmax predicts word classes of roughly equal frequency. The most
frequent words get their own class, and a word's count determines its probability within its class.

Training uses every token. Each task runs gradient descent on its partition from the same initial
weights, and a Spark aggregation averages the updates (McDonald, Hall and Mann, 2010).
``ModelConfig`` bounds the size of everything collected or broadcast. Out-of-vocabulary (OOV) word
counts grow with the corpus, so they stay in a DataFrame that is joined at scoring time.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm import batches
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint

# Tokenize on whitespace only, so that stray punctuation lowers the score.
_WHITE_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_TOKENS_PER_STEP = 4096
# Break symmetry at initialization so hidden units stay aligned across tasks for weight averaging.
_INIT_SCALE = 0.2
_TOKENS_PER_COUNT_BATCH = 2**22
# Fixed-point unit for summing logarithms, which makes scores independent of summation order.
_LOG_UNIT = 2.0**-24
_NETWORK_SCORES_SCHEMA = "struct<n_tokens: long, log_likelihood: double, rare: array<long>, times: array<int>>"


@dataclass(frozen=True)
class ModelConfig:
    """Model size hyperparameters.

    Words outside the ``vocabulary`` most frequent are OOV and share one class. Context tokens
    outside the ``context_words`` most frequent are represented by their class. ``window`` is the
    number of context tokens on each side.
    """

    vocabulary: int = 100_000
    classes: int = 32
    context_words: int = 1024
    window: int = 2
    hidden: int = 16

    @property
    def symbols(self) -> int:
        """Number of context symbols: frequent words, word classes and one padding symbol."""
        return self.context_words + self.classes + 1

    @property
    def layers(self) -> list[tuple[int, int]]:
        """Shapes of the embeddings, output weights and output bias."""
        num_embeddings = 2 * self.window * self.symbols
        return [
            (num_embeddings, self.hidden),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight array into per-layer views."""
        parts = np.split(
            weights, np.cumsum([prod(shape) for shape in self.layers])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self.layers)]


class ContextWindows(NamedTuple):
    """Flattened tokens and context windows for a batch of texts.

    Each token has a hash, a vocabulary index (-1 if OOV) and a column of context embedding
    indices. ``offsets`` marks the start of each text.
    """

    hashes: np.ndarray
    words: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Network:
    """Network weights, per-word statistics and vocabulary hashes in descending frequency order.

    The per-word arrays have an extra trailing entry for an OOV word with a count of 1.
    """

    shape: ModelConfig
    words: pd.Index
    word_class: np.ndarray
    log_share_of_class: np.ndarray
    weights: np.ndarray

    def windows(self, texts: pa.Array) -> ContextWindows:
        """Tokenize the texts and build the context window for each token."""
        config = self.shape
        hashes, offsets = _tokens(texts)
        word_ids = self.words.get_indexer(hashes)
        is_frequent = (word_ids >= 0) & (word_ids < config.context_words)

        positions = (
            np.arange(len(word_ids))
            + (batches.offsets_to_parent_indices(offsets) + 1) * config.window
        )
        padded = np.full(
            len(word_ids) + len(offsets) * config.window, config.symbols - 1
        )
        padded[positions] = np.where(
            is_frequent, word_ids, config.context_words + self.word_class[word_ids]
        )
        shifts = [*range(-config.window, 0), *range(1, config.window + 1)]
        context_ids = [
            padded[positions + shift] + slot * config.symbols
            for slot, shift in enumerate(shifts)
        ]
        return ContextWindows(hashes, word_ids, np.stack(context_ids), offsets)

    def log_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return each token's log-probability given its context, using a count of 1 if OOV."""
        word_ids = windows.words
        context_ids = windows.neighbours
        log_probs = self.log_share_of_class[word_ids]
        layers = self.shape.split(self.weights)
        for batch_slice in _batch_slices(len(word_ids)):
            _, probs = _forward(layers, context_ids[:, batch_slice])
            target_probs = probs[
                self.word_class[word_ids[batch_slice]], np.arange(probs.shape[1])
            ]
            log_probs[batch_slice] += np.log(
                np.maximum(target_probs, np.finfo(np.float32).tiny)
            )
        return log_probs


@dataclass(frozen=True)
class WindowModel:
    """A network and a ``word, n`` DataFrame of counts for OOV words seen more than once."""

    network: Network
    rare_counts: DataFrame


def train(
    docs_df: DataFrame,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
    learning_rate: float = 0.1,
) -> WindowModel:
    """Build the vocabulary from ``text``, then train on every token for ``epochs`` epochs.

    Null and blank texts are ignored, and rows are not deduplicated. The weights depend slightly on
    partitioning but are unaffected by task retries.
    """
    texts = docs_df.select("text")
    initial_model = _init_model(texts, config)
    network = initial_model.network
    for _ in range(epochs):
        broadcast_network = docs_df.sparkSession.sparkContext.broadcast(network)
        train_partition = partial(_run_adagrad_pass, broadcast_network, learning_rate)
        updates = (
            texts.mapInArrow(train_partition, "weight long, change double, tokens long")
            .groupBy("weight")
            .agg(
                (F.sum(F.col("change") * F.col("tokens")) / F.sum("tokens")).alias(
                    "change"
                )
            )
            .toArrow()
        )
        weights = network.weights.copy()
        weights[updates["weight"].to_numpy()] += updates["change"].to_numpy()
        network = replace(network, weights=weights)
    return replace(initial_model, network=network)


def score(docs_df: DataFrame, model: WindowModel) -> DataFrame:
    """Return ``doc_id, n_tokens, log_likelihood, perplexity`` for each row.

    The full ``text`` is lowercased and split on whitespace. ``log_likelihood`` is the sum of the
    tokens' natural log-probabilities, and ``perplexity`` is ``exp(-log_likelihood / n_tokens)``;
    lower means closer to the training corpus. Unseen words get a count of 1.

    A null or blank text has 0 tokens, a log-likelihood of 0 and a null perplexity. Rows are scored
    independently, even with null or duplicate IDs. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    broadcast_network = docs_df.sparkSession.sparkContext.broadcast(model.network)
    score_udf = batches.sliced_udf(
        partial(_score_texts, broadcast_network), _NETWORK_SCORES_SCHEMA
    )
    # Checkpoint to keep the row IDs stable, since a retried task could assign different ones.
    scored_df = checkpoint(
        docs_df.select("doc_id", score_udf("text").alias("scores")).select(
            "doc_id", "scores.*", F.monotonically_increasing_id().alias("row")
        )
    )
    oov_df = scored_df.select(
        "row", F.inline(F.arrays_zip("rare", "times")).alias("word", "times")
    )
    num_oov_rows = scored_df.agg(F.sum(F.size("rare"))).first()[0] or 0
    log_count = F.rint(F.log("n") / _LOG_UNIT).cast("long")
    corrections_df = (
        lookup_join(oov_df, model.rare_counts, ["word"], num_oov_rows)
        .groupBy("row")
        .agg((F.sum(F.col("times") * log_count) * _LOG_UNIT).alias("gain"))
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return scored_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("perplexity"),
    )


def compute_gradients(
    layers: list[np.ndarray], context_ids: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Return per-layer gradients of the summed negative log-likelihood of the target classes."""
    embeddings, output_weights, _ = layers
    hidden, logit_grads = _forward(layers, context_ids)
    logit_grads[targets, np.arange(len(targets))] -= 1
    hidden_grads = (output_weights.T @ logit_grads) * (hidden.T > 0)
    embedding_grads = np.zeros(embeddings.shape[::-1], embeddings.dtype)
    for unit_grads, token_grads in zip(embedding_grads, hidden_grads):
        for embedding_ids in context_ids:
            np.add.at(unit_grads, embedding_ids, token_grads)
    return [
        embedding_grads.T,
        logit_grads @ hidden,
        logit_grads.sum(axis=1, keepdims=True),
    ]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = batches.hash_words(texts, _WHITE_SPACE)
    return hashes.view(np.int64), offsets


def _score_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Score each text and list its distinct OOV words (``rare``) and their counts (``times``)."""
    windows = shared.value.windows(texts)
    text_indices = batches.offsets_to_parent_indices(windows.offsets)
    is_oov = windows.words < 0
    log_likelihoods = np.bincount(
        text_indices, shared.value.log_probabilities(windows), len(texts)
    ).astype(float)

    oov_codes, oov_hashes = pd.factorize(windows.hashes[is_oov])
    packed_keys, counts = np.unique(
        text_indices[is_oov] << 32 | oov_codes, return_counts=True
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return batches.make_struct_array(
        n_tokens=np.diff(windows.offsets),
        log_likelihood=log_likelihoods,
        rare=pa.ListArray.from_arrays(offsets, oov_hashes[packed_keys & 0xFFFFFFFF]),
        times=pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    )


def _forward(
    layers: list[np.ndarray], context_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hidden activations (tokens x units) and class probabilities (classes x tokens)."""
    embeddings, output_weights, bias = layers
    hidden = embeddings.take(context_ids[0], axis=0)
    for embedding_ids in context_ids[1:]:
        hidden += embeddings.take(embedding_ids, axis=0)
    np.maximum(hidden, 0, out=hidden)
    probs = output_weights @ hidden.T
    probs += bias
    probs -= probs.max(axis=0)
    np.exp(probs, out=probs)
    probs *= 1 / probs.sum(axis=0)
    return hidden, probs


def _batch_slices(num_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + _TOKENS_PER_STEP)
        for start in range(0, num_tokens, _TOKENS_PER_STEP)
    )


def _run_adagrad_pass(
    shared: Broadcast, learning_rate: float, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one AdaGrad pass over a partition and yield the indices and deltas of changed weights."""
    network = shared.value
    weights = network.weights.copy()
    squared_grad_sum = np.ones_like(network.weights)
    layers = network.shape.split(weights)
    num_tokens = 0
    rng = np.random.default_rng(0)
    for batch in batches.slice_batches(rows, "text"):
        _, word_ids, context_ids, _ = network.windows(batch["text"])
        num_tokens += len(word_ids)
        # Shuffle the slice's tokens so that no single text dominates a mini-batch.
        permutation = rng.permutation(len(word_ids))
        for batch_slice in _batch_slices(len(word_ids)):
            indices = permutation[batch_slice]
            layer_grads = compute_gradients(
                layers,
                context_ids.take(indices, axis=1),
                network.word_class[word_ids[indices]],
            )
            grad = np.concatenate([layer_grad.ravel() for layer_grad in layer_grads])
            squared_grad_sum += grad * grad
            weights -= learning_rate * grad / np.sqrt(squared_grad_sum)
    changed_indices = np.flatnonzero(weights != network.weights)
    deltas = (weights - network.weights)[changed_indices].astype(float)
    yield pa.record_batch(
        {
            "weight": changed_indices,
            "change": deltas,
            "tokens": np.full(len(changed_indices), num_tokens),
        }
    )


def _init_model(texts: DataFrame, config: ModelConfig) -> WindowModel:
    """Initialize an untrained model from the corpus's exact word counts."""
    counts_df = checkpoint(
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    vocab, total_tokens = _top_k_words(counts_df, config.vocabulary)
    vocab_counts = vocab["n"].to_numpy()

    # Add one token to the OOV class to reserve probability mass for unseen words.
    word_class = np.append(
        _frequency_classes(vocab_counts, config.classes - 1), config.classes - 1
    )
    class_counts = np.bincount(
        word_class,
        np.append(vocab_counts, total_tokens - vocab_counts.sum() + 1),
        config.classes,
    )
    in_class_probs = np.append(vocab_counts, 1) / class_counts[word_class]

    num_weights = sum(prod(shape) for shape in config.layers)
    weights = (
        np.random.default_rng(0).normal(0, _INIT_SCALE, num_weights).astype(np.float32)
    )
    *_, bias = config.split(weights)
    bias[:, 0] = np.log(np.maximum(class_counts, 1e-9) / class_counts.sum())
    vocab_index = pd.Index(vocab["word"].to_numpy())
    oov_counts_df = counts_df.where(
        F.col("n").between(2, int(vocab_counts.min(initial=total_tokens)))
    )
    return WindowModel(
        Network(config, vocab_index, word_class, np.log(in_class_probs), weights),
        oov_counts_df,
    )


def _top_k_words(counts_df: DataFrame, k: int) -> tuple[pa.Table, int]:
    """Return the ``k`` most frequent words and the total token count.

    A naive top-k would send ``k`` words from every partition to a single task. Instead, prefilter
    on a minimum count derived from a log-scale histogram of only a few hundred rows.
    """
    histogram_df = counts_df.groupBy(F.floor(8 * F.log2("n"))).agg(
        F.min("n"), F.count("*"), F.sum("n")
    )
    min_count = num_words = total_tokens = 0
    for _, bucket_min, bucket_words, bucket_tokens in sorted(
        histogram_df.collect(), reverse=True
    ):
        min_count = bucket_min if num_words < k else min_count
        num_words = num_words + bucket_words
        total_tokens = total_tokens + bucket_tokens
    top_words_df = (
        counts_df.where(F.col("n") >= min_count).orderBy(F.desc("n"), "word").limit(k)
    )
    return top_words_df.toArrow(), total_tokens


def _frequency_classes(counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Bin descending counts into classes, each targeting an equal share of the remaining tokens."""
    cumulative = batches.sizes_to_offsets(counts)
    class_ids = np.zeros(len(counts), np.int64)
    start = 0
    for class_id in range(num_classes):
        target_size = (cumulative[-1] - cumulative[start]) / (num_classes - class_id)
        end = np.searchsorted(cumulative, cumulative[start] + target_size)
        class_ids[start:end], start = class_id, end
    return class_ids


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(chunks: list[np.ndarray]) -> pa.RecordBatch:
        counts = pc.value_counts(pa.chunked_array(chunks, pa.int64()))
        return pa.record_batch(counts.flatten(), names=["word", "n"])

    buffer, num_buffered = [], 0
    for batch in batches.slice_batches(rows, "text"):
        buffer.append(_tokens(batch["text"])[0])
        num_buffered += len(buffer[-1])
        if num_buffered >= _TOKENS_PER_COUNT_BATCH:
            yield count_hashes(buffer)
            buffer, num_buffered = [], 0
    yield count_hashes(buffer)
