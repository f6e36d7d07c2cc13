"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vacantia.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_parent_indices,
    hash_words,
)

_MAX_ARRIVALS_PER_STEP = 64


class WeightedSet(NamedTuple):
    """Sorted, distinct shingle hashes and their weights for one text."""

    hashes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets for a batch of texts, stored as flat arrays with offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, text: int) -> WeightedSet:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return WeightedSet(self.hashes[text_slice], self.weights[text_slice])

    def shares(self) -> np.ndarray:
        """Return the weights normalized to sum to 1 within each text."""
        text_indices = offsets_to_parent_indices(self.offsets)
        return self.weights / np.bincount(text_indices, self.weights)[text_indices]


def weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build weighted shingles of ``shingle_size`` consecutive words for each text.

    A shorter text with at least one word produces a single shingle. A shingle that occurs n times
    has weight 1 + ln n, so one heavily repeated word cannot dominate the similarity.
    """
    word_hashes, word_offsets = hash_words(texts)
    text_indices = offsets_to_parent_indices(word_offsets)
    words_remaining = word_offsets[text_indices + 1] - np.arange(len(word_hashes))
    padded = np.pad(word_hashes, (0, shingle_size))
    combined = word_hashes
    for shift in range(1, shingle_size):
        shifted_hashes = padded[shift : shift + len(word_hashes)] * (
            words_remaining > shift
        )
        combined = combined * GOLDEN_GAMMA + shifted_hashes
    is_complete = (
        words_remaining >= np.minimum(np.diff(word_offsets), shingle_size)[text_indices]
    )
    hashes = mix64(combined[is_complete])
    text_indices = text_indices[is_complete]

    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    first_indices = np.flatnonzero(is_first)
    weights = 1 + np.log(np.diff(first_indices, append=len(hashes)))
    return WeightedSets(
        hashes[first_indices], weights, np.searchsorted(first_indices, offsets)
    )


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard similarity of two weighted sets (Moulton and Jiang).

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i), which equals the
    standard Jaccard similarity if no shingle repeats. Sorting by x / y determines which term each
    maximum selects, so the inner sums reduce to cumulative sums.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, True, True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - np.cumsum(x)
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def prob_minhash(sets: WeightedSets, num_registers: int) -> np.ndarray:
    """Return a ProbMinHash signature of ``num_registers`` shingle hashes per set (Ertl, 2020).

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned
    to a random register. A register stores the shingle with the earliest arrival, so the collision
    probability for two sets equals their probability Jaccard similarity. A shingle is pruned once
    its arrival time exceeds that of every register in its set, usually at its first arrival. Empty
    sets get an all-zero signature.
    """
    num_sets = len(sets.offsets) - 1
    min_arrivals = np.full(num_sets * num_registers, np.inf)
    signatures = np.zeros(num_sets * num_registers, np.uint64)
    hashes = sets.hashes
    text_indices = offsets_to_parent_indices(sets.offsets)
    mean_interarrival = 1 / sets.weights
    last_arrivals = np.zeros(len(hashes))
    num_drawn = 0
    while len(hashes):
        step = min(num_drawn // 2 + 1, _MAX_ARRIVALS_PER_STEP)
        draw_indices = np.arange(num_drawn + 1, num_drawn + step + 1, dtype=np.uint64)
        random_bits = mix64(hashes + draw_indices[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40
        arrivals = (
            last_arrivals - np.cumsum(np.log(uniform), axis=0) * mean_interarrival
        )
        registers = text_indices * num_registers + (
            ((random_bits & 0xFFFFFF) * num_registers) >> 24
        ).view(np.int64)

        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        min_indices = np.nonzero(min_arrivals[registers] == arrivals)
        signatures[registers[min_indices]] = hashes[min_indices[1]]

        is_active = (
            arrivals[-1]
            < min_arrivals.reshape(num_sets, num_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[is_active]
        text_indices = text_indices[is_active]
        mean_interarrival = mean_interarrival[is_active]
        last_arrivals = arrivals[-1, is_active]
        num_drawn = num_drawn + step
    return signatures.reshape(num_sets, num_registers)
