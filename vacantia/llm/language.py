"""Language identification with support for multilingual documents.

Each document is modelled as a mixture: every short segment comes from one language, with a
likelihood computed from its byte n-grams. Expectation-maximisation (EM) estimates the language
proportions, and a language is selected only if it improves the log-likelihood by more than a
penalty (based on Lui, Lau and Baldwin, 2014).

Training pre-aggregates n-gram counts in each task before the shuffle. Prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm import batches
from vacantia.llm.columns import with_struct_fields
from vacantia.scratch import checkpoint, unique_name

UNDETERMINED = "und"
# The broadcast model stores one float per bucket and language, so it is at most 128 MB.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

NGRAM_SIZES = (2, 4)
SEGMENT_BYTES = 32
# Log-likelihood gain required to add another language, on top of 0.5 * log(segment count).
PENALTY = 8.0
# Interpolation weight of the pooled n-gram distribution in each language's distribution.
_SMOOTHING = 0.01
_TOLERANCE = 1e-3
_MIN_LOG_RATIO = -60.0

_LETTERS_ONLY_TABLE = batches.NORMALISATION_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
_PREDICTION_DDL = (
    "struct<lang_pred: string, score: double,"
    " languages: array<struct<lang: string, share: double>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a log-probability matrix of n-gram buckets by languages."""

    languages: list[str]
    log_probabilities: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull() & _has_letter())
    counts_df = checkpoint(
        labelled_df.select("lang", "text")
        .mapInArrow(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    lang_rows = counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    languages = sorted(row.lang for row in lang_rows)
    counts = counts_df.toArrow()

    probs = np.zeros((2**BUCKET_BITS, len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, probs)
    lang_indices = pc.index_in(counts["lang"], pa.array(languages))
    probs[counts["bucket"].to_numpy(), lang_indices.to_numpy()] = counts["n"].to_numpy()
    probs /= probs.sum(axis=0, dtype=np.float64)
    # An unseen n-gram gets the same probability in every language, regardless of training set size.
    pooled = probs.mean(axis=1, keepdims=True) + 2.0**-BUCKET_BITS
    return LanguageModel(
        languages, np.log((1 - _SMOOTHING) * probs + _SMOOTHING * pooled)
    )


def identify(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add or replace the columns ``lang_pred, score, languages``, predicted from ``text`` only.

    ``languages`` lists the selected languages by descending share of the text, with ties broken by
    ascending name. ``lang_pred`` is the top language. ``score`` is its share multiplied by its
    probability relative to the unselected languages, which is low for very short text.
    Text that is null or has no letters gets ``und``, a score of 0 and an empty list, as does all
    text if the model is empty. Each row is classified independently, using its full text.
    """
    return with_struct_fields(
        docs, _predict(docs, model, penalty), ["lang_pred", "score", "languages"]
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows for which ``identify`` predicts a language scoring at least ``min_score``.

    Rows are returned unchanged. An empty model cannot score text, so it keeps every row whose
    text contains a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction_col = unique_name("prediction")
    is_identified = (F.size(F.col(prediction_col)["languages"]) > 0) & (
        F.col(prediction_col)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_col, _predict(docs, model, PENALTY))
        .filter(is_identified)
        .drop(prediction_col)
    )


def select_languages(
    likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float = PENALTY
) -> np.ndarray:
    """Greedily select each document's languages and return their shares (0 if not selected).

    ``likelihoods`` has one row per segment and one column per language. ``segment_counts`` gives
    the number of consecutive rows in each document. Languages are added by descending share in the
    full mixture, stopping at the first whose log-likelihood gain does not exceed the penalty.
    """
    all_allowed = np.ones((len(segment_counts), likelihoods.shape[1]), bool)
    order = np.argsort(
        -fit_mixtures(likelihoods, segment_counts, all_allowed)[0],
        axis=1,
        kind="stable",
    )
    min_gain = penalty + 0.5 * np.log(segment_counts)

    shares = np.zeros(all_allowed.shape)
    best_log_lik = np.full(len(segment_counts), -np.inf)
    active = np.arange(len(segment_counts))
    for candidates in order.T:
        allowed = shares[active] > 0
        allowed[np.arange(len(active)), candidates[active]] = True
        fitted_shares, log_lik = fit_mixtures(
            likelihoods, segment_counts[active], allowed
        )
        improved = log_lik - min_gain[active] > best_log_lik[active]
        likelihoods = likelihoods[np.repeat(improved, segment_counts[active])]
        active = active[improved]
        shares[active], best_log_lik[active] = (
            fitted_shares[improved],
            log_lik[improved],
        )
        if not len(active):
            break
    return shares


def fit_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's mixture of allowed languages; return the shares and log-likelihoods.

    EM runs until each document converges, independently of the other documents in the batch.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    log_lik = np.zeros(len(segment_counts))
    active = np.arange(len(segment_counts))
    while len(active):
        counts = segment_counts[active]
        starts = batches.sizes_to_offsets(counts)[:-1]
        joint = likelihoods * np.repeat(shares[active], counts, axis=0)
        marginals = np.einsum("sl->s", joint)
        new_shares = (
            np.add.reduceat(joint / marginals[:, None], starts) / counts[:, None]
        )
        unconverged = np.abs(new_shares - shares[active]).max(axis=1) > _TOLERANCE
        shares[active], log_lik[active] = new_shares, np.add.reduceat(
            np.log(marginals), starts
        )
        likelihoods = likelihoods[np.repeat(unconverged, counts)]
        active = active[unconverged]
    return shares, log_lik


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending at each byte; return the buckets per n-gram size and text offsets."""
    data, offsets = batches.to_lowercase_bytes(texts, _LETTERS_ONLY_TABLE)
    keep_mask = data != batches.SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    offsets = batches.sizes_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    padded = np.pad(data[keep_mask], (3, 0))
    four_grams = np.ndarray(offsets[-1], ">u4", padded, strides=(1,)).astype(np.uint32)
    for prefix_length in (3, 2, 1):
        # Mask each text's leading n-grams so they exclude bytes from the previous text.
        positions = offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
        four_grams[positions] &= 256**prefix_length - 1
    multiplier = np.uint32(batches.GOLDEN_GAMMA >> 32)
    ngrams = (four_grams & (256**size - 1) for size in NGRAM_SIZES)
    return [(ngram * multiplier) >> (32 - BUCKET_BITS) for ngram in ngrams], offsets


def _count_ngrams(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for batch in batches.slice_batches(rows, "text"):
        for lang in batch["lang"].unique():
            for buckets in _ngram_buckets(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )[0]:
                np.add.at(counts_by_lang[lang.as_py()], buckets, 1)
        if len(counts_by_lang) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    for lang, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def _score_segments(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's log-likelihood per language and the number of segments per text."""
    buckets_by_size, offsets = _ngram_buckets(texts)
    segment_counts = np.maximum(np.diff(offsets) // SEGMENT_BYTES, 1)
    first_segment = batches.sizes_to_offsets(segment_counts)
    text_indices = batches.offsets_to_parent_indices(first_segment)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - first_segment[text_indices]) * SEGMENT_BYTES
    )
    bounds = np.append(starts, offsets[-1])

    scores = np.zeros((len(text_indices), len(model.languages)))
    chunk_size = max(batches.SLICE_BYTES // (SEGMENT_BYTES * len(model.languages)), 1)
    for i in range(0, len(text_indices), chunk_size):
        chunk_bounds = bounds[i : i + chunk_size + 1]
        log_probs = sum(
            model.log_probabilities.take(
                buckets[chunk_bounds[0] : chunk_bounds[-1]], axis=0
            )
            for buckets in buckets_by_size
        )
        scores[i : i + chunk_size] = np.add.reduceat(
            log_probs, chunk_bounds[:-1] - chunk_bounds[0]
        )
    # Rescale the scores because overlapping n-grams count each byte multiple times.
    return scores / sum(NGRAM_SIZES), segment_counts


def _predict(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
        _PREDICTION_DDL
    )
    if not model.languages:
        return undetermined
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    infer_udf = batches.sliced_udf(
        lambda texts: _infer(texts, broadcast_model.value, penalty), _PREDICTION_DDL
    )
    return F.when(_has_letter(), infer_udf("text")).otherwise(undetermined)


def _infer(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    scores, segment_counts = _score_segments(texts, model)
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_RATIO)
    shares = select_languages(np.exp(scores), segment_counts, penalty)

    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    doc_scores = np.add.reduceat(scores, batches.sizes_to_offsets(segment_counts)[:-1])
    doc_scores = np.take_along_axis(doc_scores, order, axis=1)
    unselected_score = np.logaddexp.reduce(
        np.where(sorted_shares > 0, -np.inf, doc_scores), axis=1
    )
    confidence = np.exp(
        doc_scores[:, 0] - np.logaddexp(doc_scores[:, 0], unselected_score)
    )

    labels = pa.array(model.languages)
    selected = sorted_shares > 0
    lang_shares = batches.make_struct_array(
        lang=labels.take(order[selected]), share=sorted_shares[selected]
    )
    return batches.make_struct_array(
        lang_pred=labels.take(order[:, 0]),
        score=np.minimum(sorted_shares[:, 0] * confidence, 1.0),
        languages=pa.ListArray.from_arrays(
            batches.sizes_to_offsets(selected.sum(axis=1)), lang_shares
        ),
    )
