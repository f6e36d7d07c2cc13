"""Detects and redacts PII using weak supervision. Executors run only built-in Spark functions.

1. Regexes generate candidate spans, and the labelers in ``pii_labelers`` vote on each.
2. Spark counts the candidates across the corpus by their combination of votes and features.
3. From these counts, expectation-maximisation estimates each labeler's reliability, and the
   resulting soft labels train a logistic span classifier.
4. The classifier scores every candidate as a column expression.

Detection scans the texts once and shuffles only the candidates, partitioned by document.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.llm import pii_labelers, weak_supervision
from vacantia.llm.columns import null_to_empty, row_key
from vacantia.llm.pii_labelers import PII_TYPES
from vacantia.operators.shaping import make_struct
from vacantia.scratch import checkpoint, unique_name

MIN_PROBABILITY = 0.5
_CONTEXT_CHARACTERS = 40
# Vote weights are barely regularised, so the classifier follows the votes even on a tiny corpus.
_VOTE_PENALTY, _OTHER_PENALTY = 1e-3, 1.0


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from ``generate_candidate_spans`` is PII."""
        logit = sum(
            self.weights[name] * value for name, value in _build_features().items()
        )
        return 1 / (1 + F.exp(-logit))


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add a ``pii_spans`` column to the documents, replacing it if it already exists.

    Each span has ``kind``, ``start`` and ``end`` in code points (zero-based, end exclusive), the
    equivalent byte offsets, the classifier's ``probability``, and ``is_base``: whether it passes
    strict validation for its PII type. Base spans are always kept. Any other span is kept if it has
    a positive vote, its probability exceeds ``min_probability`` and it is not contained in another
    accepted span. Spans are sorted by start, then by the order of ``PII_TYPES``. If ``model`` is
    omitted, one is trained on these documents.

    Null or empty text has no spans. Each row gets the spans of its own full text, even if its
    ``doc_id`` is null or duplicated. Empty input produces empty output.
    """
    return _with_spans(docs, "pii_spans", model, min_probability)


def redact(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a tag such as ``[EMAIL]``.

    Overlapping spans are removed in full and replaced with the first span's tag. Texts without
    spans, including nulls, and all other columns are unchanged.
    """
    spans_col = unique_name("spans")
    masked = F.when(F.size(spans_col) > 0, _mask_spans(F.col(spans_col))).otherwise(
        F.col("text")
    )
    return (
        _with_spans(docs, spans_col, model, min_probability)
        .withColumn("text", masked)
        .drop(spans_col)
    )


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span of each distinct ``row_key``, with votes and features."""
    gap_before = F.col("gaps")[F.col("number")]
    gap_after = F.col("gaps")[F.col("number") + 1]
    matches = (
        docs.select(row_key().alias("row_key"), _valid_text().alias("text"))
        .select("row_key", F.inline(F.array(*map(_matches_and_gaps, PII_TYPES))))
        .select("*", F.posexplode("values").alias("number", "value"))
        .select(
            "row_key",
            "kind",
            "number",
            "value",
            (F.length(gap_before) + F.length("value")).alias("advance"),
            (F.octet_length(gap_before) + F.octet_length("value")).alias(
                "byte_advance"
            ),
            F.right(gap_before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gap_after, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .repartition("row_key")
        .distinct()
    )
    # Spark returns regex matches without their offsets, so derive those from running sums of lengths.
    running_window = Window.partitionBy("row_key", "kind").orderBy("number")
    matches_with_offsets = matches.withColumns(
        {
            "end": F.sum("advance").over(running_window),
            "byte_end": F.sum("byte_advance").over(running_window),
        }
    )
    features = pii_labelers.labeler_votes() | pii_labelers.candidate_features()
    return matches_with_offsets.select(
        "row_key",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        (F.col("byte_end") - F.octet_length("value")).alias("byte_start"),
        "byte_end",
        F.coalesce(pii_labelers.passes_validation(), F.lit(False)).alias("is_base"),
        *(feature.cast("int").alias(name) for name, feature in features.items()),
    )


def train(candidates: DataFrame) -> SpanModel:
    """Fit the label model and the classifier on all candidate spans.

    Collects one count per combination of PII type, five votes and four features (at most 34,992).
    """
    features = _build_features()
    labelers = list(pii_labelers.labeler_votes())
    pattern_counts = candidates.groupBy(
        *(value.alias(name) for name, value in features.items())
    ).count()
    count_table = np.array(sorted(pattern_counts.collect()), float).reshape(
        -1, len(features) + 1
    )
    feature_matrix = count_table[:, :-1]
    counts = count_table[:, -1]
    is_vote = np.isin(list(features), labelers)

    reliabilities = weak_supervision.estimate_reliabilities(
        feature_matrix[:, is_vote], counts
    )
    soft_labels = weak_supervision.posterior(feature_matrix[:, is_vote], reliabilities)
    penalties = np.where(is_vote, _VOTE_PENALTY, _OTHER_PENALTY)
    weights = weak_supervision.fit_logistic(
        feature_matrix, soft_labels, counts, penalties
    )
    return SpanModel(
        dict(zip(labelers, reliabilities.tolist())),
        dict(zip(features, weights.tolist())),
    )


def _build_features() -> dict[str, Column]:
    features = {
        name: F.col(name)
        for name in pii_labelers.labeler_votes() | pii_labelers.candidate_features()
    }
    type_indicators = {
        f"is_{kind.name}": (F.col("kind") == kind.name).cast("int")
        for kind in PII_TYPES
    }
    return features | type_indicators


def _valid_text() -> Column:
    return F.make_valid_utf8(null_to_empty("text"))


def _matches_and_gaps(kind: pii_labelers.PiiType) -> Column:
    text = F.col("text")
    matches = make_struct(
        kind=kind.name,
        values=F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        gaps=F.split(text, kind.pattern),
    )
    return F.when(text.rlike(kind.needs) & text.rlike(kind.pattern), matches)


def _with_spans(
    docs: DataFrame, output_col: str, model: SpanModel | None, min_probability: float
) -> DataFrame:
    candidates = checkpoint(generate_candidate_spans(docs))
    scored = candidates.withColumn(
        "probability", (model or train(candidates)).probability()
    )
    is_likely_pii = (F.col("probability") > min_probability) & (
        F.greatest(*pii_labelers.labeler_votes()) > 0
    )
    accepted = scored.filter(F.col("is_base") | is_likely_pii)

    join_key = unique_name("key")
    spans_col = unique_name("found")
    return (
        docs.withColumn(join_key, row_key())
        .join(
            _collect_sorted_spans(accepted).toDF(join_key, spans_col), join_key, "left"
        )
        .withColumn(output_col, F.coalesce(spans_col, F.array()))
        .drop(join_key, spans_col)
    )


def _collect_sorted_spans(spans: DataFrame) -> DataFrame:
    """Collect sorted spans per ``row_key``, adding ``byte_reach``, the running max of ``byte_end``."""
    doc_window = Window.partitionBy("row_key")
    type_rank = F.array_position(
        F.lit([kind.name for kind in PII_TYPES]), F.col("kind")
    )
    containment_window = doc_window.orderBy(
        "start", F.desc("end"), F.desc("is_base"), "rank"
    )
    max_previous_end = F.max("end").over(
        containment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fields = ["kind", "start", "end", "byte_start", "byte_end", "byte_reach"]
    sortable_span = F.struct(
        "start", "rank", F.struct(*fields, "probability", "is_base").alias("span")
    )
    return (
        spans.withColumn("rank", type_rank)
        .withColumn(
            "is_inside", F.coalesce(max_previous_end >= F.col("end"), F.lit(False))
        )
        .filter(F.col("is_base") | ~F.col("is_inside"))
        .withColumn(
            "byte_reach", F.max("byte_end").over(doc_window.orderBy("start", "rank"))
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"])
    )


def _mask_spans(spans: Column) -> Column:
    """Replace spans with tags by byte offset; code point offsets would rescan the text per span."""
    text_bytes = _valid_text().cast("binary")

    def mask_segment(source: Column, span: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(spans, index - 1)["byte_reach"], F.lit(0))
        gap = F.substring(
            source, previous_end + 1, span["byte_start"] - previous_end
        ).cast("string")
        tagged = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["byte_start"] >= previous_end, tagged)

    def mask_text(source: Column) -> Column:
        segments = F.transform(
            spans, lambda span, index: mask_segment(source, span, index)
        )
        suffix = F.substring(
            source, F.element_at(spans, -1)["byte_reach"] + 1, F.length(source)
        )
        return F.concat(F.array_join(segments, ""), suffix.cast("string"))

    # Bind the bytes to a lambda variable via a one-element array to avoid reconverting them per span.
    return F.transform(F.array(text_bytes), mask_text)[0]
