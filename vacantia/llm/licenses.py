"""Detect license text by diagonal voting, using only built-in Spark functions.

Each document's word n-grams are hashed and joined to the template n-grams. A hit at document
position p and template position t votes for diagonal p - t, the template's implied start offset.
An exact copy puts all its votes on one diagonal; an inserted or deleted word shifts subsequent
votes to a neighbouring one. Neighbouring diagonals are merged into a span, which is then verified
against the template.

The join is a broadcast join, so only the hits are shuffled, partitioned by document.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacantia.llm.columns import normalised_words, null_to_empty, row_key, word_count
from vacantia.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from vacantia.operators.shaping import constant_rows

NGRAM_SIZE = 4
# Only for templates shorter than NGRAM_SIZE, as longer ones contain common bigrams like "of the".
SHORT_NGRAM_SIZE = 2
# Maximum gap between merged diagonals, and so the most words that can be inserted at one position.
MAX_DRIFT = 8
# Limit the total template size because the template n-grams are broadcast.
MAX_TEMPLATE_CHARACTERS = 5_000_000

_TEMPLATE_COLUMNS = ["template", "label", "size", "width", "required", "min_coverage"]


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per verified license span.

    The output columns are ``doc_id, row_key, template, label, start, end, coverage, is_nested``.
    ``template`` is an index into ``templates``. ``start`` and ``end`` are word offsets (0-based,
    end exclusive), ignoring ASCII case and punctuation. ``coverage`` is the fraction of template
    words matched. A span is nested, i.e. only part of another license's text, if it lies within a
    wider span or one with the same bounds that matches more words. If spans tie on both bounds
    and matched words, the one with the lowest template index is not nested.

    Null or empty text yields no spans, spans from duplicate rows are reported once, and other
    columns are ignored. A template needs at least two words to match.
    """
    return _verify_spans(
        _merge_diagonals(
            _match_ngrams_by_diagonal(
                docs, _build_template_ngrams(docs.sparkSession, templates)
            )
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    base_templates: Sequence[Template] = BASE_PHRASES,
) -> DataFrame:
    """Summarise the ``find_licenses`` results for every row of ``docs``, including duplicates.

    ``n_base`` counts the spans matching ``base_templates``, ``first_word`` and ``last_word`` are
    their minimum and maximum start offsets, and ``base_labels`` lists their labels. ``labels`` also
    includes the labels of all non-nested spans, and ``score`` is the maximum coverage. Labels are
    deduplicated and sorted. Rows without spans get a count and score of 0, empty label arrays and
    null offsets.
    """
    is_base = F.col("template").isin(
        [i for i, template in enumerate(templates) if template in base_templates]
    )
    summary_df = (
        find_licenses(docs, templates)
        .groupBy("row_key")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"),
            F.collect_set(F.when(is_base | ~F.col("is_nested"), F.col("label"))).alias(
                "labels"
            ),
            F.max("coverage").alias("score"),
        )
    )
    word_counts_df = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        word_count(null_to_empty("text")).alias("n_words"),
    )
    label_cols = {
        name: F.sort_array(F.coalesce(name, F.array()))
        for name in ("base_labels", "labels")
    }
    return (
        word_counts_df.join(summary_df, "row_key", "left")
        .drop("row_key")
        .withColumns(label_cols)
        .fillna(0, ["n_base", "score"])
    )


def _explode_ngrams(tokenised_df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of size ``width``, adding a position ``at`` and a ``hash``."""
    words = F.col("words")
    pos = F.col("at")
    width = F.col("width")

    def hash_ngram(size: int) -> Column:
        return F.xxhash64(*(words[pos + offset] for offset in range(size)))

    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
    return tokenised_df.withColumn("at", F.explode(starts)).withColumn(
        "hash",
        F.when(width == NGRAM_SIZE, hash_ngram(NGRAM_SIZE)).otherwise(
            hash_ngram(SHORT_NGRAM_SIZE)
        ),
    )


def _ngram_words() -> Column:
    return F.slice("words", F.col("at") + 1, F.col("width"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters at a time."
        )
    rows = [asdict(template) | {"template": i} for i, template in enumerate(templates)]
    schema = "template: int, label: string, text: string, required: string, min_coverage: double"
    width = F.when(F.col("size") >= NGRAM_SIZE, NGRAM_SIZE).otherwise(SHORT_NGRAM_SIZE)
    tokenised_df = (
        constant_rows(spark, rows, schema)
        .withColumn("words", normalised_words(F.col("text")))
        .withColumn("required", normalised_words(F.col("required")))
        .withColumn("size", F.size("words"))
        .withColumn("width", width)
    )
    return _explode_ngrams(tokenised_df).select(
        *_TEMPLATE_COLUMNS,
        "hash",
        F.col("at").alias("template_at"),
        _ngram_words().alias("gram"),
    )


def _match_ngrams_by_diagonal(
    docs: DataFrame, template_ngrams_df: DataFrame
) -> DataFrame:
    """Collect the matching template n-grams for each document, template and diagonal."""
    tokenised_df = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        normalised_words(null_to_empty("text")).alias("words"),
    ).withColumn("width", F.explode(F.lit([SHORT_NGRAM_SIZE, NGRAM_SIZE])))
    # Compare the words to rule out hash collisions. Spark would turn a plain equality into a join
    # key, which would materialise every n-gram in the corpus.
    words_match = F.arrays_overlap(F.array(_ngram_words()), F.array("gram"))
    hits_df = (
        _explode_ngrams(tokenised_df)
        .join(F.broadcast(template_ngrams_df.drop("width")), "hash")
        .filter(words_match)
    )
    diagonal = (F.col("at") - F.col("template_at")).cast("long").alias("diagonal")
    return (
        hits_df.drop("words")
        .repartition("row_key")
        .groupBy("doc_id", "row_key", *_TEMPLATE_COLUMNS, diagonal)
        .agg(F.collect_set(F.struct("template_at", "gram")).alias("votes"))
    )


def _merge_diagonals(votes_df: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals into spans. Exact-match templates get one span per diagonal."""
    diagonal_window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    max_drift = F.when(
        F.col("min_coverage") < 1, F.least(F.lit(MAX_DRIFT), F.col("size") / 2)
    )
    continues_span = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= max_drift
    )
    template_positions = F.col("votes")["template_at"]
    return (
        votes_df.withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(diagonal_window))
        .groupBy("doc_id", "row_key", *_TEMPLATE_COLUMNS, "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min(template_positions)).alias("start"),
            F.max(
                F.col("diagonal") + F.array_max(template_positions) + F.col("width")
            ).alias("end"),
            F.flatten(F.collect_list("votes")).alias("votes"),
        )
    )


def _verify_spans(spans_df: DataFrame) -> DataFrame:
    covered_positions = F.transform(
        F.col("votes")["template_at"],
        lambda pos: F.sequence(pos, pos + F.col("width") - 1),
    )
    # Cap at the span length, since one document word cannot match two template words.
    n_matched = F.least(
        F.size(F.array_distinct(F.flatten(covered_positions))),
        F.col("end") - F.col("start"),
    )
    missing_required = F.array_except("required", F.flatten(F.col("votes")["gram"]))
    sort_keys = "start", F.desc("end"), F.desc("matched"), "template"
    preceding_window = Window.partitionBy("row_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_preceding_end = F.max("end").over(preceding_window.orderBy(*sort_keys))
    return (
        spans_df.withColumn("matched", n_matched)
        .withColumn("coverage", F.col("matched") / F.col("size"))
        .filter(
            (F.col("coverage") >= F.col("min_coverage"))
            & (F.size(missing_required) == 0)
        )
        .withColumn(
            "is_nested", F.coalesce(max_preceding_end >= F.col("end"), F.lit(False))
        )
        .select(
            "doc_id",
            "row_key",
            "template",
            "label",
            "start",
            "end",
            "coverage",
            "is_nested",
        )
    )
