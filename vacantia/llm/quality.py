"""Quality rules whose limits adapt to each language and source. Built-in functions only.

What is a normal word length or symbol rate differs between German news and English forums, so a
fixed cutoff is too strict for some and too lax for others. Here each signal is sketched per
language and source, and a document fails if it lies far outside its group's quartiles. Unlike a
cut at a percentile, this removes nothing from a clean source.

Texts are read once and never shuffled for judging; only their few numbers are.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm import quantile_sketch
from vacantia.llm.columns import null_to_empty, row_key
from vacantia.operators.shaping import constant_rows, null_safe_join, make_struct
from vacantia.operators.skew import broadcast_if_small, lookup_join
from vacantia.scratch import checkpoint, checkpoint_and_count, unique_name

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# A limit lies this many interquartile ranges beyond a quartile: Tukey's "far out" fence.
IQR_MULTIPLIER = 3.0
# A source with fewer documents of a language takes the limits of the whole language.
MIN_GROUP_SIZE = 30

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class Rule:
    """The ratio of two measures. ``least_spread`` keeps a uniform group's limits apart."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    has_lower_limit: bool = False

    @property
    def signal(self) -> Column:
        """The ratio for a measured document."""
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.12),
    Rule("short_lines", "n_lines", "n_words", 0.06),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = IQR_MULTIPLIER,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """The rows of ``measure`` with ``failed_rules`` and the verdict ``kept``.

    A document is kept if it passes the base rules and lies within all limits of its group, the
    limits included. Limits are learned from all documents that pass the base rules. A null ``lang``
    or ``source`` is a group like any other. Repeated rows count again and stay repeated, equal
    texts of a group get the same verdict, and no rows give no rows.
    """
    measured, rows = checkpoint_and_count(compute_metrics(docs))
    limits = checkpoint(
        fit_thresholds(sketch_signals(measured, rules), rules, fence, min_group)
    )
    failures = [
        F.when(~rule.signal.between(limit["low"], limit["high"]), rule.name)
        for rule, limit in ((rule, F.col("limits")[rule.name]) for rule in rules)
    ]
    return (
        lookup_join(measured, limits, ["lang", "source"], rows, "left")
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("limits")
    )


def filter_by_quality(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The unchanged rows of ``docs`` that their ``judge`` verdicts do not reject."""
    key = unique_name("key")
    rejected, count = checkpoint_and_count(
        verdicts.filter(~F.col("kept")).select(F.col("row_key").alias(key))
    )
    return docs.join(
        broadcast_if_small(rejected, count), row_key() == F.col(key), "anti"
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, row_key, lang, source``, counts over its whole text, ``base_failed``.

    Words are runs between ASCII white space, and lines count if they have a word.
    ``n_dup_lines`` are those equal to an earlier one. ``n_repeat_words`` are the words within a
    three-word window that occurs more than once. The base rules fail a text of under 50 words or
    with more than half of them repeated, so a null or empty text fails with all counts 0. Other
    columns are ignored.
    """
    text = null_to_empty("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(_CAPITAL)),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.select("doc_id", "lang", "source", "text")
        .withColumn("words", F.regexp_extract_all(text, F.lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        )
        .withColumn("windows", _sorted_ngram_hashes(words))
        .withColumn("repeats", _repeated_ngram_starts(F.col("windows")))
        .select(
            "doc_id",
            row_key().alias("row_key"),
            "lang",
            "source",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def sketch_signals(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A sketch per ``lang, source`` and rule ``name``, of the texts that pass the base rules."""
    signals = F.inline(
        F.array(*(make_struct(name=rule.name, value=rule.signal) for rule in rules))
    )
    values = measured.filter(~F.col("base_failed")).select("lang", "source", signals)
    return quantile_sketch.build_sketch(values, ["lang", "source", "name"])


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = IQR_MULTIPLIER,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Per ``lang, source`` a map ``limits`` from rule to ``low, high``.

    ``sketches`` may be the union of those of several corpora.
    """
    of_source = ["lang", "source", "name"]
    of_language = ["lang", "name"]
    merged = checkpoint(quantile_sketch.merge(sketches, of_source))
    own = quantile_sketch.estimate_quantiles(merged, of_source, _QUARTILES)
    wider = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(merged, of_language), of_language, _QUARTILES
    ).select(*of_language, F.struct(*_QUARTILES).alias("wider"))
    settings = constant_rows(
        sketches.sparkSession,
        [asdict(rule) for rule in rules],
        "name: string, least_spread: double, has_lower_limit: boolean",
    )

    chosen = F.when(F.col("n") >= min_group, F.struct(*_QUARTILES)).otherwise(
        F.col("wider")
    )
    margin = fence * F.greatest(chosen["q3"] - chosen["q1"], "least_spread")
    low = F.when(F.col("has_lower_limit"), chosen["q1"] - margin).otherwise(0.0)
    entry = F.struct("name", make_struct(low=low, high=chosen["q3"] + margin))
    return (
        null_safe_join(own, wider, of_language)
        .join(F.broadcast(settings), "name")
        .groupBy("lang", "source")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("limits"))
    )


def _sorted_ngram_hashes(words: Column) -> Column:
    """The 64-bit hash and start of every window, sorted so that equal windows are neighbours."""

    def window(first: Column, start: Column) -> Column:
        others = (words[start + ahead] for ahead in range(1, REPEAT_WINDOW))
        return make_struct(hash=F.xxhash64(first, *others), start=start)

    count = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    return F.sort_array(F.transform(F.slice(words, 1, count), window))


def _repeated_ngram_starts(windows: Column) -> Column:
    def has_twin(window: Column, at: Column) -> Column:
        before, after = (F.get(windows, at + side)["hash"] for side in (-1, 1))
        return (window["hash"] == before) | (window["hash"] == after)

    return F.sort_array(F.filter(windows, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """The words in the windows with these sorted starts: each adds what the last left out."""
    added = F.transform(
        starts,
        lambda start, at: F.least(start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(added, F.lit(0), lambda total, more: total + more)
