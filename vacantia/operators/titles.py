"""Map Spanish, English and French job titles to standard roles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.numbers import rounded_percent
from vacantia.functions.postings import annual_salary
from vacantia.functions.text import fold
from vacantia.operators.mentions import with_mentions
from vacantia.operators.ordering import descending_by
from vacantia.operators.salaries import salary_levels
from vacantia.operators.shaping import constant_rows
from vacantia.operators.skew import lookup_join
from vacantia.operators.staging import dedupe_postings, drop_test_records
from vacantia.role_lexicon import (
    FIELDS,
    FIXED_ROLES,
    STOP_WORDS,
    OCCUPATIONS,
    SENIORITY_WORDS,
)
from vacantia.scratch import checkpoint_and_count

Lexicon = Mapping[str, Sequence[str]]

UNCLASSIFIED = "unclassified"

# Noise to strip from a normalised title: gender markers such as h/f and m/f/d, optional suffixes
# such as /a and (e), and advertiser reference numbers.
_NOISE = r"[hfm](/[hfmdx])+\b|(?<=\p{L})(/[aoe]s?\b|\([aoe]\))|\bref\W*\d+"

# Gender and plural suffixes removed during stemming.
_INFLECTION = r"(?<=\p{L}{3})[aeo]+s?\b"

# French feminine suffixes that change more than the last vowel, mapped to their masculine forms.
_FRENCH_FEMININE = {"euse": "eur", "trice": "teur", "ienne": "ien", "elle": "el"}


def with_roles(
    frame: DataFrame,
    occupations: Lexicon = OCCUPATIONS,
    fields: Lexicon = FIELDS,
    fixed_roles: Lexicon = FIXED_ROLES,
) -> DataFrame:
    """Add ``clean_title``, ``role`` and ``seniority`` columns derived from ``title``.

    The role is the first occupation or fixed role matched in the title. An occupation is prefixed
    with the first matched field, so their relative order does not matter and a trailing sector
    does not override the field. Titles with no matching job are ``unclassified``.
    """
    cleaned = frame.withColumn("clean_title", clean_title("title"))
    matched = (
        cleaned.withColumn("_stems", _stem_words(F.col("clean_title")))
        .transform(_with_first_match, "_job", {**occupations, **fixed_roles})
        .transform(_with_first_match, "_field", fields)
    )
    job = F.col("_job")
    role = F.when(job.isin(*occupations), F.concat_ws(" ", "_field", job)).otherwise(
        job
    )
    seniority_matches = [
        F.when(F.col("clean_title").rlike(_whole_word_pattern(words)), level)
        for level, words in SENIORITY_WORDS.items()
    ]
    return matched.select(
        *cleaned.columns,
        F.coalesce(role, F.lit(UNCLASSIFIED)).alias("role"),
        F.coalesce(*seniority_matches, F.lit("unstated")).alias("seniority"),
    )


def clean_title(title: Column | str) -> Column:
    """Normalise a title to words separated by single spaces, removing noise and stop words."""
    text = F.regexp_replace(fold(title), _NOISE, "")
    return F.trim(
        F.regexp_replace(text, rf"(?:\P{{L}}|{_whole_word_pattern(STOP_WORDS)})++", " ")
    )


def title_normalisation(postings: DataFrame) -> DataFrame:
    """Return each title's standard role, seniority, posting count and annual salary statistics.

    Postings are deduplicated and counted under their first title. Test records are excluded.
    """
    titles = (
        _clean_postings(postings)
        .groupBy("title")
        .agg(
            F.count("*").alias("postings"),
            F.count(annual_salary()).alias("with_annual_salary"),
            F.avg(annual_salary()).alias("mean_annual_salary"),
        )
    )
    return with_roles(titles)


def role_market(postings: DataFrame) -> DataFrame:
    """Summarise demand and annual pay by role and seniority across languages, largest first."""
    cleaned, row_count = checkpoint_and_count(
        _clean_postings(postings).select("title", "salary_min")
    )
    roles = with_roles(cleaned.select("title").distinct())
    return (
        salary_levels(
            lookup_join(cleaned, roles, ["title"], row_count), "role", "seniority"
        )
        .select(
            "role",
            "seniority",
            F.col("total_postings").alias("postings"),
            rounded_percent("with_salary_value", "total_postings").alias(
                "pct_with_salary"
            ),
            F.round("mean_salary_min").alias("mean_annual_salary"),
            F.col("median_salary_min").alias("median_annual_salary"),
        )
        .orderBy(descending_by("postings", "role", "seniority"))
    )


def _clean_postings(postings: DataFrame) -> DataFrame:
    required_cols = [
        "id",
        "extracted_at",
        "search_category",
        "source_page",
        "title",
        "salary_min",
    ]
    return drop_test_records(dedupe_postings(postings.select(required_cols)))


def _with_first_match(frame: DataFrame, column: str, lexicon: Lexicon) -> DataFrame:
    """Add the English name of the first lexicon match in ``_stems``; ties go to the longest."""
    entries = [
        {"phrase": phrase, "name": name}
        for name, translations in lexicon.items()
        for phrase in (name, *translations)
    ]
    phrases = constant_rows(frame.sparkSession, entries, "phrase: string, name: string")
    stems = _stem_words(clean_title("phrase"))
    vocabulary = phrases.select(stems, F.concat_ws("=", stems, "name"))

    def build_sort_key(label: Column) -> Column:
        phrase, name = (F.substring_index(label, "=", side) for side in (1, -1))
        position = F.position(
            F.format_string(" %s ", phrase), F.format_string(" %s ", "_stems")
        )
        return F.struct(position, -F.length(phrase), name.alias("name"))

    matched = with_mentions(frame, vocabulary, {column: "_stems"})
    return matched.withColumn(
        column, F.array_min(F.transform(column, build_sort_key))["name"]
    )


def _stem_words(words: Column) -> Column:
    for feminine, masculine in _FRENCH_FEMININE.items():
        words = F.regexp_replace(words, rf"{feminine}s?\b", masculine)
    return F.regexp_replace(words, _INFLECTION, "")


def _whole_word_pattern(words: Sequence[str]) -> str:
    return rf"\b(?:{'|'.join(words)})\b"
