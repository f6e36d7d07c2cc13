"""Profile description lengths and detect titles from a foreign job market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.numbers import rounded_percent
from vacantia.operators import quantiles
from vacantia.operators.ordering import descending_by
from vacantia.operators.shaping import count_by, grand_total

LENGTH_METRICS = (
    "missing_descriptions",
    "mean_length",
    "median_length",
    "min_length",
    "max_length",
)
TRUNCATION_METRICS = ("at_ceiling", "below_ceiling", "pct_truncated")


def description_coverage(
    postings: DataFrame, length_limit: int = rules.MAX_DESCRIPTION_LENGTH
) -> DataFrame:
    """Compute description length (in code points) and truncation metrics in a single pass."""
    length = F.col("value")
    at_limit = quantiles.value_count(length == length_limit)
    return quantiles.compute_distribution(
        postings, [], F.length("description")
    ).summarise(
        missing_descriptions=quantiles.row_count() - quantiles.value_count(),
        mean_length=F.round(quantiles.mean()),
        median_length=quantiles.lower_median(),
        min_length=F.min(length),
        max_length=F.max(length),
        at_ceiling=at_limit,
        below_ceiling=quantiles.value_count(length < length_limit),
        pct_truncated=rounded_percent(at_limit, quantiles.row_count()),
    )


def description_length(postings: DataFrame) -> DataFrame:
    """Return the null description count and the mean, lower median, minimum and maximum length."""
    return description_coverage(postings).select(*LENGTH_METRICS)


def description_truncation(
    postings: DataFrame, length_limit: int = rules.MAX_DESCRIPTION_LENGTH
) -> DataFrame:
    """Count descriptions at and below the length limit. Both counts omit longer and null ones."""
    length = F.length("description")
    at_limit = F.count_if(length == length_limit)
    metrics = (
        at_limit,
        F.count_if(length < length_limit),
        rounded_percent(at_limit, F.count("*")),
    )
    return postings.agg(*metrics).toDF(*TRUNCATION_METRICS)


def title_pattern_count(
    postings: DataFrame, pattern: str = rules.FRENCH_TITLE_PATTERN
) -> DataFrame:
    """Count the rows whose lower-cased title matches the pattern."""
    return count_by(_matching_titles(postings, pattern), name="french_pattern_titles")


def title_pattern_locations(
    postings: DataFrame, pattern: str = rules.FRENCH_TITLE_PATTERN, n: int = 15
) -> DataFrame:
    """Return the top ``n`` location and company pairs by title matches, with the overall total."""
    counts = count_by(_matching_titles(postings, pattern), "location_name", "company")
    top_pairs = counts.orderBy(
        descending_by("postings", "location_name", "company")
    ).limit(n)
    return top_pairs.withColumn(
        "french_pattern_titles", grand_total(counts, "postings")
    )


def _matching_titles(postings: DataFrame, pattern: str) -> DataFrame:
    return postings.filter(F.lower("title").rlike(pattern))
