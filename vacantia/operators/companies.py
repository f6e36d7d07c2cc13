"""Company rankings, market concentration and data quality checks for company names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.numbers import rounded_percent
from vacantia.functions.postings import city, company_key
from vacantia.functions.text import alphanumeric_key
from vacantia.operators.ordering import descending_by
from vacantia.operators.quantiles import sum_or_zero
from vacantia.operators.shaping import count_by, grand_total
from vacantia.scratch import checkpoint

# Market concentration is reported as the share of the top N advertisers, for each N listed here.
TOP_N_SIZES = (2, 10)


def spelling_counts(postings: DataFrame) -> DataFrame:
    """Count the rows for each raw company name."""
    return count_by(postings.filter(F.isnotnull("company")), "company")


def most_frequent_spelling() -> Column:
    """Aggregate ``spelling_counts`` to the most frequent name, breaking ties lexicographically."""
    return F.min(
        F.when(F.isnotnull("company"), F.struct(-F.col("postings"), "company"))
    )["company"]


def top_companies(postings: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` companies by posting count, each with its most frequent spelling.

    Names that differ only in case or surrounding whitespace are merged. Each id is counted once
    per category.
    """
    named_postings = postings.filter(F.isnotnull("company")).withColumn(
        "company_key", company_key()
    )
    key = ["company_key"]
    posting_key = ["search_category", "id"]
    # A single pass yields one row per posting (with a null company) and one row per spelling.
    grouped = named_postings.groupingSets(
        [key + posting_key, [*key, "company"]], *key, *posting_key, "company"
    ).count()
    is_posting = F.isnull("company")
    counts = checkpoint(
        grouped.groupBy(*key, "search_category", "company")
        .agg(F.sum(F.when(is_posting, 1).otherwise(F.col("count"))).alias("postings"))
        .groupBy(key)
        .agg(
            most_frequent_spelling().alias("company"),
            F.sum(F.when(is_posting, F.col("postings"))).alias("postings"),
            F.count_if(is_posting).alias("categories_present"),
        )
    )
    top = counts.orderBy(descending_by("postings", "company_key")).limit(n)
    return top.withColumn(
        "pct_of_named", rounded_percent("postings", grand_total(counts, "postings"))
    )


def concentration_counts(
    postings: DataFrame, tops: Sequence[int] = TOP_N_SIZES
) -> DataFrame:
    """Compute the raw counts for ``company_concentration``, including ``top_<n>_postings``."""
    counts = count_by(postings.filter(F.isnotnull("company")), company_key())
    top_counts = counts.select("postings").orderBy(F.desc("postings")).limit(max(tops))
    sorted_counts = top_counts.agg(
        F.sort_array(F.collect_list("postings"), asc=False)
    ).scalar()
    top_n_totals = {
        f"top_{n}_postings": F.aggregate(
            F.slice("sizes", 1, n), F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        for n in tops
    }
    summary = counts.agg(
        F.count("*").alias("distinct_companies"),
        sum_or_zero("postings").alias("named_postings"),
        F.count_if(F.col("postings") == 1).alias("companies_with_one_posting"),
    )
    return (
        summary.withColumn("sizes", sorted_counts)
        .withColumns(top_n_totals)
        .drop("sizes")
    )


def concentration_shares(
    counts: DataFrame, tops: Sequence[int] = TOP_N_SIZES
) -> DataFrame:
    """Convert the ``concentration_counts`` row to the percentages of ``company_concentration``."""
    return counts.select(
        "distinct_companies",
        "named_postings",
        *(
            rounded_percent(f"top_{n}_postings", "named_postings").alias(f"pct_top_{n}")
            for n in tops
        ),
        "companies_with_one_posting",
    )


def company_concentration(
    postings: DataFrame, tops: Sequence[int] = TOP_N_SIZES
) -> DataFrame:
    """Compute the largest companies' share of rows and the number of single-row companies.

    Unlike ``top_companies``, this does not deduplicate posting ids.
    """
    return concentration_shares(concentration_counts(postings, tops), tops)


def spelling_variants(df: DataFrame, column: str = "company") -> DataFrame:
    """Find names with multiple spellings that share an alphanumeric key (a-z and digits)."""
    return (
        count_by(df.filter(F.isnotnull(column)), column)
        .groupBy(alphanumeric_key(column).alias("variant_key"))
        .agg(
            F.count("*").alias("spelling_count"),
            F.sort_array(F.collect_list(column)).alias("spellings"),
            F.sum("postings").alias("postings"),
        )
        .filter(F.col("spelling_count") > 1)
    )


def non_company_values(postings: DataFrame) -> DataFrame:
    """Find company names that are actually locations by matching against the table's cities."""
    cities = postings.select(F.lower(city()).alias("place")).distinct()
    return (
        spelling_counts(postings)
        .withColumn("place", F.nullif(company_key(), F.lit("")))
        .join(cities, "place")
        .select("company", "place", "postings")
    )
