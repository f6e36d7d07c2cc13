"""Geographic distribution and location granularity of postings. Counts include duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.numbers import percent, rounded_percent
from vacantia.functions.postings import annual_salary, city, company_key, is_locatable
from vacantia.functions.text import trim_space
from vacantia.operators import quantiles
from vacantia.operators.ordering import first_per_key, descending_by
from vacantia.operators.shaping import count_by, grand_total
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint, checkpoint_and_count


def location_granularity(
    postings: DataFrame, country: str = rules.COUNTRY
) -> DataFrame:
    """Count rows by location granularity, which determines the denominator for city shares."""
    location = F.col("location_name")
    granularity = (
        F.when(location.isNull(), "missing")
        .when(location == country, "country_level")
        .when(location.contains(","), "city_and_region")
        .otherwise("region_or_city_only")
    )
    counts = count_by(postings, granularity.alias("granularity"))
    return counts.withColumn(
        "pct", rounded_percent("postings", grand_total(counts, "postings"))
    ).orderBy(descending_by("postings", "granularity"))


def city_ranking(
    postings: DataFrame, country: str = rules.COUNTRY, n: int = 15
) -> DataFrame:
    """Return the top ``n`` cities by row count, with their share of rows below country level."""
    counts = count_by(postings.filter(is_locatable(country)), city().alias("city"))
    top = counts.orderBy(descending_by("postings", "city")).limit(n)
    return top.withColumn(
        "pct_of_locatable", rounded_percent("postings", grand_total(counts, "postings"))
    )


def top_city_share(
    postings: DataFrame, cities: Sequence[str] = rules.MAIN_CITIES, n: int = 10
) -> DataFrame:
    """Return the top ``n`` locations and the combined share of those listed in ``cities``.

    The denominator is all rows with a location. Unlike in ``city_ranking``, this includes
    country-level rows, so the share is lower.
    """
    counts = count_by(
        postings.filter(F.isnotnull("location_name")), city().alias("city")
    )
    top = counts.orderBy(descending_by("postings", "city")).limit(n)
    city_postings = F.when(F.col("city").isin(*cities), F.col("postings")).otherwise(0)
    share_column = "_".join(["pct", *cities]).lower().replace(" ", "_")
    return top.withColumn("located_rows", grand_total(counts, "postings")).withColumn(
        share_column, percent(grand_total(top, city_postings), "located_rows")
    )


def coarse_locations(postings: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` single-part locations and the row total across all such locations."""
    counts = count_by(
        postings.filter(~F.col("location_name").contains(",")), "location_name"
    )
    top = counts.orderBy(descending_by("postings", "location_name")).limit(n)
    return top.withColumn("coarse_rows", grand_total(counts, "postings"))


def location_employers(
    postings: DataFrame, prefix: str = rules.MONITORED_LOCATION
) -> DataFrame:
    """Count rows per raw company name for locations that start with ``prefix``."""
    matching_postings = postings.filter(F.col("location_name").startswith(prefix))
    return count_by(matching_postings, "company").orderBy(
        descending_by("postings", "company")
    )


def city_employer_dominance(
    postings: DataFrame, country: str = rules.COUNTRY
) -> DataFrame:
    """Return each city's top company by posting count and its share of the city's rows."""
    counts = count_by(
        postings.filter(is_locatable(country)),
        city().alias("city"),
        company_key().alias("company_key"),
    )
    has_company = F.isnotnull("company_key")
    top_company = F.min(
        F.when(has_company, F.struct(-F.col("postings"), "company_key"))
    )
    return (
        counts.groupBy("city")
        .agg(
            F.sum("postings").alias("postings"),
            F.count("company_key").alias("companies"),
            top_company["company_key"].alias("top_company_key"),
            F.max(F.when(has_company, F.col("postings")).otherwise(0)).alias(
                "top_company_postings"
            ),
        )
        .withColumn("pct_top_company", percent("top_company_postings", "postings"))
    )


def regional_distribution(
    postings: DataFrame, country: str = rules.COUNTRY
) -> DataFrame:
    """Compute the locatable row count and median annual salary per region (null if unknown).

    The region is parsed from the text after the location's last comma. If absent, it falls back to
    the most frequent explicit region for that place, then to the place itself if it appears as a
    region in another location.
    """
    last_part = trim_space(F.substring_index("location_name", ",", -1))
    explicit_region = F.when(
        F.col("location_name").contains(","), F.nullif(last_part, F.lit(""))
    )
    locatable, row_count = checkpoint_and_count(
        postings.filter(is_locatable(country)).select(
            city().alias("place"),
            explicit_region.alias("stated"),
            annual_salary().alias("salary"),
        )
    )
    regions = lookup_join(
        locatable, _infer_regions(locatable), ["place"], row_count, "left"
    ).withColumn("region", F.coalesce("stated", "implied"))
    salaries = quantiles.compute_distribution(
        regions, ["region"], F.col("salary"), own=F.count("stated")
    )
    return salaries.summarise(
        postings=quantiles.row_count(),
        stated_postings=F.sum("own"),
        pct_of_locatable=percent(quantiles.row_count(), F.lit(row_count)),
        median_salary_min=quantiles.lower_median(),
    )


def _infer_regions(locatable: DataFrame) -> DataFrame:
    """Build a lookup from place to ``implied`` region, where one can be inferred."""
    with_region = locatable.filter(F.isnotnull("stated"))
    region_counts = checkpoint(
        count_by(with_region, "place", F.col("stated").alias("implied"))
    )
    # Map each region to itself with a zero count, so it ranks last and acts as a fallback.
    self_mappings = region_counts.select("implied", "implied", F.lit(0))
    candidates = region_counts.filter(F.col("place") != "").union(self_mappings)
    return first_per_key(
        candidates, ["place"], descending_by("postings", "implied")
    ).drop("postings")
