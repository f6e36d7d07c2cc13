"""The market report: fourteen analyses of the raw table, and the findings drawn from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.concurrency import map_concurrently
from vacantia.functions.numbers import rounded_percent
from vacantia.functions.postings import city, is_locatable
from vacantia.jobs.publishing import publish
from vacantia.operators import (
    companies,
    freshness,
    geography,
    salaries,
    volume,
    wording,
)
from vacantia.operators.shaping import constant_rows
from vacantia.scratch import checkpoint

# The analyses that are published as they come, each under its own name.
_ANALYSES = (
    volume.load_verification,
    volume.category_frequency,
    volume.page_counts,
    geography.location_granularity,
    geography.city_ranking,
    geography.location_employers,
    salaries.salary_presence,
    companies.top_companies,
    wording.title_pattern_count,
    wording.title_pattern_locations,
    freshness.posting_staleness,
)

_FINDING_SCHEMA = (
    "finding: string, numerator: bigint, denominator: bigint, definition: string"
)


def publish_market_report(postings: DataFrame, output: str) -> DataFrame:
    """Publish each analysis as a table, replacing earlier results, and return ``findings``.

    The analyses run side by side. Each reads only its own few columns, so nothing is cached.
    """

    def publish_as_it_comes(
        analysis: Callable[[DataFrame], DataFrame],
    ) -> Callable[[], DataFrame]:
        return lambda: publish(analysis(postings), output, analysis.__name__)

    steps = {
        "descriptions": lambda: _publish_descriptions(postings, output),
        "companies": lambda: _publish_concentration(postings, output),
        "cities": lambda: checkpoint(_main_city_counts(postings)),
        **{analysis.__name__: publish_as_it_comes(analysis) for analysis in _ANALYSES},
    }
    spark = postings.sparkSession
    results = dict(
        zip(steps, map_concurrently(spark, lambda step: step(), steps.values()))
    )

    # Each of these results is a single row.
    sources = (
        "load_verification",
        "posting_staleness",
        "descriptions",
        "companies",
        "cities",
    )
    rows = map_concurrently(spark, lambda name: results[name].first().asDict(), sources)
    figures = {name: value for row in rows for name, value in row.items()}
    counts = constant_rows(spark, _build_findings(figures), _FINDING_SCHEMA)
    return publish(
        counts.withColumn("pct", rounded_percent("numerator", "denominator")),
        output,
        "findings",
    )


def _publish_descriptions(postings: DataFrame, output: str) -> DataFrame:
    """Descriptions are most of the table's bytes, so both of their analyses share one pass."""
    coverage = checkpoint(wording.description_coverage(postings))
    publish(coverage.select(*wording.LENGTH_METRICS), output, "description_length")
    publish(
        coverage.select(*wording.TRUNCATION_METRICS), output, "description_truncation"
    )
    return coverage


def _publish_concentration(postings: DataFrame, output: str) -> DataFrame:
    structure = checkpoint(companies.concentration_counts(postings))
    publish(companies.concentration_shares(structure), output, "company_concentration")
    return structure


def _main_city_counts(postings: DataFrame) -> DataFrame:
    return postings.filter(is_locatable()).agg(
        F.count_if(city().isin(*rules.MAIN_CITIES)).alias("main_city_rows"),
        F.count("*").alias("locatable_rows"),
    )


def _build_findings(figures: dict[str, int]) -> list[dict]:
    def finding(name: str, part: str, whole: str, definition: str) -> dict:
        counts = {"numerator": figures[part], "denominator": figures[whole]}
        return {"finding": name, **counts, "definition": definition}

    return [
        finding(
            "with_salary",
            "with_salary",
            "total_rows",
            "Rows with a salary, of all rows.",
        ),
        finding(
            "without_company",
            "without_company",
            "total_rows",
            "Rows with no company, of all rows.",
        ),
        finding(
            "truncated",
            "at_ceiling",
            "total_rows",
            f"Descriptions of exactly {rules.MAX_DESCRIPTION_LENGTH} characters, of all rows.",
        ),
        finding(
            "older_than_30d",
            "older_than_30d",
            "total_rows",
            f"Rows published over 30 days before {rules.REPORTING_TIME}, of all rows.",
        ),
        finding(
            "madrid_barcelona",
            "main_city_rows",
            "locatable_rows",
            f"Rows in {' or '.join(rules.MAIN_CITIES)}, of those that name more than the country.",
        ),
        *(
            finding(
                f"top_{n}_companies",
                f"top_{n}_postings",
                "named_postings",
                f"Rows of the {n} largest companies, of those with a company.",
            )
            for n in companies.TOP_N_SIZES
        ),
        finding(
            "single_posting_companies",
            "companies_with_one_posting",
            "distinct_companies",
            "Companies with one row, of all companies.",
        ),
    ]
