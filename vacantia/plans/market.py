"""Job market analyses of the raw postings table: volume, location, salary, company and age."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.jobs.market_report import publish_market_report
from vacantia.operators import (
    companies,
    freshness,
    geography,
    salaries,
    volume,
    wording,
)
from vacantia.plans import sql
from vacantia.scratch import new_work_dir
from vacantia.sources.datasets import read_postings

_REPORTING_TIME = "TIMESTAMP '2026-07-06 15:20:32'"


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals used to verify a raw table load."""
    return volume.load_verification(read_postings(spark, data_dir))


LOAD_VERIFICATION_SQL = f"SELECT {sql.CONTROL_TOTALS} FROM postings"


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search category's posting count and share of the dataset."""
    return volume.category_frequency(read_postings(spark, data_dir))


CATEGORY_FREQUENCY_SQL = f"""
SELECT search_category, count(*) AS total_postings, count(DISTINCT id) AS distinct_postings,
       count(DISTINCT source_page) AS pages_retrieved,
       {sql.pct_half_up("count(*)", "sum(count(*)) OVER ()")} AS pct_of_dataset
FROM postings GROUP BY 1"""


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per extraction run, category and page."""
    return volume.page_counts(read_postings(spark, data_dir))


PAGE_COUNTS_SQL = """
SELECT extracted_at, search_category, source_page, count(*) AS postings_on_page
FROM postings GROUP BY ALL"""


def category_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot row counts by category and page to show where each category's results end."""
    return volume.page_matrix(read_postings(spark, data_dir))


PAGE_MATRIX_SQL = f"""
SELECT search_category,
       {", ".join(f"count(*) FILTER (source_page = 'p{n}') AS p{n}" for n in range(1, 6))},
       count(*) - p1 - p2 - p3 - p4 - p5 AS other_pages
FROM postings GROUP BY 1"""


def location_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by location granularity."""
    return geography.location_granularity(read_postings(spark, data_dir))


LOCATION_GRANULARITY_SQL = f"""
SELECT CASE WHEN location_name IS NULL THEN 'missing'
            WHEN location_name LIKE '%,%' THEN 'city_and_region'
            WHEN location_name = 'España' THEN 'country_level'
            ELSE 'region_or_city_only' END AS granularity,
       count(*) AS postings, {sql.pct_half_up("count(*)", "sum(count(*)) OVER ()")} AS pct
FROM postings GROUP BY 1"""


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by posting count, with their share of locatable postings."""
    return geography.city_ranking(read_postings(spark, data_dir))


CITY_RANKING_SQL = f"""
SELECT {sql.CITY} AS city, count(*) AS postings,
       {sql.pct_half_up("count(*)", "sum(count(*)) OVER ()")} AS pct_of_locatable
FROM postings WHERE location_name <> 'España' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15"""


def top_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 locations and Madrid and Barcelona's share of rows with a location."""
    return geography.top_city_share(read_postings(spark, data_dir))


TOP_CITY_SHARE_SQL = f"""
WITH top AS (
  SELECT {sql.CITY} AS city, count(*) AS postings,
         CAST(sum(count(*)) OVER () AS BIGINT) AS located_rows
  FROM postings WHERE location_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
)
SELECT *, 100e0 * sum(if(city IN ('Madrid', 'Barcelona'), postings, 0)) OVER () / located_rows
          AS pct_madrid_barcelona
FROM top"""


def coarse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent single-part location names."""
    return geography.coarse_locations(read_postings(spark, data_dir))


COARSE_LOCATIONS_SQL = """
SELECT location_name, count(*) AS postings, CAST(sum(count(*)) OVER () AS BIGINT) AS coarse_rows
FROM postings WHERE location_name NOT LIKE '%,%' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""


def location_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one employer is behind the postings in Santa Cruz de Tenerife."""
    return geography.location_employers(read_postings(spark, data_dir))


LOCATION_EMPLOYERS_SQL = """
SELECT company, count(*) AS postings FROM postings
WHERE starts_with(location_name, 'Santa Cruz de Tenerife') GROUP BY 1"""


def city_employer_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top company's share of postings in each city."""
    return geography.city_employer_dominance(read_postings(spark, data_dir))


CITY_EMPLOYER_DOMINANCE_SQL = f"""
WITH located AS (
  SELECT {sql.CITY} AS city, {sql.COMPANY_KEY} AS k FROM postings WHERE location_name <> 'España'
), cities AS (
  SELECT city, count(*) AS postings, count(DISTINCT k) AS companies FROM located GROUP BY 1
), leaders AS (
  SELECT city, k, count(*) AS n FROM located WHERE k IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY n DESC, k) = 1
)
SELECT cities.*, k AS top_company_key, coalesce(n, 0) AS top_company_postings,
       {sql.pct("coalesce(n, 0)", "postings")} AS pct_top_company
FROM cities LEFT JOIN leaders USING (city)"""


def salary_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary coverage and the mean and median plausible annual salary per category."""
    return salaries.salary_presence(read_postings(spark, data_dir))


SALARY_PRESENCE_SQL = f"""
SELECT search_category, count(*) AS total_postings, count(salary_min) AS with_salary_value,
       {sql.pct_half_up("count(salary_min)", "count(*)")} AS pct_with_salary_value,
       {sql.count_if("salary_min < 17094")} AS excluded_non_annual,
       round(avg(salary_min) {sql.ANNUAL_SALARY_FILTER}) AS mean_salary_min,
       round(quantile_disc(salary_min, 0.5) {sql.ANNUAL_SALARY_FILTER}) AS median_salary_min
FROM postings GROUP BY 1"""


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category rankings by salary coverage and by median salary."""
    return salaries.rank_agreement(read_postings(spark, data_dir))


RANK_AGREEMENT_SQL = f"""
WITH ranked AS (
  SELECT search_category, pct_with_salary_value, median_salary_min,
         CAST(rank() OVER (ORDER BY pct_with_salary_value DESC) AS INT) AS presence_rank,
         CAST(rank() OVER (ORDER BY median_salary_min DESC NULLS LAST) AS INT) AS pay_rank
  FROM ({SALARY_PRESENCE_SQL})
)
SELECT *, presence_rank = pay_rank AS same_rank,
       bool_and(presence_rank = pay_rank) OVER () AS all_agree
FROM ranked"""


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing descriptions, description lengths and truncation at the length limit."""
    return wording.description_coverage(read_postings(spark, data_dir))


DESCRIPTION_COVERAGE_SQL = f"""
SELECT count(*) - count(n) AS missing_descriptions, round(avg(n)) AS mean_length,
       quantile_disc(n, 0.5) AS median_length, min(n) AS min_length, max(n) AS max_length,
       {sql.count_if("n = 500")} AS at_ceiling, {sql.count_if("n < 500")} AS below_ceiling,
       {sql.pct_half_up("at_ceiling", "count(*)")} AS pct_truncated
FROM (SELECT CAST(length(description) AS INT) AS n FROM postings)"""


def description_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for description length."""
    return wording.description_length(read_postings(spark, data_dir))


DESCRIPTION_LENGTH_SQL = f"""
SELECT * EXCLUDE (at_ceiling, below_ceiling, pct_truncated) FROM ({DESCRIPTION_COVERAGE_SQL})"""


def description_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of descriptions truncated by the provider."""
    return wording.description_truncation(read_postings(spark, data_dir))


DESCRIPTION_TRUNCATION_SQL = f"""
SELECT at_ceiling, below_ceiling, pct_truncated FROM ({DESCRIPTION_COVERAGE_SQL})"""


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by posting count."""
    return companies.top_companies(read_postings(spark, data_dir))


TOP_COMPANIES_SQL = f"""
WITH named AS (
  SELECT *, {sql.COMPANY_KEY} AS company_key, count(*) OVER (PARTITION BY company) AS uses
  FROM postings WHERE company IS NOT NULL
), counted AS (
  SELECT company_key, first(company ORDER BY uses DESC, company) AS company,
         count(DISTINCT (search_category, id)) AS postings,
         count(DISTINCT search_category) AS categories_present
  FROM named GROUP BY 1
)
SELECT *, {sql.pct_half_up("postings", "sum(postings) OVER ()")} AS pct_of_named
FROM counted ORDER BY postings DESC, company_key LIMIT 20"""


def company_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top companies' share of postings and count single-posting companies."""
    return companies.company_concentration(read_postings(spark, data_dir))


_COMPANY_STRUCTURE = f"""
SELECT count(*) AS companies, CAST(coalesce(sum(n), 0) AS BIGINT) AS named,
       CAST(coalesce(list_sum(max(n, 2)), 0) AS BIGINT) AS top_2,
       CAST(coalesce(list_sum(max(n, 10)), 0) AS BIGINT) AS top_10,
       {sql.count_if("n = 1")} AS singles
FROM (SELECT count(*) AS n FROM postings WHERE company IS NOT NULL GROUP BY {sql.COMPANY_KEY})"""

COMPANY_CONCENTRATION_SQL = f"""
SELECT companies AS distinct_companies, named AS named_postings,
       {sql.pct_half_up("top_2", "named")} AS pct_top_2,
       {sql.pct_half_up("top_10", "named")} AS pct_top_10, singles AS companies_with_one_posting
FROM ({_COMPANY_STRUCTURE})"""


def title_pattern_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles that match French-language patterns."""
    return wording.title_pattern_count(read_postings(spark, data_dir))


_FRENCH_TITLES = r"""
FROM postings
WHERE regexp_matches(lower(title), '\b(f/h|h/f)\b|en stage|chargé|responsable de secteur')"""

TITLE_PATTERN_COUNT_SQL = f"SELECT count(*) AS french_pattern_titles {_FRENCH_TITLES}"


def title_pattern_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top location and company pairs for titles matching French-language patterns."""
    return wording.title_pattern_locations(read_postings(spark, data_dir))


TITLE_PATTERN_LOCATIONS_SQL = f"""
SELECT location_name, company, count(*) AS postings,
       ({TITLE_PATTERN_COUNT_SQL}) AS french_pattern_titles
{_FRENCH_TITLES} GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 15"""


def posting_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings older than 30, 90 and 365 days as of the reporting time."""
    return freshness.posting_staleness(read_postings(spark, data_dir))


POSTING_STALENESS_SQL = f"""
SELECT {sql.count_if(sql.older_than(30, _REPORTING_TIME))} AS older_than_30d,
       {sql.count_if(sql.older_than(90, _REPORTING_TIME))} AS older_than_90d,
       {sql.count_if(sql.older_than(365, _REPORTING_TIME))} AS older_than_1y,
       count(*) AS total, min(created) AS earliest
FROM postings"""


def relative_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings more than 90 days older than the latest posting."""
    return freshness.relative_staleness(read_postings(spark, data_dir))


RELATIVE_STALENESS_SQL = f"""
SELECT max(created) AS newest, max(created) - INTERVAL 2160 HOUR AS cutoff,
       {sql.count_if(sql.older_than(90, "latest"))} AS older_rows, count(*) AS total_rows,
       {sql.pct("older_rows", "total_rows")} AS pct_older
FROM (SELECT created, max(created) OVER () AS latest FROM postings)"""


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per publication week, including the long tail of old listings."""
    return freshness.weekly_counts(read_postings(spark, data_dir))


WEEKLY_COUNTS_SQL = f"""
SELECT {sql.utc_date_trunc("created", "week")} AS week_start, count(*) AS postings
FROM postings WHERE created IS NOT NULL GROUP BY 1"""


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all 14 market analyses and return the key findings."""
    output_dir = new_work_dir(spark, "market_report")
    return publish_market_report(read_postings(spark, data_dir), output_dir).drop(
        "definition"
    )


MARKET_REPORT_SQL = f"""
WITH structure AS ({_COMPANY_STRUCTURE}), findings (finding, numerator, denominator) AS (
  SELECT 'with_salary', count(salary_min), count(*) FROM postings
  UNION ALL SELECT 'without_company', count(*) - count(company), count(*) FROM postings
  UNION ALL SELECT 'truncated', {sql.count_if("length(description) = 500")}, count(*)
            FROM postings
  UNION ALL SELECT 'older_than_30d', older_than_30d, total FROM ({POSTING_STALENESS_SQL})
  UNION ALL SELECT 'madrid_barcelona', count(*) FILTER ({sql.CITY} IN ('Madrid', 'Barcelona')),
                   count(*) FROM postings WHERE location_name <> 'España'
  UNION ALL SELECT 'top_2_companies', top_2, named FROM structure
  UNION ALL SELECT 'top_10_companies', top_10, named FROM structure
  UNION ALL SELECT 'single_posting_companies', singles, companies FROM structure
)
SELECT *, {sql.pct_half_up("numerator", "denominator")} AS pct FROM findings"""
