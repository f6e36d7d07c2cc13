"""Plans that analyse the cleaned market data and audit the impact of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.jobs.staging import build_dashboard
from vacantia.operators import geography, opacity, staging_audit
from vacantia.operators.staging import stage_postings
from vacantia.plans import sql
from vacantia.plans.curated import DEDUPE_POSTINGS_SQL, STAGING_BUILD_SQL
from vacantia.plans.market import MARKET_REPORT_SQL
from vacantia.scratch import new_work_dir
from vacantia.sources import pages
from vacantia.sources.datasets import read_company_labels, read_postings, read_raw_pages


def staging_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing duplicates and test records changes the eight headline findings."""
    return staging_audit.staging_impact(read_postings(spark, data_dir))


_STAGE_FINDINGS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM ({MARKET_REPORT_SQL.replace(' postings', f' {stage}')})"
    for stage in staging_audit.STAGES
)
STAGING_IMPACT_SQL = f"""
WITH raw AS (FROM postings), deduplicated AS ({DEDUPE_POSTINGS_SQL}),
     staged AS ({STAGING_BUILD_SQL})
SELECT *, pct - max(pct) FILTER (stage = 'raw') OVER (PARTITION BY finding) AS shift_points
FROM (SELECT * REPLACE ({sql.pct("numerator", "denominator")} AS pct) FROM ({_STAGE_FINDINGS}))"""


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested record's staging outcome and, for duplicates, the first occurrence."""
    page_files = pages.filter_page_files(read_raw_pages(spark, data_dir))
    return staging_audit.record_lineage(pages.validate_pages(page_files))


RECORD_LINEAGE_SQL = f"""{sql.WITH_RECORDS}, checked AS (
  SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
                 WHEN created_text IS NOT NULL AND created IS NULL THEN 'bad_created'
                 WHEN search_category NOT IN {sql.SCOPE_CATEGORIES_SQL} THEN 'out_of_scope' END AS fault
  FROM flat
)
SELECT file_path, result_pos, id,
       coalesce(fault, CASE WHEN row_number() OVER same_id > 1 THEN 'duplicate'
                            WHEN {sql.IS_TEST_RECORD} THEN 'test_record'
                            WHEN salary_min < 17094 THEN 'staged_pay_withheld'
                            ELSE 'staged' END) AS outcome,
       if(fault IS NULL, first(file_path) OVER same_id, NULL) AS first_file_path,
       if(fault IS NULL, first(result_pos) OVER same_id, NULL) AS first_result_pos
FROM checked WINDOW same_id AS (
  PARTITION BY id, fault ORDER BY extracted_at, search_category, page_number, result_pos)"""


def dashboard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of cleaned postings by category, month and city, including all subtotals."""
    return build_dashboard(
        read_postings(spark, data_dir), new_work_dir(spark, "dashboard")
    )


DASHBOARD_MART_SQL = f"""
SELECT grouping(search_category) = 0 AS by_category, grouping(month_start) = 0 AS by_month,
       grouping(city) = 0 AS by_city, search_category, month_start, city, count(*) AS postings,
       count(DISTINCT company_key) AS companies, count(salary_min) AS with_salary_value,
       quantile_disc(annual_salary_min, 0.5) AS median_salary_min,
       {sql.count_if(sql.older_than(30, "extracted_at"))} AS older_than_30d
FROM (SELECT *, {sql.utc_date_trunc("created", "month")} AS month_start,
             if(location_name <> 'España', {sql.CITY}, NULL) AS city FROM ({STAGING_BUILD_SQL}))
GROUP BY CUBE (search_category, month_start, city) HAVING count(*) > 0"""


def salary_opacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of postings without a salary for agencies and employers."""
    postings = read_postings(spark, data_dir)
    labels = read_company_labels(spark, data_dir)
    return opacity.salary_opacity_trend(postings, labels)


SALARY_OPACITY_TREND_SQL = f"""
WITH kept AS (
  SELECT *, {sql.utc_date_trunc("extracted_at", "month")} AS month_start,
         {sql.COMPANY_KEY} AS company_key
  FROM postings WHERE NOT {sql.IS_TEST_RECORD}
  QUALIFY row_number() OVER (PARTITION BY month_start, search_category, id
                             ORDER BY extracted_at, {sql.PAGE_NUMBER}, salary_min, company) = 1
), verdicts AS (
  SELECT {sql.COMPANY_KEY} AS company_key, avg(CAST(is_intermediary AS INT)) AS agency
  FROM company_labels GROUP BY 1
), shares AS (
  SELECT month_start, search_category,
         CASE WHEN coalesce(company_key, '') = '' THEN 'unnamed' WHEN agency = 1 THEN 'intermediary'
              WHEN agency = 0 THEN 'employer' ELSE 'undecided' END AS advertiser_type,
         count(*) AS postings, count(*) - count(salary_min) AS without_salary,
         {sql.pct("without_salary", "count(*)")} AS pct_without_salary
  FROM kept LEFT JOIN verdicts USING (company_key) GROUP BY 1, 2, 3
)
SELECT own.*, own.pct_without_salary - employers.pct_without_salary AS gap_points,
       own.pct_without_salary - earlier.pct_without_salary AS change_points
FROM shares AS own
LEFT JOIN shares AS employers
  ON (employers.month_start, employers.search_category, employers.advertiser_type)
   = (own.month_start, own.search_category, 'employer')
LEFT JOIN shares AS earlier
  ON (earlier.search_category, earlier.advertiser_type) = (own.search_category, own.advertiser_type)
 AND earlier.month_start + INTERVAL 1 MONTH = own.month_start"""


def regional_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cleaned demand and pay by region, inferring the region for city-only postings."""
    return geography.regional_distribution(
        stage_postings(read_postings(spark, data_dir))
    )


REGIONAL_DISTRIBUTION_SQL = f"""
WITH placed AS (
  SELECT salary_min, {sql.CITY} AS place, if(contains(location_name, ','),
         nullif({sql.trim_whitespace("string_split(location_name, ',')[-1]")}, ''), NULL) AS stated
  FROM ({STAGING_BUILD_SQL}) WHERE location_name <> 'España'
), usual AS (
  SELECT place, stated AS usual FROM placed WHERE place <> '' AND stated IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, stated) = 1
)
SELECT coalesce(stated, usual, if(place IN (SELECT stated FROM placed), place, NULL)) AS region,
       count(*) AS postings, count(stated) AS stated_postings,
       {sql.pct("count(*)", "sum(count(*)) OVER ()")} AS pct_of_locatable,
       quantile_disc(salary_min, 0.5) {sql.ANNUAL_SALARY_FILTER} AS median_salary_min
FROM placed LEFT JOIN usual USING (place) GROUP BY 1"""
