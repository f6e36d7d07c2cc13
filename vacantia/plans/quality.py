"""Data quality checks on the raw table: duplicates, consistency, company names and salaries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import companies, duplicates, entities, quality, salary_checks
from vacantia.plans import sql
from vacantia.schema import POSTING_FIELDS, TEXT
from vacantia.sources.datasets import read_postings


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count, denominator and failure rate for each of the 12 checks."""
    return quality.quality_report(read_postings(spark, data_dir))


QUALITY_REPORT_SQL = f"""
WITH verdicts AS (
  SELECT salary_min, company IS NULL AS missing_company, salary_min IS NULL AS missing_salary,
         latitude IS NULL AS missing_coordinates,
         length(description) = 500 AS truncated_description,
         row_number() OVER (PARTITION BY extracted_at, id) > 1 AS repeated_id,
         category_tag IS DISTINCT FROM search_category AS category_mismatch,
         location_name = 'España' AS country_only, {sql.IS_TEST_RECORD} AS test_record,
         {sql.older_than(90, "extracted_at")} AS stale, salary_min < 17094 AS below_floor,
         salary_min > 150000 AS high_salary, salary_min > salary_max AS inverted_range
  FROM postings
)
SELECT check_name, {sql.count_if("fails")} AS failing,
       if(check_name IN ('below_floor', 'high_salary', 'inverted_range'),
          count(salary_min), count(*)) AS denominator,
       {sql.pct("failing", "denominator")} AS pct_failing
FROM verdicts UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE salary_min)))
GROUP BY 1"""


def category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose provider category differs from the search category."""
    return quality.column_mismatch(read_postings(spark, data_dir))


COLUMN_MISMATCH_SQL = f"""
SELECT count(*) - {sql.count_if("category_tag = search_category")} AS mismatched_rows,
       count(*) AS total_rows
FROM postings"""


def inverted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows where `salary_min` exceeds `salary_max`."""
    return quality.inverted_range(read_postings(spark, data_dir))


INVERTED_RANGE_SQL = f"""
SELECT {sql.count_if("salary_min > salary_max")} AS inverted_rows,
       count(salary_min + salary_max) AS bounded_rows
FROM postings"""


def paired_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether paired columns (salary bounds, coordinates) are populated together."""
    return quality.paired_presence(read_postings(spark, data_dir))


PAIRED_PRESENCE_SQL = """
SELECT pair_name, count(a + b) AS both_present, count(a) - both_present AS first_only,
       count(b) - both_present AS second_only, count(*) - count(coalesce(a, b)) AS neither_present
FROM (SELECT 'salary', salary_min, salary_max FROM postings
      UNION ALL SELECT 'coordinates', latitude, longitude FROM postings) AS pairs (pair_name, a, b)
GROUP BY 1"""


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are constant or all null within an extraction run."""
    return quality.constant_columns(read_postings(spark, data_dir))


CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"""
SELECT extracted_at, '{name}' AS column_name,
       if(count({name}) = 0, 'all_null', 'constant') AS verdict,
       {f"any_value({name})" if data_type == TEXT else "NULL"} AS constant_text,
       count(*) AS run_rows
FROM postings GROUP BY 1 HAVING count(DISTINCT [{name}]) = 1"""
    for name, data_type, *_ in POSTING_FIELDS
    if name != "extracted_at"
)


def duplicate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-category and within-category duplicate IDs per extraction run."""
    return duplicates.duplicate_classes(read_postings(spark, data_dir))


_IDS_PER_RUN = """
(SELECT extracted_at, id, count(*) AS n, list_sort(list(DISTINCT search_category)) AS categories
 FROM postings GROUP BY ALL)"""

DUPLICATE_CLASSES_SQL = f"""
SELECT extracted_at, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_ids,
       total_rows - distinct_ids AS surplus_rows,
       {sql.count_if("len(categories) > 1")} AS cross_category_ids,
       {sql.count_if("n > 1 AND len(categories) = 1")} AS single_category_ids
FROM {_IDS_PER_RUN} GROUP BY 1"""


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings shared by each combination of categories."""
    return duplicates.category_overlap(read_postings(spark, data_dir))


CATEGORY_OVERLAP_SQL = f"""
SELECT array_to_string(categories, ' + ') AS combination, count(*) AS overlap_count,
       count(DISTINCT id) AS distinct_ids
FROM {_IDS_PER_RUN} WHERE len(categories) > 1 GROUP BY 1"""


def pagination_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with duplicates caused by unstable pagination."""
    return duplicates.pagination_overlap(read_postings(spark, data_dir))


PAGINATION_OVERLAP_SQL = f"""
SELECT search_category, source_page, count(*) AS postings
FROM postings JOIN {_IDS_PER_RUN} USING (extracted_at, id)
WHERE n > 1 AND len(categories) = 1 GROUP BY ALL"""


def duplicate_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether rows sharing an ID within a run are identical, ignoring the source page."""
    return duplicates.duplicate_identity(read_postings(spark, data_dir))


DUPLICATE_IDENTITY_SQL = """
SELECT extracted_at, id, CAST(sum(n) AS BIGINT) AS occurrences, count(*) = 1 AS identical
FROM (SELECT * EXCLUDE source_page, count(*) AS n FROM postings GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) > 1"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company names with multiple spellings."""
    return companies.spelling_variants(read_postings(spark, data_dir))


SPELLING_VARIANTS_SQL = """
SELECT regexp_replace(lower(company), '[^a-z0-9]', '', 'g') AS variant_key,
       count(DISTINCT company) AS spelling_count, list_sort(list(DISTINCT company)) AS spellings,
       count(*) AS postings
FROM postings WHERE company IS NOT NULL GROUP BY 1 HAVING spelling_count > 1"""


def company_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company names into entities by transitively matching name variants."""
    return entities.company_entities(read_postings(spark, data_dir))


def non_company_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company values that are actually location names."""
    return companies.non_company_values(read_postings(spark, data_dir))


NON_COMPANY_VALUES_SQL = f"""
SELECT company, place, count(*) AS postings
FROM (SELECT company, {sql.COMPANY_KEY} AS place FROM postings)
WHERE place <> '' AND place IN (SELECT lower({sql.CITY}) FROM postings) GROUP BY ALL"""


def salary_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with implausibly low or high salaries."""
    return salary_checks.salary_review_rows(read_postings(spark, data_dir))


SALARY_REVIEW_ROWS_SQL = f"""
SELECT if(salary_min < 12000, 'low', 'high') AS tail, id, extracted_at, title, company, salary_min,
       salary_max, {sql.round_half_even("salary_max / nullif(salary_min, 0)", 2)} AS min_max_ratio,
       redirect_url
FROM postings WHERE salary_min NOT BETWEEN 12000 AND 150000"""


def low_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose low salary suggests an hourly, daily or monthly rate."""
    return salary_checks.low_salary_rows(read_postings(spark, data_dir))


LOW_SALARY_ROWS_SQL = (
    f"SELECT * EXCLUDE tail FROM ({SALARY_REVIEW_ROWS_SQL}) WHERE tail = 'low'"
)


def high_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with implausibly high salaries."""
    return salary_checks.high_salary_rows(read_postings(spark, data_dir))


HIGH_SALARY_ROWS_SQL = (
    f"SELECT * EXCLUDE tail FROM ({SALARY_REVIEW_ROWS_SQL}) WHERE tail = 'high'"
)


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lowest and highest salary bounds; a gap indicates a different pay period."""
    postings = read_postings(spark, data_dir)
    get_extremes = salary_checks.extreme_values
    extremes = {
        "lowest_min": get_extremes(postings, "salary_min", 25),
        "lowest_distinct_min": get_extremes(postings, "salary_min", 30, distinct=True),
        "highest_min": get_extremes(postings, "salary_min", 15, highest=True),
        "highest_max": get_extremes(postings, "salary_max", 15, highest=True),
    }
    labelled_dfs = (
        df.select(F.lit(name), "place", "value") for name, df in extremes.items()
    )
    return reduce(DataFrame.union, labelled_dfs).toDF("list_name", "place", "salary")


EXTREME_VALUES_SQL = """
SELECT list_name, CAST(generate_subscripts(tail, 1) AS INT) AS place, unnest(tail) AS salary
FROM (SELECT 'lowest_min', min(salary_min, 25) FROM postings
      UNION ALL SELECT 'lowest_distinct_min', min(DISTINCT salary_min, 30) FROM postings
      UNION ALL SELECT 'highest_min', max(salary_min, 15) FROM postings
      UNION ALL SELECT 'highest_max', max(salary_max, 15) FROM postings) AS t (list_name, tail)"""


def non_integer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-integer salary values with their posting counts."""
    return salary_checks.non_integer_values(read_postings(spark, data_dir)).orderBy(
        "value"
    )


NON_INTEGER_VALUES_SQL = """
SELECT salary_min AS value, count(*) AS postings FROM postings
WHERE salary_min <> floor(salary_min) GROUP BY 1"""


def rescale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of low salaries scaled by 1,000 to detect misparsed thousands separators."""
    return salary_checks.rescale_check(read_postings(spark, data_dir))


RESCALE_CHECK_SQL = """
SELECT min(salary_min * 1000) AS rescaled_min, max(salary_min * 1000) AS rescaled_max,
       count(*) AS postings
FROM postings WHERE salary_min < 12000"""


def salary_locale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the non-integer and rescale salary checks for misparsed thousands separators."""
    return salary_checks.salary_locale_check(read_postings(spark, data_dir))


SALARY_LOCALE_CHECK_SQL = f"""
SELECT 'fractional' AS finding, value AS salary, postings FROM ({NON_INTEGER_VALUES_SQL})
UNION ALL SELECT unnest(['rescaled_min', 'rescaled_max']), unnest([rescaled_min, rescaled_max]),
                 postings FROM ({RESCALE_CHECK_SQL})"""


def floor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows excluded by the salary floor and compare the mean with and without them."""
    return salary_checks.floor_impact(read_postings(spark, data_dir))


FLOOR_IMPACT_SQL = f"""
SELECT search_category, count(salary_min) AS salaried_rows,
       {sql.count_if("salary_min < 17094")} AS below_floor,
       {sql.pct("below_floor", "salaried_rows")} AS pct_below,
       avg(salary_min) AS mean_all, avg(salary_min) {sql.ANNUAL_SALARY_FILTER} AS mean_kept
FROM postings GROUP BY ROLLUP (search_category)
HAVING below_floor > 0 OR search_category IS NULL"""


def floor_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings below the salary floor per category."""
    return salary_checks.floor_by_category(read_postings(spark, data_dir))


FLOOR_BY_CATEGORY_SQL = """
SELECT search_category, count(*) AS below_floor FROM postings WHERE salary_min < 17094 GROUP BY 1"""


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of rows excluded by two candidate salary floors."""
    return salary_checks.threshold_sensitivity(read_postings(spark, data_dir))


THRESHOLD_SENSITIVITY_SQL = " UNION ALL ".join(f"""
SELECT {floor} AS wage_floor, count(*) FILTER (salary_min < {floor}) AS excluded_rows,
       count(salary_min) - excluded_rows AS kept_rows,
       max(salary_min) FILTER (salary_min < {floor}) AS nearest_below,
       min(salary_min) FILTER (salary_min >= {floor}) AS nearest_kept
FROM postings""" for floor in (16576, 17094))


def round_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of salaries that are multiples of 10,000."""
    return salary_checks.round_value_share(read_postings(spark, data_dir))


ROUND_VALUE_SHARE_SQL = f"""
SELECT count(salary_min) AS salaried_rows, count(DISTINCT salary_min) AS distinct_values,
       {sql.count_if("salary_min % 10000 = 0")} AS round_rows,
       {sql.pct("round_rows", "salaried_rows")} AS pct_round
FROM postings"""
