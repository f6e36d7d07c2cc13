"""Plans that build the curated layers from the raw table and track posting changes across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.jobs.current_postings import merge_postings, read_current_postings
from vacantia.jobs.history import build_posting_history, build_quarterly_report
from vacantia.jobs.staging import build_staging
from vacantia.operators import history, staging
from vacantia.plans import sql
from vacantia.schema import POSTING_COLUMNS, STATE_COLUMNS
from vacantia.scratch import new_work_dir
from vacantia.sources import catalogue, pages
from vacantia.sources.datasets import (
    read_catalogue_files,
    read_postings,
    read_raw_pages,
)

_STATE = ", ".join(STATE_COLUMNS)
_SALARY_FLAGS = """
salary_min < 17094 AS below_floor, if(salary_min >= 17094, salary_min, NULL) AS annual_salary_min,
if(salary_min >= 17094, salary_max, NULL) AS annual_salary_max"""


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter postings to in-scope categories and join labels from the latest valid catalogue."""
    # Safe to broadcast: there is at most one label per in-scope category.
    labels = F.broadcast(
        catalogue.get_latest_labels(read_catalogue_files(spark, data_dir))
    )
    return (
        staging.scope_filter(read_postings(spark, data_dir))
        .join(labels, "search_category", "left")
        .select(
            "id",
            "title",
            "search_category",
            "source_page",
            "extracted_at",
            "catalogue_label",
        )
    )


SCOPE_FILTER_SQL = rf"""
WITH newest AS (
  SELECT json_extract(doc, '$.results[*]') AS entries
  FROM (SELECT {sql.JSON_OBJECT} AS doc, TRY_CAST(regexp_extract(file_path,
          '^reference/board_categories_(\d{{4}}-\d\d-\d\d)\.json$', 1) AS DATE) AS day
        FROM catalogue_files)
  WHERE day IS NOT NULL AND json_type(doc, '$.results') = 'ARRAY' ORDER BY day DESC LIMIT 1
), labels AS (
  SELECT {sql.json_string("entry", "$.tag")} AS search_category,
         first({sql.json_string("entry", "$.label")} ORDER BY pos) AS catalogue_label
  FROM (SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS pos FROM newest)
  GROUP BY 1
)
SELECT id, title, search_category, source_page, extracted_at, catalogue_label
FROM postings LEFT JOIN labels USING (search_category) WHERE search_category IN {sql.SCOPE_CATEGORIES_SQL}"""


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings, keeping the first row for each id."""
    return staging.dedupe_postings(read_postings(spark, data_dir))


DEDUPE_POSTINGS_SQL = f"""
SELECT * FROM postings QUALIFY row_number() OVER (PARTITION BY id
  ORDER BY extracted_at, search_category, {sql.PAGE_NUMBER}, {", ".join(POSTING_COLUMNS)}) = 1"""


def drop_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings without the provider's test records."""
    return staging.drop_test_records(read_postings(spark, data_dir))


DROP_TEST_RECORDS_SQL = f"SELECT * FROM postings WHERE NOT {sql.IS_TEST_RECORD}"


def normalise_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a normalised company key to the raw postings."""
    return staging.normalise_company(read_postings(spark, data_dir))


NORMALISE_COMPANY_SQL = f"SELECT *, {sql.COMPANY_KEY} AS company_key FROM postings"


def flag_salary_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw postings with non-annual pay and leave their annual salary columns null."""
    return staging.flag_salary_unit(read_postings(spark, data_dir))


FLAG_SALARY_UNIT_SQL = f"SELECT *, {_SALARY_FLAGS} FROM postings"


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table with all four cleaning rules."""
    return build_staging(read_postings(spark, data_dir), new_work_dir(spark, "staging"))


STAGING_BUILD_SQL = f"""
SELECT *, {sql.COMPANY_KEY} AS company_key, {_SALARY_FLAGS}
FROM ({DEDUPE_POSTINGS_SQL}) WHERE NOT {sql.IS_TEST_RECORD}"""


def upsert_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table from the raw table, then upsert the landed runs into it."""
    output_dir = new_work_dir(spark, "current_postings")
    updates = pages.get_valid_postings(
        pages.validate_files(read_raw_pages(spark, data_dir))
    )
    merge_postings(read_postings(spark, data_dir), output_dir)
    merge_postings(updates, output_dir)
    return read_current_postings(spark, output_dir)


CURRENT_POSTINGS_UPSERT_SQL = f"""{sql.WITH_RECORDS}, seen AS (
  SELECT id, make_timestamp(epoch_us(extracted_at)) AS run, search_category, source_page, {_STATE}
  FROM postings
  UNION ALL SELECT id, extracted_at, search_category, source_page, {_STATE} FROM loaded
)
SELECT id, min(run) OVER same_id AS first_seen, run AS last_seen,
       count(DISTINCT run) OVER same_id AS runs_seen, {_STATE}
FROM seen WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number()
  OVER (same_id ORDER BY run DESC, search_category, {sql.PAGE_NUMBER}, {_STATE}) = 1"""


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table of posting versions and their validity periods."""
    return build_posting_history(
        read_postings(spark, data_dir), new_work_dir(spark, "history")
    )


POSTING_HISTORY_SQL = f"""
WITH seen AS (
  SELECT id, extracted_at, struct_pack({_STATE}) AS state FROM postings
  QUALIFY row_number() OVER (PARTITION BY id, extracted_at
                             ORDER BY search_category, {sql.PAGE_NUMBER}, {_STATE}) = 1
), marked AS (
  SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY extracted_at) AS is_new
  FROM seen
), versions AS (
  SELECT id, version_number, state, min(extracted_at) AS valid_from, count(*) AS runs_seen
  FROM (SELECT *, CAST(count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY extracted_at) AS INT)
                  AS version_number FROM marked)
  GROUP BY ALL
)
SELECT id, version_number, state.*, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_number) AS valid_to, runs_seen
FROM versions"""


def weekly_posting_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, relisted and removed postings per week."""
    return history.weekly_turnover(read_postings(spark, data_dir))


WEEKLY_TURNOVER_SQL = f"""
WITH weeks AS (
  SELECT search_category, {sql.utc_date_trunc("extracted_at", "week")} AS week_start,
         list(DISTINCT id) AS ids
  FROM postings GROUP BY 1, 2
), compared AS (
  SELECT *, coalesce(lag(ids) OVER w, []) AS previous,
         coalesce(flatten(list(ids) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), [])
           AS earlier
  FROM weeks WINDOW w AS (PARTITION BY search_category ORDER BY week_start)
)
SELECT search_category, week_start, len(ids) AS seen_ids,
       seen_ids - len(list_intersect(ids, earlier)) AS new_ids,
       len(list_intersect(ids, previous)) AS kept_ids,
       seen_ids - new_ids - kept_ids AS returned_ids, len(previous) - kept_ids AS gone_ids
FROM compared"""


def quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report by quarter and category from cleaned postings."""
    return build_quarterly_report(
        read_postings(spark, data_dir), new_work_dir(spark, "quarters")
    )


QUARTERLY_REPORT_SQL = f"""
WITH kept AS (
  SELECT *, {sql.utc_date_trunc("extracted_at", "quarter")} AS quarter_start
  FROM postings WHERE NOT {sql.IS_TEST_RECORD}
  QUALIFY row_number() OVER (PARTITION BY quarter_start, search_category, id
                             ORDER BY extracted_at, {sql.PAGE_NUMBER}, salary_min, company) = 1
), figures AS (
  SELECT quarter_start, search_category, count(*) AS postings,
         count(DISTINCT {sql.COMPANY_KEY}) AS companies,
         {sql.pct("count(salary_min)", "count(*)")} AS pct_with_salary,
         quantile_disc(salary_min, 0.5) {sql.ANNUAL_SALARY_FILTER} AS median_salary_min
  FROM kept GROUP BY 1, 2
)
SELECT this.*, this.postings - earlier.postings AS postings_change,
       this.median_salary_min - earlier.median_salary_min AS median_change
FROM figures AS this LEFT JOIN figures AS earlier
  ON earlier.search_category = this.search_category
 AND earlier.quarter_start + INTERVAL 3 MONTH = this.quarter_start"""
