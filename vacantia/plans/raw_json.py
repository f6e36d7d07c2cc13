"""Profiling of the raw JSON records before flattening."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import json_profiling, profiling
from vacantia.plans import sql
from vacantia.schema import DOCUMENTED_PATHS
from vacantia.sources import pages
from vacantia.sources.datasets import read_raw_pages

_HAS_SALARY_KEY = "json_exists(rec, '$.salary_min')"


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.explode_page_records(
        pages.filter_page_files(read_raw_pages(spark, data_dir))
    )


def key_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each JSON key as present in all records or only in some."""
    return json_profiling.key_consistency(_read_records(spark, data_dir))


KEY_CONSISTENCY_SQL = f"""{sql.WITH_RECORDS}
SELECT key_name, count(*) AS records_with_key, total_records,
       if(count(*) = total_records, 'always', 'sometimes') AS presence
FROM (SELECT unnest(json_keys(rec)) AS key_name, count(*) OVER () AS total_records FROM records)
GROUP BY key_name, total_records"""


def field_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each documented field is present, null, empty or absent per category."""
    return json_profiling.field_states(_read_records(spark, data_dir))


FIELD_STATES_SQL = f"""{sql.WITH_RECORDS}, states AS (
  SELECT search_category, field_path,
         CASE WHEN NOT json_exists(rec, '$.' || field_path) THEN 'absent'
              WHEN json_type(rec, '$.' || field_path) = 'NULL' THEN 'null'
              WHEN CAST(json_extract(rec, '$.' || field_path) AS VARCHAR) IN ('""', '[]')
                THEN 'empty'
              ELSE 'present' END AS state
  FROM (SELECT *, unnest({list(DOCUMENTED_PATHS)}) AS field_path FROM records)
)
SELECT search_category, field_path, count(*) FILTER (state = 'present') AS present_count,
       count(*) FILTER (state = 'null') AS null_count,
       count(*) FILTER (state = 'empty') AS empty_count,
       count(*) FILTER (state = 'absent') AS absent_count, count(*) AS category_records
FROM states GROUP BY ALL"""


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each documented field is present, null, empty or absent across categories."""
    return json_profiling.field_presence(field_states(spark, data_dir))


FIELD_PRESENCE_SQL = f"""
SELECT field_path, CAST(coalesce(sum(COLUMNS('.*_count')), 0) AS BIGINT) AS '\\0',
       CAST(coalesce(sum(category_records), 0) AS BIGINT) AS total_records,
       coalesce({sql.pct_half_even("sum(present_count)", "total_records", 2)}, 0) AS pct_present
FROM (SELECT unnest({list(DOCUMENTED_PATHS)}) AS field_path)
LEFT JOIN ({FIELD_STATES_SQL}) USING (field_path) GROUP BY 1"""


def field_presence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: keys that appear, disappear or change in frequency between runs."""
    return json_profiling.field_presence_drift(_read_records(spark, data_dir))


FIELD_PRESENCE_DRIFT_SQL = f"""{sql.WITH_RECORDS}, runs AS (
  SELECT extracted_at, count(*) AS n, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_run
  FROM records GROUP BY 1
), shares AS (
  SELECT extracted_at AS run, key_name, 100e0 * count(*) / n AS pct
  FROM (SELECT extracted_at, unnest(json_keys(rec)) AS key_name FROM records)
  JOIN runs USING (extracted_at) GROUP BY 1, 2, n
)
SELECT extracted_at, key_name, previous_run, max(if(run = extracted_at, pct, 0)) AS pct_now,
       max(if(run = previous_run, pct, 0)) AS pct_before,
       CASE WHEN pct_before = 0 THEN 'appeared' WHEN pct_now = 0 THEN 'vanished' ELSE 'stayed' END
         AS drift
FROM runs JOIN shares ON run IN (extracted_at, previous_run)
WHERE previous_run IS NOT NULL GROUP BY 1, 2, 3"""


def salary_flag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a salary key, split by whether the provider predicted the salary."""
    return json_profiling.salary_flag_split(_read_records(spark, data_dir))


SALARY_FLAG_SPLIT_SQL = f"""{sql.WITH_RECORDS}
SELECT count(*) AS with_salary_key,
       count(*) FILTER (flag IN ('"1"', 'true') OR TRY_CAST(flag AS DOUBLE) = 1) AS predicted_count,
       with_salary_key - predicted_count AS real_count
FROM (SELECT CAST(json_extract(rec, '$.salary_is_predicted') AS VARCHAR) AS flag
      FROM records WHERE {_HAS_SALARY_KEY})"""


def value_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salary prediction flags by JSON type and raw value."""
    return json_profiling.value_type_census(_read_records(spark, data_dir))


VALUE_TYPE_CENSUS_SQL = rf"""{sql.WITH_RECORDS}
SELECT CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN {sql.JSON_NUMBER_TYPES} THEN 'number'
            ELSE lower(coalesce(kind, 'null')) END AS json_type,
       CASE WHEN kind = 'DOUBLE' THEN regexp_replace(flag, '\.0$', '')
            WHEN kind NOT IN ('ARRAY', 'OBJECT') THEN flag END AS raw_value,
       count(*) AS record_count
FROM (SELECT json_type(rec, '$.salary_is_predicted') AS kind,
             rec ->> '$.salary_is_predicted' AS flag
      FROM records WHERE {_HAS_SALARY_KEY})
GROUP BY 1, 2"""


def sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records with a salary key."""
    return json_profiling.sample_records(_read_records(spark, data_dir))


SAMPLE_RECORDS_SQL = f"""{sql.WITH_RECORDS}
SELECT file_path, result_pos, left(title, 50) AS title, salary_min, salary_max, category_label
FROM flat WHERE {_HAS_SALARY_KEY} ORDER BY 1, 2 LIMIT 5"""


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable publication timestamps and report the range of the valid ones."""
    return profiling.timestamp_parse_audit(
        pages.flatten_postings(_read_records(spark, data_dir))
    )


TIMESTAMP_PARSE_AUDIT_SQL = f"""{sql.WITH_RECORDS}
SELECT count(*) AS total_records, count(*) - count(created) AS unparseable,
       count(*) - count(created_text) AS null_inputs, min(created) AS earliest,
       max(created) AS latest
FROM flat"""


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings at each level of the location hierarchy, which flattening drops."""
    return json_profiling.area_rollup(_read_records(spark, data_dir))


AREA_ROLLUP_SQL = f"""{sql.WITH_RECORDS}, levels AS (
  SELECT id, salary_min, names, generate_subscripts(names, 1) AS depth
  FROM (SELECT *, [{sql.json_string("e", "$")} FOR e IN json_extract(rec, '$.location.area[*]')]
                  AS names
        FROM flat WHERE id IS NOT NULL)
)
SELECT CAST(depth AS INT) AS area_depth, array_to_string(names[:depth], ' > ') AS area_path,
       count(*) AS sightings, count(DISTINCT id) AS distinct_postings,
       count(DISTINCT id) FILTER (salary_min IS NOT NULL) AS with_salary
FROM levels WHERE list_count(names[:depth]) = depth GROUP BY 1, 2"""
