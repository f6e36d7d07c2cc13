"""Column profiling for the raw postings table."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import overview, profiling, sketches
from vacantia.plans import sql
from vacantia.schema import FREE_TEXT_COLUMNS, POSTING_COLUMNS, POSTING_NUMERIC_COLUMNS
from vacantia.sources.datasets import read_postings

_SPARSE_COLUMNS = (
    "company",
    "location_name",
    "latitude",
    "contract_type",
    "contract_time",
)
_CODED_COLUMNS = (
    "search_category",
    "category_tag",
    "category_label",
    "salary_is_predicted",
    "contract_type",
    "contract_time",
    "source_page",
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count, column count and column types."""
    return overview.table_shape(read_postings(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM postings) AS row_count, CAST(count(*) OVER () AS INT) AS column_count,
       CAST(ordinal_position AS INT) AS ordinal, column_name,
       replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS data_type
FROM information_schema.columns WHERE table_name = 'postings'"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that contain nulls, ordered by descending null count."""
    return overview.null_profile(read_postings(spark, data_dir))


NULL_PROFILE_SQL = f"""
SELECT column_name, count(*) - count(v) AS nulls,
       {sql.pct_half_even("count(*) - count(v)", "count(*)", 2)} AS null_pct
FROM {sql.unpivot("postings", POSTING_COLUMNS, "VARCHAR")}
GROUP BY 1 HAVING count(v) < count(*)"""


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by ID and by full row."""
    return overview.duplicate_counts(read_postings(spark, data_dir))


DUPLICATE_COUNTS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_ids,
       total_rows - distinct_ids AS duplicate_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS duplicate_rows
FROM postings"""


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and quartiles of coordinates and salary bounds."""
    return overview.numeric_describe(read_postings(spark, data_dir))


NUMERIC_DESCRIBE_SQL = f"""
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max
FROM {sql.unpivot("postings", POSTING_NUMERIC_COLUMNS)} GROUP BY 1"""


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top values for categorical columns and distinct counts for free-text columns."""
    return overview.categorical_profile(read_postings(spark, data_dir))


CATEGORICAL_PROFILE_SQL = f"""
SELECT column_name, 'distinct' AS metric, NULL AS item, count(DISTINCT v) AS amount
FROM {sql.unpivot("postings", FREE_TEXT_COLUMNS, "VARCHAR")} GROUP BY 1
UNION ALL
SELECT column_name, 'top', v, count(*)
FROM {sql.unpivot("postings", _CODED_COLUMNS, "VARCHAR")} GROUP BY 1, 3
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v NULLS LAST) <= 10"""


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the shape, null, duplicate, numeric and categorical profiles into one report."""
    return overview.eda_report(read_postings(spark, data_dir))


EDA_REPORT_SQL = f"""
WITH shape AS ({TABLE_SHAPE_SQL})
SELECT 'shape' AS section, column_name, 'type' AS metric, data_type AS item,
       CAST(NULL AS DOUBLE) AS amount FROM shape
UNION ALL SELECT 'shape', NULL, unnest(['rows', 'columns']), NULL, unnest([row_count, column_count])
          FROM shape WHERE ordinal = 1
UNION ALL SELECT 'missing', column_name, unnest(['nulls', 'null_pct']), NULL,
                 unnest([nulls, null_pct]) FROM ({NULL_PROFILE_SQL})
UNION ALL SELECT 'duplicates', NULL, unnest(['distinct_ids', 'duplicate_ids', 'duplicate_rows']),
                 NULL, unnest([distinct_ids, duplicate_ids, duplicate_rows])
          FROM ({DUPLICATE_COUNTS_SQL})
UNION ALL SELECT 'numeric', column_name,
                 unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']), NULL,
                 unnest([count, mean, std, min, q1, median, q3, max]) FROM ({NUMERIC_DESCRIBE_SQL})
UNION ALL SELECT 'text', * FROM ({CATEGORICAL_PROFILE_SQL})"""


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and null rates for coordinates and salary bounds."""
    return profiling.summary_stats(
        read_postings(spark, data_dir), POSTING_NUMERIC_COLUMNS
    )


SUMMARY_STATS_SQL = f"""
SELECT column_name, count(v) AS value_count, {sql.round_half_even("avg(v)", 2)} AS mean_value,
       {sql.round_half_even("median(v)", 2)} AS median_value,
       {sql.round_half_even("stddev_samp(v)", 2)} AS std_value, min(v) AS min_value, max(v) AS max_value,
       {sql.pct_half_even("count(*) - count(v)", "count(*)", 1)} AS null_pct
FROM {sql.unpivot("postings", POSTING_NUMERIC_COLUMNS)} GROUP BY 1"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent salaries, company names and salary flags."""
    columns = ["salary_min", "company", "salary_is_predicted"]
    postings = read_postings(spark, data_dir)
    return profiling.value_counts(postings, columns, keep_null=["salary_is_predicted"])


VALUE_COUNTS_SQL = """
WITH counts (column_name, text_value, number_value, postings, filled) AS (
  SELECT 'company', company, NULL, count(*), count(*)
  FROM postings WHERE company IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'salary_min', NULL, salary_min, count(*), count(*)
            FROM postings WHERE salary_min IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'salary_is_predicted', salary_is_predicted, NULL, count(*),
                   count(salary_is_predicted) FROM postings GROUP BY 2
)
SELECT column_name,
       CAST(row_number() OVER (c ORDER BY postings DESC, number_value, text_value) AS INT) AS place,
       text_value, number_value, postings, CAST(sum(filled) OVER c AS BIGINT) AS non_null_rows,
       count(nullif(filled, 0)) OVER c AS distinct_values
FROM counts WINDOW c AS (PARTITION BY column_name) QUALIFY place <= 15"""


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate and example values for each sparse column."""
    return profiling.column_coverage(read_postings(spark, data_dir), _SPARSE_COLUMNS)


COLUMN_COVERAGE_SQL = f"""
SELECT column_name, {sql.pct_half_even("sum(if(v IS NULL, 0, n))", "sum(n)", 1)} AS pct_present,
       count(v) AS distinct_values,
       coalesce(list(v ORDER BY n DESC, v) FILTER (v IS NOT NULL), [])[:5] AS examples
FROM (SELECT column_name, v, count(*) AS n
      FROM {sql.unpivot("postings", _SPARSE_COLUMNS, "VARCHAR")} GROUP BY ALL)
GROUP BY 1"""


def group_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows with a non-null salary in each category."""
    return profiling.group_presence(
        read_postings(spark, data_dir), "search_category", "salary_min"
    )


GROUP_PRESENCE_SQL = f"""
SELECT search_category, count(*) AS total_rows, count(salary_min) AS present_rows,
       {sql.pct_half_even("present_rows", "total_rows", 1)} AS pct_present
FROM postings GROUP BY 1"""


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary coverage and statistics per category, without applying a salary floor."""
    stats = profiling.group_stats(
        read_postings(spark, data_dir), "search_category", "salary_min"
    )
    salary_columns = [f"{stat}_salary" for stat in ("mean", "median", "min", "max")]
    coverage_columns = ["total_postings", "with_salary", "pct_with_salary"]
    return stats.toDF("search_category", *coverage_columns, *salary_columns)


GROUP_STATS_SQL = f"""
SELECT search_category, count(*) AS total_postings, count(salary_min) AS with_salary,
       {sql.pct_half_even("with_salary", "total_postings", 1)} AS pct_with_salary,
       round_even(avg(salary_min), 0) AS mean_salary,
       round_even(median(salary_min), 0) AS median_salary,
       round_even(min(salary_min), 0) AS min_salary, round_even(max(salary_min), 0) AS max_salary
FROM postings GROUP BY 1"""


def salary_presence_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate salary presence against the provider's prediction flag."""
    postings = read_postings(spark, data_dir)
    return profiling.presence_crosstab(postings, "salary_min", "salary_is_predicted")


PRESENCE_CROSSTAB_SQL = """
WITH cases AS (
  SELECT salary_min IS NOT NULL AS has_salary_min, coalesce(salary_is_predicted, 'ABSENT') AS flag
  FROM postings
), cells AS (
  SELECT unnest((SELECT list(DISTINCT has_salary_min) FROM cases)) AS has_salary_min, flag
  FROM (SELECT DISTINCT flag FROM cases)
)
SELECT cells.*, count(cases.flag) AS postings
FROM cells LEFT JOIN cases USING (has_salary_min, flag) GROUP BY ALL"""


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median salary per category and the median description length."""
    return sketches.approx_medians(read_postings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings, titles and companies by month and category, with subtotals."""
    return sketches.approx_distinct_counts(read_postings(spark, data_dir))
