"""Distribution, correlation and regression plans for salaries and the workplace questionnaire."""

from collections.abc import Callable, Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.concurrency import map_concurrently
from vacantia.operators import (
    correlation,
    distributions,
    kendall,
    quantiles,
    regression,
    trimming,
)
from vacantia.operators.profiling import column_distributions
from vacantia.plans import sql
from vacantia.schema import (
    ATTRIBUTE_COLUMNS,
    KPI_COLUMNS,
    POSTING_NUMERIC_COLUMNS,
    SCORE_COLUMNS,
)
from vacantia.sources.datasets import (
    read_kpi_scores,
    read_postings,
    ensure_min_partitions,
)

_READERS = {"postings": read_postings, "kpi_scores": read_kpi_scores}
_MATRIX_COLUMNS = {"postings": POSTING_NUMERIC_COLUMNS, "kpi_scores": SCORE_COLUMNS}
_COMPARED_PAIRS = {
    "postings": [("salary_min", "salary_max"), ("latitude", "longitude")],
    "kpi_scores": [("satisfaction", "loyalty"), ("satisfaction", "workload")],
}


def _analyse_both_tables(
    spark: SparkSession,
    data_dir: str,
    analysis: Callable[..., DataFrame],
    arguments: dict,
) -> DataFrame:
    def analyse_table(name: str) -> DataFrame:
        result = analysis(
            ensure_min_partitions(_READERS[name](spark, data_dir)), arguments[name]
        )
        return result.select(F.lit(name).alias("table_name"), "*")

    postings, scores = map_concurrently(spark, analyse_table, arguments)
    return postings.unionByName(scores)


def _pairs_sql(table: str, pairs: Iterable[tuple[str, str]]) -> str:
    """Return SQL for ``table_name, a, b, x, y`` rows, with x and y both null if either is null."""
    structs = ", ".join(
        f"{{'a': '{a}', 'b': '{b}', 'x': {a} + 0e0 * {b}, 'y': {b} + 0e0 * {a}}}"
        for a, b in pairs
    )
    return f"SELECT '{table}' AS table_name, unnest([{structs}], recursive := true) FROM {table}"


def _coefficients_sql(pairs_by_table: dict) -> str:
    pairs = " UNION ALL ".join(_pairs_sql(*entry) for entry in pairs_by_table.items())
    return f"""
SELECT table_name, a, b, count(*) AS n_total, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr(rx, ry) FILTER (x IS NOT NULL)) AS spearman
FROM (SELECT *, rank() OVER (p ORDER BY x) + count(*) OVER (p ORDER BY x) AS rx,
             rank() OVER (p ORDER BY y) + count(*) OVER (p ORDER BY y) AS ry
      FROM ({pairs}) WINDOW p AS (PARTITION BY a, b))
GROUP BY 1, 2, 3"""


def _boxplot_stats_sql(values: str) -> str:
    """Return SQL for the box plot statistics of values ``v`` per group ``g``."""
    return f"""
SELECT g, count(*) AS value_count, q1, median(v) AS median_value, q3,
       least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (v < q1 - 1.5 * (q3 - q1)) AS outliers_low,
       count(*) FILTER (v > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM (SELECT *, quantile_cont(v, 0.25) OVER (PARTITION BY g) AS q1,
             quantile_cont(v, 0.75) OVER (PARTITION BY g) AS q3
      FROM {values} AS t (g, v) WHERE v IS NOT NULL)
GROUP BY g, q1, q3"""


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a salary histogram with 40 equal-width bins."""
    bins = distributions.histogram(read_postings(spark, data_dir), "salary_min")
    return bins.withColumnRenamed("occurrences", "postings")


SALARY_HISTOGRAM_SQL = """
WITH span AS (
  SELECT if(min(salary_min) = max(salary_min), 0.5, 0) AS pad, min(salary_min) - pad AS low,
         max(salary_min) + pad AS high
  FROM postings HAVING count(salary_min) > 0
), bins AS (
  SELECT CAST(n AS INT) AS bin_number, low + (high - low) * (n - 1) / 40 AS lower_edge,
         low + (high - low) * n / 40 AS upper_edge
  FROM (SELECT *, unnest(range(1, 41)) AS n FROM span)
)
SELECT *, (SELECT count(*) FROM postings
           WHERE salary_min >= lower_edge AND (salary_min < upper_edge OR bin_number = 40)
          ) AS postings
FROM bins"""


def grouped_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics per category, ranked by median."""
    postings = read_postings(spark, data_dir)
    return distributions.grouped_boxplot(postings, "search_category", "salary_min")


GROUPED_BOXPLOT_SQL = f"""
SELECT g AS search_category,
       CAST(row_number() OVER (ORDER BY median_value, g) AS INT) AS median_order, * EXCLUDE g
FROM ({_boxplot_stats_sql("(SELECT search_category, salary_min FROM postings)")})"""


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and salary outliers that fall outside the box plot whiskers."""
    postings = read_postings(spark, data_dir)
    distributions_by_chart = {
        "scores": column_distributions(read_kpi_scores(spark, data_dir), SCORE_COLUMNS),
        "salaries": quantiles.compute_distribution(
            postings, ["search_category"], F.col("salary_min")
        ),
    }
    score_outliers, salary_outliers = (
        distributions.boxplot_outliers(distribution).select(
            F.lit(chart).alias("chart"), "*"
        )
        for chart, distribution in distributions_by_chart.items()
    )
    return score_outliers.withColumnRenamed("column_name", "box_name").union(
        salary_outliers
    )


BOXPLOT_OUTLIERS_SQL = f"""
WITH points (chart, box_name, v) AS (
  SELECT 'scores', * FROM {sql.unpivot("kpi_scores", SCORE_COLUMNS)}
  UNION ALL SELECT 'salaries', search_category, salary_min FROM postings
), fences AS (
  SELECT chart, box_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
         q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
  FROM points GROUP BY 1, 2
)
SELECT chart, box_name, v AS outlier_value, if(v < low, 'low', 'high') AS side,
       if(v < low, low, high) AS fence, count(*) AS occurrences
FROM points JOIN fences USING (chart, box_name) WHERE v < low OR v > high GROUP BY ALL"""


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each compared column pair."""
    grids = _analyse_both_tables(
        spark, data_dir, distributions.scatter_density, _COMPARED_PAIRS
    )
    return grids.drop("table_name")


def _bin_sql(axis: str) -> str:
    low = f"min({axis}) OVER pair"
    high = f"max({axis}) OVER pair"
    bin_number = f"least(1 + floor(40 * ({axis} - {low}) / ({high} - {low})), 40)"
    return f"CAST(if({low} = {high}, 21, {bin_number}) AS INT) AS bin_{axis}"


SCATTER_DENSITY_SQL = f"""
SELECT a AS column_x, b AS column_y, bin_x, bin_y, count(*) AS points, avg(x) AS mean_x,
       avg(y) AS mean_y
FROM (SELECT *, {_bin_sql("x")}, {_bin_sql("y")}
      FROM ({" UNION ALL ".join(_pairs_sql(*entry) for entry in _COMPARED_PAIRS.items())})
      WHERE x IS NOT NULL WINDOW pair AS (PARTITION BY a, b))
GROUP BY ALL"""


def salary_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim salary outliers per category and city, repeating the IQR rule until none remain."""
    return trimming.salary_outlier_trimming(read_postings(spark, data_dir))


def kpi_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of scores from 0 to 10 for each KPI."""
    return distributions.kpi_distributions(
        read_kpi_scores(spark, data_dir), KPI_COLUMNS
    )


KPI_DISTRIBUTIONS_SQL = f"""
SELECT column_name AS kpi, CAST(score AS INT) AS score, {sql.count_if("v = score")} AS responses,
       avg(v) AS mean_score, median(v) AS median_score
FROM (SELECT *, unnest(range(11)) AS score FROM {sql.unpivot("kpi_scores", KPI_COLUMNS)})
GROUP BY column_name, score"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for all eight score columns."""
    return distributions.boxplot_stats(read_kpi_scores(spark, data_dir), SCORE_COLUMNS)


BOXPLOT_STATS_SQL = f"""
SELECT g AS column_name, * EXCLUDE g
FROM ({_boxplot_stats_sql(sql.unpivot("kpi_scores", SCORE_COLUMNS))})"""


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each KPI per segment."""
    return distributions.segment_means(
        read_kpi_scores(spark, data_dir), "segment", KPI_COLUMNS
    )


SEGMENT_MEANS_SQL = " UNION ALL ".join(f"""
SELECT segment, '{kpi}' AS kpi, count({kpi}) AS responses,
       round_even(100e0 * sum({kpi}) / count({kpi}), 0) / 100 AS mean_score
FROM kpi_scores WHERE segment IS NOT NULL GROUP BY 1""" for kpi in KPI_COLUMNS)


def corr_matrix_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlation matrices for numeric posting columns and for scores."""
    return _analyse_both_tables(
        spark, data_dir, correlation.corr_matrix_pearson, _MATRIX_COLUMNS
    )


_MATRICES = _coefficients_sql(
    {table: product(columns, repeat=2) for table, columns in _MATRIX_COLUMNS.items()}
)

CORR_MATRIX_PEARSON_SQL = f"""
SELECT table_name, a AS column_a, b AS column_b, n AS pair_count, pearson AS coefficient
FROM ({_MATRICES})"""


def corr_matrix_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlation matrices for numeric posting columns and for scores."""
    return _analyse_both_tables(
        spark, data_dir, correlation.corr_matrix_spearman, _MATRIX_COLUMNS
    )


CORR_MATRIX_SPEARMAN_SQL = f"""
SELECT table_name, a AS column_a, b AS column_b, n AS pair_count, spearman AS coefficient
FROM ({_MATRICES})"""


def compare_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Pearson and Spearman for four column pairs and recommend which to report."""
    comparisons = _analyse_both_tables(
        spark, data_dir, correlation.compare_correlations, _COMPARED_PAIRS
    )
    return comparisons.drop("table_name")


COMPARE_CORRELATIONS_SQL = f"""
SELECT a AS column_x, b AS column_y, pearson, spearman, abs(pearson - spearman) AS diferencia,
       CASE diferencia < 0.1 WHEN true THEN 'pearson' WHEN false THEN 'spearman' END
         AS recomendacion,
       if(diferencia < 0.1, pearson, spearman) AS valor_recomendado,
       ['muy débil', 'débil', 'moderada', 'fuerte', 'muy fuerte', 'muy fuerte']
         [CAST(floor(abs(valor_recomendado) * 5) AS INT) + 1] AS fuerza,
       CASE valor_recomendado > 0 WHEN true THEN 'positiva' WHEN false THEN 'negativa' END
         AS direccion,
       n AS n_validos, n_total,
       printf('%s (Pearson %.3f, Spearman %.3f, a gap of %.3f).',
              if(diferencia < 0.1, 'Report Pearson: the relation is close to linear',
                 'Report Spearman: outliers or a curve distort Pearson'),
              pearson, spearman, diferencia) AS interpretacion
FROM ({_coefficients_sql(_COMPARED_PAIRS)})"""


def corr_matrix_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall rank correlation matrix for the score columns."""
    return kendall.corr_matrix_kendall(
        ensure_min_partitions(read_kpi_scores(spark, data_dir)), SCORE_COLUMNS
    )


CORR_MATRIX_KENDALL_SQL = f"""
WITH cells AS (
  SELECT a, b, x, y, count(x) AS n
  FROM ({_pairs_sql("kpi_scores", product(SCORE_COLUMNS, repeat=2))}) GROUP BY ALL
)
SELECT a AS column_a, b AS column_b, CAST(round(sqrt(sum(p.n * q.n))) AS BIGINT) AS pair_count,
       sum(p.n * q.n * sign(p.x - q.x) * sign(p.y - q.y))
         / sqrt(sum(p.n * q.n) FILTER (p.x <> q.x) * sum(p.n * q.n) FILTER (p.y <> q.y))
         AS coefficient
FROM cells AS p JOIN cells AS q USING (a, b) GROUP BY 1, 2"""


def approx_kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate Kendall rank correlations of coordinates and salary bounds to within 0.02."""
    return kendall.approx_kendall_matrix(
        read_postings(spark, data_dir), POSTING_NUMERIC_COLUMNS
    )


def driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workplace attributes by their importance as predictors of satisfaction."""
    scores = read_kpi_scores(spark, data_dir)
    return regression.driver_importance(scores, "satisfaction", ATTRIBUTE_COLUMNS)
