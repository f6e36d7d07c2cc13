"""Demand by role: keyword matching in three languages and job title normalisation."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import relevance, titles
from vacantia.plans import sql
from vacantia.sources.datasets import (
    read_company_labels,
    read_postings,
    read_relevance_terms,
    ensure_min_partitions,
)


def _mark_term_boundaries_sql(text: str) -> str:
    """Build SQL to lowercase text, strip accents and mark possible term starts (S) and ends (E)."""
    marked = (
        rf"regexp_replace(strip_accents(lower({text})), '[^\pL\p{{Nd}}]', 'E\0S', 'g')"
    )
    return f"'S' || {marked} || 'E'"


def _matched_terms_sql(text: str) -> str:
    """Build SQL that returns the keyword entries matched in a text column."""
    return f"[[e FOR e IN entries IF contains(t, e.needle)] FOR t IN [{_mark_term_boundaries_sql(text)}]][1]"


# The `searched` CTE attaches the full keyword list to each posting as `entries`.
_WITH_TERMS = f"""
WITH terms AS (
  SELECT term, concept, {_mark_term_boundaries_sql("term")} AS needle
  FROM relevance_terms WHERE {sql.trim_whitespace("strip_accents(term)")} <> ''
), searched AS (
  SELECT *, (SELECT coalesce(list(terms), []) FROM terms) AS entries FROM postings
)"""


def relevance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that mention a data, AI or governance term."""
    postings = ensure_min_partitions(read_postings(spark, data_dir))
    terms = read_relevance_terms(spark, data_dir)
    return relevance.relevance_filter(postings, terms).select(
        "id", "extracted_at", "search_category", "title", "concepts", "in_title"
    )


RELEVANCE_FILTER_SQL = f"""{_WITH_TERMS}
SELECT id, extracted_at, search_category, title,
       list_sort(list_distinct([e.concept FOR e IN by_title || by_description])) AS concepts,
       len(by_title) > 0 AS in_title
FROM (SELECT *, {_matched_terms_sql("title")} AS by_title,
             {_matched_terms_sql("description")} AS by_description FROM searched)
WHERE len(by_title) + len(by_description) > 0"""


def term_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings matching each term by title or category, and separately by description."""
    postings = ensure_min_partitions(read_postings(spark, data_dir))
    terms = read_relevance_terms(spark, data_dir)
    return relevance.term_prevalence(postings, terms)


TERM_PREVALENCE_SQL = f"""{_WITH_TERMS}, found AS (
  SELECT [e.term FOR e IN {_matched_terms_sql("title")} || {_matched_terms_sql("category_label")}] AS main,
         [e.term FOR e IN {_matched_terms_sql("description")}] AS described,
         length(description) = 500 AS is_cut
  FROM searched
)
SELECT term, {sql.count_if("term IN main")} AS primary_rows,
       {sql.pct("primary_rows", "count(*)")} AS pct_primary,
       {sql.count_if("term IN described")} AS description_rows,
       {sql.pct("description_rows", "count(*)")} AS pct_description,
       {sql.pct(sql.count_if("is_cut"), "count(*)")} AS pct_truncated
FROM (SELECT *, unnest((SELECT list(DISTINCT term) FROM relevance_terms)) AS term FROM found)
GROUP BY 1"""


def concept_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings whose title mentions each concept, by month and category."""
    postings = read_postings(spark, data_dir)
    terms = read_relevance_terms(spark, data_dir)
    return relevance.concept_trend(postings, terms)


CONCEPT_TREND_SQL = f"""{_WITH_TERMS}
SELECT {sql.utc_date_trunc("extracted_at", "month")} AS month_start, search_category, concept,
       count(DISTINCT id) AS distinct_postings,
       count(DISTINCT id) FILTER (concept IN named) AS mentioning_postings,
       {sql.pct("mentioning_postings", "distinct_postings")} AS pct_mentioning
FROM (SELECT *, unnest((SELECT list(DISTINCT concept) FROM relevance_terms)) AS concept
      FROM (SELECT id, extracted_at, search_category,
                   [e.concept FOR e IN {_matched_terms_sql("title")}] AS named FROM searched))
GROUP BY 1, 2, 3"""


def relevant_employer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 employers for data, AI and governance roles, excluding known agencies."""
    postings = read_postings(spark, data_dir)
    terms = read_relevance_terms(spark, data_dir)
    labels = read_company_labels(spark, data_dir)
    return relevance.relevant_employer_ranking(postings, terms, labels)


RELEVANT_EMPLOYER_RANKING_SQL = f"""{_WITH_TERMS}
SELECT company_key, count(DISTINCT id) AS relevant_postings,
       {sql.pct("count(DISTINCT id)", "sum(count(DISTINCT id)) OVER ()")} AS pct_of_relevant
FROM (SELECT id, {sql.COMPANY_KEY} AS company_key FROM searched
      WHERE len({_matched_terms_sql("title")}) > 0)
WHERE company_key <> ''
  AND company_key NOT IN (SELECT {sql.COMPANY_KEY} FROM company_labels WHERE is_intermediary)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"""


def resolved_employer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employers by data, AI and governance postings after entity resolution."""
    postings = read_postings(spark, data_dir)
    terms = read_relevance_terms(spark, data_dir)
    labels = read_company_labels(spark, data_dir)
    return relevance.resolved_employer_ranking(postings, terms, labels)


def title_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job title to a standard role and seniority, with its posting count and salary."""
    return titles.title_normalisation(read_postings(spark, data_dir))


def role_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and salary by standard role and seniority."""
    return titles.role_market(read_postings(spark, data_dir))
