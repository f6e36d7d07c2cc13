"""Posting counts for the raw table, overall and by category and page, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from vacantia import rules
from vacantia.functions.columns import columns_of_type
from vacantia.functions.numbers import rounded_percent
from vacantia.functions.times import format_utc
from vacantia.operators.ordering import descending_by
from vacantia.operators.shaping import count_by, grand_total, to_long_form


def load_verification(postings: DataFrame) -> DataFrame:
    """Return a single row with the ten control totals used to verify a load."""
    return postings.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("salary_min").alias("with_salary"),
        F.count_if(F.isnull("company")).alias("without_company"),
        F.count("latitude").alias("with_coordinates"),
        F.count("contract_type").alias("with_contract_type"),
        F.count("contract_time").alias("with_contract_time"),
        F.min("created").alias("earliest_posting"),
        F.max("created").alias("latest_posting"),
        F.min("extracted_at").alias("extraction_run"),
    )


def reconcile_load(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare the source and loaded control totals as strings and flag whether each matches."""
    source_totals = _control_totals(source).toDF("metric", "source_value")
    loaded_totals = _control_totals(loaded).toDF("metric", "loaded_value")
    return source_totals.join(loaded_totals, "metric").withColumn(
        "matches", F.equal_null("source_value", "loaded_value")
    )


def category_frequency(postings: DataFrame) -> DataFrame:
    """Count rows, distinct ids and distinct pages per search category, largest first."""
    counts = postings.groupBy("search_category").agg(
        F.count("*").alias("total_postings"),
        F.count_distinct("id").alias("distinct_postings"),
        F.count_distinct("source_page").alias("pages_retrieved"),
    )
    return counts.withColumn(
        "pct_of_dataset",
        rounded_percent("total_postings", grand_total(postings, F.lit(1))),
    ).orderBy(descending_by("total_postings", "search_category"))


def page_counts(postings: DataFrame, by_run: bool = True) -> DataFrame:
    """Count rows per retrieved page. A partial page marks the end of the source's results."""
    page_key = [*(["extracted_at"] if by_run else []), "search_category", "source_page"]
    return count_by(postings, *page_key, name="postings_on_page").orderBy(page_key)


def page_matrix(postings: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Pivot each category's row counts into zero-filled page columns, plus one for other pages."""
    pages = [f"p{number}" for number in range(1, max_pages + 1)]
    page = F.col("source_page")
    return postings.groupBy("search_category").agg(
        *(F.count_if(page == name).alias(name) for name in pages),
        F.count_if(~page.isin(pages)).alias("other_pages"),
    )


def _control_totals(postings: DataFrame) -> DataFrame:
    totals = load_verification(postings)
    timestamp_cols = columns_of_type(totals, TimestampType)
    string_exprs = {
        name: format_utc(name) if name in timestamp_cols else F.col(name).cast("string")
        for name in totals.columns
    }
    return to_long_form(totals, string_exprs)
