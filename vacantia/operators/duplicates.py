"""Diagnostics for duplicate ids within a run. An id that recurs across runs is not a duplicate."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.columns import content_hash
from vacantia.operators.shaping import count_by

OBSERVATION_KEY = ("extracted_at", "id")


def duplicate_classes(postings: DataFrame) -> DataFrame:
    """Count cross-category and single-category duplicate ids per run.

    Cross-category duplicates reflect the market; single-category ones are a pagination defect.
    """
    id_counts = (
        count_by(postings, *OBSERVATION_KEY, "search_category")
        .groupBy(*OBSERVATION_KEY)
        .agg(F.sum("postings").alias("rows"), F.count("*").alias("categories"))
    )
    spans_categories = F.col("categories") > 1
    return id_counts.groupBy("extracted_at").agg(
        F.sum("rows").alias("total_rows"),
        F.count("*").alias("distinct_ids"),
        (F.sum("rows") - F.count("*")).alias("surplus_rows"),
        F.count_if(spans_categories).alias("cross_category_ids"),
        F.count_if((F.col("rows") > 1) & ~spans_categories).alias(
            "single_category_ids"
        ),
    )


def category_overlap(postings: DataFrame) -> DataFrame:
    """Count occurrences of each combination of categories that share an id within a run."""
    # The set size is bounded by the number of categories in the provider's catalogue.
    categories = F.sort_array(F.collect_set("search_category")).alias("categories")
    return (
        postings.groupBy(*OBSERVATION_KEY)
        .agg(categories)
        .filter(F.size("categories") > 1)
        .groupBy(F.array_join("categories", " + ").alias("combination"))
        .agg(
            F.count("*").alias("overlap_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )


def pagination_overlap(postings: DataFrame) -> DataFrame:
    """Count all rows of each run's single-category duplicate ids, by category and page."""
    # Pre-aggregate so each window has one row per category and page, regardless of duplicates.
    counts = count_by(postings, *OBSERVATION_KEY, "search_category", "source_page")
    id_window = Window.partitionBy(*OBSERVATION_KEY)
    category = F.col("search_category")
    is_single_category = F.min(category).over(id_window) == F.max(category).over(
        id_window
    )
    return (
        counts.withColumn(
            "overlaps", is_single_category & (F.sum("postings").over(id_window) > 1)
        )
        .filter("overlaps")
        .groupBy("search_category", "source_page")
        .agg(F.sum("postings").alias("postings"))
    )


def duplicate_identity(
    postings: DataFrame, ignore: Collection[str] = ("source_page", "result_pos")
) -> DataFrame:
    """Flag whether each duplicate id's rows are identical or an id collision.

    Rows are compared by a 64-bit hash to avoid shuffling their text columns.
    """
    row_hash = content_hash(
        [name for name in postings.columns if name not in {*ignore, *OBSERVATION_KEY}]
    )
    return (
        postings.select(*OBSERVATION_KEY, row_hash.alias("content"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("occurrences"),
            (F.min("content") == F.max("content")).alias("identical"),
        )
        .filter(F.col("occurrences") > 1)
    )
