"""Pagination rules for extraction, and audits that check landed runs against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.variants import json_integer, json_number
from vacantia.operators.quantiles import sum_or_zero
from vacantia.sources.pages import with_envelope

_HTTP_OK = 200


def accepted_pages(
    responses: DataFrame,
    categories: Sequence[str] = rules.SCOPE_CATEGORIES,
    page_size: int = rules.PAGE_SIZE,
    max_pages: int = rules.MAX_PAGES,
) -> DataFrame:
    """Return the deduplicated responses to save, each with its ``results_saved`` count.

    Within a run and category, pagination starts at page 1. It stops before a missing, failed or
    empty page, or after the page that reaches the provider's reported total.
    """
    request_key = ["run_at", "category", "page_number"]
    page = F.col("page_number")
    ok_responses = responses.filter(
        F.col("category").isin(*categories)
        & page.between(1, max_pages)
        & (F.col("status_code") == _HTTP_OK)
    ).select(*request_key, "payload")

    # Apply the window to page metadata only, keeping payloads out of its shuffle.
    reaches_total = page * page_size >= json_number(F.col("envelope.count"))
    page_metadata = (
        with_envelope(ok_responses)
        .groupBy(request_key)
        .agg(
            F.max(F.array_size("envelope.results"))
            .cast("bigint")
            .alias("results_saved"),
            F.max(reaches_total).alias("is_last"),
        )
        .filter(F.col("results_saved") > 0)
    )
    page_window = Window.partitionBy("run_at", "category").orderBy(page)
    is_contiguous = F.row_number().over(page_window) == page
    is_past_end = (
        F.count_if("is_last").over(
            page_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    accepted = page_metadata.withColumn(
        "is_reached", is_contiguous & ~is_past_end
    ).filter("is_reached")
    return ok_responses.dropDuplicates(request_key).join(
        accepted.select(*request_key, "results_saved"), request_key
    )


def extraction_summary(saved_pages: DataFrame) -> DataFrame:
    """Count the pages and results saved per run and category."""
    return saved_pages.groupBy("run_at", "category").agg(
        F.count("*").alias("pages_saved"), F.sum("results_saved").alias("results_saved")
    )


def pagination_audit(
    pages: DataFrame, page_size: int = rules.PAGE_SIZE, max_pages: int = rules.MAX_PAGES
) -> DataFrame:
    """Report the stop reason per run and category: ``exhausted``, ``capped`` or ``incomplete``.

    The available total is read from the last page. An unknown total never yields ``exhausted``.
    """
    last_page = F.col("last_page").cast("bigint")
    stop_reason = (
        F.when(last_page * page_size >= F.col("total_available"), "exhausted")
        .when(last_page >= max_pages, "capped")
        .otherwise("incomplete")
    )
    return (
        with_envelope(pages)
        .groupBy("extracted_at", "search_category")
        .agg(
            F.count("*").alias("pages_found"),
            F.max("page_number").alias("last_page"),
            sum_or_zero(F.array_size("envelope.results")).alias("results_saved"),
            F.max_by(json_integer(F.col("envelope.count")), "page_number").alias(
                "total_available"
            ),
        )
        .withColumn("stop_reason", stop_reason)
    )


def extraction_integrity(
    pages: DataFrame,
    categories: Sequence[str] = rules.SCOPE_CATEGORIES,
    max_pages: int = rules.MAX_PAGES,
) -> DataFrame:
    """Compare expected and actual page files per run and category. Only file names are read."""
    category = F.col("search_category")
    page = F.col("page_number")
    is_expected = category.isin(*categories) & (page <= max_pages)
    # Each run's set is bounded: at most one entry per expected category and page.
    runs = pages.groupBy("extracted_at").agg(
        F.collect_set(F.when(is_expected, F.struct(category, page))).alias("files")
    )
    found_pages = F.filter("files", lambda file: file["search_category"] == category)[
        "page_number"
    ]
    missing_pages = F.array_except(F.sequence(F.lit(1), F.lit(max_pages)), found_pages)
    return runs.withColumn(
        "search_category", F.explode(F.lit(list(categories)))
    ).select(
        "extracted_at",
        "search_category",
        F.lit(max_pages).alias("expected_pages"),
        F.size(found_pages).alias("found_pages"),
        F.array_join(missing_pages.cast("array<string>"), ",").alias("missing_pages"),
        (F.size(missing_pages) == 0).alias("complete"),
    )
