"""Single-pass estimates using fixed-size sketches, so shuffle size does not grow with row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.postings import annual_salary, company_key
from vacantia.functions.times import utc_period
from vacantia.operators.quantiles import sum_or_zero
from vacantia.scratch import checkpoint


def approx_medians(
    postings: DataFrame, floor: float = rules.WAGE_FLOOR, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the median annual salary per category and the overall median description length.

    Each estimate is an observed value whose percentile rank is within ``relative_error`` of 0.5.
    """
    aggregates = [
        F.count("value").alias("value_count"),
        F.percentile_approx("value", 0.5, round(1 / relative_error)).alias(
            "approx_median"
        ),
    ]
    salaries = postings.select("search_category", annual_salary(floor).alias("value"))
    lengths = postings.select(F.length("description").cast("double").alias("value"))
    by_category = salaries.groupBy("search_category").agg(*aggregates)
    overall = lengths.agg(*aggregates).withColumn(
        "measure", F.lit("description_length")
    )
    return (
        by_category.select(F.lit("salary_min").alias("measure"), "*")
        .unionByName(overall, allowMissingColumns=True)
        .filter(F.col("value_count") > 0)
    )


def approx_distinct_counts(postings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct ids, titles and companies by month and category; null keys mark subtotals.

    HyperLogLog sketches are built once per month and category, then merged for the subtotals. At
    14 bits the standard error is 0.8%.
    """
    columns = {"ids": F.col("id"), "titles": F.col("title"), "companies": company_key()}
    # Hash values first: the sketch ignores empty strings, which must be counted here.
    hashed = postings.select(
        utc_period("extracted_at", "month").alias("month_start"),
        "search_category",
        *(
            F.when(v.isNotNull(), F.xxhash64(v)).alias(name)
            for name, v in columns.items()
        ),
    )
    sketches = checkpoint(
        hashed.groupBy("month_start", "search_category").agg(
            F.count("*").alias("rows"),
            *(F.hll_sketch_agg(name, precision_bits).alias(name) for name in columns),
        )
    )
    aggregates = [
        sum_or_zero("rows").alias("total_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in columns
        ),
    ]
    month, category = "month_start", "search_category"
    grouped = sketches.groupingSets(
        [[month, category], [month], [category]], month, category
    )
    return grouped.agg(*aggregates).unionByName(
        sketches.agg(*aggregates), allowMissingColumns=True
    )
