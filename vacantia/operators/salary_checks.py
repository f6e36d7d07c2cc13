"""Salary quality checks. Hourly, monthly and annual pay share one column with no unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.columns import as_double
from vacantia.functions.numbers import percent
from vacantia.functions.postings import annual_salary, below_floor
from vacantia.operators.ordering import descending_by
from vacantia.operators.quantiles import sum_or_zero
from vacantia.operators.shaping import aggregate_rows, count_by, make_struct


def salary_review_rows(
    postings: DataFrame,
    low: float = rules.LOW_SALARY_THRESHOLD,
    high: float = rules.HIGH_SALARY_THRESHOLD,
) -> DataFrame:
    """Return rows with a salary strictly outside the thresholds, for manual review.

    ``min_max_ratio`` is included because a range mis-scaled by 1,000 keeps the ratio of its bounds.
    """
    salary = F.col("salary_min")
    return postings.filter((salary < low) | (salary > high)).select(
        F.when(salary < low, "low").otherwise("high").alias("tail"),
        "id",
        "extracted_at",
        "title",
        "company",
        "salary_min",
        "salary_max",
        F.bround(F.try_divide("salary_max", salary), 2).alias("min_max_ratio"),
        "redirect_url",
    )


def low_salary_rows(
    postings: DataFrame, threshold: float = rules.LOW_SALARY_THRESHOLD
) -> DataFrame:
    """Return the ``salary_review_rows`` with a salary below ``threshold``."""
    return salary_review_rows(postings, low=threshold, high=float("inf")).drop("tail")


def high_salary_rows(
    postings: DataFrame, threshold: float = rules.HIGH_SALARY_THRESHOLD
) -> DataFrame:
    """Return the ``salary_review_rows`` with a salary above ``threshold``."""
    return salary_review_rows(postings, low=float("-inf"), high=threshold).drop("tail")


def extreme_values(
    frame: DataFrame, column: str, n: int, highest: bool = False, distinct: bool = False
) -> DataFrame:
    """Return a column's ``n`` lowest or highest values, where ``place`` 1 is the most extreme."""
    values = frame.select(as_double(frame, column).alias("value")).dropna()
    if distinct:
        values = values.distinct()
    extremes = values.orderBy("value", ascending=not highest).limit(n)
    sorted_df = extremes.agg(
        F.sort_array(F.collect_list("value"), asc=not highest).alias("tail")
    )
    return sorted_df.select(F.posexplode("tail").alias("place", "value")).withColumn(
        "place", F.col("place") + 1
    )


def non_integer_values(frame: DataFrame, column: str = "salary_min") -> DataFrame:
    """Count rows per fractional value, a sign of thousands separators parsed as decimal points."""
    value = as_double(frame, column)
    return count_by(frame.filter(value % 1 != 0), value.alias("value"))


def rescale_check(
    postings: DataFrame,
    threshold: float = rules.LOW_SALARY_THRESHOLD,
    factor: float = 1000,
) -> DataFrame:
    """Return the range of low salaries scaled by ``factor``, to check for misparsed thousands."""
    return postings.filter(below_floor(threshold)).agg(
        (F.min("salary_min") * factor).alias("rescaled_min"),
        (F.max("salary_min") * factor).alias("rescaled_max"),
        F.count("*").alias("postings"),
    )


def salary_locale_check(postings: DataFrame) -> DataFrame:
    """Run both thousands separator checks and return ``finding, salary, postings`` rows."""
    fractional = non_integer_values(postings).select(
        F.lit("fractional").alias("finding"), F.col("value").alias("salary"), "postings"
    )
    rescaled = rescale_check(postings).unpivot("postings", None, "finding", "salary")
    return fractional.unionByName(rescaled)


def floor_impact(postings: DataFrame, floor: float = rules.WAGE_FLOOR) -> DataFrame:
    """Report how many rows the wage floor excludes and the effect on the mean salary.

    Returns one row per affected category, plus a grand total row with a null category.
    """
    metrics = {
        "salaried_rows": F.count("salary_min"),
        "below_floor": F.count_if(below_floor(floor)),
        "sum_all": F.sum("salary_min"),
        "sum_kept": F.sum(annual_salary(floor)),
    }
    by_category = postings.groupBy("search_category").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    overall = by_category.agg(*(sum_or_zero(name).alias(name) for name in metrics))
    salaried_count = F.col("salaried_rows")
    excluded_count = F.col("below_floor")
    return (
        by_category.filter(excluded_count > 0)
        .unionByName(overall, allowMissingColumns=True)
        .select(
            "search_category",
            salaried_count,
            excluded_count,
            percent(excluded_count, salaried_count).alias("pct_below"),
            F.try_divide("sum_all", salaried_count).alias("mean_all"),
            F.try_divide("sum_kept", salaried_count - excluded_count).alias(
                "mean_kept"
            ),
        )
    )


def floor_by_category(
    postings: DataFrame, floor: float = rules.WAGE_FLOOR
) -> DataFrame:
    """Count rows below the wage floor per affected category, in descending order of count."""
    counts = count_by(
        postings.filter(below_floor(floor)), "search_category", name="below_floor"
    )
    return counts.orderBy(descending_by("below_floor", "search_category"))


def threshold_sensitivity(
    postings: DataFrame,
    floors: Sequence[int] = (rules.PREVIOUS_WAGE_FLOOR, rules.WAGE_FLOOR),
) -> DataFrame:
    """Return the row count and nearest salary on each side of every candidate floor."""

    def summarise_floor(floor: int) -> Column:
        return make_struct(
            wage_floor=floor,
            excluded_rows=F.count_if(below_floor(floor)),
            kept_rows=F.count(annual_salary(floor)),
            nearest_below=F.max(F.when(below_floor(floor), F.col("salary_min"))),
            nearest_kept=F.min(annual_salary(floor)),
        )

    return aggregate_rows(postings, [summarise_floor(floor) for floor in floors])


def round_value_share(
    frame: DataFrame, column: str = "salary_min", step: int = 10000
) -> DataFrame:
    """Return the share of exact multiples of ``step``, which suggest platform-generated values."""
    values = frame.select(as_double(frame, column).alias("value")).dropna()
    return values.agg(
        F.count("*").alias("salaried_rows"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("value") % step == 0).alias("round_rows"),
    ).withColumn("pct_round", percent("round_rows", "salaried_rows"))
