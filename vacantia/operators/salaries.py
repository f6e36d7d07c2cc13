"""Salary disclosure rates and pay statistics for job postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.numbers import rounded_percent
from vacantia.functions.postings import annual_salary
from vacantia.operators import quantiles
from vacantia.operators.ordering import descending_by


def salary_levels(
    postings: DataFrame, *keys: str, floor: float = rules.WAGE_FLOOR
) -> DataFrame:
    """Return total, salaried and below-floor row counts, plus mean and median salary, per group.

    The mean and median exclude salaries below the floor and are exact and unrounded. The median is
    the lower middle value.
    """
    distribution = quantiles.compute_distribution(
        postings, keys, annual_salary(floor), salaried=F.count("salary_min")
    )
    return distribution.summarise(
        total_postings=quantiles.row_count(),
        with_salary_value=quantiles.sum_or_zero("salaried"),
        excluded_non_annual=quantiles.sum_or_zero("salaried") - quantiles.value_count(),
        mean_salary_min=quantiles.mean(),
        median_salary_min=quantiles.lower_median(),
    )


def salary_presence(postings: DataFrame, floor: float = rules.WAGE_FLOOR) -> DataFrame:
    """Return the salary disclosure rate and statistics for plausibly annual pay, per category."""
    return _rounded_levels(postings, floor).orderBy(
        descending_by("pct_with_salary_value", "search_category")
    )


def rank_agreement(postings: DataFrame, floor: float = rules.WAGE_FLOOR) -> DataFrame:
    """Check whether categories rank the same by salary disclosure rate as by median salary."""
    # Unpartitioned windows are safe here: there is only one row per provider category.
    presence_window = Window.orderBy(F.desc("pct_with_salary_value"))
    pay_window = Window.orderBy(F.desc_nulls_last("median_salary_min"))
    return (
        _rounded_levels(postings, floor)
        .select(
            "search_category",
            "pct_with_salary_value",
            "median_salary_min",
            F.rank().over(presence_window).alias("presence_rank"),
            F.rank().over(pay_window).alias("pay_rank"),
        )
        .withColumn("same_rank", F.col("presence_rank") == F.col("pay_rank"))
        .withColumn("all_agree", F.min("same_rank").over(Window.partitionBy()))
    )


def _rounded_levels(postings: DataFrame, floor: float) -> DataFrame:
    return salary_levels(postings, "search_category", floor=floor).select(
        "search_category",
        "total_postings",
        "with_salary_value",
        rounded_percent("with_salary_value", "total_postings").alias(
            "pct_with_salary_value"
        ),
        "excluded_non_annual",
        F.round("mean_salary_min").alias("mean_salary_min"),
        F.round("median_salary_min").alias("median_salary_min"),
    )
