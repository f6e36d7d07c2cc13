"""Pre-aggregated mart of staged postings that dashboards can slice without further computation."""

from collections.abc import Collection
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.postings import city, is_locatable, is_older_than
from vacantia.functions.times import utc_period
from vacantia.operators import quantiles
from vacantia.operators.shaping import null_safe_join, make_struct, explode_structs
from vacantia.operators.skew import rows_per_task
from vacantia.scratch import checkpoint_and_count

# Grouping flag -> dimension column. A flag is true when the row is grouped by that dimension.
DIMENSIONS = {
    "by_category": "search_category",
    "by_month": "month_start",
    "by_city": "city",
}
_KEYS = (*DIMENSIONS, *DIMENSIONS.values())

# Raw table columns required by the metrics, in addition to those added by staging.
RAW_COLUMNS = (
    "search_category",
    "location_name",
    "salary_min",
    "created",
    "extracted_at",
)


def dashboard_mart(staged: DataFrame) -> DataFrame:
    """Build a cube of exact metrics by category, publication month and city.

    Medians and distinct counts are non-additive, so each subtotal is computed from the fact rows.
    The grouping flags distinguish a rolled-up dimension from an unknown value; both are null.
    """
    facts, row_count = checkpoint_and_count(
        staged.select(
            "search_category",
            utc_period("created", "month").alias("month_start"),
            F.when(is_locatable(), city()).alias("city"),
            "company_key",
            "salary_min",
            "annual_salary_min",
            is_older_than(30, "extracted_at").alias("is_old"),
        )
    )
    expanded = _with_subtotals(facts, DIMENSIONS)
    counts = {"paid": F.count("salary_min"), "old": F.count_if("is_old")}
    metrics = quantiles.compute_distribution(
        expanded, _KEYS, F.col("annual_salary_min"), **counts
    ).summarise(
        postings=quantiles.row_count(),
        with_salary_value=F.sum("paid"),
        median_salary_min=quantiles.lower_median(),
        older_than_30d=F.sum("old"),
    )
    mart = null_safe_join(
        metrics, _company_counts(facts, row_count), _KEYS, "left"
    ).fillna(0, "companies")
    return mart.select(
        *_KEYS,
        "postings",
        "companies",
        "with_salary_value",
        "median_salary_min",
        "older_than_30d",
    )


def _company_counts(facts: DataFrame, row_count: int) -> DataFrame:
    """Count distinct companies per group from ``row_count`` facts, omitting groups with none.

    After deduplication, a company has at most one row per category and month for each city or the
    all-cities rollup. These rows are co-located in one partition, so their subtotals are computed
    without shuffling the company keys again.
    """
    company_facts = facts.filter(F.isnotnull("company_key")).select(
        "company_key", *DIMENSIONS.values()
    )
    # Each fact is in every grouping set, and both distinct-count phases hold it in the same task.
    buffered_rows = row_count * 2 ** len(DIMENSIONS) * 2
    num_partitions = buffered_rows // rows_per_task(facts.sparkSession) + 1
    deduplicated = _with_subtotals(company_facts, ["by_city"]).distinct()
    repartitioned = deduplicated.repartition(
        num_partitions, "company_key", "by_city", "city"
    )
    expanded = _with_subtotals(repartitioned, ["by_category", "by_month"])
    return expanded.groupBy(*_KEYS).agg(
        F.count_distinct("company_key").alias("companies")
    )


def _with_subtotals(frame: DataFrame, flags: Collection[str]) -> DataFrame:
    """Replicate each row per combination of grouping flags, nulling the rolled-up dimensions."""
    dimensions = [DIMENSIONS[flag] for flag in flags]
    grouping_sets = [
        make_struct(
            **dict(zip(flags, flag_values)),
            **{
                name: F.when(F.lit(enabled), F.col(name))
                for name, enabled in zip(dimensions, flag_values)
            },
        )
        for flag_values in product([True, False], repeat=len(flags))
    ]
    return explode_structs(frame, grouping_sets, keep=frame.drop(*dimensions).columns)
