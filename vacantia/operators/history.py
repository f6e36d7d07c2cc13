"""Change tracking across runs: posting version history, weekly churn and quarterly trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.numbers import percent
from vacantia.functions.postings import annual_salary, company_key, page_number
from vacantia.functions.times import utc_period
from vacantia.operators import quantiles
from vacantia.operators.ordering import ascending, first_per_key, with_lead
from vacantia.operators.shaping import count_by
from vacantia.operators.staging import drop_test_records
from vacantia.schema import STATE_COLUMNS
from vacantia.scratch import checkpoint

OBSERVATION_COLUMNS = (
    "id",
    "extracted_at",
    "search_category",
    "source_page",
    *STATE_COLUMNS,
)


def order_within_run() -> list[Column]:
    """Return the sort order used to deduplicate an id's rows within a run."""
    return ascending("search_category", page_number(), *STATE_COLUMNS)


def posting_observations(postings: DataFrame) -> DataFrame:
    """Deduplicate to one row per id and run, with the posting's state in that run."""
    observations = postings.select(*OBSERVATION_COLUMNS)
    return first_per_key(observations, ["id", "extracted_at"], order_within_run())


def posting_history(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of posting versions and their validity periods.

    A new version starts whenever the state differs from the previous observation, even if it
    reverts to an earlier state. Runs in which the posting is absent are ignored.
    """
    # The run count bounds the group size: an id has at most one observation per run.
    run_count = postings.select("extracted_at").distinct().count()
    state = F.col("state")
    states = posting_observations(postings).select(
        "id",
        F.col("extracted_at").alias("valid_from"),
        F.struct(*STATE_COLUMNS).alias("state"),
    )
    changes = (
        with_lead(states, ["id"], ["valid_from"], state, -1, run_count)
        .filter(~state.eqNullSafe(F.col("neighbour")))
        .select(
            *states.columns,
            (F.col("group_rows") - F.col("position") + 1).alias("runs_left"),
        )
    )
    version_start = F.struct("valid_from", "runs_left")
    return with_lead(
        changes, ["id"], ["valid_from"], version_start, 1, run_count
    ).select(
        "id",
        F.col("position").cast("int").alias("version_number"),
        "state.*",
        "valid_from",
        F.col("neighbour.valid_from").alias("valid_to"),
        (F.col("runs_left") - F.coalesce("neighbour.runs_left", F.lit(0))).alias(
            "runs_seen"
        ),
    )


def weekly_turnover(postings: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned ids per category and extraction week.

    Each week is compared with the category's most recent earlier week that has data.
    """
    group_keys = ["search_category", "week_start"]
    weekly_ids = postings.select(
        "search_category", utc_period("extracted_at", "week").alias("week_start"), "id"
    ).distinct()
    # In both windows, a partition has at most one row per calendar week.
    id_window = Window.partitionBy("search_category", "id").orderBy("week_start")
    category_window = Window.partitionBy("search_category").orderBy("week_start")
    with_last_seen = weekly_ids.withColumn(
        "last_seen", F.lag("week_start").over(id_window)
    )
    counts = (
        count_by(with_last_seen, *group_keys, "last_seen", name="ids")
        .groupBy(group_keys)
        .agg(
            F.sum("ids").alias("seen_ids"),
            quantiles.sum_or_zero(F.when(F.isnull("last_seen"), F.col("ids"))).alias(
                "new_ids"
            ),
            F.max("last_seen").alias("latest_week"),
            F.max_by("ids", "last_seen").alias("from_latest_week"),
        )
    )
    is_previous_week = F.col("latest_week") == F.lag("week_start").over(category_window)
    retained = F.when(is_previous_week, F.col("from_latest_week")).otherwise(0)
    return counts.select(
        *group_keys,
        "seen_ids",
        "new_ids",
        retained.alias("kept_ids"),
        (F.col("seen_ids") - F.col("new_ids") - retained).alias("returned_ids"),
        (F.lag("seen_ids", default=0).over(category_window) - retained).alias(
            "gone_ids"
        ),
    )


def quarterly_report(
    postings: DataFrame, wage_floor: float = rules.WAGE_FLOOR
) -> DataFrame:
    """Report cleaned posting metrics per quarter and category, with quarter-over-quarter change."""
    return with_quarterly_changes(quarterly_metrics(postings, wage_floor))


def quarterly_metrics(
    postings: DataFrame, wage_floor: float = rules.WAGE_FLOOR
) -> DataFrame:
    """Aggregate cleaned postings by quarter and category, deduplicating by id within each group."""
    group_keys = ["quarter_start", "search_category"]
    cleaned = drop_test_records(postings).withColumn(
        "quarter_start", utc_period("extracted_at", "quarter")
    )
    order = ascending("extracted_at", page_number(), "salary_min", "company")
    deduplicated = checkpoint(
        first_per_key(cleaned, [*group_keys, "id"], order).select(
            *group_keys, "salary_min", "company"
        )
    )
    company_counts = deduplicated.groupBy(group_keys).agg(
        F.count_distinct(company_key()).alias("companies")
    )
    salaries = quantiles.compute_distribution(
        deduplicated, group_keys, annual_salary(wage_floor), paid=F.count("salary_min")
    )
    metrics = salaries.summarise(
        postings=quantiles.row_count(),
        pct_with_salary=percent(F.sum("paid"), quantiles.row_count()),
        median_salary_min=quantiles.lower_median(),
    )
    return metrics.join(company_counts, group_keys).select(
        *group_keys, "postings", "companies", "pct_with_salary", "median_salary_min"
    )


def with_quarterly_changes(metrics: DataFrame) -> DataFrame:
    """Add the changes from the previous calendar quarter to the output of ``quarterly_metrics``."""
    category_window = Window.partitionBy("search_category").orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(category_window) == F.add_months(
        "quarter_start", -3
    )

    def quarterly_change(column: str) -> Column:
        return F.when(
            is_consecutive, F.col(column) - F.lag(column).over(category_window)
        )

    return metrics.withColumns(
        {
            "postings_change": quarterly_change("postings"),
            "median_change": quarterly_change("median_salary_min"),
        }
    )
