"""Monthly missing-salary rates for agencies versus direct employers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.numbers import percent
from vacantia.functions.postings import company_key, page_number
from vacantia.functions.times import utc_period
from vacantia.operators.ordering import ascending, first_per_key
from vacantia.operators.staging import drop_test_records


def salary_opacity_trend(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the missing-salary rate per extraction month, category and advertiser type.

    Test records are dropped and postings are deduplicated per month and category. The advertiser
    type is ``unnamed`` without a company name, ``intermediary`` or ``employer`` if the editor's
    labels all agree, and ``undecided`` otherwise. ``gap_points`` is the percentage-point difference
    from employers, and ``change_points`` is the change from the previous calendar month.
    """
    group_keys = ["month_start", "search_category"]
    join_key = company_key().alias("company_key")
    month = utc_period("extracted_at", "month")
    valid_df = drop_test_records(postings).withColumn("month_start", month)
    order = ascending("extracted_at", page_number(), "salary_min", "company")
    # Aggregate before the join so even the largest agency has one row per month and category.
    company_counts = (
        first_per_key(valid_df, [*group_keys, "id"], order)
        .groupBy(*group_keys, join_key)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("salary_min")).alias("silent"),
        )
    )
    all_intermediary = F.min("is_intermediary")
    any_intermediary = F.max("is_intermediary")
    company_types = labels.groupBy(join_key).agg(
        F.when(all_intermediary, "intermediary")
        .when(~any_intermediary, "employer")
        .alias("verdict")
    )
    advertiser_type = F.when(
        F.col("company_key") != "", F.coalesce("verdict", F.lit("undecided"))
    )
    rates = (
        company_counts.join(company_types, "company_key", "left")
        .groupBy(
            *group_keys, advertiser_type.otherwise("unnamed").alias("advertiser_type")
        )
        .agg(F.sum("rows").alias("postings"), F.sum("silent").alias("without_salary"))
        .withColumn("pct_without_salary", percent("without_salary", "postings"))
    )

    pct = F.col("pct_without_salary")
    employer_pct = F.max(F.when(F.col("advertiser_type") == "employer", pct))
    month_window = Window.partitionBy("search_category", "advertiser_type").orderBy(
        "month_start"
    )
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return rates.withColumns(
        {
            "gap_points": pct - employer_pct.over(Window.partitionBy(group_keys)),
            "change_points": F.when(
                is_consecutive, pct - F.lag(pct).over(month_window)
            ),
        }
    )
