"""Cross-column consistency checks and the data quality report for the raw table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vacantia import rules
from vacantia.functions import postings as row
from vacantia.functions.columns import columns_of_type, nan_to_null
from vacantia.functions.numbers import percent
from vacantia.operators.duplicates import OBSERVATION_KEY
from vacantia.operators.shaping import (
    aggregate_rows,
    count_by,
    null_safe_join,
    to_long_form,
    make_struct,
    explode_structs,
)
from vacantia.operators.skew import broadcast_if_small
from vacantia.scratch import checkpoint_and_count

# Column pairs that should be either both populated or both null.
COLUMN_PAIRS = {
    "salary": ("salary_min", "salary_max"),
    "coordinates": ("latitude", "longitude"),
}


def quality_report(
    postings: DataFrame,
    floor: float = rules.WAGE_FLOOR,
    high_salary: float = rules.HIGH_SALARY_THRESHOLD,
    stale_days: int = rules.STALE_DAYS,
    ceiling: int = rules.MAX_DESCRIPTION_LENGTH,
    country: str = rules.COUNTRY,
) -> DataFrame:
    """Run twelve data quality checks and return the failing and applicable row counts for each."""
    all_row_checks = {
        "missing_company": F.isnull("company"),
        "missing_salary": F.isnull("salary_min"),
        "missing_coordinates": F.isnull("latitude"),
        "truncated_description": row.is_truncated(ceiling),
        "category_mismatch": row.is_mismatch_or_null(),
        "country_only": ~row.is_locatable(country),
        "test_record": row.is_test_record(),
        "stale": row.is_older_than(stale_days, "extracted_at"),
    }
    salary_checks = {
        "below_floor": row.below_floor(floor),
        "high_salary": F.col("salary_min") > high_salary,
        "inverted_range": F.col("salary_min") > F.col("salary_max"),
    }
    conditions = all_row_checks | salary_checks
    counts = postings.agg(
        F.count("*").alias("rows"),
        F.count("salary_min").alias("salaried"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    # Count distinct observations separately to shuffle only two columns, not every counter.
    observation_count = count_by(postings.select(*OBSERVATION_KEY).distinct()).scalar()
    denominators = {
        **dict.fromkeys([*all_row_checks, "repeated_id"], "rows"),
        **dict.fromkeys(salary_checks, "salaried"),
    }
    checks = [
        make_struct(
            check_name=name, failing=F.col(name), denominator=F.col(denominator)
        )
        for name, denominator in denominators.items()
    ]
    report = explode_structs(
        counts.withColumn("repeated_id", F.col("rows") - observation_count), checks
    )
    return report.withColumn("pct_failing", percent("failing", "denominator"))


def column_mismatch(
    df: DataFrame, first_col: str = "category_tag", second_col: str = "search_category"
) -> DataFrame:
    """Count rows where two columns differ or either is null. Zero means one column is redundant."""
    return df.agg(
        F.count_if(row.is_mismatch_or_null(first_col, second_col)).alias(
            "mismatched_rows"
        ),
        F.count("*").alias("total_rows"),
    )


def inverted_range(
    df: DataFrame, lower_col: str = "salary_min", upper_col: str = "salary_max"
) -> DataFrame:
    """Count rows whose lower bound exceeds the upper bound, and rows that have both bounds."""
    is_inverted = nan_to_null(df, lower_col) > nan_to_null(df, upper_col)
    return df.agg(
        F.count_if(is_inverted).alias("inverted_rows"),
        F.count(is_inverted).alias("bounded_rows"),
    )


def paired_presence(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]] = COLUMN_PAIRS
) -> DataFrame:
    """For each column pair, count rows where both, only one or neither is populated."""

    def count_presence(name: str, first_col: str, second_col: str) -> Column:
        has_first, has_second = (
            nan_to_null(df, column).isNotNull() for column in (first_col, second_col)
        )
        return make_struct(
            pair_name=name,
            both_present=F.count_if(has_first & has_second),
            first_only=F.count_if(has_first & ~has_second),
            second_only=F.count_if(~has_first & has_second),
            neither_present=F.count_if(~has_first & ~has_second),
        )

    return aggregate_rows(
        df, [count_presence(name, *columns) for name, columns in pairs.items()]
    )


def constant_columns(df: DataFrame, by: str = "extracted_at") -> DataFrame:
    """Find the columns that are ``all_null`` or ``constant`` within each run.

    Strings are compared by 64-bit hash, because min/max on strings would make Spark sort whole
    rows. Only string columns that are constant in some run are rescanned to fetch their value.
    """
    string_cols = columns_of_type(df, StringType)

    def profile_column(name: str) -> Column:
        value = nan_to_null(df, name)
        comparison_value = F.xxhash64(value) if name in string_cols else value
        return make_struct(
            column_name=name,
            present=F.count(value),
            has_one_value=F.min(comparison_value) == F.max(comparison_value),
            run_rows=F.count("*"),
        )

    stats = aggregate_rows(
        df, [profile_column(name) for name in df.columns if name != by], [by]
    )
    is_constant = F.col("has_one_value") & (F.col("present") == F.col("run_rows"))
    flagged, num_flagged = checkpoint_and_count(
        stats.filter(is_constant | (F.col("present") == 0))
    )
    constant_strings = flagged.filter(
        is_constant & F.col("column_name").isin(string_cols)
    )
    values = _get_constant_values(df, constant_strings, num_flagged, by)
    return null_safe_join(flagged, values, [by, "column_name"], "left").select(
        by,
        "column_name",
        F.when(is_constant, "constant").otherwise("all_null").alias("verdict"),
        F.col("value").alias("constant_text"),
        "run_rows",
    )


def _get_constant_values(
    df: DataFrame, constants: DataFrame, max_rows: int, by: str
) -> DataFrame:
    """Return the constant ``value`` for each group and ``column_name`` in ``constants``."""
    keys_df = constants.select(by, "column_name")
    (names,) = keys_df.agg(F.collect_set("column_name")).first()
    if not names:
        return keys_df.withColumn("value", F.lit(None).cast("string"))
    values = to_long_form(
        df, {name: nan_to_null(df, name) for name in sorted(names)}, keep=[by]
    )
    return null_safe_join(
        values, broadcast_if_small(keys_df, max_rows), keys_df.columns, "semi"
    ).distinct()
