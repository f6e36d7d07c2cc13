"""Column profiling for any table. NaN is treated as missing, and metrics round half to even."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vacantia.functions.columns import as_double, columns_of_type, nan_to_null
from vacantia.functions.numbers import percent
from vacantia.functions.times import parse_utc
from vacantia.operators import quantiles
from vacantia.operators.ordering import descending_by, top_per_key
from vacantia.operators.shaping import (
    count_by,
    add_missing_column_rows,
    to_long_form,
    make_struct,
    explode_structs,
)
from vacantia.scratch import checkpoint


def column_distributions(
    df: DataFrame, columns: Sequence[str]
) -> quantiles.Distribution:
    """Compute the distribution of each numeric column in one pass, keyed by ``column_name``."""
    values = to_long_form(df, {name: as_double(df, name) for name in columns})
    return quantiles.compute_distribution(values, ["column_name"], F.col("value"))


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, median, stddev, min, max and null percentage per numeric column."""
    null_count = quantiles.row_count() - quantiles.value_count()
    stats = column_distributions(df, columns).summarise(
        value_count=quantiles.value_count(),
        mean_value=F.bround(quantiles.mean(), 2),
        median_value=F.bround(quantiles.quantile(0.5), 2),
        std_value=F.bround(quantiles.sample_std(), 2),
        min_value=F.min("value"),
        max_value=F.max("value"),
        null_pct=F.bround(percent(null_count, quantiles.row_count()), 1),
    )
    return add_missing_column_rows(stats, columns).fillna(0, ["value_count"])


def value_counts(
    df: DataFrame, columns: Sequence[str], n: int = 15, keep_null: Collection[str] = ()
) -> DataFrame:
    """Return each column's ``n`` most frequent values, with its non-null and distinct counts.

    Nulls are included in the ranking only for the ``keep_null`` columns.
    """
    numeric_columns = columns_of_type(df, NumericType)
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    structs = [
        make_struct(
            column_name=name,
            text_value=(
                null_string
                if name in numeric_columns
                else nan_to_null(df, name).cast("string")
            ),
            number_value=(
                as_double(df, name) if name in numeric_columns else null_double
            ),
        )
        for name in columns
    ]
    counts = checkpoint(
        count_by(
            explode_structs(df, structs), "column_name", "text_value", "number_value"
        )
    )
    has_value = F.isnotnull("text_value") | F.isnotnull("number_value")
    totals = counts.groupBy("column_name").agg(
        quantiles.sum_or_zero(F.when(has_value, F.col("postings"))).alias(
            "non_null_rows"
        ),
        F.count_if(has_value).alias("distinct_values"),
    )
    candidates = counts.filter(has_value | F.col("column_name").isin(*keep_null))
    order = descending_by("postings", "number_value", "text_value")
    top_df = top_per_key(candidates, ["column_name"], order, n)
    return top_df.select(
        "column_name", "place", "text_value", "number_value", "postings"
    ).join(totals, "column_name")


def column_coverage(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return each column's fill rate, distinct count and ``n`` most frequent values as examples."""
    string_exprs = {name: nan_to_null(df, name).cast("string") for name in columns}
    counts = checkpoint(frequencies(df, string_exprs))
    non_null_count = quantiles.sum_or_zero(
        F.when(F.isnotnull("value"), F.col("occurrences"))
    )
    coverage = counts.groupBy("column_name").agg(
        F.bround(percent(non_null_count, F.sum("occurrences")), 1).alias("pct_present"),
        F.count("value").alias("distinct_values"),
    )
    examples = (
        most_frequent(counts.filter(F.isnotnull("value")), n)
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "examples"
            )
        )
    )
    return (
        add_missing_column_rows(coverage.join(examples, "column_name", "left"), columns)
        .fillna(0, ["pct_present", "distinct_values"])
        .withColumn("examples", F.coalesce("examples", F.array()))
    )


def frequencies(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Count ``occurrences`` per ``column_name`` and ``value``."""
    return count_by(
        to_long_form(df, values), "column_name", "value", name="occurrences"
    )


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of ``frequencies`` per column, with their rank in ``place``."""
    return top_per_key(
        counts, ["column_name"], descending_by("occurrences", "value"), n
    )


def group_presence(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute each group's row count and the column's non-null count and percentage."""
    row_count = F.count("*")
    non_null_count = F.count(nan_to_null(df, column))
    return df.groupBy(by).agg(
        row_count.alias("total_rows"),
        non_null_count.alias("present_rows"),
        F.bround(percent(non_null_count, row_count), 1).alias("pct_present"),
    )


def group_stats(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute ``group_presence`` plus the mean, median, min and max, rounded to whole numbers."""
    row_count = quantiles.row_count()
    non_null_count = quantiles.value_count()
    return quantiles.compute_distribution(df, [by], as_double(df, column)).summarise(
        total_rows=row_count,
        present_rows=non_null_count,
        pct_present=F.bround(percent(non_null_count, row_count), 1),
        mean_value=F.bround(quantiles.mean()),
        median_value=F.bround(quantiles.quantile(0.5)),
        min_value=F.bround(F.min("value")),
        max_value=F.bround(F.max("value")),
    )


def presence_crosstab(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Cross-tabulate whether ``column`` is non-null against ``flag``, with 0 for empty cells."""
    has_value = nan_to_null(df, column).isNotNull()
    flag_counts = df.groupBy(
        F.coalesce(nan_to_null(df, flag).cast("string"), F.lit("ABSENT")).alias("flag")
    ).agg(F.count_if(has_value).alias("true"), F.count_if(~has_value).alias("false"))
    presence_col = f"has_{column}"
    cells = flag_counts.unpivot("flag", ["true", "false"], "answer", "postings").select(
        F.col("answer").cast("boolean").alias(presence_col), "flag", "postings"
    )
    return cells.join(
        cells.filter(F.col("postings") > 0).select(presence_col).distinct(),
        presence_col,
    )


def timestamp_parse_audit(df: DataFrame, column: str = "created") -> DataFrame:
    """Count the values that fail to parse as UTC timestamps and report the range of the rest."""
    text = nan_to_null(df, column)
    return df.select(text.alias("text"), parse_utc(text).alias("instant")).agg(
        F.count("*").alias("total_records"),
        F.count_if(F.isnull("instant")).alias("unparseable"),
        F.count_if(F.isnull("text")).alias("null_inputs"),
        F.min("instant").alias("earliest"),
        F.max("instant").alias("latest"),
    )
