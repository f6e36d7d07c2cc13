"""Exploratory analysis of any table: shape, nulls, duplicates, statistics and frequent values.

Distinct strings and rows are counted by 128-bit fingerprints to avoid shuffling the full values.
At that length, accidental hash collisions are negligible even among a trillion values.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NumericType, StringType, StructType

from vacantia.functions.columns import (
    columns_of_type,
    content_hash,
    quoted_col,
    nan_to_null,
)
from vacantia.functions.numbers import percent
from vacantia.operators import quantiles
from vacantia.operators.ordering import descending_by
from vacantia.operators.profiling import (
    column_distributions,
    frequencies,
    most_frequent,
)
from vacantia.operators.shaping import (
    aggregate_rows,
    constant_rows,
    count_by,
    add_missing_column_rows,
    make_struct,
    explode_structs,
)
from vacantia.schema import FREE_TEXT_COLUMNS
from vacantia.scratch import checkpoint

# Placeholder column name under which _column_counts reports whole-row counts.
_WHOLE_ROW = "(whole row)"


def table_shape(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position and type, with the table's row and column counts."""
    columns = [
        make_struct(ordinal=ordinal, column_name=name, data_type=data_type)
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    shape_df = count_by(df, name="row_count").withColumn(
        "column_count", F.lit(len(columns))
    )
    return explode_structs(shape_df, columns, keep=shape_df.columns)


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage of each column that has nulls, highest first."""
    return _null_summary(_null_counts(df)).orderBy(
        descending_by("nulls", "column_name")
    )


def duplicate_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """Count rows, distinct keys, and duplicates by key and by whole row. Nulls compare equal."""
    return _duplicate_summary(_column_counts(df, [key]), key)


def numeric_describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    columns = columns_of_type(df, NumericType)
    stats = column_distributions(df, columns).summarise(
        count=quantiles.value_count(),
        mean=quantiles.mean(),
        std=quantiles.sample_std(),
        min=F.min("value"),
        q1=quantiles.quantile(0.25),
        median=quantiles.quantile(0.5),
        q3=quantiles.quantile(0.75),
        max=F.max("value"),
    )
    return add_missing_column_rows(stats, columns).fillna(0, ["count"])


def categorical_profile(
    df: DataFrame, free_text: Collection[str] = FREE_TEXT_COLUMNS, n: int = 10
) -> DataFrame:
    """Return the ``top`` ``n`` values per string column, or a ``distinct`` count for free text."""
    counts = _column_counts(df, _free_text_columns(df, free_text), whole_rows=False)
    return _text_profile(df, counts, free_text, n)


def eda_report(
    df: DataFrame,
    key: str = "id",
    free_text: Collection[str] = FREE_TEXT_COLUMNS,
    n: int = 10,
) -> DataFrame:
    """Combine all five profiles into one table of ``section, column_name, metric, item, amount``.

    Free text makes up most of a table's bytes, so all metrics that read it share a single pass.
    """
    counted_columns = {key, *_free_text_columns(df, free_text)}
    counts = checkpoint(_column_counts(df, counted_columns))
    shape_df = counts.filter(F.col("column_name") == _WHOLE_ROW).select(
        "rows", F.lit(len(df.columns)).alias("columns")
    )
    types = [{"column_name": name, "item": data_type} for name, data_type in df.dtypes]
    sections = [
        _to_report_section(shape_df, "shape"),
        constant_rows(
            df.sparkSession, types, "column_name: string, item: string"
        ).withColumns({"section": F.lit("shape"), "metric": F.lit("type")}),
        _to_report_section(_null_summary(counts), "missing"),
        _to_report_section(
            _duplicate_summary(counts, key).drop("total_rows"), "duplicates"
        ),
        _text_profile(df, counts, free_text, n).withColumn("section", F.lit("text")),
    ]
    if (remaining_df := df.drop(*counted_columns)).columns:
        sections.append(
            _to_report_section(_null_summary(_null_counts(remaining_df)), "missing")
        )
    if columns_of_type(df, NumericType):
        sections.append(_to_report_section(numeric_describe(df), "numeric"))
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)
    return report.select("section", "column_name", "metric", "item", "amount")


def _null_counts(df: DataFrame) -> DataFrame:
    row_count = F.count("*")
    counts = [
        make_struct(
            column_name=name,
            rows=row_count,
            nulls=row_count - F.count(nan_to_null(df, name)),
        )
        for name in df.columns
    ]
    return aggregate_rows(df, counts)


def _column_counts(
    df: DataFrame, columns: Collection[str], whole_rows: bool = True
) -> DataFrame:
    """Count ``rows``, ``nulls`` and ``distinct`` non-null values per ``column_name`` in one pass."""
    # Serialise to JSON: Spark cannot hash maps and ignores null positions in arrays and structs.
    nested_columns = columns_of_type(df, ArrayType, MapType, StructType)
    df = df.withColumns({name: F.to_json(quoted_col(name)) for name in nested_columns})
    fingerprints = {
        name: F.when(nan_to_null(df, name).isNotNull(), _fingerprint([name]))
        for name in sorted(columns)
    }
    value_exprs = {name: quoted_col(name) for name in fingerprints}
    value_exprs[_WHOLE_ROW] = _fingerprint(df.columns if whole_rows else [])
    counts = (
        frequencies(df.withColumns(fingerprints), value_exprs)
        .groupBy("column_name")
        .agg(
            F.sum("occurrences").alias("rows"),
            F.sum(F.when(F.isnull("value"), F.col("occurrences"))).alias("nulls"),
            F.count("value").alias("distinct"),
        )
    )
    return add_missing_column_rows(counts, list(value_exprs)).fillna(0)


def _fingerprint(columns: Sequence[str]) -> Column:
    return make_struct(
        high=content_hash(columns, seed=1), low=content_hash(columns, seed=2)
    )


def _free_text_columns(df: DataFrame, free_text: Collection[str]) -> list[str]:
    return [name for name in columns_of_type(df, StringType) if name in free_text]


def _null_summary(counts: DataFrame) -> DataFrame:
    null_pct = F.bround(percent("nulls", "rows"), 2).alias("null_pct")
    return counts.filter(F.col("nulls") > 0).select("column_name", "nulls", null_pct)


def _duplicate_summary(counts: DataFrame, key: str) -> DataFrame:
    def count_distinct(name: str) -> Column:
        distinct_with_null = F.col("distinct") + (F.col("nulls") > 0).cast("int")
        return F.max(F.when(F.col("column_name") == name, distinct_with_null))

    return counts.agg(
        F.max("rows").alias("total_rows"),
        count_distinct(key).alias("distinct_ids"),
        (F.max("rows") - count_distinct(key)).alias("duplicate_ids"),
        (F.max("rows") - count_distinct(_WHOLE_ROW)).alias("duplicate_rows"),
    )


def _text_profile(
    df: DataFrame, counts: DataFrame, free_text: Collection[str], n: int
) -> DataFrame:
    profile = counts.filter(
        F.col("column_name").isin(_free_text_columns(df, free_text))
    ).select("column_name", F.lit("distinct"), F.lit(None).cast("string"), "distinct")
    if categorical := [
        name for name in columns_of_type(df, StringType) if name not in free_text
    ]:
        top_df = most_frequent(
            frequencies(df, {name: quoted_col(name) for name in categorical}), n
        )
        profile = profile.union(
            top_df.select("column_name", F.lit("top"), "value", "occurrences")
        )
    return profile.toDF("column_name", "metric", "item", "amount")


def _to_report_section(stats: DataFrame, section: str) -> DataFrame:
    """Unpivot the metric columns into ``metric, amount`` rows labelled with ``section``."""
    metrics = stats.drop("column_name").columns
    structs = [
        make_struct(metric=name, amount=F.col(name).cast("double")) for name in metrics
    ]
    id_columns = stats.drop(*metrics).columns
    return explode_structs(stats, structs, keep=id_columns).withColumn(
        "section", F.lit(section)
    )
