"""Profile raw JSON records before flattening loses type and key-presence information.

The input records are the output of ``vacantia.sources.pages.explode_page_records``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions import variants
from vacantia.functions.numbers import percent
from vacantia.operators.ordering import with_lead
from vacantia.operators.shaping import (
    count_by,
    add_missing_column_rows,
    to_long_form,
    make_struct,
    explode_structs,
)
from vacantia.schema import AREA_PATH, DOCUMENTED_PATHS
from vacantia.scratch import checkpoint, checkpoint_and_count

_PREVIEW_TITLE_LENGTH = 50


def field_states(
    records: DataFrame,
    paths: Sequence[str] = DOCUMENTED_PATHS,
    by: str = "search_category",
) -> DataFrame:
    """Count the records in which each JSON path is present, null, empty or absent, per group."""
    values = to_long_form(
        records, {path: _value_at_path(path) for path in paths}, keep=[by]
    )
    return (
        values.withColumn("state", variants.json_state(F.col("value")))
        .groupBy(by, F.col("column_name").alias("field_path"))
        .agg(
            *(
                F.count_if(F.col("state") == s).alias(f"{s}_count")
                for s in variants.JSON_STATES
            ),
            F.count("*").alias("category_records"),
        )
    )


def field_presence(
    states: DataFrame, paths: Sequence[str] = DOCUMENTED_PATHS
) -> DataFrame:
    """Sum ``field_states`` across groups and add the percentage present (0 for empty input)."""
    totals = states.groupBy(F.col("field_path").alias("column_name")).agg(
        *(
            F.sum(f"{state}_count").alias(f"{state}_count")
            for state in variants.JSON_STATES
        ),
        F.sum("category_records").alias("total_records"),
    )
    rates = totals.withColumn(
        "pct_present", F.bround(percent("present_count", "total_records"), 2)
    )
    return (
        add_missing_column_rows(rates, paths)
        .fillna(0)
        .withColumnRenamed("column_name", "field_path")
    )


def key_consistency(records: DataFrame) -> DataFrame:
    """Classify each observed top-level key as ``always`` or ``sometimes`` present."""
    counts = checkpoint(_key_counts(records))
    is_total = F.isnull("key_name")
    is_always_present = F.col("records_with_key") == F.col("total_records")
    return (
        counts.filter(~is_total)
        .withColumn(
            "total_records", counts.filter(is_total).select("records_with_key").scalar()
        )
        .withColumn(
            "presence", F.when(is_always_present, "always").otherwise("sometimes")
        )
    )


def field_presence_drift(records: DataFrame) -> DataFrame:
    """Compare each key's presence rate with the previous run, for every run after the first."""
    counts, row_count = checkpoint_and_count(_key_counts(records, "extracted_at"))
    is_total = F.isnull("key_name")
    runs = counts.filter(is_total).select(
        "extracted_at", F.col("records_with_key").alias("records")
    )
    run_pairs = with_lead(
        runs, [], ["extracted_at"], F.struct(runs.columns), -1, row_count
    )
    run_structs = [
        make_struct(is_later=True, run=F.col("extracted_at"), size=F.col("records")),
        make_struct(
            is_later=False, run=F.col("previous_run"), size=F.col("neighbour.records")
        ),
    ]
    comparisons = explode_structs(
        run_pairs.withColumn("previous_run", F.col("neighbour.extracted_at")).filter(
            "position > 1"
        ),
        run_structs,
        keep=["extracted_at", "previous_run"],
    )
    is_later = F.col("is_later")
    pct = percent("records_with_key", "size")
    drift = (
        F.when(F.col("pct_before") == 0, "appeared")
        .when(F.col("pct_now") == 0, "vanished")
        .otherwise("stayed")
    )
    return (
        comparisons.join(
            counts.filter(~is_total).withColumnRenamed("extracted_at", "run"), "run"
        )
        .groupBy("extracted_at", "key_name", "previous_run")
        .agg(
            F.max(F.when(is_later, pct).otherwise(0.0)).alias("pct_now"),
            F.max(F.when(~is_later, pct).otherwise(0.0)).alias("pct_before"),
        )
        .withColumn("drift", drift)
    )


def salary_flag_split(records: DataFrame) -> DataFrame:
    """Count predicted and non-predicted salaries among the records with a salary key.

    The provider encodes the predicted flag as ``"1"``, ``1`` or ``true``.
    """
    flag = _value_at_path("salary_is_predicted")
    is_true = (F.schema_of_variant(flag) == "BOOLEAN") & flag.try_cast("boolean")
    is_predicted = (
        (variants.json_string(flag) == "1")
        | (variants.json_number(flag) == 1)
        | is_true
    )
    return _filter_has_key(records, "salary_min").agg(
        F.count("*").alias("with_salary_key"),
        F.count_if(is_predicted).alias("predicted_count"),
        (F.count("*") - F.count_if(is_predicted)).alias("real_count"),
    )


def value_type_census(
    records: DataFrame,
    path: str = "salary_is_predicted",
    required_key: str = "salary_min",
) -> DataFrame:
    """Count the records that have ``required_key`` by JSON type and raw value at ``path``."""
    return count_by(
        _filter_has_key(records, required_key).select(
            _value_at_path(path).alias("value")
        ),
        variants.json_type(F.col("value")).alias("json_type"),
        variants.scalar_text(F.col("value")).alias("raw_value"),
        name="record_count",
    )


def sample_records(
    records: DataFrame, required_key: str = "salary_min", n: int = 5
) -> DataFrame:
    """Preview the first ``n`` records that have ``required_key``, in file order."""
    sample_df = (
        _filter_has_key(records, required_key)
        .orderBy("file_path", "result_pos")
        .limit(n)
    )
    return sample_df.select(
        "file_path",
        "result_pos",
        F.substring(
            variants.json_text(_value_at_path("title")), 1, _PREVIEW_TITLE_LENGTH
        ).alias("title"),
        variants.json_number(_value_at_path("salary_min")).alias("salary_min"),
        variants.json_number(_value_at_path("salary_max")).alias("salary_max"),
        variants.json_text(_value_at_path("category.label")).alias("category_label"),
    )


def area_rollup(records: DataFrame) -> DataFrame:
    """Count records and distinct postings at each level of the location hierarchy.

    Each hierarchy starts at the country and is truncated before its first non-string entry.
    """
    entries = F.try_variant_get("record", f"$.{AREA_PATH}", "array<variant>")
    locations = records.select(
        variants.json_text(_value_at_path("id")).alias("id"),
        variants.json_number(_value_at_path("salary_min"))
        .isNotNull()
        .alias("has_salary"),
        F.transform(entries, variants.json_string).alias("names"),
    ).filter(F.isnotnull("id"))
    prefixes = F.transform("names", lambda _, i: F.slice("names", 1, i + 1))
    valid_prefixes = F.filter(prefixes, lambda names: F.forall(names, F.isnotnull))
    return (
        locations.withColumn("area", F.explode(valid_prefixes))
        .groupBy(
            F.size("area").alias("area_depth"),
            F.array_join("area", " > ").alias("area_path"),
            "id",
        )
        .agg(F.count("*").alias("sightings"), F.max("has_salary").alias("has_salary"))
        .groupBy("area_depth", "area_path")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("distinct_postings"),
            F.count_if("has_salary").alias("with_salary"),
        )
    )


def _value_at_path(path: str) -> Column:
    return variants.get_variant_at_path("record", path)


def _filter_has_key(records: DataFrame, key: str) -> DataFrame:
    return records.filter(_value_at_path(key).isNotNull())


def _key_counts(records: DataFrame, *by: str) -> DataFrame:
    """Count records per group and top-level key. The row with a null key holds the group total."""
    keys = F.map_keys(F.col("record").try_cast("map<string, variant>"))
    keys_with_total = F.array_append(
        F.coalesce(keys, F.array()), F.lit(None).cast("string")
    )
    exploded = records.select(*by, F.explode(keys_with_total).alias("key_name"))
    return count_by(exploded, *by, "key_name", name="records_with_key")
