"""Idempotent cleaning rules that transform the raw table into the staging table."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.postings import (
    below_floor,
    company_key,
    is_test_record,
    page_number,
)
from vacantia.operators.ordering import ascending, first_per_key, top_per_key
from vacantia.operators.skew import rows_per_task
from vacantia.scratch import checkpoint

# Columns the cleaning rules need after deduplication.
_RULE_COLUMNS = ("title", "company", "salary_min", "salary_max")


def stage_postings(
    postings: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by id, drop test records, add a company key and flag non-annual salaries.

    If ``columns`` is given, other raw columns are pruned unless a rule needs them.
    """
    required_cols = None if columns is None else [*columns, *_RULE_COLUMNS]
    return (
        postings.transform(dedupe_postings, columns=required_cols)
        .transform(drop_test_records)
        .transform(normalise_company)
        .transform(flag_salary_unit)
    )


def dedupe_postings(
    postings: DataFrame,
    keys: Sequence[str] = ("id",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by run, category, page and, if known, position on page.

    The remaining columns break ties, so the result does not depend on input order.

    If ``columns`` is given, the same rows are returned with only those columns and the keys. Other
    columns, such as long descriptions, are then read and shuffled only when needed to break a tie.
    """
    position_cols = ["result_pos"] if "result_pos" in postings.columns else []
    sort_cols = ["extracted_at", "search_category", "_page", *position_cols]
    tiebreak_cols = [
        name for name in postings.columns if name not in {*keys, *sort_cols}
    ]
    with_page = postings.withColumn("_page", page_number())
    sort_order = ascending(*sort_cols, *tiebreak_cols)
    if columns is None:
        return first_per_key(with_page, keys, sort_order).drop("_page")

    output_cols = [name for name in postings.columns if name in {*keys, *columns}]
    sort_prefix = [
        *sort_cols,
        *takewhile(lambda name: name in output_cols, tiebreak_cols),
    ]
    first_rows = checkpoint(
        _first_rows_with_tie_flag(with_page, keys, sort_prefix, output_cols)
    )
    tied_rows = first_rows.filter("_is_tied")
    if tied_rows.isEmpty():
        return first_rows.select(output_cols)

    # Resolve ties per hash bucket, so the broadcast size is bounded however many keys are tied.
    bucket = F.pmod(F.xxhash64(*keys), F.lit(rows_per_task(postings.sparkSession)))
    tied_buckets = F.broadcast(tied_rows.select(bucket.alias("_bucket")).distinct())
    resolved = first_rows.join(tied_buckets, bucket == F.col("_bucket"), "anti")
    unresolved = with_page.join(tied_buckets, bucket == F.col("_bucket"), "semi")
    return resolved.select(output_cols).union(
        first_per_key(unresolved, keys, sort_order).select(output_cols)
    )


def drop_test_records(
    postings: DataFrame, phrases: Sequence[str] = rules.TEST_TITLE_PHRASES
) -> DataFrame:
    """Remove the provider's test records. Rows without a title are kept."""
    return postings.filter(~is_test_record(phrases))


def normalise_company(postings: DataFrame) -> DataFrame:
    """Add a normalised ``company_key`` column, preserving the original company name."""
    return postings.withColumn("company_key", company_key())


def flag_salary_unit(postings: DataFrame, floor: float = rules.WAGE_FLOOR) -> DataFrame:
    """Flag salaries below the wage floor and copy other salary bounds to ``annual_`` columns."""
    is_annual = ~below_floor(floor)
    return postings.withColumns(
        {
            "below_floor": below_floor(floor),
            "annual_salary_min": F.when(is_annual, F.col("salary_min")),
            "annual_salary_max": F.when(is_annual, F.col("salary_max")),
        }
    )


def scope_filter(
    df: DataFrame, categories: Sequence[str] = rules.SCOPE_CATEGORIES
) -> DataFrame:
    """Keep rows whose ``search_category`` is in ``categories``."""
    return df.filter(F.col("search_category").isin(*categories))


def _first_rows_with_tie_flag(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's first row, setting ``_is_tied`` if that row is ambiguous.

    A tie with the second row is harmless if their ``columns`` match. If the third row also ties,
    more may follow, so the key is flagged. Three rows per key are therefore enough, which also
    caps what each task shuffles for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*ascending(*sort_cols))

    def matches_lead(names: Sequence[str], offset: int) -> Column:
        return (
            F.lead(F.struct(*names), offset).over(window).eqNullSafe(F.struct(*names))
        )

    return (
        top_per_key(df, keys, ascending(*sort_cols), 3, place="_place")
        .withColumn(
            "_is_tied",
            (matches_lead(sort_cols, 1) & ~matches_lead(columns, 1))
            | matches_lead(sort_cols, 2),
        )
        .filter(F.col("_place") == 1)
        .select(*columns, "_is_tied")
    )
