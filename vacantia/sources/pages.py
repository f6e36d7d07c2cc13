"""Parse landed files into typed postings without a shuffle.

Steps: ``filter_page_files``, ``explode_page_records``, ``flatten_postings``, ``prepare_load``.
``validate_files`` runs the whole pipeline and keeps invalid rows with their rejection reason.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia import rules
from vacantia.functions.times import FILE_STAMP_FORMAT, format_utc, parse_utc
from vacantia.functions.variants import get_variant_at_path, json_number, json_text
from vacantia.schema import NUMBER, POSTING_COLUMNS, POSTING_FIELDS, PostingField

# Pages and catalogues share this envelope. Values stay variants until their type is checked.
ENVELOPE_SCHEMA = "struct<count: variant, results: array<variant>>"

PAGE_KEY = ("extracted_at", "search_category", "page_number")
REJECT_COLUMNS = ("file_path", "result_pos", "reason", "id", "created_text")

# Metadata columns that validation adds to each record.
VALIDATION_FIELDS = (
    StructType()
    .add("file_path", "string")
    .add("result_pos", "integer")
    .add("reason", "string")
    .add("created_text", "string")
    .add("raw_record", "string")
)

_FILE_LEVEL_POS = -1
_END_SENTINEL = "end of payload 5d1c"


def page_file_name(
    run_ts: Column | str,
    category: Column | str,
    page: Column | str,
    prefix: str = rules.FILE_PREFIX,
) -> Column:
    """Build a page's file name in the format that ``with_file_provenance`` parses."""
    timestamp = format_utc(run_ts, FILE_STAMP_FORMAT)
    return F.format_string(
        "%s_%s_p%d_%s.json", F.lit(prefix), category, page, timestamp
    )


def with_file_provenance(
    files_df: DataFrame, prefix: str = rules.FILE_PREFIX
) -> DataFrame:
    """Add the run timestamp, category and page parsed from ``file_path``; null for non-page files.

    The entire path must match ``<prefix>_<category>_p<page>_<YYYYMMDD>_<HHMMSS>.json``.
    """
    pattern = (
        rf"\A{re.escape(prefix)}_([a-z0-9-]+)_p([1-9]\d{{0,8}})"
        r"_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.json\z"
    )
    path = F.col("file_path")
    run_ts = parse_utc(F.regexp_replace(path, pattern, "$3-$4-$5T$6:$7:$8Z"))
    is_page = F.isnotnull("extracted_at")
    page = F.when(is_page, F.regexp_extract(path, pattern, 2))
    return files_df.withColumn(
        "extracted_at", F.when(path.rlike(pattern), run_ts)
    ).withColumns(
        {
            "search_category": F.when(is_page, F.regexp_extract(path, pattern, 1)),
            "page_number": page.cast("int"),
            "source_page": F.concat(F.lit("p"), page),
        }
    )


def filter_page_files(
    files_df: DataFrame, prefix: str = rules.FILE_PREFIX
) -> DataFrame:
    """Return only page files, including unreadable ones, with their provenance columns."""
    return with_file_provenance(files_df, prefix).filter(F.isnotnull("extracted_at"))


def with_envelope(files_df: DataFrame) -> DataFrame:
    """Add ``envelope``: the parsed payload, or null unless it is exactly one valid JSON object."""
    # Spark ignores anything after the first JSON value. Wrap the payload in an array ending in a
    # sentinel, so trailing text either fails the parse or shifts the sentinel's position.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(f',"{_END_SENTINEL}"]'))
    )
    second, third = (
        F.try_variant_get("_marked", f"$[{index}]", "variant") for index in (1, 2)
    )
    is_single_value = (second.try_cast("string") == _END_SENTINEL) & third.isNull()
    envelope = F.when(
        is_single_value, F.try_variant_get("_marked", "$[0]", ENVELOPE_SCHEMA)
    )
    return (
        files_df.withColumn("_marked", wrapped)
        .withColumn("envelope", envelope)
        .drop("_marked")
    )


def explode_page_records(pages_df: DataFrame) -> DataFrame:
    """Explode each payload's ``results`` into rows with ``result_pos`` and the raw ``record``."""
    return (
        _explode_results_outer(pages_df)
        .filter(F.isnotnull("result_pos"))
        .drop("is_readable")
    )


def flatten_postings(
    records_df: DataFrame, fields: Sequence[PostingField] = POSTING_FIELDS
) -> DataFrame:
    """Extract fields from ``record`` into columns. Missing, null and mistyped values become null.

    ``created`` stays a string here so that invalid values can be audited.
    """
    columns = {}
    for field in fields:
        if field.json_path:
            extract = json_number if field.data_type == NUMBER else json_text
            columns[field.name] = extract(
                get_variant_at_path("record", field.json_path)
            )
    return records_df.withColumns(columns)


def prepare_load(flat_df: DataFrame, extracted_at: datetime | None = None) -> DataFrame:
    """Parse ``created`` and add a rejection ``reason`` to invalid records. No cleaning is applied.

    The run timestamp comes from the file name unless ``extracted_at`` overrides it.
    """
    typed_df = flat_df.withColumns(
        {"created_text": F.col("created"), "created": parse_utc(F.col("created"))}
    )
    if extracted_at is not None:
        typed_df = typed_df.withColumn("extracted_at", F.lit(extracted_at))
    reason = F.when(F.isnull("id"), "missing_id").when(
        F.isnotnull("created_text") & F.isnull("created"), "bad_created"
    )
    return typed_df.withColumn("reason", reason)


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Return the raw table columns and ``VALIDATION_FIELDS`` for each record or unreadable page.

    ``reason`` is null for valid records. Rejected records keep their JSON in ``raw_record`` so
    they can be repaired. File-level errors have ``result_pos`` -1.
    """
    records_df = prepare_load(flatten_postings(_explode_results_outer(pages_df)))
    is_unreadable = ~F.col("is_readable")
    return records_df.filter(F.isnotnull("result_pos") | is_unreadable).select(
        *POSTING_COLUMNS,
        "file_path",
        F.coalesce("result_pos", F.lit(_FILE_LEVEL_POS)).alias("result_pos"),
        F.when(is_unreadable, "unreadable").otherwise(F.col("reason")).alias("reason"),
        "created_text",
        F.when(F.isnotnull("reason"), F.to_json("record")).alias("raw_record"),
    )


def validate_files(files_df: DataFrame, prefix: str = rules.FILE_PREFIX) -> DataFrame:
    """Run ``validate_pages`` and reject each top-level non-page file without opening it."""
    top_level_df = with_file_provenance(
        files_df.filter(~F.col("file_path").contains("/")), prefix
    )
    non_page_df = top_level_df.filter(F.isnull("extracted_at")).select(
        "file_path",
        F.lit(_FILE_LEVEL_POS).alias("result_pos"),
        F.lit("stray_file").alias("reason"),
    )
    return validate_pages(filter_page_files(files_df, prefix)).unionByName(
        non_page_df, allowMissingColumns=True
    )


def get_valid_postings(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records from ``validate_files`` or ``prepare_load`` as raw table rows."""
    return validated_df.filter(F.isnull("reason")).select(
        *POSTING_COLUMNS, *extra_columns
    )


def get_rejects(validated_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the non-page files, unreadable pages and invalid records from ``validate_files``."""
    return validated_df.filter(F.isnotnull("reason")).select(
        *REJECT_COLUMNS, *extra_columns
    )


def _explode_results_outer(files_df: DataFrame) -> DataFrame:
    # posexplode_outer keeps files with no results. It also avoids parsing twice: posexplode makes
    # Spark evaluate the array in a separate filter.
    return (
        with_envelope(files_df)
        .withColumn("is_readable", F.isnotnull("envelope"))
        .select(
            "*", F.posexplode_outer("envelope.results").alias("result_pos", "record")
        )
        .drop("payload", "envelope")
    )
