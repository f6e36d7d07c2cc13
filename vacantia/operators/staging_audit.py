"""Audit how staging affects the headline findings and each ingested record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions import postings as row
from vacantia.functions.numbers import percent
from vacantia.operators.companies import TOP_N_SIZES
from vacantia.operators.ordering import ascending, first_per_key, top_per_key
from vacantia.operators.shaping import constant_rows, make_struct, explode_structs
from vacantia.operators.skew import lookup_join
from vacantia.operators.staging import dedupe_postings
from vacantia.scratch import checkpoint, checkpoint_and_count

STAGES = ("raw", "deduplicated", "staged")


def staging_impact(postings: DataFrame) -> DataFrame:
    """Compute the market report's eight findings for each of ``STAGES`` and their change from raw.

    Each stage is measured independently, so its top companies are recomputed. Wide rows are
    shuffled only once, for deduplication; later steps use aggregates by stage and company.
    """
    raw, deduplicated, staged = STAGES
    row_stages = F.array_compact(
        F.array(F.lit(deduplicated), F.when(~row.is_test_record(), staged))
    )
    rows = postings.withColumn("stage", F.lit(raw)).unionByName(
        dedupe_postings(postings).withColumn("stage", F.explode(row_stages))
    )
    findings = checkpoint(
        explode_structs(_stage_totals(rows), _findings(), keep=["stage"]).withColumn(
            "pct", percent("numerator", "denominator")
        )
    )
    baseline = findings.filter(F.col("stage") == raw).select(
        "finding", F.col("pct").alias("raw_pct")
    )
    return findings.join(baseline, "finding").select(
        *findings.columns, (F.col("pct") - F.col("raw_pct")).alias("shift_points")
    )


def record_lineage(
    validated: DataFrame,
    categories: Sequence[str] = rules.SCOPE_CATEGORIES,
    salary_floor: float = rules.WAGE_FLOOR,
) -> DataFrame:
    """Return the staging ``outcome`` of every record from ``pages.validate_pages``.

    Valid, in-scope records also get the file path and position of the first record with the same
    id. These point to the record itself unless it is a ``duplicate``.
    """
    record_key = ["file_path", "result_pos"]
    out_of_scope = F.when(~F.col("search_category").isin(*categories), "out_of_scope")
    outcome_if_first = (
        F.when(row.is_test_record(), "test_record")
        .when(row.below_floor(salary_floor), "staged_pay_withheld")
        .otherwise("staged")
    )
    records, row_count = checkpoint_and_count(
        validated.filter(F.col("result_pos") >= 0).select(
            *record_key,
            "id",
            F.struct("extracted_at", "search_category", row.page_number()).alias(
                "page"
            ),
            F.coalesce("reason", out_of_scope).alias("excluded"),
            outcome_if_first.alias("if_first"),
        )
    )
    eligible = records.filter(F.isnull("excluded"))
    first_records = first_per_key(
        eligible, ["id"], ascending("page", "result_pos")
    ).select("id", F.struct(*record_key).alias("first"))
    duplicate = F.when(F.struct(*record_key) != F.col("first"), "duplicate")
    return (
        lookup_join(eligible, first_records, ["id"], row_count)
        .unionByName(records.filter(F.isnotnull("excluded")), allowMissingColumns=True)
        .select(
            *record_key,
            "id",
            F.coalesce("excluded", duplicate, "if_first").alias("outcome"),
            *(F.col("first")[name].alias(f"first_{name}") for name in record_key),
        )
    )


def _stage_totals(df: DataFrame) -> DataFrame:
    """Aggregate the counts needed for the findings, one row per stage, including empty stages."""
    conditions = {
        "rows": F.lit(True),
        "with_salary": F.isnotnull("salary_min"),
        "without_company": F.isnull("company"),
        "truncated": row.is_truncated(),
        "older_than_30d": row.is_older_than(30, F.lit(rules.REPORTING_TIME)),
        "locatable": row.is_locatable(),
        "madrid_barcelona": row.city().isin(*rules.MAIN_CITIES),
    }
    companies = checkpoint(
        df.groupBy("stage", row.company_key().alias("company_key")).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    is_named = F.isnotnull("company_key")
    row_count = F.col("rows")
    totals = companies.groupBy("stage").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.count_if(is_named).alias("companies"),
        F.count_if(is_named & (row_count == 1)).alias("single_posting_companies"),
    )
    ranked = top_per_key(
        companies.filter(is_named), ["stage"], [row_count.desc()], max(TOP_N_SIZES)
    )
    top_n_totals = ranked.groupBy("stage").agg(
        *(
            F.sum(F.when(F.col("place") <= n, row_count)).alias(f"top_{n}_companies")
            for n in TOP_N_SIZES
        )
    )
    stages = constant_rows(
        df.sparkSession, [{"stage": name} for name in STAGES], "stage: string"
    )
    return (
        stages.join(totals, "stage", "left")
        .join(top_n_totals, "stage", "left")
        .fillna(0)
    )


def _findings() -> list[Column]:
    rows = F.col("rows")
    denominators = {
        **dict.fromkeys(
            ["with_salary", "without_company", "truncated", "older_than_30d"], rows
        ),
        "madrid_barcelona": F.col("locatable"),
        **{f"top_{n}_companies": rows - F.col("without_company") for n in TOP_N_SIZES},
        "single_posting_companies": F.col("companies"),
    }
    return [
        make_struct(finding=name, numerator=F.col(name), denominator=denominator)
        for name, denominator in denominators.items()
    ]
