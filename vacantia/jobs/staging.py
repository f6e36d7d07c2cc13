"""Jobs that build the cleaned tables from the raw table without modifying it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.jobs.publishing import publish
from vacantia.operators.dashboard import RAW_COLUMNS, dashboard_mart
from vacantia.operators.shaping import constant_rows
from vacantia.operators.staging import stage_postings

log = logging.getLogger(__name__)


def build_staging(postings: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return ``staging``. Write affected row counts per rule to ``rule_effects``."""
    staged_df = publish(stage_postings(postings), output_dir, "staging")
    raw_count, distinct_id_count = postings.agg(
        F.count("*"), F.count_distinct("id")
    ).first()
    staged_count, normalised_count, flagged_count = staged_df.agg(
        F.count("*"),
        F.count_if(F.col("company_key") != F.col("company")),
        F.count_if("below_floor"),
    ).first()
    rule_effects = [
        {
            "rule": "repeated_id",
            "effect": "removed",
            "rows": raw_count - distinct_id_count,
        },
        {
            "rule": "test_record",
            "effect": "removed",
            "rows": distinct_id_count - staged_count,
        },
        {"rule": "company_key", "effect": "normalised", "rows": normalised_count},
        {"rule": "below_floor", "effect": "flagged", "rows": flagged_count},
    ]
    log.info("Staged %d of %d rows: %s", staged_count, raw_count, rule_effects)
    schema = "rule: string, effect: string, rows: bigint"
    publish(
        constant_rows(postings.sparkSession, rule_effects, schema),
        output_dir,
        "rule_effects",
    )
    return staged_df


def build_dashboard(postings: DataFrame, output_dir: str) -> DataFrame:
    """Stage the raw postings, then publish and return ``dashboard_mart``."""
    return publish(
        dashboard_mart(stage_postings(postings, RAW_COLUMNS)),
        output_dir,
        "dashboard_mart",
    )
