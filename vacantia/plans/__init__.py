"""Named analyses that run on a data directory. Each plan is a function of ``(spark, data_dir)``.

A plan selects the tables, columns and output directory, and delegates the work to operators and
jobs. If its result can be expressed in SQL, an adjacent ``<NAME>_SQL`` constant holds the
equivalent DuckDB query, and the tests check that both return the same rows.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vacantia.plans import (
    cleaned_market,
    curated,
    ingest,
    market,
    predictions,
    profiles,
    quality,
    raw_json,
    roles,
    statistics,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    raw_json,
    profiles,
    quality,
    market,
    curated,
    cleaned_market,
    roles,
    statistics,
    predictions,
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
