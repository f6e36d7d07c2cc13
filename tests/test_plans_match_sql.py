"""Tests that every plan with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from vacantia.plans import all_plans, equivalent_sql

PLANS = {name: plan for name, plan in all_plans().items() if equivalent_sql(plan)}


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("data_set", ["awkward", "sf0.01", "odd"])
def test_plan_matches_sql(spark, data_folder, data_set, name):
    plan = PLANS[name]
    data_dir = data_folder(data_set)
    assert_matches_sql(plan(spark, data_dir), equivalent_sql(plan), data_dir)
