"""Tests for skew-tolerant operators on both the small-input and distributed code paths."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, collect_sorted_rows, table
from vacantia.operators import ordering, quantiles, skew

SKEWED_KEYS = ["hot"] * 6 + ["cold", None]


@pytest.fixture(scope="module")
def amounts():
    rng = random.Random(1)
    return [
        (rng.choice(SKEWED_KEYS), seq, rng.randrange(9))
        for seq in rng.sample(range(999), 200)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_reference_sums(spark, either_path, amounts, keys):
    df = table(spark, "key string, at int, n int", amounts)
    totals_df = ordering.running_totals(
        df, keys, ["at"], {"n": F.col("n")}, len(amounts)
    )
    expected = []
    for key, seq, amount in amounts:
        group = [row for row in amounts if row[0] == key or not keys]
        preceding_sum = sum(
            other_amount for _, other_seq, other_amount in group if other_seq < seq
        )
        expected.append(
            (
                key,
                seq,
                amount,
                preceding_sum,
                sum(other_amount for *_, other_amount in group),
            )
        )
    assert_same_rows(collect_rows(totals_df), expected)


@pytest.mark.parametrize("offset", [-1, 1])
def test_lead_and_lag_respect_group_boundaries(spark, either_path, amounts, offset):
    df = table(spark, "key string, at int, n int", amounts)
    result_df = ordering.with_lead(
        df, ["key"], ["at"], F.col("n"), offset, len(amounts)
    )
    expected = []
    for key in set(SKEWED_KEYS):
        group = dict(
            enumerate(sorted(row[1:] for row in amounts if row[0] == key), start=1)
        )
        for row_number, (seq, amount) in group.items():
            offset_value = group.get(row_number + offset, (None, None))[1]
            expected.append((key, seq, amount, row_number, len(group), offset_value))
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("known", [{"hot": 1, "cold": 2}, {None: 3, "unused": 4}])
def test_lookup_join_matches_null_safe_reference_join(
    spark, either_path, amounts, known, how
):
    df = table(spark, "key string, at int, n int", amounts)
    lookup_df = table(spark, "key string, code int", known.items())
    expected = [
        (*row, known.get(row[0])) for row in amounts if how == "left" or row[0] in known
    ]
    assert_same_rows(
        collect_rows(skew.lookup_join(df, lookup_df, ["key"], len(amounts), how)),
        expected,
    )


def test_first_per_key_sorts_by_code_point_with_nulls_last(spark):
    rows = [
        ("a", None),
        ("a", "\U0001d400"),
        ("a", "\uffee"),
        (None, None),
        ("b", "b"),
        ("b", "B"),
    ]
    df = table(spark, "key string, text string", rows)
    first_df = ordering.first_per_key(df, ["key"], ordering.ascending("text"))
    assert collect_sorted_rows(first_df) == [("a", "\uffee"), ("b", "B"), (None, None)]


def test_distribution_statistics_match_numpy(spark, either_path):
    rng = random.Random(2)
    groups = {
        "wide": [rng.uniform(-50, 50) for _ in range(150)],
        "tied": [float(rng.randrange(4)) for _ in range(64)],
        "offset": [1e9 + rng.randrange(10) for _ in range(30)],
        "constant": [0.1] * 7,
        None: [1.0, 2.0, 3.0, 4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows += [("blank", None), ("single", 5.0)]
    df = table(spark, "key string, x double", rows)
    stats_df = quantiles.compute_distribution(df, ["key"], F.col("x")).summarise(
        rows=quantiles.row_count(),
        values=quantiles.value_count(),
        mean=quantiles.mean(),
        std=quantiles.sample_std(),
        lower_median=quantiles.lower_median(),
        **{f"p{p}": quantiles.quantile(p / 100) for p in (0, 25, 50, 100)},
    )
    expected = [
        (key, len(v) + 1, len(v), *map(float, [np.mean(v), np.std(v, ddof=1)]))
        + (sorted(v)[(len(v) - 1) // 2], *np.percentile(v, [0, 25, 50, 100]).tolist())
        for key, v in groups.items()
    ]
    expected += [("blank", 1, 0, *[None] * 7), ("single", 1, 1, 5.0, None, *[5.0] * 5)]
    assert_same_rows(collect_rows(stats_df), expected)
