"""Edge-case tests for column expressions."""

import sys
import unicodedata
from datetime import date
from fractions import Fraction
from itertools import product
from math import floor

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows, table, utc
from vacantia.functions import numbers, text, times, variants
from vacantia.functions.columns import content_hash


def apply_to_values(spark, function, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df, function(F.col("value")))]


def apply_to_json(spark, function, json_strings):
    return apply_to_values(
        spark, lambda value: function(F.parse_json(value)), json_strings
    )


def test_trim_removes_only_unicode_whitespace(spark):
    values = ["\t\u00a0 a  b\u3000\n", "\u200ba\u001f", "\u2003", None]
    assert apply_to_values(spark, text.trim_space, values) == [
        "a  b",
        "\u200ba\u001f",
        "",
        None,
    ]


def test_name_key_and_alphanumeric_key_differ_on_punctuation_and_accents(spark):
    names = ["Acme", "ACME ", "Ac-me", "Acmé"]
    assert apply_to_values(spark, text.name_key, names) == [
        "acme",
        "acme",
        "ac-me",
        "acmé",
    ]
    assert apply_to_values(spark, text.alphanumeric_key, names) == [
        "acme",
        "acme",
        "acme",
        "acm",
    ]


def test_fold_matches_unicode_normalization_for_every_character(spark):
    def reference_fold(char):
        decomposed = unicodedata.normalize("NFD", char.lower())
        without_marks = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        return unicodedata.normalize("NFC", without_marks)

    all_chars = map(chr, range(sys.maxunicode))
    chars = [
        char for char in all_chars if not unicodedata.category(char).startswith("C")
    ]
    assert apply_to_values(spark, text.fold, chars) == [
        reference_fold(char) for char in chars
    ]


def test_percentage_rounding_matches_exact_fractions(spark):
    denominators = (3, 16, 80, 400, 2000, 4000)
    cases = [(part, whole) for whole in denominators for part in range(whole + 1)]
    results = collect_rows(
        table(spark, "part bigint, whole bigint", [*cases, (0, 0)]),
        numbers.rounded_percent("part", "whole"),
        F.bround(numbers.percent("part", "whole"), 2),
    )
    exact = [Fraction(100 * part, whole) for part, whole in cases]
    expected = [
        (floor(pct * 10 + Fraction(1, 2)) / 10, float(round(pct, 2))) for pct in exact
    ]
    assert results == [*expected, (None, None)]


def test_weeks_start_on_monday_at_midnight_utc(spark):
    timestamps = map(
        utc, ["2026-01-04 23:59:59.999", "2026-01-05 00:00", "1969-12-28 23:59:59.5"]
    )
    weeks = apply_to_values(
        spark, lambda value: times.utc_period(value, "week"), timestamps, "timestamp"
    )
    assert weeks == [date(2025, 12, 29), date(2026, 1, 5), date(1969, 12, 22)]


def test_days_before_uses_24_hour_days_across_dst_transition(spark):
    timestamps = [utc("2026-03-20 12:00")]
    earlier = apply_to_values(
        spark, lambda value: times.days_before(value, 30), timestamps, "timestamp"
    )
    assert earlier == [utc("2026-02-18 12:00")]


def test_parse_and_format_utc_round_trip(spark):
    texts = [
        "2026-03-08T02:30:00Z",
        "2024-02-29T23:59:59Z",
        "1969-12-31T23:59:59Z",
        None,
    ]
    assert (
        apply_to_values(
            spark, lambda value: times.format_utc(times.parse_utc(value)), texts
        )
        == texts
    )


def test_parse_utc_returns_null_for_invalid_or_malformed_timestamps(spark):
    texts = [
        "2026-02-29T00:00:00Z",
        "2026-01-01T00:00:60Z",
        "2026-1-1T00:00:00Z",
        "2026-01-01",
    ]
    texts += [
        " 2026-01-01T00:00:00Z",
        "2026-01-01T00:00:00.0Z",
        "0000-01-01T00:00:00Z",
        "now",
    ]
    assert apply_to_values(spark, times.parse_utc, texts) == [None] * len(texts)


def test_json_accessors_return_null_for_incompatible_types(spark):
    values = ['"07"', "7", "7.0", "1e3", "true", "null", "[7]", "{}", "9" * 25]
    expected_texts = ["07", "7", None, None, "true", None, None, None, "9" * 25]
    expected_numbers = [None, 7.0, 7.0, 1000.0, None, None, None, None, 1e25]
    assert apply_to_json(spark, variants.json_text, values) == expected_texts
    assert apply_to_json(spark, variants.json_number, values) == expected_numbers
    assert apply_to_json(spark, variants.json_integer, values[:4]) == [
        None,
        7,
        None,
        None,
    ]


def test_scalar_text_formats_numbers_as_plain_decimals(spark):
    values = ["1.0", "1.50", "1e0", "1e-7", "12e20", "-0e0", "100", "[1]"]
    expected = ["1", "1.5", "1", "0.0000001", "12" + "0" * 20, "0", "100", None]
    assert apply_to_json(spark, variants.scalar_text, values) == expected


def test_json_states(spark):
    values = [None, "null", '""', "[]", "{}", "0", "false", '" "', "[null]", '"[]"']
    expected = ["absent", "null", "empty", "empty", *["present"] * 6]
    assert apply_to_json(spark, variants.json_state, values) == expected


@pytest.mark.parametrize(
    "data_type, values", [("string", ["", "x"]), ("int", [0, 1, 2])]
)
def test_content_hash_is_sensitive_to_column_position(spark, data_type, values):
    rows = list(product([None, *values], repeat=3))
    df = table(spark, ", ".join(f"{name} {data_type}" for name in "abc"), rows)
    assert len(set(collect_rows(df, content_hash(df.columns)))) == len(rows)
