"""Tests for quality metrics, quantile sketch accuracy and per-group thresholds."""

import numpy as np
import pytest

from tests.helpers import collect_rows, collect_sorted_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from vacantia.llm import quality, quantile_sketch

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_hand_computed_values(spark):
    cases = {
        "a b c d a b c": (7, 7, 0, 0, 6, True),
        "x x x x": (4, 4, 0, 0, 4, True),
        "x x x": (3, 3, 0, 0, 0, True),
        "é🚀 z\v<b>\n\n \n<b>\n \n<b>\r\n<b>": (5, 16, 8, 1, 4, True),
        generate_text(49, 0): (49, 196, 0, 0, 0, True),
        generate_text(50, 0): (50, 200, 0, 0, 0, False),
        generate_text(25, 0) + " spam" * 25: (50, 200, 0, 0, 25, False),
        generate_text(25, 0) + " spam" * 26: (51, 204, 0, 0, 26, True),
    }
    metrics_df = quality.compute_metrics(make_documents(spark, cases)).orderBy("doc_id")
    assert collect_rows(metrics_df, *COUNT_COLUMNS) == list(cases.values())


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(size=1000)
    rows = [("all", i % 3, value) for i, value in enumerate(values)] + [
        ("all", 0, None)
    ]
    df = table(spark, "name string, part int, value double", rows)
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["name", "part"]), ["name"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketch(df, ["name"])
    )

    levels = {"low": 0.1, "high": 0.9}
    ((_, count, *estimates),) = collect_rows(
        quantile_sketch.estimate_quantiles(merged_df, ["name"], levels)
    )
    exact = np.quantile(values, [0.1, 0.9], method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_outlier_thresholds_depend_on_source(spark, either_path):
    def generate_price_text(seed):
        return " ".join(f"${word}" for word in words(60, seed))

    rows = [(n, generate_text(60, n), "en", "news") for n in range(200)]
    rows += [(n, generate_price_text(n), "en", "shop") for n in range(200, 240)]
    rows += [
        (n, generate_price_text(0), "en", source)
        for n, source in [(300, "news"), (301, "shop"), (302, "tiny")]
    ]
    rows += [
        (303, generate_text(60, 0).upper(), "en", "news"),
        (304, "too short", "en", "news"),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows)
    quality_df = quality.evaluate_quality(docs_df)
    assert collect_sorted_rows(
        quality_df.filter("NOT kept"), "doc_id", "base_failed", "failed_rules"
    )[:3] == [
        (300, False, ["symbols"]),
        (302, False, ["symbols"]),
        (303, False, ["capitals"]),
    ]
    retained_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            quality.filter_by_quality(docs_df, quality_df), "doc_id"
        )
    }
    assert retained_ids == {*range(240), 301}


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(
        spark, "kept", "n_words", "words", "limits", "row_key"
    )
    quality_df = quality.evaluate_quality(docs_df)
    assert collect_sorted_rows(
        quality_df.filter("doc_id = 1"), *COUNT_COLUMNS, "kept"
    ) == [(0,) * 5 + (True, False)]
    filtered_df = quality.filter_by_quality(docs_df, quality_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (4,),
        (5,),
        (5,),
        (6,),
        (6,),
        (None,),
    ]


def test_quality_filter_agrees_with_held_out_labels(spark, data_folder):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_folder('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_df = (
        quality.evaluate_quality(docs_df)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    rows = collect_rows(labelled_df, "kept", "quality")
    assert np.mean([passed == bool(label) for passed, label in rows]) > 0.97
