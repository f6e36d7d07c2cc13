"""Tests for model accuracy on held-out data and for target leakage."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    RUN_TIMESTAMP,
    assert_same_rows,
    collect_single_row,
    make_posting,
    postings,
    collect_rows,
    collect_sorted_rows,
    table,
)
from vacantia.functions.postings import company_key
from vacantia.jobs.predictions import (
    publish_intermediary_scores,
    publish_salary_estimates,
)
from vacantia.jobs.publishing import output_table
from vacantia.models import convergence, intermediaries, salary
from vacantia.schema import COMPANY_LABELS_SCHEMA
from vacantia.sources.datasets import read_company_labels, read_postings

EARLY_TIMESTAMP = RUN_TIMESTAMP - timedelta(days=30)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_estimates_beat_category_median_baseline_on_held_out_data(
    spark, data_folder, data_set, tmp_path
):
    raw_df = read_postings(spark, data_folder(data_set))
    estimates_pdf = publish_salary_estimates(raw_df, str(tmp_path)).toPandas()
    labelled_pdf = estimates_pdf.dropna(subset="annual_salary")
    train_pdf = labelled_pdf[~labelled_pdf.held_out]
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    medians = train_pdf.groupby("search_category").annual_salary.median()
    baseline_predictions = test_pdf.search_category.map(medians).fillna(
        train_pdf.annual_salary.median()
    )
    baseline_mae = (baseline_predictions - test_pdf.annual_salary).abs().mean()
    model_mae = (test_pdf.estimated_salary - test_pdf.annual_salary).abs().mean()
    assert estimates_pdf.id.is_unique and (estimates_pdf.estimated_salary > 0).all()
    assert model_mae < 0.6 * baseline_mae
    (metrics,) = collect_rows(
        output_table(spark, str(tmp_path), "estimate_quality").read()
    )
    assert metrics[:-1] == pytest.approx((len(test_pdf), model_mae, baseline_mae))
    assert 25 < metrics[-1] < convergence.SAFETY_LIMIT


def test_fit_raises_when_iteration_limit_is_reached(spark, data_folder, monkeypatch):
    monkeypatch.setattr(convergence, "SAFETY_LIMIT", 2)
    data_dir = data_folder("sf0.001")
    raw_df = read_postings(spark, data_dir)
    labels_df = read_company_labels(spark, data_dir)
    with pytest.raises(convergence.NotConverged):
        salary.salary_estimates(raw_df)
    with pytest.raises(convergence.NotConverged):
        intermediaries.intermediary_classifier(raw_df, labels_df)


def test_held_out_salaries_do_not_leak_into_estimates(spark):
    def collect_estimates(recent_salary):
        rows = [
            make_posting(
                1, extracted_at=EARLY_TIMESTAMP, title="Director", salary_min=90000.0
            ),
            make_posting(
                2, extracted_at=EARLY_TIMESTAMP, title="Assistant", salary_min=20000.0
            ),
            make_posting(2, title="Assistant", salary_min=recent_salary),
            make_posting(
                3, title="Director", salary_min=recent_salary, salary_max=recent_salary
            ),
            make_posting(4, title="Assistant", search_category="unseen"),
            make_posting(5),
        ]
        estimates_df = salary.salary_estimates(postings(spark, *rows))
        return sorted(collect_rows(estimates_df, "id", "held_out", "estimated_salary"))

    estimates = collect_estimates(30000.0)
    assert_same_rows(estimates, collect_estimates(900000.0))
    assert [held_out for _, held_out, _ in estimates] == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert 20000 <= estimates[3][2] < estimates[4][2] < estimates[2][2] <= 90000


@pytest.mark.parametrize(
    "pay, estimate", [(None, None), (12.0, None), (40000.0, 40000.0)]
)
def test_estimates_with_zero_or_one_training_example(spark, pay, estimate):
    df = postings(
        spark,
        make_posting(1, extracted_at=EARLY_TIMESTAMP, salary_min=pay),
        make_posting(2),
    )
    assert (
        collect_rows(salary.salary_estimates(df), "estimated_salary")
        == [(estimate,)] * 2
    )


def test_bias_compares_salaries_before_and_after_imputation(spark):
    schema = "search_category string, annual_salary double, estimated_salary double"
    estimates_df = table(spark, schema, [("it", 60.0, 1.0), ("it", None, 20.0)])
    assert collect_rows(salary.missing_salary_bias(estimates_df)) == [
        ("it", 2, 1, 60.0, 20.0, 40.0, 20.0)
    ]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_agencies_score_higher_than_employers(spark, data_folder, data_set, tmp_path):
    data_dir = data_folder(data_set)
    raw_df = read_postings(spark, data_dir)
    labels_df = read_company_labels(spark, data_dir)
    scores_pdf = publish_intermediary_scores(
        raw_df, labels_df, str(tmp_path)
    ).toPandas()
    agency_scores, employer_scores = (
        scores_pdf.score[scores_pdf.editor_label == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (
        (agency_scores[:, None] > employer_scores)
        + (agency_scores[:, None] == employer_scores) / 2
    ).mean()
    assert scores_pdf.company_key.is_unique and scores_pdf.score.between(0, 1).all()
    assert roc_auc > 0.8
    metrics = collect_single_row(
        output_table(spark, str(tmp_path), "classifier_quality").read()
    )
    assert metrics["roc_auc"] == pytest.approx(roc_auc)
    assert 0 < metrics["iterations"] < convergence.SAFETY_LIMIT


@pytest.mark.parametrize("employers, draw", [(30, 0), (30, 1), (30, 2), (150, 3)])
def test_classifier_meets_auc_threshold_with_thirty_labelled_agencies(
    spark, data_folder, employers, draw
):
    data_dir = data_folder("sf0.01")
    raw_df = read_postings(spark, data_dir)
    labels_df = read_company_labels(spark, data_dir)
    company_keys_df = raw_df.select(company_key().alias("company_key"))
    matched_df = intermediaries.resolve_editor_labels(labels_df).join(
        company_keys_df, "company_key", "semi"
    )
    label_rows = collect_sorted_rows(matched_df)
    sampled_labels = [
        label_row
        for label, size in ((True, 30), (False, employers))
        for label_row in random.Random(draw).sample(
            [row for row in label_rows if row[1] is label], size
        )
    ]
    scores_df = intermediaries.intermediary_classifier(
        raw_df, table(spark, COMPANY_LABELS_SCHEMA, sampled_labels)
    )
    assert (
        collect_single_row(intermediaries.classifier_quality(scores_df))["roc_auc"]
        >= 0.75
    )


def test_company_label_does_not_leak_into_its_own_score(spark):
    descriptions = ["for our client", "join our own team"]
    rows = [
        make_posting(i, company=f"Firm {i}", description=descriptions[i % 2])
        for i in range(40)
    ]
    postings_df = postings(spark, *rows)

    def score_first_company(label):
        label_rows = [(f"Firm {i}", i % 2 == 0) for i in range(1, 40)] + [
            ("Firm 0", label)
        ]
        scores_df = intermediaries.intermediary_classifier(
            postings_df, table(spark, COMPANY_LABELS_SCHEMA, label_rows)
        )
        return scores_df.where(F.col("company_key") == "firm 0").first()["score"]

    score_as_employer = score_first_company(False)
    assert score_as_employer > 0.5
    assert score_first_company(True) == pytest.approx(score_as_employer)


def test_scores_are_independent_of_posting_batch_size(spark, either_path, monkeypatch):
    descriptions = ["for our client in", "join our own team in"]
    rows = [
        make_posting(
            f"{i}{location}",
            company=f"Firm {i}",
            description=f"{descriptions[i % 2]} {location}",
        )
        for i in range(30)
        for location in "abcdefghijk"[: 3 + i % 9]
    ]
    postings_df = postings(
        spark, *rows, *rows[:40], make_posting("blank", company="Firm 0")
    )
    labels_df = table(
        spark, COMPANY_LABELS_SCHEMA, [(f"Firm {i}", i % 2 == 0) for i in range(30)]
    )

    def collect_scores():
        scores_df = intermediaries.intermediary_classifier(postings_df, labels_df)
        return dict(collect_rows(scores_df, "company_key", "score"))

    single_batch_scores = collect_scores()
    monkeypatch.setattr(intermediaries, "ADS_PER_BUNDLE", 2)
    assert collect_scores() == pytest.approx(single_batch_scores, abs=1e-6)


def test_classifier_handles_conflicting_missing_and_unmatched_labels(spark):
    company_names = ["A", " a", "B", "C", "D", " ", None]
    postings_df = postings(
        spark, *(make_posting(i, company=name) for i, name in enumerate(company_names))
    )
    label_rows = [
        ("A", True),
        ("a", None),
        ("B", True),
        ("b ", False),
        ("C", None),
        ("Z", False),
    ]
    scores_df = intermediaries.intermediary_classifier(
        postings_df, table(spark, COMPANY_LABELS_SCHEMA, label_rows)
    )
    rows = sorted(collect_rows(scores_df))
    assert [row[:3] for row in rows] == [
        ("a", 2, True),
        *((key, 1, None) for key in "bcd"),
    ]
    assert all(
        0 < score < 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )


def test_editor_labels_override_predictions_in_employer_ranking(spark):
    schema = "company_key string, distinct_postings long, editor_label boolean, predicted boolean"
    rows = [("a", 9, True, False), ("b", 8, None, True)]
    rows += [("c", 3, False, True), ("d", 1, None, False)]
    ranking_df = intermediaries.employer_ranking(table(spark, schema, rows))
    assert collect_rows(ranking_df) == [("c", 3, 75.0, True), ("d", 1, 25.0, False)]
