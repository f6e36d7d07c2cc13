"""Test language identification on mixtures of synthetic languages and on held-out rows."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows, collect_sorted_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    VOCABULARY,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from vacantia.llm import language, queries
from vacantia.llm.tables import read_documents

LANGUAGES = {
    "plain": VOCABULARY,
    "greek": ["".join(parts) for parts in product("βγδκλμ", "αεηο", "νςρ")],
    "harsh": [
        "".join(parts)
        for parts in product(["zw", "qx", "chj"], "yü", ["tz", "ck", "h"])
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": generate_text(3000, 0, vocab), "lang": name}
        for name, vocab in LANGUAGES.items()
    ]
    return language.train(table(spark, DOCUMENTS_SCHEMA, rows))


def test_mixture_weights_match_maximum_likelihood_grid_search():
    likelihoods = np.random.default_rng(0).dirichlet([0.3, 0.2], 200)
    weights, _ = language.fit_mixtures(
        likelihoods, np.array([150, 50]), np.ones((2, 2), bool)
    )
    grid = np.linspace(0.001, 0.999, 999)
    for doc_weights, doc_likelihoods in zip(weights, np.split(likelihoods, [150])):
        log_likelihoods = np.log(doc_likelihoods @ np.stack([grid, 1 - grid])).sum(
            axis=0
        )
        assert doc_weights[0] == pytest.approx(
            grid[log_likelihoods.argmax()], abs=0.005
        )


def test_penalty_suppresses_weakly_supported_second_language():
    likelihoods = np.array([[1, 1e-9]] * 20 + [[1e-4, 1]])
    assert language.select_languages(likelihoods, np.array([21])).tolist() == [[1, 0]]
    assert (
        language.select_languages(likelihoods, np.array([21]), penalty=0)[0, 1] > 0.04
    )


def test_estimates_language_proportions_in_mixed_document(spark, model):
    plain = generate_text(300, 1)
    harsh = generate_text(100, 2, LANGUAGES["harsh"])
    texts = [f"{plain} {harsh}", generate_text(40, 3, LANGUAGES["greek"]).upper()]
    mixed, monolingual = (
        language.identify(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    expected_share = pytest.approx(len(plain) / len(texts[0]), abs=0.02)
    assert [entry.lang for entry in mixed.languages] == ["plain", "harsh"]
    assert (mixed.lang_pred, mixed.score) == ("plain", expected_share)
    assert [tuple(entry) for entry in monolingual.languages] == [("greek", 1.0)]


def test_drops_documents_without_dominant_language(spark, model):
    multilingual_text = " ".join(
        generate_text(100, 4, vocab) for vocab in LANGUAGES.values()
    )
    docs = make_documents(
        spark, [multilingual_text, generate_text(30, 5), "12 + 34", None]
    )
    filtered_df = language.filter_identified(docs, model)
    assert filtered_df.columns == docs.columns and collect_rows(
        filtered_df, "doc_id"
    ) == [(1,)]


def test_predictions_are_independent_of_partitioning(spark, model):
    texts = ["ba", generate_text(9, 6, LANGUAGES["greek"]), "zwy bale", ""]
    docs = make_documents(spark, texts)
    single_partition_df = language.identify(docs.coalesce(1), model)
    multi_partition_df = language.identify(docs.repartitionByRange(4, "doc_id"), model)
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, "score", "lang_pred", "bucket", "n")
    predictions_df = language.identify(docs, language.train(docs))
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        *((doc_id, "en", 1.0) for doc_id in (4, 5, 5, 6, 6, None)),
    ]
    empty_model = language.train(make_documents(spark, []))
    assert set(
        collect_rows(language.identify(docs, empty_model), "lang_pred", "score")
    ) == {("und", 0.0)}


def test_held_out_accuracy(spark, data_folder):
    data_dir = data_folder("sf0.01")
    docs = read_documents(spark, data_dir)
    predictions_df = queries.language_predictions(spark, data_dir).join(docs, "doc_id")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    n_rows, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert n_rows > 200 and accuracy > 0.98
