"""Small test corpora. All texts are synthetic."""

import random
from itertools import product

from pyspark.sql import functions as F

from tests.helpers import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"

VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")
]


def words(count, seed, vocabulary=VOCABULARY):
    return random.Random(seed).choices(vocabulary, k=count)


def generate_text(count, seed, vocabulary=VOCABULARY):
    return " ".join(words(count, seed, vocabulary))


def make_documents(spark, texts, **fields):
    """Create a DataFrame with one document per text, with ids starting at 0."""
    rows = [{"doc_id": i, "text": text, **fields} for i, text in enumerate(texts)]
    return table(spark, DOCUMENTS_SCHEMA, rows).repartition(2)


LONG_TEXT = generate_text(60_000, "long")

# Covers nulls in every column, texts without words, a very long text, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t?!", "en", None, 5),
    (4, LONG_TEXT, None, "a", len(LONG_TEXT)),
    (5, generate_text(60, 5), "en", "a", 1),
    (5, generate_text(60, 5), "en", "a", 1),
    (6, generate_text(60, 6), "en", "a", 1),
    (6, generate_text(70, 7), "en", "a", 1),
    (None, "Ünïcode 🚀 \x00 " + generate_text(60, 8), "en", "a", 1),
]


def make_edge_case_documents(spark, *conflicting_columns):
    """Return ``EDGE_CASE_ROWS`` with extra columns, some colliding with an operator's columns."""
    return with_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).repartition(2),
        *conflicting_columns,
    )


def with_extra_columns(df, *names):
    return df.withColumns({name: F.lit("extra") for name in ("a.b", *names)})
