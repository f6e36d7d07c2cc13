"""Tests for keyword matching against a brute-force reference, using synthetic text."""

import random
import unicodedata

import pytest

from tests.helpers import collect_rows, table
from vacantia.operators.mentions import MAX_COMPILED_ENTRIES, with_mentions

pytestmark = pytest.mark.parametrize(
    "max_compiled", [MAX_COMPILED_ENTRIES, 0], ids=["by pattern", "by join"]
)


def collect_mentions(spark, texts, terms, max_compiled):
    texts_df = table(spark, "at int, text string", enumerate(texts))
    vocabulary_df = table(
        spark, "term string, label string", [(term, term) for term in terms]
    )
    mentions_df = with_mentions(
        texts_df, vocabulary_df, {"found": "text"}, max_compiled
    )
    return [labels for _, labels in sorted(collect_rows(mentions_df, "at", "found"))]


def reference_mentions_term(text, term):
    text, term = (
        "".join(
            c
            for c in unicodedata.normalize("NFD", s.lower())
            if not unicodedata.combining(c)
        )
        for s in (f" {text} ", term)
    )
    return bool(term.strip()) and any(
        text.startswith(term, start)
        and not any(text[i].isalnum() for i in (start - 1, start + len(term)))
        for start in range(1, len(text) - len(term))
    )


def test_terms_match_whole_words_ignoring_case_and_accents(spark, max_compiled):
    terms = ["AI", "AI Act", "gestión de datos", "de datos", "I.A.", "C++", " ", ""]
    cases = {
        "GDPR/ai act": ["AI", "AI Act"],
        "GESTIO\u0301N DE DATOS": ["de datos", "gestión de datos"],
        "gestion  de datos": ["de datos"],
        "ai actor": ["AI"],
        "\U0001d400ai ai\U0001d400": [],
        "Thai, ai2, e\u0301ai, IxAx": [],
        "_ai_ (I.A.) c++": ["AI", "C++", "I.A."],
        "x " * 20_000 + "AI": ["AI"],
        "": [],
        None: [],
    }
    assert collect_mentions(spark, cases, terms, max_compiled) == list(cases.values())


def test_mentions_match_brute_force_search_on_random_text(spark, max_compiled):
    rng = random.Random(7)

    def make_random_text(length_limit):
        return "".join(
            rng.choices("aaÁbñ1  ..(\\\u0301🚀\n", k=rng.randrange(length_limit))
        )

    terms = sorted({make_random_text(5) for _ in range(120)})
    texts = [make_random_text(14) for _ in range(400)]
    expected = [
        [term for term in terms if reference_mentions_term(text, term)]
        for text in texts
    ]
    assert collect_mentions(spark, texts, terms, max_compiled) == expected


def test_single_character_terms_match_case_insensitively(spark, max_compiled):
    code_points = [
        *range(0x21, 0x7F),
        *range(0xA1, 0x180),
        *range(0x2010, 0x2028),
        0x2260,
        0x1F680,
    ]
    chars = sorted(map(chr, code_points))
    expected = [
        [term for term in chars if reference_mentions_term(text, term)]
        for text in chars
    ]
    assert collect_mentions(spark, chars, chars, max_compiled) == expected


def test_empty_vocabulary_matches_nothing(spark, max_compiled):
    assert collect_mentions(spark, ["ai", ""], [], max_compiled) == [[], []]
