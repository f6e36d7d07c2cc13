"""Test detection of verbatim and modified license text in synthetic documents."""

import pytest

from tests.helpers import collect_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from vacantia.llm.license_templates import NOTICES, TEMPLATES, Template
from vacantia.llm.licenses import find_licenses, scan_licenses


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(7, i)} {template.text} {generate_text(5, i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    matches_df = find_licenses(make_documents(spark, texts)).filter("doc_id = template")
    assert sorted(collect_rows(matches_df, "doc_id", "label", "start", "coverage")) == [
        (i, template.label, 7, 1.0) for i, template in enumerate(TEMPLATES)
    ]


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    tokens = [f"w{i}" for i in range(40)]
    cases = [
        [*tokens[:10], "three", "more", "words", *tokens[10:25], *tokens[27:]],
        [*tokens[:20], *words(30, 0), *tokens[20:]],
        tokens[:27],
        tokens[::-1],
        [*tokens, *tokens],
        [word for word in tokens if word != "w5"],
    ]
    template = Template("own", " ".join(tokens), required="W5")
    matches_df = find_licenses(make_documents(spark, map(" ".join, cases)), [template])
    assert collect_sorted_rows(matches_df, "doc_id", "start", "end", "coverage") == [
        (0, 0, 41, pytest.approx(38 / 40)),
        (4, 0, 40, 1.0),
        (4, 40, 80, 1.0),
    ]


def test_scan_summarises_phrase_and_notice_matches(spark):
    mit_notice = next(notice.text for notice in NOTICES if notice.label == "mit")
    texts = [
        "CC-BY cc by, cc cc by. General  Public\nLicense",
        "all rights all reserved, rights reserved; acc by; cc byé",
        mit_notice.replace("any person", "anybody"),
        LONG_TEXT + " All Rights Reserved",
    ]
    assert collect_sorted_rows(scan_licenses(make_documents(spark, texts))) == [
        (0, 10, 4, 0, 7, ["cc-by", "gpl"], ["cc-by", "gpl"], 1.0),
        (1, 10, 0, None, None, [], [], 0.0),
        (2, 48, 0, None, None, [], ["mit"], pytest.approx(47 / 49)),
        (3, 60_003, 1, 60_000, 60_000, ["reserved"], ["reserved"], 1.0),
    ]


def test_suppresses_labels_of_nested_matches_except_base_phrases(spark):
    gpl_notice = next(notice.text for notice in NOTICES if notice.label == "gpl-3.0")
    expected = {
        gpl_notice: ["gpl", "gpl-3.0"],
        gpl_notice.replace("General", "Lesser General"): ["gpl", "lgpl"],
        "the GNU Affero General Public License, version 3": ["agpl", "gpl"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
        "CC BY-NC-ND, but the code is under the MIT License": [
            "cc-by",
            "cc-by-nc-nd",
            "mit",
        ],
    }
    summary_df = scan_licenses(make_documents(spark, expected))
    assert collect_sorted_rows(summary_df, "doc_id", "labels") == list(
        enumerate(expected.values())
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "words", "label", "hash", "score", "width")
    assert collect_sorted_rows(scan_licenses(docs))[0] == (
        1,
        0,
        0,
        None,
        None,
        [],
        [],
        0.0,
    )
    licensed_df = docs.selectExpr("doc_id", "concat(text, ' CC BY') AS text")
    assert collect_sorted_rows(
        scan_licenses(licensed_df), "doc_id", "n_base", "first_word"
    ) == [
        *[(1, 0, None), (2, 1, 0), (3, 1, 0), (4, 1, 60_000)],
        *[(5, 1, 60), (5, 1, 60), (6, 1, 60), (6, 1, 70), (None, 1, 62)],
    ]
