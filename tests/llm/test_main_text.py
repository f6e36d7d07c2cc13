"""Test main-text extraction on synthetic websites."""

import html
import re
from functools import cache

import numpy as np
import pytest

from tests.helpers import collect_rows, collect_sorted_rows, table
from tests.llm.corpus import LONG_TEXT, PAGES_SCHEMA, generate_text, with_extra_columns
from vacantia.llm import queries
from vacantia.llm.html_lines import extract_text_lines
from vacantia.llm.main_text import (
    longest_common_subsequence,
    extract_main_text,
    select_main_lines,
)
from vacantia.llm.tables import read_pages


def make_non_semantic_page(section, *paragraphs):
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    blocks = ["Welcome to our site", f"All about {section}", *paragraphs, "Imprint"]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize("seed", range(40))
def test_alignment_is_longest_common_subsequence(seed):
    rng = np.random.default_rng(seed)
    left, right = (rng.integers(5, size=rng.integers(25)) for _ in range(2))

    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a<b>b</b>\n c<br>d&nbsp;&amp;lt; &#233;<p>2 < 3",
            ["ab c d &lt; é", "2 < 3"],
        ),
        ('<title>t</title><script>"</p>"</script><!-- <p>x --><P title="a>b">y', ["y"]),
        ("<header>h</header><nav>n</nav><p>x<aside>s</aside><footer>f", ["x"]),
        (
            '<div class="top ad">a</div><p>x</p><div id=comments><article>c</article></div>',
            ["x"],
        ),
        (
            "<p>before</p><article><header><h1>t</h1>by me</header><p>x</article>after",
            ["t", "x"],
        ),
        (
            '<article>x<form><p>Join</p></form><div class="share-bar">s</div>y</article>',
            ["x", "y"],
        ),
        ('<form><div class="sidebar-layout"><article>x</article></div></form>', ["x"]),
        ("<p>a<span hidden>b</span><button><div>c</div></button>d<svg/>e", ["ade"]),
        (
            "<ul><li><a href=/>Home<li><a href=/b>Blog</ul><p>See <a href=/c>this</a>",
            ["See this"],
        ),
        ("<div><a>Home</a> | <a>News</a> | <a>Contact</a></div><div>x</div>", ["x"]),
        (
            '<p>hi<h1>t</h1><div class="entry-content">x</div><p class="cookieBar">c<p>y',
            ["t", "x"],
        ),
        ('<div class="content">tip</div><p>the real text', ["tip", "the real text"]),
        ("<p>x<h3>2 Comments</h3><p>First!", ["x"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        ("<div><b>" * 30_000 + "x" + "<a " * 30_000, ["x"]),
    ],
    ids=range(15),
)
def test_selects_main_lines_using_markup_only(page, lines):
    assert select_main_lines(extract_text_lines(page), set()) == lines


def test_page_diffing_removes_unmarked_boilerplate_per_section(spark):
    articles = {n: [generate_text(20, n), generate_text(9, -n - 1)] for n in range(300)}
    rows = [
        (
            n,
            f"http://site{n % 2}.org/{n % 50}/{n}",
            make_non_semantic_page(n % 50, *article),
        )
        for n, article in articles.items()
    ]
    extracted_df = extract_main_text(table(spark, PAGES_SCHEMA, rows).repartition(3))
    assert sorted(collect_rows(extracted_df, "page_id", "text", "n_shared_lines")) == [
        (n, "\n\n".join(article), 3) for n, article in articles.items()
    ]


def test_preserves_text_of_duplicates_revisions_and_article_elements(spark):
    articles = [["first"], ["first"], ["first"], ["first", "an update"], ["second"]]
    rows = [
        (n, f"http://a.org/{n}", make_non_semantic_page("x", *article))
        for n, article in enumerate(articles)
    ]
    rows += [
        (n, f"http://b.org/{n}", f"<article><p>{n}<p>Thanks</article>")
        for n in (5, 6, 7)
    ]
    texts = collect_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)).orderBy("page_id"), "text"
    )
    expected = [*articles, *([str(n), "Thanks"] for n in (5, 6, 7))]
    assert [text.split("\n\n") for (text,) in texts] == expected


def test_handles_edge_case_rows(spark):
    many_lines = LONG_TEXT.split()[:5000]
    rows = [
        (1, None, "<p>a<p>b"),
        (2, None, "<p>a<p>c"),
        (3, "http://a.org", None),
        (4, "::", ""),
    ]
    rows += [(5, "http://b.org", "<p>alone")] * 2 + [(None, "http://c.org", LONG_TEXT)]
    rows += [(6, "http://d.org", "<p>".join(["<article>", *many_lines]))]
    rows += [(7, "http://d.org", "<p>".join(["<article>", *many_lines[::-1]]))]
    pages = with_extra_columns(
        table(spark, PAGES_SCHEMA, rows), "text", "host", "salt", "shared"
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == [
        *[(1, "a\n\nb"), (2, "a\n\nc"), (3, ""), (4, ""), (5, "alone"), (5, "alone")],
        *[
            (6, "\n\n".join(many_lines)),
            (7, "\n\n".join(many_lines[::-1])),
            (None, LONG_TEXT),
        ],
    ]


def test_extracts_articles_from_crawled_pages(spark, data_folder):
    def extract_article(page):
        blocks = re.split("<[^>]+>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_rows(read_pages(spark, data_folder("sf0.01")))
    actual = collect_rows(
        queries.page_main_texts(spark, data_folder("sf0.01")).drop("n_shared_lines")
    )
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    ]
    assert sorted(actual) == sorted(expected)
