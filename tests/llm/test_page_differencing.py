"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm.html_lines import Zone, extract_page_lines
from assaylake.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from assaylake.llm.queries import page_main_texts
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    generate_text,
)
from tests.support.frames import assert_same_rows, tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section: str, body: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    return "".join(
        f"<div>{line}</div>"
        for line in ("Home", f"All of {section}", body, "We use biscuits", "&copy; Us")
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(1, 5), max_size=25)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        table[i + 1, j + 1] = (
            table[i, j] + 1
            if left[i] == right[j]
            else max(table[i, j + 1], table[i + 1, j])
        )
    indices = longest_common_subsequence(np.array(left), np.array(right)).tolist()
    right_iter = iter(right)
    assert (
        len(indices) == table[-1, -1]
        and indices == sorted(set(indices))
        and all(left[index] in right_iter for index in indices)
    )


@pytest.mark.parametrize(
    ("markup", "kept"),
    [
        ("<p>a<b>b</b>\n &amp;lt; c<br>d<p>1 < 2", ["ab &lt; c", "d", "1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><a title="a>b">x</a><style>',
            ["x"],
        ),
        (
            "<nav><ul><li>m<li>n</nav>x<footer>f</footer><aside>s</aside><form>q</form>",
            ["x"],
        ),
        (
            "<header>h</header><article><header><h1>T</h1></header>x <button>Like</button></article>",
            ["T", "x"],
        ),
        (
            '<p class="top-ad">a<p class="lead">x<div id=comments><article>c</article></div><p hidden>h',
            ["x"],
        ),
        (
            '<body class="sidebar"><form><div class="has-sidebar"><main>x</main></div></form></p></div><a href="',
            ["x"],
        ),
    ],
)
def test_extracts_content_lines_from_markup(markup, kept):
    assert [
        line.text for line in extract_page_lines(markup) if line.zone != Zone.FURNITURE
    ] == kept


def test_differencing_alone_removes_boilerplate_across_blocks_of_skewed_host(
    like_a_cluster,
):
    sections = ["news", "shop", "sport"]
    pages = [
        (
            n,
            f"http://site.example/{sections[n % 3]}/{n:03}",
            make_non_semantic_page(sections[n % 3], generate_text(n, 30)),
        )
        for n in range(120)
    ]
    result = tuples(
        extract_main_text(create_corpus_df(pages, PAGES_SCHEMA)),
        "page_id",
        "text",
        "n_shared_lines",
        "partner_path",
    )
    assert [row[:3] for row in result] == [
        (n, generate_text(n, 30), 4) for n in range(120)
    ]
    assert all(abs(int(partner_path[-3:]) - n) == 3 for n, *_, partner_path in result)


def test_pages_are_not_compared_with_duplicates_or_other_hosts():
    pages = [
        (1, "http://a.example/x/1", make_non_semantic_page("x", "first")),
        (2, "HTTPS://A.example/x/1/?page=2#top", make_non_semantic_page("x", "first")),
        (3, "http://a.example/x/1b", make_non_semantic_page("x", "first")),
        (4, "http://a.example/w", make_non_semantic_page("x", "before")),
        (5, "http://a.example/y", make_non_semantic_page("x", "after")),
        (6, "http://b.example/x/1", "<div>Home</div><nav>Menu</nav>"),
    ]
    texts = [
        text
        for _, text in tuples(
            extract_main_text(create_corpus_df(pages, PAGES_SCHEMA)), "page_id", "text"
        )
    ]
    assert texts == ["first", "first", "first", "before", "after", "Home"]


def test_handles_edge_case_pages():
    paragraphs = [generate_text(seed, 5) for seed in range(20_000)]
    pages = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<<>é"),
        (3, None, "<p>x"),
        (3, None, "<p>x"),
    ]
    pages += [
        (4, "http://a.example/1", "<p>".join(paragraphs)),
        (5, "http://a.example/2", None),
    ]
    rows = extract_main_text(create_corpus_df(pages, PAGES_SCHEMA)).collect()
    expected = [
        (None, ""),
        (1, ""),
        (2, "<<>é"),
        (3, "x"),
        (3, "x"),
        (4, " ".join(paragraphs)),
        (5, ""),
    ]
    assert_same_rows(
        [(r.page_id, r.text, r.n_chars) for r in rows],
        [(*row, len(row[1])) for row in expected],
    )
    assert_extra_columns_preserved(rows)
    assert extract_main_text(create_corpus_df([], PAGES_SCHEMA)).collect() == []


def test_query_returns_article_text_for_each_page(spark, typical_archive, typical_rows):
    def extract_article_text(page_html: str) -> str:
        body = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())

    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in typical_rows("pages")
    ]
    assert_same_rows(
        page_main_texts(spark, typical_archive).select("page_id", "url", "text"),
        expected,
    )
