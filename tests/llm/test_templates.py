"""Tests for main text extraction and site template removal. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.llm.markup import extract_page_blocks
from starwright.llm.queries import page_main_text
from starwright.llm.tables import PAGES
from starwright.llm.templates import extract_main_text, extract_host
from tests.llm.samples import (
    assert_columns_preserved,
    create_stored_df,
    with_clashing_columns,
)
from tests.support.frames import collect_sorted_tuples


def texts(page):
    return [text for text, *_ in extract_page_blocks(page) if text is not None]


def make_page_without_hints(*paragraphs):
    """Build a page with no semantic markup, so its template is only detectable by repetition across pages."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div><div>Welcome to our site</div><div>{body}</div><div><b>All rights</b> reserved</div></div>"


def extract_texts(spark, pages, **options):
    return collect_sorted_tuples(
        extract_main_text(create_stored_df(spark, pages, PAGES.ddl), **options),
        "page_id",
        "text",
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#x41;&nbsp;&copy; <p>d<br>e<br> <br>f",
            ["a bc &lt; A ©", "d e", "f"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b --> < c',
            ["a < c"],
        ),
        (
            '<p title="a>b">c</i></div></p>d<ul><li>e<li>f</ul>g',
            ["c", "d", "e", "f", "g"],
        ),
        (
            "<nav>a</nav><header>b</header><p>c<aside>d</aside><form>e</form><footer>f",
            ["c"],
        ),
        (
            '<div class="cookieNotice">a</div><p>b <span class=ad>c</span>d<p hidden>e<div id="comments">f',
            ["b d"],
        ),
        (
            "<p>a<article><header><h1>b</h1></header><p><a href=x>c</a><footer>d</footer></article>e",
            ["b", "c"],
        ),
        (
            '<form><div class="sidebar-layout"><main>a</main><div class="sidebar">b</div></div></form>',
            ["a"],
        ),
        (
            '<div class="has-comments"><h2 id="social">a</h2></div><div class="comments"><article>b</article>',
            ["a"],
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>A <a href=x>link</a> within prose",
            ["A link within prose"],
        ),
        (
            "<div><div><h1>Title</h1><p>First<p>Second</div><div><p>Reply</div></div>",
            ["Title", "First", "Second"],
        ),
        (
            "<div><div><h1>A long title</h1><p>Lead</div><div><p>Body</div></div>",
            ["A long title", "Lead", "Body"],
        ),
        ("<p>elsewhere<article></article>", []),
        (f"a&#{'9' * 5000};b<script>never closed", ["a\ufffdb"]),
    ],
)
def test_extract_page_blocks(page, expected):
    assert texts(page) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=&! x",
                "<p",
                "</p>",
                "<div>",
                "<nav",
                "<li>",
                "<!--",
                "<script",
                "<main>",
            ]
        )
    )
)
def test_arbitrary_markup_parses_without_error(fragments):
    assert all(
        text == " ".join(text.split()) != "" for text in texts("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a ", '<a b="', "<!--", "</b>", "<script>"]
)
def test_deeply_nested_and_malformed_pages_parse_in_one_pass(piece):
    assert len(texts(piece * 50_000)) == (50_000 if piece == "<div>x" else 0)


def test_removes_only_blocks_frequent_on_same_host(spark, either_size):
    site_pages = [
        (
            n,
            f"https://A.example:8/{n}",
            make_page_without_hints(f"story {n}", *["a quote"] * (n < 3)),
        )
        for n in range(10)
    ]
    other_pages = [
        (10, "http://b.example/", make_page_without_hints("alone")),
        *((n, None, make_page_without_hints(f"story {n}")) for n in range(11, 15)),
    ]
    text_by_id = dict(extract_texts(spark, site_pages + other_pages, use_marks=False))
    assert [text_by_id[n] for n in (0, 9)] == ["story 0\n\na quote", "story 9"]
    assert text_by_id[10] == "Welcome to our site\n\nalone\n\nAll rights reserved"
    assert text_by_id[14] == "Welcome to our site\n\nstory 14\n\nAll rights reserved"


def test_removes_rotating_subtrees_at_same_dom_position(spark):
    pages = [
        (n, "http://a.example", f"<h6>Offer {n % 10}</h6><p>story {n}<p>Offer {n % 10}")
        for n in range(40)
    ]
    assert extract_texts(spark, pages, use_marks=False) == [
        (n, f"story {n}\n\nOffer {n % 10}") for n in range(40)
    ]


def test_duplicate_articles_are_not_treated_as_template(spark):
    pages = [
        (n, f"http://a.example/{n}", make_page_without_hints(f"story {min(n, 4)}"))
        for n in range(40)
    ]
    assert extract_texts(spark, pages) == [(n, f"story {min(n, 4)}") for n in range(40)]


def test_blocks_in_article_tag_are_removed_only_if_on_nearly_all_pages(spark):
    def make_page(page_id):
        return f"<article><p>story {page_id}{'<p>a common line' * (page_id < 7)}<div>Print this page</div></article>"

    text_by_id = dict(
        extract_texts(spark, [(n, "http://a.example", make_page(n)) for n in range(10)])
    )
    assert [text_by_id[0], text_by_id[9]] == ["story 0\n\na common line", "story 9"]


@pytest.mark.parametrize(("use_marks", "removed"), [(True, 1), (False, 3)])
def test_template_block_count_excludes_blocks_removed_by_markup_hints(
    spark, use_marks, removed
):
    page = "<nav>Menu</nav><article><p>story {}<div>Print this page</div></article><p>Imprint"
    pages_df = create_stored_df(
        spark, [(n, "http://a.example", page.format(n)) for n in range(10)], PAGES.ddl
    )
    result_df = extract_main_text(pages_df, use_marks=use_marks)
    assert collect_sorted_tuples(result_df, "text", "template_blocks") == [
        (f"story {n}", removed) for n in range(10)
    ]


def test_extract_main_text_handles_edge_cases(spark, either_size):
    long_text = "word " * 600_000 + "end"
    pages = [
        (None, None, None),
        (1, "no url", ""),
        *[(2, "http://a.example", "twice")] * 9,
        (3, "", long_text),
    ]
    result_df = extract_main_text(
        with_clashing_columns(
            create_stored_df(spark, pages, PAGES.ddl), "text", "host", "blocks"
        )
    )
    assert collect_sorted_tuples(result_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        *[(2, "twice")] * 9,
        (3, long_text),
    ]
    assert_columns_preserved(result_df, "host", "blocks")
    assert extract_texts(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, large_sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = collect_sorted_tuples(PAGES.read(spark, large_sample_dir))
    result_df = page_main_text(spark, large_sample_dir)
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert (
        collect_sorted_tuples(result_df, "page_id", "url", "text", "n_chars")
        == expected
    )
    # Every page has an <article> tag, so frequency-based detection only removes blocks when markup hints are ignored.
    assert result_df.filter("template_blocks != 0").count() == 0
    frequency_only_df = extract_main_text(
        PAGES.read(spark, large_sample_dir), use_marks=False
    )
    host_stats_df = frequency_only_df.groupBy(extract_host("url")).agg(
        F.count("*").alias("pages"), F.median("template_blocks")
    )
    *_, removed_on_largest_host = host_stats_df.orderBy(F.desc("pages")).first()
    assert removed_on_largest_host > 0
