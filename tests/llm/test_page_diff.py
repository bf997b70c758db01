"""Tests for main text extraction. All pages and URLs are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.html_lines import page_lines
from orderlake.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import prose, read_sample_rows, with_conflicting_columns


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def make_unmarked_page(template: str, article: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article text."""
    blocks = [
        "Welcome",
        f"Menu of {template}",
        *article.split("\n"),
        f"All rights with {template}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_lcs_returns_common_subsequence_of_maximum_length(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if a == b
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == lengths[-1][-1]


def test_page_lines_extracts_visible_blocks_and_decodes_entities():
    page = """<title>T</title><script>var t="</p>";</script><style>p{}</style><![bogus[x]]><!-- <p>no</p> -->
        <h1> A &amp;\n b&#233;</h1><p>in<b>line</b> <i>text<br>next<p hidden>no<p>a < b</span></p><ul><li>x<li>y &lt;"""
    assert page_lines(page)[0] == ["A & bé", "inline text", "next", "a < b", "x", "y <"]


@pytest.mark.parametrize(
    ("page", "lines", "zones"),
    [
        (
            """<P title="a > b" data-x='<p>'>one</P><svg/><p>two<!-- never closed <p>no""",
            ["one", "two"],
            "uu",
        ),
        (
            "<form><label>Search</label></form><form><div><h1>Title</h1><p>Text",
            ["Search", "Title", "Text"],
            "fuu",
        ),
        (
            '<div class="page-with-sidebar"><article><p>Text</article><div ID=sidebar>More',
            ["Text", "More"],
            "pf",
        ),
        ("<b>" * 50_000 + "deep" + "</i>" * 50_000 + "<a x='" * 50_001, ["deep"], "u"),
        (f"a&#{'9' * 5000};b", ["a\ufffdb"], "u"),
    ],
    ids=["quotes", "forms", "names", "hostile", "number"],
)
def test_page_lines_classifies_zones_in_malformed_html(page, lines, zones):
    assert page_lines(page) == (lines, zones)


def test_diff_removes_section_boilerplate_without_markup_hints(spark, small_partitions):
    articles = {
        page_id: f"{prose(page_id, 12)}\n{prose(page_id + 500, 30)}"
        for page_id in range(80)
    }
    rows = [
        (
            page_id,
            f"https://site{page_id % 2}.example/{page_id % 8}/{page_id}",
            make_unmarked_page(f"part {page_id % 8}", text),
        )
        for page_id, text in articles.items()
    ]
    result = collect_sorted_rows(
        extract_main_text(make_pages(spark, rows)),
        "page_id",
        "text",
        "n_shared_lines",
        "n_other_lines",
    )
    assert result == [(page_id, text, 3, 0) for page_id, text in articles.items()]


def test_pages_are_paired_across_block_boundaries(spark, small_partitions):
    rows = [
        (n, f"//host{n // 2}.example/{n}", make_unmarked_page("it", prose(n)))
        for n in range(26)
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages(spark, rows)), "page_id", "text"
    ) == [(n, prose(n)) for n in range(26)]


def test_article_is_preserved_when_adjacent_page_is_duplicate(spark):
    rows = [
        (1, "http://a.example/story", make_unmarked_page("a", prose(1))),
        (2, "http://a.example/story?print=1", make_unmarked_page("a", prose(1))),
        (3, "http://a.example/other", make_unmarked_page("a", prose(2))),
        (4, "http://a.example/zebra", make_unmarked_page("a", prose(3))),
    ]
    texts = collect_sorted_rows(
        extract_main_text(make_pages(spark, rows)), "page_id", "text"
    )
    assert texts == [(1, prose(1)), (2, prose(1)), (3, prose(2)), (4, prose(3))]


def test_markup_hints_keep_shared_paragraphs_and_remove_page_specific_boilerplate(
    spark,
):
    def make_page(page_id: int) -> str:
        return f"""<body class="has-sidebar"><header>Site {page_id}</header><div><a href="/">Home {page_id}</a></div>
            <article><header><h1>Title {page_id}</h1></header><p>Quoted by both.<div>Tell your friends</div>
            <p>{prose(page_id)}<div class="ad-slot">Buy {page_id}</div><form>Sign up {page_id}</form></article>
            <div id="comments"><article><p>Reader {page_id}</p></article></div><div>Visitor {page_id}</div>"""

    texts = extract_main_text(
        make_pages(spark, [(n, f"http://a.example/{n}", make_page(n)) for n in (1, 2)])
    )
    assert collect_sorted_rows(texts, "text") == [
        (f"Title {n}\nQuoted by both.\n{prose(n)}",) for n in (1, 2)
    ]


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sample_rows(medium_dir, "pages", ("page_id", "url", "html"))
    result = collect_sorted_rows(
        queries.page_texts(spark, medium_dir), "page_id", "url", "text", "n_chars"
    )
    assert result == [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]


def test_returns_one_row_per_edge_case_page(spark):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (None, None, "<nav>menu</nav>bare text", "bare text"),
        (3, "/no/host", "<p>one", "one"),
        (3, "/no/host", "<p>one", "one"),
        (4, "HTTP://B.example/x#top", make_unmarked_page("b", long_text), long_text),
        (4, "http://b.example/y", make_unmarked_page("b", "short"), "short"),
    ]
    result = extract_main_text(
        with_conflicting_columns(make_pages(spark, [case[:3] for case in cases]))
    )
    assert Counter(collect_sorted_rows(result, "page_id", "url", "text")) == Counter(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_main_text(make_pages(spark, [])).isEmpty()
