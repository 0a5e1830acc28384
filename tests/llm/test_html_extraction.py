"""Tests for HTML main-text extraction. The pages in this module are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm import queries
from gatelag.llm.html_extraction import extract_main_text
from gatelag.llm.html_page import Page
from tests.llm.support import (
    PAGES,
    make_df,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)

LONG = prose(200, "furniture")
HTML_FRAGMENTS = [
    *"<>/=\"' x&",
    "<!--",
    "<div",
    "</div>",
    "<p class=ad>",
    "<li>",
    "<td>",
    "<h1>",
    "<main>",
]
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


def alone(markup: str) -> str:
    page = Page(markup)
    return page.text(page.best())


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a<b>b</b> <i>c</i>\n\t d<br>e<p>f</p>g", "ab c d e f g"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x20;&#10;x&nbsp;y 1 < 2",
            "<p> &amp; é x\xa0y 1 < 2",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">text',
            "text",
        ),
        (
            f"<header>{LONG}</header><nav>{LONG}</nav><main><p>text</main><aside>{LONG}</aside><footer>{LONG}",
            "text",
        ),
        (
            f'<div class="post"><p>text</div><div id="readerComments"><article>{LONG}</article></div>',
            "text",
        ),
        (
            f'<article>one<div class="ad-slot">{LONG}</div>two <i class="promo"><i>x</i>y</i></article>',
            "one two",
        ),
        (
            '<article><p class="cookie-notice">x<p>text<form><p>y</form><p hidden>z</p></article>',
            "text",
        ),
        (
            f'<article><p>see <a href="/x">this</a></p>{MENU_HTML}<ul><li>a<li>b</ul></article>',
            "see this a b",
        ),
        (
            f"<article><header><h1>T</h1>by me</header><div><p>{LONG}</div><div>end</div></article>",
            f"T {LONG} end",
        ),
        (
            f'<div><h1>Title</h1><div class="entry"><p>{LONG}</div></div>',
            f"Title {LONG}",
        ),
        (
            f'<form><div class="layout sidebar-left"><h1>Title</h1><p>{LONG}</div></form>',
            f"Title {LONG}",
        ),
        (
            f'<body class="menu"><div class="has-sidebar"><table><tr><td>{MENU_HTML}<td><p>text</table></div>',
            "text",
        ),
        (
            f'<div class="part">{LONG}</div><div class="x">other</div><div class="part">more</div>',
            f"{LONG} more",
        ),
        (
            f'<div class="a">{LONG} x</div><div class="b">{LONG}</div><div class="c">{LONG}</div>',
            f"{LONG} x",
        ),
        (
            '<div class="a"><div>one</div><div>two</div><div>three</div></div><div class="b">four</div>',
            "one two three",
        ),
        (
            f'<div class="post"><h1>T</h1><div class="lead">a</div><div class="text">{LONG}</div></div>',
            f"T a {LONG}",
        ),
        ("<DIV><P>unclosed <a name=x>tags</span></div></div> <b", "unclosed tags"),
    ],
    ids=range(17),
)
def test_extracts_main_text_from_single_page(markup, text):
    assert alone(markup) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    text = alone("".join(fragments))
    assert text == " ".join(text.split())


def test_host_consensus_selects_article_over_longer_comments(spark):
    def make_page(n: int, article_length: int, comments_length: int) -> str:
        return (
            f'<div class="c1 item-{n}"><p>{prose(article_length, n)}</p><div class="c3">Printed on recycled bytes.</div></div>'
            f'<div class="c2"><p>{prose(comments_length, -n)}</p></div>'
        )

    rows = [
        (n, f"https://Blog.example:8080/{n}", make_page(n, 100, 10))
        for n in range(1, 7)
    ]
    rows += [
        (7, "http://blog.example/7", make_page(7, 5, 300)),
        (8, "http://other.example/", make_page(8, 5, 300)),
    ]
    result = {
        row.page_id: row
        for row in extract_main_text(make_df(spark, rows, PAGES)).collect()
    }
    assert (result[7].text, result[7].path, result[7].by_consensus) == (
        prose(5, 7),
        "body>div.c1.item-*",
        True,
    )
    assert (result[1].text, result[8].text, result[8].by_consensus) == (
        prose(100, 1),
        prose(300, -8),
        False,
    )


@pytest.mark.parametrize("paths_per_host", [1, 32, 1000])
def test_consensus_and_boilerplate_removal_cover_all_host_layouts(
    spark, paths_per_host
):
    def make_page(n: int) -> str:
        layout = n // 6
        comments_length = 300 if n % 6 == 0 else 5
        return (
            f'<div class="a{layout}"><p>{prose(50, n)}</p><div class="c">Printed on recycled bytes.</div></div>'
            f'<div class="b{layout}"><p>{prose(comments_length, f"talk {n}")}</p></div>'
        )

    pages = make_df(
        spark,
        [(n, f"http://a.example/{n}", make_page(n)) for n in range(6 * 50)],
        PAGES,
    )
    result = count_rows_by(
        extract_main_text(pages, paths_per_host), "page_id", "text", "by_consensus"
    )
    assert result == Counter((n, prose(50, n), True) for n in range(6 * 50))


@pytest.mark.parametrize("n_pages", [4, 6])
def test_content_under_repeated_heading_is_not_boilerplate(spark, n_pages):
    layouts = {
        "nested": '<div class="body"><h2>Details</h2><div class="text">{}</div></div>',
        "listed": "<section><h2>Details</h2><ul><li>{}</ul></section>",
    }
    rows, expected = [], Counter()
    for host, layout in layouts.items():
        for n in range(n_pages):
            url = f"http://{host}.example/{n}"
            lead = prose(20, f"lead {n}")
            body = prose(60, n)
            rows.append(
                (
                    n,
                    url,
                    f"<article><h1>Title {n}</h1><p>{lead}</p>{layout.format(body)}</article>",
                )
            )
            expected[url, f"Title {n} {lead} Details {body}"] += 1
    assert (
        count_rows_by(extract_main_text(make_df(spark, rows, PAGES)), "url", "text")
        == expected
    )


def test_digests_are_order_sensitive_and_ignore_boilerplate():
    markup = '<section><div>{}</div><div>{}</div><p class="ad">{}</p></section>'
    original, different_ad, swapped = (
        Page(markup.format(*texts)).digests() for texts in ("abx", "aby", "bax")
    )
    assert original == different_ad and all(
        original[path] != swapped[path] for path in original
    )


def test_extracts_article_text_from_corpus_pages(spark, medium_dir):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, extract_article_text(markup))
        for page_id, markup in stored(medium_dir, "pages", "page_id", "html")
    ]
    result = count_rows_by(
        queries.page_texts(spark, medium_dir), "page_id", "text", "n_chars"
    )
    assert result == Counter((page_id, text, len(text)) for page_id, text in expected)


def test_edge_case_rows(spark):
    long_text = prose(200_000, "long")
    url = "http://a.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (None, None, "plain"),
        (4, "nonsense", "<div>" * 20_000 + long_text),
    ]
    rows += [(3, url, "<article>same<div>again</div></article>")] * 6
    result = extract_main_text(with_conflicting_columns(make_df(spark, rows, PAGES)))
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        (4, long_text),
        *[(3, "same again")] * 6,
    ]
    assert count_rows_by(result, "page_id", "text") == Counter(expected)


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, [], PAGES)).collect() == []
