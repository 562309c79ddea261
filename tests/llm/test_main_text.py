"""Tests for HTML block extraction and per-host boilerplate removal. All pages are synthetic."""

from __future__ import annotations

import time

import pytest

from tests.llm.plain import generate_text
from tests.llm.tables import in_order, pages
from viewmill.llm.html_blocks import extract_text_blocks
from viewmill.llm.main_text import extract_main_text

WELCOME = generate_text(-1_000, 15)
LEGAL = generate_text(-1_001, 25)


def unmarked(*paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from article content."""
    return "".join(
        f"<div>{text}</div>" for text in ("Home", "News", WELCOME, *paragraphs, LEGAL)
    )


def extract(spark, htmls_by_host: dict[str, list[str | None]], **options) -> list[str]:
    host_pages = [
        (host, html) for host, htmls in htmls_by_host.items() for html in htmls
    ]
    rows = [
        (n, host and f"https://{host}/{n}", html)
        for n, (host, html) in enumerate(host_pages)
    ]
    actual = in_order(extract_main_text(pages(spark, rows), **options))
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
    return [row["text"] for row in actual]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>un<b>bro</B>ken <i>text<p>next<br>line",
            ["unbroken text", "next", "line"],
        ),
        ("<p> a \n\t b&nbsp; c </p>", ["a b c"]),
        (
            "&lt;p&gt; &amp;lt; &#x1F600; &#00000000065; &eacute &what;",
            ["<p> &lt; 😀 A é &what;"],
        ),
        (
            '<SCRIPT>var a = "</p><p>x";</script>a<style>p{}</style>b<!-- <p>c -->',
            ["ab"],
        ),
        ("<!DOCTYPE html><title>a <b></title><a title='x > y'>link</a>", ["link"]),
        ("1 < 2 and 3 <4", ["1 < 2 and 3 <4"]),
        ("a</div></b>b<script>never closed", ["a", "b"]),
        ("&#" + "9" * 5_000, ["\ufffd"]),
    ],
    ids=range(8),
)
def test_extracts_visible_text_blocks(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


@pytest.mark.parametrize(
    "fragment", ["<", "<a ", '<a b="', "<!--", "<div>", "</b>", "<script ", "&#"]
)
def test_parses_malformed_html_in_linear_time(fragment):
    start_time = time.process_time()

    extract_text_blocks("<b><p>" + fragment * 100_000)

    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("shard_bytes", [100, 2**19], ids=["many shards", "one shard"])
def test_removes_blocks_on_half_of_host_pages_regardless_of_sharding(
    spark, shard_bytes
):
    notice = generate_text(-1_002, 20)
    quote = generate_text(-1_003, 30)
    articles = [
        [f"The {generate_text(n, 40)}", "Yes." * (n + 1)] + [quote] * (n < 19)
        for n in range(40)
    ]
    site_pages = [
        unmarked(*article, *[notice] * (n % 2)) for n, article in enumerate(articles)
    ]

    texts = extract(
        spark,
        {"a.example": site_pages, "b.example": [site_pages[1]]},
        shard_bytes=shard_bytes,
    )

    assert texts[:-1] == [" ".join(article) for article in articles]
    assert texts[-1] == " ".join(["Home", "News", WELCOME, *articles[1], notice, LEGAL])


@pytest.mark.parametrize("shard_bytes", [100, 2**19], ids=["many shards", "one shard"])
def test_removes_rotating_teasers_but_keeps_duplicate_articles(spark, shard_bytes):
    articles = [
        [generate_text(n, 30), generate_text(500 + n % 10, 30)] for n in range(180)
    ]
    articles += [[generate_text(600, 30), generate_text(601, 30)]] * 20
    site_pages = [
        f"<div><p>{generate_text(700 + n % 20, 12)}</div><div><p>{'<p>'.join(article)}</div><a>Page {n}</a>"
        for n, article in enumerate(articles)
    ]

    texts = extract(spark, {"a.example": site_pages}, shard_bytes=shard_bytes)

    assert texts == [" ".join(article) for article in articles]


def test_removes_non_repeating_boilerplate_using_markup(spark):
    semantic_html = """<body class="has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav>
        <div>Stray</div><form><main><article><header><h1>Title</h1></header><p>One <a>two</a>.
        <div class="inline-ad">Buy</div><p hidden>Secret<p>Three<span class=share>Like</span></p>
        <footer>Tags</footer></article><section id=comments><article>First!</article></section>
        </main></form><aside><article>Other story</article></aside>"""
    plain_html = """<div class="cookie-notice">Cookies</div><ul><li><a>Home</a> | <a>Shop</a></ul>
        <div class="shadow"><p>Plain <a>story</a></p></div><form>Sign up</form>"""

    texts = extract(
        spark,
        {
            "a.example": [semantic_html],
            "b.example": [plain_html],
            "c": ["<nav>Menu</nav>"],
        },
    )

    assert texts == ["Title One two. Three", "Plain story", ""]


def test_handles_article_inside_form_and_unclosed_paragraph(spark):
    html = "<form>Search<article><p class=ad><b>Buy<div>Story</div><form>Vote</form></article>"

    assert extract(spark, {"a.example": [html]}) == ["Story"]


def test_removes_article_blocks_only_when_shared_by_nearly_all_articles(spark):
    boilerplate = generate_text(-1_004, 12)
    syndicated = generate_text(-1_005, 50)
    articles = [[generate_text(n, 30)] + [syndicated] * (n < 8) for n in range(10)]
    site_pages = [
        f"<article><p>{'<p>'.join([*article, boilerplate])}</article>"
        for article in articles
    ]

    assert extract(spark, {"a.example": site_pages}) == [
        " ".join(article) for article in articles
    ]


def test_counts_duplicates_once_and_extracts_edge_case_pages_in_full(spark):
    articles = [generate_text(1, 30)] * 9 + [
        generate_text(2, 30),
        generate_text(3, 60_000),
    ]
    site_pages = [
        unmarked(article) + f"<script>track({n})</script>"
        for n, article in enumerate(articles)
    ]
    null_url_pages = [f"<p>{LEGAL}<p>{word}" for word in ("one", "two")]

    texts = extract(
        spark, {"a.example": [*site_pages, None, "", "<p> "], None: null_url_pages}
    )

    assert texts == [*articles, "", "", "", f"{LEGAL} one", f"{LEGAL} two"]
