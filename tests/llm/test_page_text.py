"""Main text of made-up pages: with and without an article element, broken and odd ones."""

from __future__ import annotations

import pytest

from lakestage.llm.page_text import extract_main_text, main_text

LONG = "The river runs past the old mill and its wheel. " * 4
ONE = LONG.strip()

PAGES = {
    "article": (
        f"<html><head><title>x</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
        f"<header>Site</header><article><header><h1>A &amp; B</h1></header><p>Short.<p>{LONG}<br>more</p>"
        f"<aside>{LONG}</aside><script>var t='</p>';</script><ul><li>One</li><li>Two</li></ul>"
        f"<section class='reader-comments'><p>{LONG}</p></section></article><footer>&copy;</footer>",
        ["A & B", "Short.", f"{ONE} more", "One", "Two"]),
    "no article": (
        f"<body><div class='top menu'><a>Home</a><a>News</a></div><div><a>All news</a></div><div><h2>Mill</h2>"
        f"<p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div id=cookieNotice><p>{LONG}</p></div>"
        f"<div><a>Next</a></div></body>", ["Mill", ONE, "Short.", ONE]),
    "inline tags": ("<main>un<b>believ</b>able&nbsp;\n tale</main>", ["unbelievable tale"]),
    "unclosed parts": ("<nav>menu<article><p>a<p>b", ["a", "b"]),
    "form": (f"<article><p>a</p><form><p>{LONG}</p><button>Go</button></form><p>b</p></article>", ["a", "b"]),
    "plain text": ("a < b", ["a < b"]),
    "only a menu": ("<nav><a>Home</a></nav>", []),
    "open quote": ("<a title=\"x>" * 3, []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, blocks = PAGES[name]
    assert main_text(page) == "\n\n".join(blocks)


def test_table_of_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", f"<article>{'<p>wörd</p>' * 20_000}", "x"),
            (3, "u", "<p>a</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted(tuple(r) for r in extract_main_text(pages).fillna("-", "url").collect())
    assert [r[:2] + r[3:] for r in got] == [(1, "u", 0), (2, "-", 0), (3, "u", 1), (3, "u", 6 * 20_000 - 2)]
    assert extract_main_text(pages.limit(0)).count() == 0
