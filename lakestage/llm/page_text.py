"""Main text of web pages, found by how text is distributed over their lines.

A page becomes a list of lines, one for each block of text in page order, with
the characters that stand outside links.  Sums over sliding windows of lines
surge where the article starts and dive where it ends; the lines between are
kept.  Parts that the markup names as something else (menus, sidebars, adverts,
forms, comments and the like) count as empty lines.  Where the markup names an
article, windows see only that, and any text there is a surge.

Null, empty and textless pages give an empty text.  A part that never closes is
read as if its tag were absent.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakestage.llm.batches import text_slices, texts

#: Lines in a window, and the characters in it that make a surge on pages without an article.
WINDOW = 3
SURGE = 80

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Elements whose text is never part of an article.
OTHER_PARTS = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object select"
    " svg template textarea title".split())
#: Words in a class, id or role that name such parts.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer login masthead menu modal nav"
    " navbar navigation newsletter notice notices notification pager pagination popup promo"
    " promotion recommended related replies search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z!?/][^>]*+>?", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something else than the article."""
    if name in OTHER_PARTS or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    named = (w.lower() for found in _NAMES.findall(attributes) for w in _WORD.findall(" ".join(found)))
    return not OTHER_NAMES.isdisjoint(named) or _HIDDEN.search(attributes) is not None


class Line(NamedTuple):
    text: str
    own: int  # characters outside links
    in_article: bool


def page_lines(page: str) -> list[Line]:
    """Every block of text in page order; as many empty lines as a window has for other parts."""
    lines: list[Line] = []
    text: list[str] = []
    parts: list[tuple[str, bool, bool]] = []  # open ones: name, is something else, is an article
    linked = others = articles = at = 0
    in_link = False
    lower, last_end = page.lower(), {}

    def closes(name: str, after: int) -> bool:
        if name not in last_end:
            last_end[name] = lower.rfind("</" + name)
        return last_end[name] >= after

    def end_line() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            lines.append(Line(words, max(len(words) - linked, 0), articles > 0))
        text.clear()

    for tag in _MARKUP.finditer(page):
        start, before, at = tag.start(), at, tag.end()
        if start > before and not others:
            text.append(page[before:start])
            linked += (start - before) * in_link
        name = (tag["name"] or "").lower()
        if name in BLOCKS:
            end_line()
            linked = 0
        elif name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not tag["end"]
        if not name or name in VOID:
            continue
        if not tag["end"]:
            other = _is_other(name, tag["attributes"], articles > 0) and closes(name, at)
            article = name in ("article", "main") and not other and not others
            if other and not others:
                if name in BLOCKS:
                    lines += [Line("", 0, articles > 0)] * WINDOW
                else:
                    text.append(" ")
            if other or article or others:
                parts.append((name, other, article))
                others += other
                articles += article
        elif any(part[0] == name for part in parts):
            ended = ""
            while ended != name:
                ended, other, article = parts.pop()
                others -= other
                articles -= article
    if not others:
        text.append(page[at:])
    end_line()
    return lines


def between_surge_and_dive(sizes: list[int], surge: int | None = None) -> np.ndarray:
    """Marks lines from where a window's sum exceeds ``surge`` to where one falls to zero.

    By default half of the largest sum is a surge, and ``SURGE`` characters always are.
    """
    sums = np.convolve(sizes, np.ones(WINDOW, np.int64))[WINDOW - 1:]  # line i and those after it
    surge = min(SURGE, int(sums.max()) // 2) if surge is None else surge
    kept, on = np.zeros(len(sizes), bool), False
    for i, total in enumerate(sums.tolist()):
        on = total > 0 and (on or (total > surge and sizes[i] > 0))
        kept[i] = on
    return kept


def main_text(page: str) -> str:
    """The article's blocks with an empty line between them."""
    lines = page_lines(page)
    marked = [line for line in lines if line.in_article]
    if any(line.text for line in marked):
        lines = marked
        kept = between_surge_and_dive([len(line.text) for line in lines], 0)
    elif lines:
        kept = between_surge_and_dive([line.own for line in lines])
    else:
        return ""
    return "\n\n".join(line.text for line, keep in zip(lines, kept) if keep and line.text)


def extract_main_text(pages: DataFrame, html_col: str = "html",
                      keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Per page the columns ``keep``, its main ``text`` and ``n_chars``, the text's code points."""
    narrow = pages.select(*(pages[c] for c in keep), pages[html_col].alias("_page"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema[:-1])

    def run(batches):
        for part in text_slices(batches, "_page"):
            found = [main_text(page) for page in texts(part, "_page")]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(found, pa.string()),
                 pa.array(list(map(len, found)), pa.int64())], [*keep, "text", "n_chars"])

    return narrow.mapInArrow(run, f"{fields}, text string, n_chars bigint")
