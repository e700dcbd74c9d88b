"""Main text of web pages by the distribution of text over their blocks.

A page's markup is stripped to one line for each block.  The text lengths of each few neighbouring lines, links left
out, are summed; where the sums surge, the article begins, and where they dive, it ends.  Short lines between two such
stretches stay unless they are mostly links, and so do those around them in the same element.  Elements that are never
part of an article (navigation, forms, adverts, comments and the like) are left out before.  Elements that
the page itself marks as articles are taken whole, unless more text than the longest of them holds is found outside.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from molar.llm.common import map_text

#: Elements whose text is dropped, elements that do not end a line, and elements without an end tag.
DROPPED = set("script style noscript template head nav header footer aside form button select textarea dialog iframe "
              "svg canvas object menu audio video".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br img".split())
#: Elements that hold one block of an article rather than a part of the page.
BLOCKS = set("html body p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption tr td th".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words of class, id or role names that mark an element as something other than the article.
ASIDE = re.compile(r"(?:^|[_-])(?:ad|ads|advert\w*|adsense|banner|sponsor\w*|promo\w*|comments?|disqus|respond|"
                   r"sidebar|side|menu|nav\w*|breadcrumbs?|foot\w*|masthead|cookies?|consent|notice|popup|modal|newsletter|"
                   r"subscribe|related|recommend\w*|share|sharing|social|widget|search|login|complementary|contentinfo|"
                   r"alert\w*|pagination|pager)(?:$|[_-])", re.I)
#: Names that only tell how a page or an article is laid out or filed, such as no-sidebar or category-social.
LAYOUT = re.compile(r"(?:no|has|with|without|category|tag|type|format)[_-]|content[_-]side", re.I)
#: Neighbouring lines summed, and the sum at which an article begins.
WINDOW, SURGE = 3, 80


class _Line(NamedTuple):
    """A block's text, its characters within links, the marked article that holds it (0: none), the elements around it, and
    whether it is a heading."""

    text: str
    linked: int
    article: int
    around: tuple[int, ...]
    heading: bool


@lru_cache(4096)
def _aside(names: str) -> bool:
    return any(ASIDE.search(name) and not LAYOUT.match(name) for name in names.split())


class _Open(NamedTuple):
    tag: str
    number: int
    dropped: bool
    marked: bool


class _Lines(HTMLParser):
    """Text of a page line by line, without the elements that are never part of an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.dropped = self.count = self.linked = 0
        self.lines: list[_Line] = []
        self.text: list[str] = []

    def end_line(self):
        text = " ".join("".join(self.text).split())
        if text:
            around = tuple(e.number for e in self.open if e.tag not in BLOCKS and e.tag not in INLINE) or (0,)
            article = next((e.number for e in self.open if e.marked), 0)
            heading = any(e.tag in ("h1", "h2", "h3", "h4", "h5", "h6") for e in self.open)
            self.lines.append(_Line(text, min(self.linked, len(text)), article, around, heading))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag == "p":  # a paragraph ends the one before, if that is still open
            self._close("p", {"div", "section", "article", "main", "td", "li", "blockquote", "body"})
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if tag == "main" and not hidden:  # what holds the page's main part is no aside, whatever its name
            self.open = [e if e.tag in DROPPED else e._replace(dropped=False) for e in self.open]
            self.dropped = sum(e.dropped for e in self.open)
        drop = tag in DROPPED or hidden or tag not in ("html", "body", "article", "main") and _aside(names)
        self.count += 1
        self.open.append(_Open(tag, self.count, drop, tag in ("article", "main") and not drop))
        self.dropped += drop

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()

    def _close(self, tag: str, within: set[str] = frozenset()):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self.dropped -= sum(e.dropped for e in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self._close(tag)

    def handle_data(self, data):
        if not self.dropped:
            self.text.append(data)
            if any(e.tag == "a" for e in self.open):
                self.linked += len(data)


def _plain(lines: list[_Line]) -> bool:
    """Whether the lines are not mostly links."""
    return 2 * sum(line.linked for line in lines) <= sum(len(line.text) for line in lines)


def densest(lines: list[_Line]) -> tuple[int, int]:
    """First line of the page's main stretch of text and the line after its last; equal where no text surges."""
    sizes = [len(line.text) - line.linked for line in lines]
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(lines))]
    found, start = [], None
    for i in range(len(lines) + 1):
        if start is None and i < len(lines) and sums[i] >= SURGE and sizes[i] * WINDOW >= SURGE:
            start = i  # surge
        elif start is not None and (i == len(lines) or sums[i] < SURGE):  # dive
            if found and _plain(lines[found[-1][1]:start]):
                start = found.pop()[0]
            found.append((start, i))
            start = None
    if not found:
        return 0, 0
    low, high = max(found, key=lambda x: sum(sizes[x[0]:x[1]]))
    held = Counter()
    for line, size in zip(lines[low:high], sizes[low:high]):
        held[line.around[-1]] += size
    home = held.most_common(1)[0][0]
    while low and _plain(lines[low - 1:low]) and (lines[low - 1].heading or home in lines[low - 1].around):
        low -= 1
    while high < len(lines) and _plain(lines[high:high + 1]) and home in lines[high].around:
        high += 1
    return low, high


def main_text(html: str | None) -> str:
    """The article's blocks joined by line breaks, white space in a block as one space; empty if there is none.

    A page on which no text surges is short: all of it counts, but for lines that are mostly links.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    marked = Counter()
    for line in page.lines:
        marked[line.article] += len(line.text)
    free = [line for line in page.lines if not line.article]
    low, high = densest(free)
    del marked[0]
    # Teasers are often marked as articles too, so the longest marked one must outweigh the text found outside.
    if marked and max(marked.values()) >= sum(len(line.text) for line in free[low:high]):
        chosen = [line for line in page.lines if line.article]
    else:
        chosen = free[low:high] or [line for line in free if _plain([line])]
    return "\n".join(line.text for line in chosen)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; null html gives an empty text, repeated rows stay."""
    pages = pages.select("page_id", "url", "html")

    def each(rows):
        for page_id, url, html in rows:
            text = main_text(html)
            yield page_id, url, text, len(text)

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_text(pages, each, f"page_id {kind}, url string, text string, n_chars long")
