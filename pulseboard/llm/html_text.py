"""The main text of web pages, by text-to-tag ratio.

The standard library's parser streams a page's events into lines, one for
each block of text.  A line's ratio is its characters against the tags in it.
Ratios are smoothed over neighbouring lines with a Gaussian, which lifts short
paragraphs inside an article and flattens a long line among links, and a
threshold then separates the page's lines into content and the rest.  Parts
that HTML itself names as something else (navigation, forms, scripts, adverts,
comments) don't count as content unless they hold the page's article, and a
page that marks its article is read only there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never shown, or is never part of an article.
HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "button", "select",
          "textarea"}
#: Elements beside the article, unless they hold it: some pages are one large form.
APART = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Elements that flow within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end by themselves when one of these begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Names in class, id or role of a part beside the article.  All words of a name count: has-sidebar is a layout.
_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|"
    r"replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|"
    r"(?:site|page|global|top)[_-]+header)")
#: Words that may stand beside those without changing what they name.
_PLACE = (r"(?:site|page|global|main|top|bottom|left|right|primary|secondary|user|reader|area|bar|block|box|container|form|"
          r"inner|item|items|links?|lists?|panel|posts?|section|thread|wrap|wrapper)")
BESIDE = re.compile(rf"(?:^|\s)(?:{_PLACE}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_PLACE}))*(?=$|\s)", re.I)
SPACES = re.compile(r"\s+")
SIGMA, THRESHOLD = 1.0, 0.35
#: Higher ratios count as this one, so that a few very long lines don't raise the threshold above ordinary paragraphs.
HIGHEST = 250


class _Open(NamedTuple):
    """An open element, with what holds for all text in it."""

    tag: str
    hidden: bool = False
    link: bool = False
    #: Numbers of the articles, and of the parts beside one, that it is or is in.
    articles: frozenset[int] = frozenset()
    parts: frozenset[int] = frozenset()


class _Lines(HTMLParser):
    """Collects lines: [text, tags, characters in links, number of the article it is in or 0].

    Whether a part beside the article holds it is known at the page's end, so
    ``within`` has for each line the articles and the parts that it is in.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.open = [_Open("")]
        self.counts: Counter[str] = Counter()  # open elements by name
        self.within: list[tuple[frozenset[int], frozenset[int]]] = []
        self.place: tuple[frozenset[int], frozenset[int]] = (frozenset(), frozenset())
        self.articles: list[tuple[bool, frozenset[int]]] = []  # may be the page's article, parts that it is or is in
        self.parts = 0

    def end_line(self) -> None:
        text = SPACES.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append([text, self.tags, self.linked, min(self.place[0], default=0)])
            self.within.append(self.place)
            self.tags = self.linked = 0
        self.text.clear()

    def leave(self, tag: str) -> None:
        """End the last open element of this name and all in it."""
        last = "" if self.counts[tag] else tag
        while last != tag:
            last = self.open.pop().tag
            self.counts[last] -= 1

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in ("br", "wbr", "img", "input"):
            self.text.append(" " if tag == "br" else "")
            return
        if tag not in INLINE:
            self.end_line()
            self.leave("p")  # a paragraph can't hold another block
        if tag in VOID:
            return
        while self.open[-1].tag in CLOSES.get(tag, ()):
            self.leave(self.open[-1].tag)
        around = self.open[-1]
        within = bool(around.articles)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        beside = (tag in APART or tag == "header" and not within
                  or tag not in ("html", "body", "main") and bool(named and BESIDE.search(named)))
        hides = tag in HIDDEN or any(k == "hidden" for k, _ in attrs) or beside and tag in INLINE
        self.parts += beside
        parts = around.parts | {self.parts} if beside else around.parts
        articles = around.articles
        if tag in ("article", "main") and not hides:
            self.articles.append((not (beside and within), parts))
            articles = articles | {len(self.articles)}
        self.open.append(_Open(tag, around.hidden or hides, around.link or tag == "a", articles, parts))
        self.counts[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data):
        around = self.open[-1]
        if not around.hidden:
            self.text.append(data)
            if data.strip():
                self.place = around.articles, around.parts
            if around.link:
                self.linked += len(data.strip())

    def shown(self) -> list[list]:
        """The lines that are in no part beside the article.

        The page's article has at least half as much text as any other and as
        all that is in no such part; a comment can be marked as an article too.
        """
        sizes = [sum(len(x[0]) for x, (articles, _) in zip(self.lines, self.within) if i in articles) * may
                 for i, (may, _) in enumerate(self.articles, 1)]
        most = max([sum(len(x[0]) for x, (_, parts) in zip(self.lines, self.within) if not parts), *sizes])
        holding = set().union(*(parts for size, (_, parts) in zip(sizes, self.articles) if size and 2 * size >= most))
        lines, tags = [], 0
        for line, (_, parts) in zip(self.lines, self.within):
            tags += line[1]
            if parts <= holding:
                lines.append([line[0], tags, *line[2:]])
                tags = 0
        return lines


def content_lines(lines: list[list]) -> list[str]:
    """The lines of the page's content regions.

    A marked article is content as a whole if any of its lines is; with such
    an article, lines outside of it are not.  Without one, what stands between
    two content lines, such as a list or a paragraph of links, is content too.
    """
    if not lines:
        return []
    ratio = np.array([max(0, len(text) - 2 * linked) / max(1, tags) for text, tags, linked, _ in lines], float)
    ratio = np.minimum(ratio, HIGHEST)
    reach = np.arange(-int(3 * SIGMA), int(3 * SIGMA) + 1)
    kernel = np.exp(-reach**2 / (2 * SIGMA**2))
    middle = slice(len(reach) // 2, len(reach) // 2 + len(ratio))
    smooth = np.convolve(ratio, kernel)[middle] / np.convolve(np.ones(len(ratio)), kernel)[middle]
    content = (smooth >= THRESHOLD * smooth.mean()) & (ratio > 0)  # a line of links only is no content
    articles = {x[3] for x, is_content in zip(lines, content) if is_content and x[3]}
    if articles:
        return [x[0] for x in lines if x[3] in articles]
    first, last = np.flatnonzero(content)[[0, -1]] if content.any() else (0, -1)
    return [x[0] for x in lines[first:last + 1]]


def main_text(html: str | None) -> str:
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return "\n".join(content_lines(parser.shown()))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    Takes page_id, url and html, and ignores further columns.  White space
    inside a line becomes one space; lines are joined by one line break.  A
    page without content (null, empty, only navigation) has an empty text.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")
