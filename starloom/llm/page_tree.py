"""Web pages as trees of block elements, with features for each element."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np

#: Elements that never hold text for readers.
SKIPPED = frozenset("head title script style noscript template button select textarea option svg iframe "
                    "object canvas audio video map dialog datalist annotation annotation-xml".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr acronym "
                   # formulas
                   "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover "
                   "mmultiscripts mprescripts mtable mtr mtd mstyle mpadded mphantom mspace merror menclose".split())
#: Elements that can stand in the head; any other one begins the body.
IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes, up to the element that bounds it.
_CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
           "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
TAGS = ("article main section div p h1 h2 h3 h4 ul ol li table td blockquote pre figure figcaption nav header footer "
        "aside address dl body form").split()
#: Parts of class names, ids and roles, by what they tend to mark.
TOKEN_KINDS = (
    "article post entry story content body text main prose hentry",
    "nav menu navigation navbar breadcrumb breadcrumbs toolbar pager pagination tabs toc",
    "header masthead branding logo top hero",
    "footer foot bottom copyright colophon contentinfo legal",
    "sidebar side aside widget rail related recommended popular trending complementary more",
    "ad ads advert advertisement adsense banner promo promoted sponsor sponsored dfp gpt",
    "comment comments reply replies discussion disqus respond thread",
    "cookie consent notice alert newsletter subscribe signup login popup modal overlay gdpr message paywall",
    "share social follow tags meta byline author tools print",
)
_KIND_OF = {word: i for i, words in enumerate(TOKEN_KINDS) for word in words.split()}
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """The block elements of a page in page order, their texts, and what is known of each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.kinds = ["body"], [-1], [frozenset()]
        self.blocks: list[tuple[int, str]] = []
        self.links = [0]
        self._open, self._skipped, self._text, self._in_link = [("body", 0)], 0, [], 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                read = takewhile(lambda element: element[0] not in SKIPPED, self._open)
                self.blocks.append(([node for _, node in read][-1], text))
            self._text = []

    def _close_to(self, depth: int) -> None:
        if not any(tag in SKIPPED for tag, _ in self._open[:depth + 1]):  # skipped elements don't end a block
            self._flush()
        while len(self._open) > depth:
            tag, _ = self._open.pop()
            self._skipped -= tag in SKIPPED

    def _end_head(self) -> None:
        """The end tag of the head is optional."""
        if self._open[-1][0] == "head":
            self._close_to(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            self._in_link += tag == "a"
            return
        if tag == "br":
            self._text.append(" ")
            return
        if tag in VOID or tag in ("html", "body"):
            return
        closes, bounds = _CLOSES.get(tag, (("p",), ("td", "th", "li", "div", "article", "section", "table")))
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in SKIPPED or tag in SKIPPED or self._open[depth][0] in bounds:
                break
            if self._open[depth][0] in closes:
                self._close_to(depth)
                break
        if not self._skipped and tag not in SKIPPED:
            self._flush()
        parent = self._open[-1][1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        kinds = frozenset(_KIND_OF[t] for t in map(str.lower, _TOKENS.findall(names)) if t in _KIND_OF)
        self._open.append((tag, len(self.tags)))
        self.tags.append(tag), self.parents.append(parent), self.kinds.append(kinds), self.links.append(0)
        self._in_link = 0
        self._skipped += tag in SKIPPED

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._in_link = max(0, self._in_link - (tag == "a"))
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._skipped:
            self._text.append(data)
            if self._in_link:
                self.links[self._open[-1][1]] += len(data)

    def features(self) -> np.ndarray:
        """For each element: its tag and attribute kinds, those of its ancestors, depth, text and
        links below it against its siblings and the page."""
        n = len(self.tags)
        chars, links, below, marks = [0] * n, list(self.links), [1] * n, [0] * n
        children: list[list[int]] = [[] for _ in range(n)]
        for node, text in self.blocks:
            chars[node] += len(text)
            marks[node] += text.count(",") + text.count(".")
        for node in range(n - 1, 0, -1):
            parent = self.parents[node]
            children[parent].append(node)
            for sums in (chars, links, below, marks):
                sums[parent] += sums[node]
        rows = np.zeros((n, 2 * len(TAGS) + 2 * len(TOKEN_KINDS) + 10))
        inherited = 2 * len(TAGS) + len(TOKEN_KINDS)
        total = chars[0] + 1
        for node, tag in enumerate(self.tags):
            row, parent = rows[node], self.parents[node]
            if parent >= 0:
                row[len(TAGS):2 * len(TAGS)] = np.maximum(rows[parent, :len(TAGS)], rows[parent, len(TAGS):2 * len(TAGS)])
                row[inherited:inherited + len(TOKEN_KINDS)] = np.maximum(
                    rows[parent, inherited - len(TOKEN_KINDS):inherited],
                    rows[parent, inherited:inherited + len(TOKEN_KINDS)])
            if tag in _TAG_AT:
                row[_TAG_AT[tag]] = 1
            for kind in self.kinds[node]:
                row[2 * len(TAGS) + kind] = 1
            siblings = len(children[parent]) if parent >= 0 else 1
            around = chars[parent] if parent >= 0 else chars[node]
            row[-10:] = (rows[parent, -10] + 1 if parent >= 0 else 0, math.log1p(chars[node]), chars[node] / total,
                         links[node] / (chars[node] + 1), chars[node] / below[node], marks[node] / (chars[node] + 1),
                         math.log1p(siblings), chars[node] / (around + 1), math.log1p(below[node]),
                         chars[node] * siblings / (around + 1))
        return rows


_TAG_AT = {tag: i for i, tag in enumerate(TAGS)}
