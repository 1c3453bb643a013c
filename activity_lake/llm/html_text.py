"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. What surrounds a block (its elements and
their class names), its links and how much plain text stands beside it in one
parent element say how much it looks like content; that is its capacity to one
of the two terminals. Neighbouring blocks, and blocks next to each other in one
parent element, are tied by smoothness edges, the less the more they differ in
links. The minimum cut labels all blocks of a page at once.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SILENT = frozenset("script style noscript template title svg textarea select option button iframe object".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var".split())
_ASIDE = frozenset("nav footer aside form menu dialog".split())
#: Words in class and id names that mark boilerplate, unless the name says that an element has or lacks such a part.
_MARKS = re.compile(r"(?:^|[\s_-])" + "".join(rf"(?<!^{w}[_-])(?<![\s_-]{w}[_-])" for w in ("has", "with", "no")) + r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|comments?|replies"
                    r"|disqus|cookies?|consent|notice|newsletter|subscribe|related|share|social|login|popup|modal)(?:$|[\s_-])", re.I)
#: How the signs of a block add up; above 0 leans to content.
ASIDE, MARKED, ARTICLE, LINKS, FULL_LENGTH, START = -6.0, -6.0, 2.0, -3.0, 2.0, -0.5
_LETTERS_FOR_FULL = 160
#: A wrapper of the content has more than this many times the letters of the plain text beside it.
BESIDE_WRAPPER = 4
NEIGHBOURS, SIBLINGS = 0.4, 0.6


class _Blocks(HTMLParser):
    """Collects [text parts, element number, letters in links] per block, and what each element says about its text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, inside an article
        self.elements: list[tuple[str, int, float, float]] = [("", 0, START, 0.0)]  # tag, parent, lean, lean unless it wraps the content
        self.blocks: list[list] = []
        self.silent = self.links = 0
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag not in _INLINE:
            self.fresh = True
            if self.depth["p"]:
                self.handle_endtag("p")
        _, number, article = self.open[-1]
        if tag in _SILENT:
            self.silent += 1
        elif tag == "a":
            self.links += 1
        elif tag not in _INLINE:
            lean = unless_wrapper = 0.0
            if tag in ("article", "main"):
                lean, article = ARTICLE * (not article), True
            elif tag == "form":
                unless_wrapper = ASIDE
            elif tag in _ASIDE or tag == "header" and not article:
                lean = ASIDE
            if any(k in ("class", "id", "role") and v and _MARKS.search(v) for k, v in attrs) and tag not in ("html", "body"):
                unless_wrapper += MARKED
            self.elements.append((tag, number, lean, unless_wrapper))
            number = len(self.elements) - 1
        self.open.append((tag, number, article))
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.depth[tag]:
            closed = self.open.pop()[0]
            self.depth[closed] -= 1
            self.silent -= closed in _SILENT
            self.links -= closed == "a"
            if closed == tag:
                break
        if tag not in _INLINE:
            self.fresh = True

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append([[], self.open[-1][1], 0])
            self.fresh = False
        self.blocks[-1][0].append(data)
        self.blocks[-1][2] += len(data) * bool(self.links)


def surroundings(elements: list[tuple[str, int, float, float]], letters: list[int]) -> list[float]:
    """Lean of each element's text, from the element and all around it; ``letters`` are those directly in each.

    A form or an element marked as boilerplate says nothing about its text when it
    wraps the content: it holds most of the text around it, and little or none, and
    no article, stands beside it without such a sign.
    """
    held, plain = letters.copy(), letters.copy()  # without navigation and the like; also without forms and marked elements
    article = [False] * len(elements)  # has plain text in an article
    for i in range(len(elements) - 1, 0, -1):
        tag, parent, lean, sign = elements[i]
        if lean >= 0:
            held[parent] += held[i]
            if not sign:
                plain[parent] += plain[i]
                article[parent] |= article[i] or tag == "article" and plain[i] > 0
    leans, within = [elements[0][2]], [0]  # within: the next element around it that has a sign
    for i, (_, parent, lean, sign) in enumerate(elements[1:], 1):
        around = within[parent]
        wrapper = 2 * held[i] > held[around] and held[i] > BESIDE_WRAPPER * plain[around] and not article[around]
        leans.append(leans[parent] + lean + sign * (not wrapper))
        within.append(i if sign or lean < 0 else around)
    return leans


def content_side(leans: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which blocks stay with the content terminal.

    ``leans`` above 0 are capacities from the content terminal, those below 0 to
    the boilerplate terminal; ``ties`` are (block, block, capacity) both ways.
    Flow is raised along shortest paths, one layered search at a time.
    """
    n = len(leans)
    source, sink = n, n + 1
    edges: list[list[list]] = [[] for _ in range(n + 2)]  # each edge: [to, capacity, reverse edge]

    def tie(a: int, b: int, there: float, back: float) -> None:
        x, y = [b, there, None], [a, back, None]
        x[2], y[2] = y, x
        edges[a].append(x)
        edges[b].append(y)

    for i, lean in enumerate(leans):
        tie(*((source, i) if lean > 0 else (i, sink)), abs(lean), 0.0)
    for a, b, capacity in ties:
        tie(a, b, capacity, capacity)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b, capacity, _ in edges[a]:
                if capacity > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(n)]
        tried = [0] * (n + 2)
        path: list[list] = []
        a = source
        while True:
            if a == sink:
                flow = min(e[1] for e in path)
                for e in path:
                    e[1] -= flow
                    e[2][1] += flow
                path, a = [], source
            while tried[a] < len(edges[a]):
                e = edges[a][tried[a]]
                if e[1] > 1e-9 and level.get(e[0]) == level[a] + 1:
                    break
                tried[a] += 1
            else:
                if a == source:
                    break
                a = path.pop()[2][0]
                tried[a] += 1
                continue
            path.append(e)
            a = e[0]


def main_text(html: str | None) -> str:
    """The page's main text: white space inside a block becomes one space, blocks are joined by one space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    found = [(" ".join("".join(parts).split()), element, links) for parts, element, links in parser.blocks]
    letters = [0] * len(parser.elements)
    for text, element, _ in found:
        letters[element] += len(text)
    around = surroundings(parser.elements, letters)
    blocks = [(text, parser.elements[element][1], around[element], links) for text, element, links in found if text]
    # Short lines side by side weigh as much as a paragraph, and so does whatever makes up most of a page.
    beside: Counter[int] = Counter()
    for text, parent, lean, links in blocks:
        beside[parent] += max(0, len(text) - links) * (lean >= START)
    full = min(_LETTERS_FOR_FULL, max(1, sum(beside.values()) // 2))
    around_parent = lambda parent: beside[parser.elements[parent][1]] if parent else 0  # for lists and the like
    leans = [lean + FULL_LENGTH * min(1.0, max(len(text), beside[parent], around_parent(parent)) / full) + LINKS * min(1.0, links / len(text))
             for text, parent, lean, links in blocks]
    linked = [min(1.0, links / len(text)) for text, _, _, links in blocks]
    tie = lambda i, j, strength: (i, j, strength * (1 - abs(linked[i] - linked[j])))  # links and plain text aren't alike
    ties = [tie(i, i + 1, NEIGHBOURS) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, (_, parent, _, _) in enumerate(blocks):
        if parent in last:
            ties.append(tie(last[parent], i, SIBLINGS))
        last[parent] = i
    return " ".join(b[0] for b, keep in zip(blocks, content_side(leans, ties)) if keep)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the html column, with ``text`` and ``n_chars``; NULL and empty pages give an empty text.

    Repeated rows and NULL ids stay; input columns named ``text`` or ``n_chars`` are replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(h) for h in html], dtype=object)

    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return (pages.select(*others, extract(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
