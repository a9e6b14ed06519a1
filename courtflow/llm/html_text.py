"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  What a block looks like and where it stands
gives the cost of calling it content or boilerplate; neighbours and siblings
pay for being labelled differently.  The cheapest labelling is a minimum cut.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import map_texts, table

UNSEEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "canvas", "math", "select", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr", "br",
}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "header"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored", "promo", "banner", "sidebar", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "header", "masthead", "cookie", "cookies", "consent",
    "notice", "alert", "popup", "modal", "newsletter", "subscribe", "share", "social", "related", "recommended", "comment",
    "comments", "respond", "disqus", "widget", "pagination", "pager", "login", "signup", "search", "complementary",
    "contentinfo",
}
# These are never part of an article, even inside one; the other names above may well be.
FOREIGN_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored", "promo", "cookie", "cookies", "consent",
    "popup", "modal", "newsletter", "subscribe", "comment", "comments", "respond", "disqus", "login", "signup",
}
CONTENT_NAMES = {"article", "content", "main", "post", "entry", "story"}
_name = re.compile(r"[a-z]+|[A-Z][a-z]*|[0-9]+")

# Costs of contradicting what a block's place and looks suggest.
PLACE = 3.0  # an article, or an element that looks like boilerplate
OUTSIDE = 3.0  # the page has an article and the block is not in it
LINKED = 4.0  # all text is links
LINKED_INSIDE = 2.0  # the same inside an article, which may list its sources
WORDY = 2.0  # many words
BARE = 0.5  # taken off any text, so that no evidence means boilerplate
ALONE = 1.5  # added instead where the page has no article
DOUBTFUL = 0.3  # share of an article's weight left where a name inside it looks like boilerplate
# Costs of labelling two blocks differently.
NEXT = 0.5
SIBLING = 1.0


@dataclass
class Element:
    tag: str
    place: float  # 1 inside an article, -1 inside boilerplate, 0 unknown
    number: int
    holder: int = 0  # number of the innermost element around its text that is not inline
    wrapper: int = 0  # place in the list of wrappers of the innermost one around it


@dataclass
class Block:
    place: float
    parent: int
    wrapper: int
    wrapped: float = 0.0  # how much the wrapper speaks for boilerplate, up to 1
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page; unclosed and stray tags do no harm."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, 0)]
        self.count: dict[str, int] = {}
        self.unseen = 0  # open elements whose text is not shown
        self.blocks: list[Block] = []
        self.block: Block | None = None
        self.elements = 0
        self.wrappers = [0]  # elements that look like boilerplate, each with the one around it

    def place(self, tag: str, attrs) -> float:
        """The element's place; notes it as a wrapper if it looks like boilerplate itself."""
        above = self.open[-1].place
        if tag in ("html", "body"):
            return above
        names = {n.lower() for k, v in attrs if k in ("class", "id", "role") and v for n in _name.findall(v)} if attrs else set()
        bad = bool(names & BOILERPLATE_NAMES) and not names & CONTENT_NAMES
        if bad and above > 0 and not names & FOREIGN_NAMES and tag not in BOILERPLATE_TAGS:
            return min(above, DOUBTFUL)
        if bad or (tag in BOILERPLATE_TAGS and not (tag == "header" and above > 0)):
            self.wrappers.append(self.open[-1].wrapper)
            return -1
        if tag in CONTENT_TAGS or above >= 0 and names & CONTENT_NAMES and not names & BOILERPLATE_NAMES:
            return 1
        return above

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in INLINE:
                self.block = None
            return
        if tag not in INLINE:
            self.block = None
            if self.count.get("p"):
                self.close_to("p")
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1].tag == tag:
                self.close_to(tag)
        self.elements += 1
        known = len(self.wrappers)
        place = self.place(tag, attrs)
        wrapper = known if len(self.wrappers) > known else self.open[-1].wrapper
        holder = self.open[-1].holder if tag in INLINE else self.elements
        self.open.append(Element(tag, place, self.elements, holder, wrapper))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def close_to(self, tag):
        while len(self.open) > 1:
            last = self.open.pop()
            self.count[last.tag] -= 1
            self.unseen -= last.tag in UNSEEN
            if last.tag == tag:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block = None
        if self.count.get(tag):
            self.close_to(tag)

    def handle_data(self, data):
        if self.unseen:
            return
        if self.block is None:
            if not data.strip():
                return
            last = self.open[-1]
            self.block = Block(last.place, last.holder, last.wrapper)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.count.get("a"):
            self.block.linked += len(data.strip())


def page_blocks(html: str) -> tuple[list[Block], bool]:
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [b for b in parser.blocks if b.text]
    held = [0] * len(parser.wrappers)
    for b in blocks:
        held[b.wrapper] += len(b.text)
    for i in range(len(held) - 1, 0, -1):
        held[parser.wrappers[i]] += held[i]
    for b in blocks:  # what is wrapped around nearly the whole page says nothing about its parts
        b.wrapped = 1 - (held[b.wrapper] / held[0]) ** 4
    return blocks, any(b.place > 0 and b.wrapped < 0.5 for b in blocks)


def content_score(block: Block, has_article: bool) -> float:
    """Gain of calling the block content; a loss if it looks like boilerplate.

    On a page without an article, all that is neither linked nor in boilerplate is content.
    """
    words = block.text.count(" ") + 1
    links = min(1.0, block.linked / len(block.text))
    score = WORDY * min(1.0, words / 20) + (-BARE if has_article else ALONE)
    if block.place > 0:  # an article inside a wrapper is still one, with less certainty
        return score - LINKED_INSIDE * links + PLACE * block.place * (1 - block.wrapped / 2)
    return score - LINKED * links - PLACE * block.wrapped - OUTSIDE * has_article


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling; ties are boilerplate.

    A node whose own cost outweighs all its edges is settled first and becomes a
    cost of its neighbours.  The rest is a maximum flow from content to
    boilerplate nodes along nearest paths.
    """
    n = len(scores)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, c in edges:
        room[a][b] = room[a].get(b, 0) + c
        room[b][a] = room[b].get(a, 0) + c
    excess, label = list(scores), [None] * n
    todo = deque(range(n))
    while todo:
        i = todo.popleft()
        if label[i] is None and abs(excess[i]) > sum(room[i].values()):
            label[i] = excess[i] > 0
            for j, c in room[i].items():
                del room[j][i]
                excess[j] += c if label[i] else -c
                todo.append(j)
            room[i] = {}
    for i in range(n):
        while label[i] is None and excess[i] > 1e-9:
            came, queue, end = {i: i}, deque([i]), None
            while queue and end is None:
                u = queue.popleft()
                for v, c in room[u].items():
                    if c > 1e-9 and v not in came and label[v] is None:
                        came[v] = u
                        if excess[v] < -1e-9:
                            end = v
                            break
                        queue.append(v)
            if end is None:  # nothing left to pay: all that can be reached is content
                for u in came:
                    label[u] = True
                break
            path = [end]
            while path[-1] != i:
                path.append(came[path[-1]])
            flow = min(excess[i], -excess[end], *(room[u][v] for v, u in zip(path, path[1:])))
            for v, u in zip(path, path[1:]):
                room[u][v] -= flow
                room[v][u] += flow
            excess[i] -= flow
            excess[end] += flow
    return [bool(x) for x in label]


def main_text(html: str) -> str:
    """The content blocks of a page, one per line."""
    blocks, has_article = page_blocks(html)
    edges, sibling = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if b.parent in sibling:
            edges.append((sibling[b.parent], i, SIBLING))
        sibling[b.parent] = i
    kept = minimum_cut([content_score(b, has_article) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id",), html_col: str = "html") -> DataFrame:
    """(``id_cols``, text) of every row: the article of the whole page without markup and boilerplate.

    Null, empty and textless pages give the empty text; repeated rows give
    repeated results.
    """
    return map_texts(pages, html_col, list(id_cols), "text string", lambda: lambda texts: [[main_text(t) for t in texts]])


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every landed page, and its length."""
    found = extract_main_text(table(spark, folder, "pages"), ("page_id", "url"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
