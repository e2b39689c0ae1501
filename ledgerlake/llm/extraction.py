"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text. A classifier weighs the evidence for each block: the elements it is
in, their names and roles, how much of it is links, its length and punctuation. The evidence becomes
the capacity of an edge from the source (content) or to the sink (boilerplate). Blocks next to each
other, and neighbours within one parent element, are joined by smoothness edges that get weaker with
their distance in the document tree. The minimum cut gives the labelling that agrees best with both:
a short paragraph follows the text around it, an advert between two paragraphs does not.

A class or id such as "sidebar" may describe the element or just its layout. It is therefore weak evidence,
which long prose outweighs, and it says nothing about an element that is or holds the article. Names of reader
comments, adverts and notices are strong evidence at any length, since such texts read like an article; so are forms.
Only those that wrap the article, or most of a page that marks none, are taken for part of the layout.

Null and empty pages, and pages without content, give an empty text. Character references are decoded,
white space inside a block becomes one space, and blocks are joined by one space. Nothing is cut off.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("head script style noscript template svg math iframe object canvas audio video textarea select".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: An element that ends when the next of its kind starts, and the elements that this does not reach out of.
ENDS = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "td": ("table",), "th": ("table",), "tr": ("table",), "option": ("datalist",),
}
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog button fieldset".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar alertdialog".split())
#: Parts of class and id names of elements that hold no content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "footer sidebar aside widget cookie cookies consent gdpr notice notices notification alert banner popup modal overlay paywall comment "
    "comments commentlist disqus respond reply replies share sharing social related recommended recommendations newsletter subscribe "
    "subscription signup login search form pagination pager toolbar masthead copyright legal disclaimer".split()
)
#: Names of lists whose items are often articles of their own, but not the page's.
OTHER_TEXTS = frozenset("comment comments commentlist disqus respond reply replies related recommended recommendations".split())
#: Names of texts that aren't the article's though they may read like it, and words that make such a name a description.
BOX_NAMES = OTHER_TEXTS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notices newsletter".split()
)
DESCRIBING = frozenset("has have no not with without open closed enabled disabled allowed off layout category tag".split())
CONTENT_NAMES = frozenset("article content post entry story body main text".split())

#: Evidence for content (above 0) or boilerplate (below).
IN_BOILERPLATE, IN_ARTICLE, IN_CONTENT, HEADING, LINKS, PROSE, LONG, START = -8.0, 4.0, 1.5, 0.5, -3.0, 1.0, 1.5, -0.75
#: Evidence under a name of boilerplate, the share of the article's evidence that still counts there, and that of really long text.
IN_NAMED, DOUBT, VERY_LONG = -3.5, 0.25, 2.5
#: Weight of the edge between neighbours with the same parent; it falls with their distance in the tree.
SMOOTH = 1.5

_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _is_box(attributes: dict[str, str | None]) -> bool:
    """Whether a whole class or id names a comment, advert or notice, as "comment-body" does and "comments-open" doesn't."""
    names = [{w.lower() for w in _NAMES.findall(name)} for key in ("class", "id") for name in (attributes.get(key) or "").split()]
    return any(words & BOX_NAMES and not words & DESCRIBING for words in names)


class _Element:
    __slots__ = ("tag", "parent", "depth", "article", "content", "boilerplate", "unread", "link", "named", "others", "holds", "doubtful", "box", "wraps")

    def __init__(self, tag: str, parent: _Element | None, attributes: dict[str, str | None]):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        names = frozenset(
            w.lower() for key in ("class", "id") if attributes.get(key) for w in _NAMES.findall(attributes[key])
        ) if tag not in ("html", "body") else frozenset()
        role = (attributes.get("role") or "").lower()
        inside = bool(parent and parent.article)
        self.article = inside or tag in ("article", "main") or role in ("main", "article")
        self.content = bool(parent and parent.content) or bool(names & CONTENT_NAMES)
        # The header of a page is boilerplate; that of an article holds its title.
        header = not inside and "header" in names and not names & CONTENT_NAMES
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or bool(_HIDDEN.search(attributes.get("style") or ""))
        self.boilerplate = bool(parent and parent.boilerplate) or (
            tag == "header" and not inside or hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        )
        self.named = header or bool(names & BOILERPLATE_NAMES)
        self.others = bool(names & OTHER_TEXTS)
        self.holds = self.wraps = False
        #: The nearest element, this one included, that sets its text apart by a strong name or as a form.
        self.box = self if tag == "form" or names & BOX_NAMES and _is_box(attributes) else parent and parent.box
        self.doubtful: bool | None = None
        self.unread = bool(parent and parent.unread) or tag in UNREAD
        self.link = bool(parent and parent.link) or tag == "a"

    def is_apart(self) -> bool:
        """Whether its text may be boilerplate where that around it isn't."""
        return self.named or self.boilerplate != self.parent.boilerplate or self.box is not self.parent.box

    def hold(self, first: bool) -> None:
        """Clears the names of this article and of what it is in; lists of other texts only for the first."""
        element = self
        while element and not element.holds:
            element.holds = True
            element.wraps = first or element.tag == "form"
            element.named = element.named and element.others and not first
            element = element.parent

    def in_doubt(self) -> bool:
        """Whether this element, or one that it is in, has a name of boilerplate."""
        way, element = [], self
        while element and element.doubtful is None:
            way.append(element)
            element = element.parent
        found = bool(element and element.doubtful)
        for element in reversed(way):
            found = element.doubtful = found or element.named
        return found


class _Reader(HTMLParser):
    """Collects blocks as (text, element, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = _Element("", None, {})
        self.blocks: list[tuple[str, _Element, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.owner = self.at
        self.first = True

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.owner, self.linked))
        self.parts, self.linked = [], 0

    def _leave(self, tags: tuple[str, ...], stop: tuple[str, ...]) -> None:
        """Ends the nearest open element of ``tags``, unless one of ``stop`` is nearer."""
        element = self.at
        while element.parent:
            if element.tag in tags:
                self.at = element.parent
                return
            if element.tag in stop:
                return
            element = element.parent

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
            self._leave(("p",), ("td", "th", "table", "button", "object", "li", "div", "section", "article", "body"))
            if tag in ENDS:
                self._leave(("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,), ENDS[tag])
        if tag == "body":
            self._leave(("head",), ())
        if tag not in VOID:
            element = _Element(tag, self.at, dict(attrs))
            if (tag in ("article", "main") or element.article and not self.at.article) and not element.boilerplate:
                element.hold(self.first)
                self.first = self.first and tag == "main"
            if tag in INLINE and element.is_apart():
                self._end_block()
            self.at = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # elsewhere the slash means nothing
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        element = self.at
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            if tag not in INLINE or element.is_apart():
                self._end_block()
            self.at = element.parent
        elif tag not in INLINE:
            self._end_block()

    def handle_data(self, data):
        if self.at.unread:
            return
        if not self.parts:
            self.owner = self.at
        self.parts.append(data)
        if self.at.link:
            self.linked += len(data.strip())


def _parent(element: _Element) -> _Element:
    """The nearest element that isn't inline."""
    while element.parent and element.tag in INLINE:
        element = element.parent
    return element


def _boxes(element: _Element) -> Iterator[_Element]:
    box = element.box
    while box:
        yield box
        box = box.parent and box.parent.box


def _wrappers(blocks: list[tuple[str, _Element, int]]) -> set[_Element]:
    """Boxes that are only part of the layout. Comments and lists of other texts never are, long as they may be."""
    sizes: dict[_Element, int] = {}
    for text, element, _ in blocks:
        for box in _boxes(element):
            sizes[box] = sizes.get(box, 0) + len(text)
    most = 0.8 * sum(len(text) for text, _, _ in blocks) if not any(e.article for _, e, _ in blocks) else float("inf")
    return {box for box, size in sizes.items() if not box.others and (box.wraps or size > most)}


def _evidence(text: str, element: _Element, linked: int, boxed: bool) -> float:
    if boxed:
        return IN_BOILERPLATE
    score = START
    doubt = element.in_doubt()
    score += IN_BOILERPLATE * element.boilerplate + IN_NAMED * doubt
    score += (DOUBT if doubt else 1.0) * (IN_ARTICLE * element.article + IN_CONTENT * element.content)
    score += HEADING * (_parent(element).tag in ("h1", "h2", "h3", "blockquote", "pre"))
    score += LINKS * min(1.0, linked / len(text)) * (not element.article)
    score += PROSE * (text[-1] in ".!?。！？:;\"'”»…") + LONG * min(1.0, len(text) / 200)
    score += VERY_LONG * min(1.0, len(text) / 600) * doubt
    return score


def _distance(a: _Element, b: _Element) -> int:
    """Steps between two elements in the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of a minimum cut.

    Node k has an edge of capacity ``evidence[k]`` from the source, or to the sink if that is negative.
    """
    spare = list(evidence)
    capacity: list[dict[int, float]] = [{} for _ in spare]
    for a, b, weight in edges:
        capacity[a][b] = capacity[a].get(b, 0.0) + weight
        capacity[b][a] = capacity[b].get(a, 0.0) + weight

    def reach(start: int, came: dict[int, int]) -> int | None:
        """The nearest node with room to the sink; ``came`` gets the way there."""
        queue = deque([start])
        while queue:
            node = queue.popleft()
            if spare[node] < -1e-9:
                return node
            for other, room in capacity[node].items():
                if room > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        return None

    content = [False] * len(spare)
    for start in range(len(spare)):
        while spare[start] > 1e-9 and not content[start]:
            came = {start: start}
            end = reach(start, came)
            if end is None:  # what can be reached from here is cut off from the sink for good
                for node in came:
                    content[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((came[node], node))
                node = came[node]
            flow = min(spare[start], -spare[end], *(capacity[a][b] for a, b in path))
            for a, b in path:
                capacity[a][b] -= flow
                capacity[b][a] += flow
            spare[start] -= flow
            spare[end] += flow
    return content


def main_text(html: str | None) -> str:
    """The main text of one page."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    blocks = reader.blocks
    edges, last = [], {}
    for k, (_, element, _) in enumerate(blocks):
        parent = _parent(element).parent or element
        if k:
            before = blocks[k - 1][1]
            same = 1.0 if before.in_doubt() == element.in_doubt() else 0.5
            edges.append((k - 1, k, same * SMOOTH / (1 + _distance(_parent(before), _parent(element)) / 2)))
        if last.get(id(parent), k - 1) != k - 1:
            edges.append((last[id(parent)], k, SMOOTH / 2))
        last[id(parent)] = k
    wrappers = _wrappers(blocks)
    evidence = [_evidence(*block, boxed=any(box not in wrappers for box in _boxes(block[1]))) for block in blocks]
    content = minimum_cut(evidence, edges)
    return " ".join(text for (text, _, _), keep in zip(blocks, content, strict=True) if keep)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``main_text``; a column of that name is replaced."""

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("main_text", texts(F.coalesce(pages[html], F.lit(""))))
