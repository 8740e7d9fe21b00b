"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A classifier scores each block from the
elements around it and from the text itself; the score becomes its capacity
from the content terminal or to the boilerplate terminal. Blocks that follow
each other or share a parent are tied by smoothness edges. The minimum cut,
found by maximum flow, then separates content from boilerplate with the least
contradiction of scores and ties.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)""", re.DOTALL)
# Elements whose content is no text of the page, up to their end tag.
_SKIPPED = {name: re.compile(rf"</{name}(?![a-z])", re.IGNORECASE) for name in (
    "script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "math", "object")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Start tags that end an open element of these names.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button".split())
_FURNITURE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?\w*|consent|notices?|alert|popup|modal|overlay|newsletter|subscri\w+|signup|sidebar\w*|menu\w*|nav\w*"
    r"|breadcrumbs?|masthead|header|footer|comments?\w*|repl(?:y|ies)|respond|disqus\w*|related|recommend\w*|shar(?:e|ing)|social\w*|login|search\w*|widgets?"
    r"|toolbar|paginat\w+|copyright|contentinfo|complementary")
# Parts of a name that leave open what the element is: site-header is furniture, entry-header and no-sidebar are not.
_PLAIN_NAMES = re.compile(
    r"\d*|site|page|top|bottom|left|right|main|global|primary|secondary|area|bar|box|block|list|item|items|links?|buttons?|icons?|form|section|container|wrap|wrapper"
    r"|inner|outer|posts|articles|stories|media|thread|slot|unit|policy|id|js")
_CONTENT_NAMES = re.compile(r"(?<![a-z])(?:main|article\w*|post|entry|content|story|text|body)(?![a-z])")
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

FURNITURE, ARTICLE, CONTENT = -4.0, 4.0, 1.5
TIE_NEXT, TIE_PARENT = 0.3, 0.7


def _is_furniture(names: str) -> bool:
    """Whether one of the ``names`` as a whole, not just a part of it, is one of furniture."""
    for name in names.replace("side-bar", "sidebar").replace("log-in", "login").split():
        parts = re.split(r"[-_:]+", name)
        known = [bool(_FURNITURE_NAMES.fullmatch(part)) for part in parts]
        if any(known) and all(k or _PLAIN_NAMES.fullmatch(part) for k, part in zip(known, parts)):
            return True
    return False


@lru_cache(maxsize=10_000)
def _lean(name: str, attributes: str) -> tuple[float, bool]:
    """How far an element speaks for content, 0 if it says nothing, and whether only its class, id or role makes it furniture."""
    said = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    if "hidden" in said or said.get("aria-hidden") == "true" or "display:none" in said.get("style", "").replace(" ", ""):
        return FURNITURE, False
    if name in ("article", "main"):
        return ARTICLE, False
    if name in _FURNITURE_TAGS:
        return FURNITURE, False
    if name in ("html", "body"):  # their classes tell of the page's layout
        return 0.0, False
    names = " ".join(said.get(k, "") for k in ("class", "id", "role"))
    if _is_furniture(names):
        return FURNITURE, True
    return (CONTENT if _CONTENT_NAMES.search(names) else 0.0), False


class Element(NamedTuple):
    """An element of a page. ``named`` says that only its class, id or role makes it furniture."""

    parent: int
    name: str
    lean: float
    named: bool


class Block:
    """A run of text between block-level tags."""

    __slots__ = ("parts", "linked", "lean", "element", "name", "parent", "text")

    def __init__(self, element: int, name: str, parent: int):
        self.parts: list[str] = []
        self.linked, self.lean, self.element, self.name, self.parent, self.text = 0, 0.0, element, name, parent, ""

    def score(self) -> float:
        """Capacity from the content terminal, or to the boilerplate terminal if negative."""
        size = len(self.text)
        score = self.lean + 0.1
        if 2 * self.linked > size:
            score -= 1.5
        if size >= 80:
            score += 1.0
        if self.text[-1] in ".!?:\"'”»…":
            score += 0.5
        if self.name in ("p", "h1", "h2", "h3", "blockquote", "pre"):
            score += 0.5
        if "©" in self.text:
            score -= 1.0
        return score


def page_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in page order.

    An element that holds most of the text, with no content outside, is a
    wrapper of the page and no furniture, whatever its names.
    """
    elements, blocks = _parse(html)
    sizes = [0] * len(elements)
    for block in blocks:
        sizes[block.element] += len(block.text)
    for number in range(len(elements) - 1, 0, -1):
        sizes[elements[number].parent] += sizes[number]
    # Elements with most of the text lie inside each other. The outermost are wrappers, up to the first that leaves content in sight.
    nested = [number for number, element in enumerate(elements) if element.named and 2 * sizes[number] > sizes[0]]

    def leans(wrappers: int) -> list[float]:
        return _leans(elements, set(nested[:wrappers]))

    def shows_content(wrappers: int) -> bool:
        known = leans(wrappers)
        return any(known[block.element] > 0 for block in blocks)

    known = leans(bisect_left(range(len(nested)), True, key=shows_content))
    for block in blocks:
        block.lean = known[block.element]
    return blocks


def _leans(elements: list[Element], wrappers: set[int]) -> list[float]:
    """How far each element speaks for content, given those around it."""
    leans = [0.0]
    for number in range(1, len(elements)):
        parent, name, lean, _ = elements[number]
        outer = leans[parent]
        if number in wrappers:
            lean = 0.0
        if name == "header" and outer <= 0:  # of the page, not of its article
            lean = FURNITURE
        # Names of classes don't make content of a part that is furniture.
        leans.append(outer if lean == 0 or (lean == CONTENT and outer != 0) else lean)
    return leans


def _parse(html: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, the first standing for the page itself, and its blocks."""
    elements, blocks = [Element(0, "", 0.0, False)], []
    # Numbers of the open elements, places of the block-level ones among them, and how many are open by name.
    open_, open_blocks, names = [0], [0], Counter()
    current, at = Block(0, "", 0), 0

    def close() -> None:
        current.text = " ".join("".join(current.parts).split())
        if current.text:
            blocks.append(current)

    def start_block() -> None:
        nonlocal current
        close()
        depth = open_blocks[-1]
        current = Block(open_[-1], elements[open_[depth]].name, open_[max(depth - 1, 0)])

    def end_from(depth: int) -> None:
        names.subtract(elements[number].name for number in open_[depth:])
        del open_[depth:]
        while open_blocks[-1] >= depth:
            open_blocks.pop()

    def add(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            current.parts.append(text)
            if names["a"]:
                current.linked += len(text)

    while match := _TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            if names[name]:
                end_from(next(i for i in range(len(open_) - 1, 0, -1) if elements[open_[i]].name == name))
            if name in _BLOCKS:
                start_block()
            continue
        if name in _SKIPPED:
            end = _SKIPPED[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in _VOID:
            if name == "hr":
                start_block()
            elif name == "br":
                current.parts.append(" ")
            continue
        # An unclosed inline element or paragraph ends where the next block starts.
        if name in _BLOCKS and elements[open_[open_blocks[-1]]].name in _ENDS.get(name, {"p"}):
            end_from(open_blocks[-1])
        elements.append(Element(open_[-1], name, *_lean(name, match[3])))
        open_.append(len(elements) - 1)
        names[name] += 1
        if name in _BLOCKS:
            open_blocks.append(len(open_) - 1)
            start_block()
    add(html[at:])
    close()
    return elements, blocks


def content_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content terminal.

    A node with a positive score has that capacity from the content terminal,
    one with a negative score to the other terminal. Flow is pushed from each
    positive node to the nearest negative ones with capacity left. When none
    can be reached, all nodes met on the way are on the content side for good:
    no residual edge leaves them, and no later flow can open one.
    """
    left = list(scores)
    edges: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in ties:
        edges[a][b] = edges[a].get(b, 0.0) + capacity
        edges[b][a] = edges[b].get(a, 0.0) + capacity
    content = [False] * len(scores)
    for source in range(len(scores)):
        while left[source] > 1e-9 and not content[source]:
            came_from = {source: source}
            queue, sink = [source], -1
            for node in queue:
                if left[node] < -1e-9:
                    sink = node
                    break
                for other, capacity in edges[node].items():
                    if capacity > 1e-9 and other not in came_from and not content[other]:
                        came_from[other] = node
                        queue.append(other)
            if sink < 0:
                for node in queue:
                    content[node] = True
                break
            flow, node = min(left[source], -left[sink]), sink
            while node != source:
                flow, node = min(flow, edges[came_from[node]][node]), came_from[node]
            node = sink
            while node != source:
                edges[came_from[node]][node] -= flow
                edges[node][came_from[node]] += flow
                node = came_from[node]
            left[source] -= flow
            left[sink] += flow
    return content


def main_text(html: str | None) -> str:
    """The page's content blocks, joined by newlines; white space inside a block is one space."""
    blocks = page_blocks(html or "")
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, TIE_NEXT))
        if block.parent in last:
            ties.append((last[block.parent], i, TIE_PARENT))
        last[block.parent] = i
    kept = content_side([block.score() for block in blocks], ties)
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``to``.

    A null, empty or contentless page has an empty text. A column named ``to``
    is replaced, all others stay; repeated rows stay.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(value.as_py()) for value in batch], pa.string())

    return pages.withColumn(to, F.arrow_udf(run, "string")(html))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
