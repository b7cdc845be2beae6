"""Extract the main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A classifier scores each block from its place in the
document tree, its length and its share of link text; the score is the block's link
to the content side or the boilerplate side.  Neighbouring blocks, and
blocks with the same parent element, are linked to each other, as they mostly belong
together.  The minimum cut through these links parts content from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from farelane.llm import text_arrays as ta

#: Elements whose contents are no text of the page.
HIDDEN = frozenset("script style noscript template title textarea select button iframe object svg canvas audio video".split())

#: Elements that never hold others.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split()
)

#: Elements that hold one block of their parent's text.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre".split())

#: Elements around the main text and around everything else.
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())

#: Words in class, id and role attributes that say what an element is.
CONTENT_NAMES = frozenset("article content main post story entry".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer "
    "footer header masthead menu nav navbar navigation newsletter notice pager pagination popup promo related reply replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Scores, in hundredths of a natural logarithm of the odds that a block is content.
IN_CONTENT, IN_BOILERPLATE, PER_WORD, MOST_WORDS, ALL_LINKS, SHORT = 500, -800, 10, 20, -400, -60

#: Score of any length on a page of short blocks: more than a block's links to its neighbours.
ANY_LENGTH = 200

#: Strength of the links between neighbours, and between blocks with the same parent.
NEXT_TO, SAME_PARENT = 30, 60

#: Comments and tags.  One that nothing closes runs to the end of the page, so that each character is read once.
_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.DOTALL
)

#: What an element is by itself.  A wrapper is boilerplate unless it holds the main text, and a
#: header unless it lies in the main text, where it holds the title.
NEUTRAL, CONTENT, HEADER, WRAPPER, BOILERPLATE = range(5)

_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Block:
    """Text of one block, its parent element, what its place says, and its number of characters in links."""

    text: str
    parent: int
    place: int
    linked: int


@dataclass
class Element:
    """An element's tag, its kind and the number of the element around it."""

    tag: str
    kind: int
    outer: int


def _kind(tag: str, attributes: str) -> int:
    """What an element's tag and names say.  An article's names count only as a whole: comments-open is no comment."""
    if tag in ("body", "html"):
        return NEUTRAL
    if tag == "main":
        return CONTENT
    if tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    names = {w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()} if "=" in attributes else set()
    if tag != "article":
        names = {w for name in names for w in re.split(r"[^a-z]+", name)}
    if tag == "form" or names & BOILERPLATE_NAMES - {"header"}:
        return WRAPPER
    if tag == "header" or "header" in names:
        return HEADER
    return CONTENT if tag in CONTENT_TAGS or names & CONTENT_NAMES else NEUTRAL


def _around_main_text(elements: list[Element]) -> set[int]:
    """The elements that hold the main text, and those around them.

    These are the main elements, or else the articles inside the fewest wrappers: comments and
    teasers are often articles too, but lie deeper or beside a free one.
    """
    found = [i for i, e in enumerate(elements) if e.tag == "main"]
    if not found:
        depth, closed = [0], [False]
        for e in elements[1:]:
            depth.append(depth[e.outer] + (e.kind in (HEADER, WRAPPER)))
            closed.append(closed[e.outer] or e.kind == BOILERPLATE or elements[e.outer].tag == "article")
        articles = [i for i, e in enumerate(elements) if e.tag == "article" and not closed[i]]
        least = min((depth[i] for i in articles), default=0)
        found = [i for i in articles if depth[i] == least]
    around: set[int] = set()
    for i in found:
        while i and i not in around:
            around.add(i)
            i = elements[i].outer
    return around


def _places(elements: list[Element]) -> list[int]:
    """What each element and those around it say about its blocks; boilerplate inside content stays boilerplate."""
    around, places = _around_main_text(elements), [0]
    for i, e in enumerate(elements[1:], 1):
        outer = places[e.outer]
        if e.tag in ("body", "html"):
            places.append(0)
        elif e.tag == "main" or (e.tag == "article" and i in around):
            places.append(IN_CONTENT)
        elif e.kind == BOILERPLATE or (i not in around and (e.kind == WRAPPER or (e.kind == HEADER and outer <= 0))):
            places.append(IN_BOILERPLATE)
        else:
            places.append(IN_CONTENT if e.kind == CONTENT and outer == 0 else outer)
    return places


def page_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order.  White space inside a block is one space."""
    blocks: list[Block] = []
    pieces: list[str] = []
    open_: list[tuple[str, int, int]] = [("", 0, 0)]
    count: dict[str, int] = {}
    elements = [Element("", NEUTRAL, 0)]
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, open_[-1][1], open_[-1][2], linked))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        while True:
            name = open_.pop()[0]
            count[name] -= 1
            if name == tag:
                return

    while at < len(page):
        found = _TOKENS.search(page, at)
        text = html.unescape(page[at : found.start() if found else len(page)])
        if text:
            pieces.append(text)
            linked += len(text) if count.get("a") else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in HIDDEN and not found[1]:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            if tag == "a":
                count["a"] = 0 if found[1] else 1
            elif tag in ("br", "td", "th"):
                pieces.append(" ")
            continue
        end_block()
        if found[1]:
            if count.get(tag):
                close(tag)
        elif tag not in VOID:
            # A new block ends an open paragraph, and an item or a row ends the one before it.
            if open_[-1][0] == "p" or (open_[-1][0] == tag and tag in ("li", "tr", "dt", "dd", "option")):
                close(open_[-1][0])
            elements.append(Element(tag, _kind(tag, found[3]), open_[-1][2]))
            count[tag] = count.get(tag, 0) + 1
            open_.append((tag, open_[-1][1] if tag in PARTS else len(elements) - 1, len(elements) - 1))
    end_block()
    places = _places(elements)
    for block in blocks:
        block.place = places[block.place]
    return blocks


def _score(block: Block, by_length: bool) -> int:
    length = min(block.text.count(" ") + 1, MOST_WORDS) * PER_WORD + SHORT if by_length else ANY_LENGTH
    return block.place + length + ALL_LINKS * min(block.linked, len(block.text)) // len(block.text)


def minimum_cut(scores: list[int], links: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each node falls on the positive side of the cheapest cut.

    Leaving a node on the side against its score costs the score; parting two linked
    nodes costs their link.  A node whose score outweighs all its links is settled at once,
    and its links become part of its neighbours' scores.  Flow is pushed through what remains.
    """
    room: list[dict[int, int]] = [{} for _ in scores]
    for a, b, strength in links:
        room[a][b] = room[b][a] = room[a].get(b, 0) + strength
    pull, side = list(scores), [None] * len(scores)
    todo = list(range(len(scores)))
    while todo:
        node = todo.pop()
        if side[node] is None and abs(pull[node]) >= sum(room[node].values()):
            side[node] = pull[node] > 0
            for other, strength in room[node].items():
                del room[other][node]
                pull[other] += strength if side[node] else -strength
                todo.append(other)
            room[node] = {}
    for source in range(len(scores)):
        while side[source] is None and pull[source] > 0:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                node = queue.popleft()
                for other, free in room[node].items():
                    if free > 0 and other not in came and side[other] is None:
                        came[other] = node
                        queue.append(other)
                        if pull[other] < 0:
                            sink = other
                            break
            if sink is None:
                # Nothing can flow out of these any more.
                for node in came:
                    side[node] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min(pull[source], -pull[sink], *(room[a][b] for a, b in steps))
            pull[source] -= flow
            pull[sink] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return [bool(x) for x in side]


def main_text(page: str | None) -> str:
    """The page's content blocks, one a line.

    Where all blocks are too short to count as content, their places and links decide alone.
    """
    blocks = page_blocks(page or "")
    links = [(i, i + 1, NEXT_TO) for i in range(len(blocks) - 1)]
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in latest:
            links.append((latest[block.parent], i, SAME_PARENT))
        latest[block.parent] = i
    for by_length in (True, False):
        sides = minimum_cut([_score(b, by_length) for b in blocks], links)
        if any(sides):
            break
    return "\n".join(b.text for b, kept in zip(blocks, sides, strict=True) if kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``id``, ``url`` and ``text`` for every page.

    Character references are decoded.  Null and empty pages, and those with boilerplate
    alone, give an empty text.  Repeated rows are read alike.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in ta.row_groups(batch, "html"):
                texts = [main_text(page) for page in group.column("html").to_pylist()]
                yield pa.record_batch({"id": group.column("id"), "url": group.column("url"), "text": pa.array(texts, pa.string())})

    named = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"))
    return named.mapInArrow(extract, f"id {named.schema['id'].dataType.simpleString()}, url string, text string")
