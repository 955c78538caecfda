"""Main text of web pages by minimum cut.

A page is cut into blocks of text.  A linear classifier looks at each block's surroundings,
links and punctuation, and its costs for calling the block content or boilerplate become
the capacities of edges to a source and a sink.  Blocks next to each other are joined by
edges that cost something when only one of them is kept, the more the closer they lie in
the document tree.  The minimum cut, found as a maximum flow, labels all blocks of a page
at once: a short line within an article stays, a long notice among menus goes.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markup: comments, elements whose content isn't text, declarations, and tags with quoted attributes.
#: A tag without an end is text, and its search stops at the next '<', so that it stays short.
#: A head holds no text but its title, so it needn't be closed.  Self-closed elements have no content.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|svg|iframe|object|textarea|select)\b"
    r"(?!/>|(?:[^<>\"']|\"[^\"]*\"|'[^']*')*(?<=[\s\"'])/>)(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
#: The end of a self-closed tag's attributes; a slash may also end an unquoted address.
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/$")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that run on within a line; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id and role, that hold boilerplate or the article.
BOILERPLATE_TAGS = frozenset("nav footer header aside form button menu dialog".split())
ARTICLE_TAGS = frozenset("article main".split())
WORDS = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comment[a-z]*|consent|cookies?|copyright|disqus|footer|gdpr|header|login|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|notification|pagination|popup|promo[a-z]*|recommend[a-z]*|related|replies|reply|search|share|sharing|"
    r"sidebar|signup|skip|social|sponsor[a-z]*|subscribe|tags|toolbar|widget)"
)
PLACES = (
    r"(?:site|main|top|bottom|left|right|global|primary|secondary|mobile|area|articles|bar|block|box|buttons?|container|form|inner|items?|"
    r"links?|list|posts|section|stories|wrap|wrapper|\d+)"
)
#: Whole names only: 'cookie-notice' and 'site-footer' are boilerplate, 'has-sidebar' and 'tag-python' aren't.
BOILERPLATE_NAMES = re.compile(
    rf"(?:^|\s)(?:tag|(?:{PLACES}[_-]+)*{WORDS}(?:[_-]+(?:{WORDS}|{PLACES}))*)(?:$|\s)", re.IGNORECASE
)
COMMENT_NAMES = re.compile(r"(?:^|\s)comment(?:[_-](?:body|content|item|inner|text|wrapper))?(?:$|\s)", re.IGNORECASE)
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.IGNORECASE)

#: Weights of the classifier, in log odds of being content.
WEIGHTS = {"start": -1.0, "boilerplate": -6.0, "article": 4.0, "links": -4.0, "links in article": -1.5, "words": 0.7, "sentence": 0.8}
#: Cost of separating neighbours that share their parent; it halves with each step between them.
SMOOTHNESS = 1.0
#: Less room than this counts as none.
LEAST_FLOW = 1e-9


@dataclass(slots=True)
class Block:
    """A run of text without a break: where it lies in the tree, and its characters in links."""

    path: tuple[int, ...]
    boilerplate: bool
    article: bool
    text: str
    linked: int = 0


@dataclass(slots=True)
class Element:
    name: str
    number: int
    article: bool


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space folded."""
    found: list[Block] = []
    parts: list[str] = []
    linked, links_open, number = 0, 0, 0
    stack = [Element("", 0, False)]
    marked: set[int] = set()
    articles: set[int] = set()

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split()) if parts else ""
        if text:
            top = stack[-1]
            found.append(Block(tuple(e.number for e in stack), False, top.article, text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if links_open else 0

    at = 0
    for match in MARKUP.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        name = match[3]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links_open = 0 if match[2] or SELF_CLOSED.search(match[4]) else 1
            continue
        close()
        if name in VOID or SELF_CLOSED.search(match[4]):
            continue
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
            continue
        if name == "p" and stack[-1].name == "p" or name == "li" and stack[-1].name == "li":
            stack.pop()
        number += 1
        above = stack[-1]
        names = " ".join("".join(n) for n in NAMES.findall(match[4])) if match[4] else ""
        own_article = name in ARTICLE_TAGS and not COMMENT_NAMES.search(names)
        bad = not own_article and (name in BOILERPLATE_TAGS or bool(names and BOILERPLATE_NAMES.search(names)))
        good = name in ARTICLE_TAGS or bool(names and ARTICLE_NAMES.search(names))
        inside = name not in ("body", "head", "html")
        if inside and bad:
            marked.add(number)
        if own_article:
            articles.add(number)
        stack.append(Element(name, number, above.article or inside and good and not bad))
    add(page[at:])
    close()
    if marked:
        mark_boilerplate(found, marked, articles)
    return found


def mark_boilerplate(found: list[Block], marked: set[int], articles: set[int]) -> None:
    """Mark the blocks in ``marked`` elements, but for those elements that wrap the page's article.

    Such a wrapper holds more text in ``articles`` than the page has article text outside all
    marked elements, or holds most of the text of a page that has no article text outside them.
    """
    around = [marked.intersection(b.path) for b in found]
    whole = sum(len(b.text) for b in found)
    outside = sum(len(b.text) for b, over in zip(found, around, strict=True) if b.article and not over)
    held, told = Counter(), Counter()
    for block, over in zip(found, around, strict=True):
        in_article = bool(over) and not articles.isdisjoint(block.path)
        for number in over:
            held[number] += len(block.text)
            told[number] += in_article * len(block.text)
    wrappers = {n for n in held if told[n] > outside or not outside and 2 * held[n] > whole}
    for block, over in zip(found, around, strict=True):
        block.boilerplate = not over <= wrappers


def log_odds(block: Block) -> float:
    """The classifier's log odds that a block is content."""
    words = block.text.count(" ") + 1
    return (
        WEIGHTS["start"]
        + WEIGHTS["boilerplate"] * block.boilerplate
        + WEIGHTS["article"] * block.article
        + WEIGHTS["links in article" if block.article else "links"] * min(1.0, block.linked / len(block.text))
        + WEIGHTS["words"] * min(math.log(words), 4.0)
        + WEIGHTS["sentence"] * (block.text[-1] in ".!?\"'”")
    )


def smoothness(a: Block, b: Block) -> float:
    """Cost of keeping one of two neighbouring blocks only."""
    shared = next((i for i, (x, y) in enumerate(zip(a.path, b.path, strict=False)) if x != y), min(len(a.path), len(b.path)))
    return SMOOTHNESS * 0.5 ** (len(a.path) + len(b.path) - 2 * shared)


def source_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of a minimum cut.

    ``odds`` are each node's source capacity less its sink capacity; the flow that both
    allow passes straight through the node and is left out.  Each turn saturates all shortest
    paths with room at once (Dinic's algorithm), until none is left.
    """
    room: list[dict[int, float]] = [{} for _ in odds]
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    supply, demand = [max(x, 0.0) for x in odds], [max(-x, 0.0) for x in odds]
    while True:
        distance = {i: 0 for i, x in enumerate(supply) if x > LEAST_FLOW}
        starts, queue, ended = list(distance), deque(distance), False
        while queue:
            node = queue.popleft()
            ended = ended or demand[node] > LEAST_FLOW
            for other, left in room[node].items():
                if left > LEAST_FLOW and other not in distance:
                    distance[other] = distance[node] + 1
                    queue.append(other)
        if not ended:
            return [i in distance for i in range(len(odds))]
        ways = {i: list(room[i]) for i in distance}
        for start in starts:
            path = [start]
            while path and supply[start] > LEAST_FLOW:
                node = path[-1]
                if demand[node] > LEAST_FLOW:
                    steps = list(pairwise(path))
                    flow = min(supply[start], demand[node], *(room[a][b] for a, b in steps))
                    supply[start] -= flow
                    demand[node] -= flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((i for i, (a, b) in enumerate(steps) if room[a][b] <= LEAST_FLOW), len(steps))
                    del path[full + 1 :]
                    continue
                while ways[node]:
                    other = ways[node][-1]
                    if room[node][other] > LEAST_FLOW and distance.get(other) == distance[node] + 1:
                        path.append(other)
                        break
                    ways[node].pop()
                else:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()


def extract(page: str | None) -> str:
    """The main text of one page, blocks joined by a blank; empty if there is none."""
    found = blocks(page or "")
    edges = [(i, i + 1, smoothness(a, b)) for i, (a, b) in enumerate(zip(found, found[1:], strict=False))]
    last_with_parent: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(found):  # siblings that something else separates
        before = last_with_parent.get(block.path[:-1])
        if before is not None and before < i - 1:
            edges.append((before, i, SMOOTHNESS / 2))
        last_with_parent[block.path[:-1]] = i
    keep = source_side([log_odds(b) for b in found], edges)
    return " ".join(block.text for block, kept in zip(found, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: the main text of each whole page, "" for a null page."""

    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        return pa.array([extract(v.as_py()) for v in values], pa.string())

    return pages.withColumn("text", text(F.col(html_column)))
