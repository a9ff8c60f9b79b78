"""Extract the main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
DROPPED = set("head nav header footer aside form button select textarea template noscript iframe svg canvas object "
              "dialog menu audio video".split())
#: Elements whose content is not markup.
RAW = set("script style title textarea xmp noembed noframes".split())
#: Elements without an end.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold one block of text; its points go to the element around them.
PARAGRAPHS = set("p li td pre blockquote h1 h2 h3 h4 h5 h6".split())
#: Share of links from which on text beside the article is a menu.
MOST_LINKS = 0.25
#: Elements that hold the page or its article: their classes say how a page looks, not that they stand beside it.
CORE = {"html", "body", "main", "article"}
#: Whole names in a class, id or role that mark menus, notices, adverts, comments and the like.
_ASIDE = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|post|article|entry|primary|secondary|user|reader|social|cookie|related|google)[_-])*"
    r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|"
    r"overlay|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|widget|footer|masthead|toolbar|"
    r"comments?|disqus|replies|respond|share|sharing|social|follow|newsletter|subscribe|signup|login|related|"
    r"recommended|complementary|contentinfo|search)"
    r"(?:[_-](?:\d+|area|banner|bar|block|box|buttons?|container|consent|content|form|inner|items?|left|links?|list|menu|"
    r"notice|popup|posts?|primary|right|secondary|section|slot|thread|unit|widget|wrap|wrapper))*", re.I)
_TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|$)|"""
                  r"""(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$))""", re.S)
_NAMING = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_CLOSES_PARAGRAPH = re.compile("p|div|h[1-6]|ul|ol|dl|table|section|article|blockquote|pre|hr|main|figure|details")


class Node:
    """An element: its parent, points, and how much of its text is links.

    ``aside`` marks menus and the like, ``dropped`` also all that lies in them; ``size``
    counts all characters inside, and ``core`` says that an article or its title is among them.
    """

    __slots__ = ("name", "parent", "aside", "dropped", "core", "size", "points", "length", "linked")

    def __init__(self, name: str, parent: Node | None, aside: bool) -> None:
        self.name, self.parent, self.aside = name, parent, aside
        self.dropped = self.core = False
        self.points = 0.0
        self.size = self.length = self.linked = 0

    def lies_in(self, names: set[str]) -> bool:
        node = self
        while node is not None and node.name not in names:
            node = node.parent
        return node is not None


def _is_aside(name: str, attributes: str) -> bool:
    for attribute, value in _NAMING.findall(attributes) if attributes else ():
        attribute, value = attribute.lower(), value.strip("\"'")
        if attribute in ("class", "id", "role"):
            if name not in CORE and any(_ASIDE.fullmatch(word) for word in value.split()):
                return True
        elif attribute == "hidden" or attribute == "aria-hidden" and value == "true" or (
                attribute == "style" and "display:none" in value.replace(" ", "").lower()):
            return name != "body"
    return False


class Muted:
    """An inline element that is left out, such as a share link within a sentence."""

    def __init__(self, name: str) -> None:
        self.name, self.depth, self.blocks = name, 1, 0

    def ends_at(self, ending: str, name: str) -> bool:
        """Take in a tag: whether it ends the element, or the block around it."""
        if name == self.name:
            self.depth += -1 if ending else 1
        elif name not in INLINE and name not in VOID:
            self.blocks += -1 if ending else 1
        return self.depth == 0 or self.blocks < 0


def text_blocks(page: str) -> list[tuple[Node, str, int]]:
    """The blocks of text that may belong to an article, in page order: element, text and characters in links.

    Scores the elements on the way.
    """
    root = node = Node("", None, False)
    nodes = [root]
    blocks: list[tuple[Node, str, int]] = []
    pieces: list[str] = []
    muted: Muted | None = None
    links = linked = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((node, text, min(linked, len(text))))
            node.size += len(text)
        linked = 0

    while match := _TAG.search(page, at):
        if not muted:
            text = page[at:match.start()]
            pieces.append(text)
            linked += len(text) * (links > 0)
        at = match.end()
        ending, name, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in RAW and not ending:
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if muted:
            if not muted.ends_at(ending, name):
                continue
            within = muted.depth == 0
            muted = None
            if within:
                continue
        if name in INLINE:
            if not ending and name not in VOID and _is_aside(name, attributes):
                muted = Muted(name)
            elif name == "a":
                links = max(0, links + (-1 if ending else 1))
            elif name == "br":
                pieces.append(" ")
            continue
        close_block()
        if ending:
            above = node
            while above is not root and above.name != name:
                above = above.parent
            if above is not root:
                node, links = above.parent, 0
            continue
        if node.name == "p" and _CLOSES_PARAGRAPH.fullmatch(name) or node.name == name and name in ("li", "dt", "dd", "tr", "td"):
            node = node.parent
        if name not in VOID and name not in RAW:
            own_header = name == "header" and node.lies_in({"article", "main"})
            node = Node(name, node, name in DROPPED and not own_header or _is_aside(name, attributes))
            nodes.append(node)
            node.core = name in ("article", "main", "h1") and not node.aside
    if not muted:
        pieces.append(page[at:])
    close_block()
    _drop_asides(nodes, blocks)
    kept = [block for block in blocks if not block[0].dropped]
    for block in kept:
        _pass_points(*block)
    return kept


def _drop_asides(nodes: list[Node], blocks: list[tuple[Node, str, int]]) -> None:
    """Mark what lies in asides; elements come after those around them.

    One that holds most of the page's text along with an article or a title is the page's
    frame and no aside, and so is a form if nothing would be left without it.
    """
    for node in reversed(nodes[1:]):
        node.parent.size += node.size
        node.parent.core |= node.core

    def mark() -> None:
        for node in nodes[1:]:
            node.dropped = node.parent.dropped or node.aside

    for node in nodes:
        if node.aside and node.core and 2 * node.size > nodes[0].size:
            node.aside = False
    mark()
    if all(node.dropped for node, _, _ in blocks):
        for node in nodes:
            if node.name == "form" and 2 * node.size > nodes[0].size:
                node.aside = False
        mark()


def _pass_points(node: Node, text: str, linked: int) -> None:
    """A block's points go to the element around its own and, halved each time, to those further out."""
    points = 1 + text.count(",") + len(text) / 100
    above, share = node, 1.0
    if node.name in PARAGRAPHS:
        above = node.parent
    while above is not None and share > 1e-4:
        above.points += points * share
        above.length += len(text)
        above.linked += linked
        above, share = above.parent, share / 2


def _score(node: Node) -> float:
    return node.points * (1 - node.linked / max(1, node.length))


def main_text(page: str | None) -> str:
    """Text of the article and of what stands beside it and reads like it: blocks joined by an empty line."""
    blocks = text_blocks(page or "")
    containers: dict[int, Node] = {}
    for node, _, _ in blocks:
        while node is not None and id(node) not in containers:
            containers[id(node)] = node
            node = node.parent
    if not containers:
        return ""
    best = max(containers.values(), key=_score)
    article = above = best
    while above is not None:
        if above.name in ("article", "main"):
            article = above
        above = above.parent
    around = article.parent

    def belongs(node: Node) -> bool:
        return node is article or around is not None and node.parent is around and (
            _score(node) >= _score(best) / 5 or node.name == "section" and node.linked < MOST_LINKS * node.length)

    # Whether an element lies in a chosen one; found once for each element.
    inside = {id(n): belongs(n) or None for n in containers.values()}
    return "\n\n".join(
        text for node, text, linked in blocks if _lies_inside(node, inside) or around is not None and linked < MOST_LINKS * len(text)
        and (node is around or node.parent is around and node.name in PARAGRAPHS))


def _lies_inside(node: Node, inside: dict[int, bool | None]) -> bool:
    path = []
    while node is not None and inside[id(node)] is None:
        path.append(id(node))
        node = node.parent
    found = node is not None and bool(inside[id(node)])
    inside.update(dict.fromkeys(path, found))
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page, without menus, headers, footers, notices, adverts, forms and comments.

    Paragraphs pass points for their length and commas to the elements around
    them, less the share of their text that is links.  The element with the most
    points is the article, or the ``article`` or ``main`` element around it.
    Elements beside it stay if they have a fifth of these points; paragraphs,
    headings and sections beside it, if little of their text is links.  Per row of
    ``pages`` (page_id, url, html): page_id, url, ``text`` and ``n_chars``.
    Character references are decoded, white space in a block is one space, and
    blocks are joined by an empty line.  A null or empty page has an empty text;
    repeated rows are extracted alike; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            # Pieces of surrogate pairs can't be stored; a reference to one decodes to U+FFFD already.
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
