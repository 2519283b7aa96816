"""Main text of web pages by composite text density.

A page is read into a tree. Each node's density is its characters per tag, adjusted
for links: text outside links raises it, links lower it. The children's densities add up
to a node's score, which is highest for the node that holds the article's paragraphs.
The least density on the path from there to the body is the threshold that tells which
other branches are part of the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comment, declaration, or tag with its attributes; quoted values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.S)
RAW_TEXT = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "xmp")}
# Elements nested deeper become siblings, as in browsers.
MAX_DEPTH = 256
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# An opening tag ends an open element of these names, up to the nearest element that can hold both.
ENDS = {name: ({"p"}, {"button", "td", "th"}) for name in BLOCKS - {"body", "html", "tr", "tbody", "thead", "tfoot", "caption"}}
ENDS |= {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}), "body": ({"head"}, frozenset()),
}
# Elements, and names in class, id or role, that never hold the article's own text.
ASIDE = frozenset("head script style noscript template iframe svg canvas object nav aside footer form button select textarea input dialog menu".split())
NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|"
    r"footer|masthead|site-header|page-header|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"comments?|replies|disqus|contentinfo|complementary|search)"
)
IN_NAME = r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?"""
ASIDE_NAMES = re.compile(rf"{IN_NAME}(?<![a-z]){NAMES}(?![a-z])", re.I)
# Within an article, "related-work" or "share-prices" may well be a section: there the whole name counts, but for what names a widget.
WIDGETS = r"(?:[-_]+(?:bar|block|box|buttons?|container|form|icons?|links?|list|posts?|articles?|stories|section|signup|slot|unit|widget|wrapper|wrap))"
ARTICLE_ASIDE_NAMES = re.compile(rf"{IN_NAME}(?<![\w-]){NAMES}{WIDGETS}*(?![\w-])", re.I)
COMMENT_NAMES = re.compile(r"(?<![a-z])(?:comments?|replies|disqus)(?![a-z])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that tell where a page's text is, the surest last.
LANDMARKS = {"h1": 1, "main": 2, "article": 3}
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class Node:
    """An element with its children: nodes and runs of text."""

    __slots__ = ("name", "parent", "depth", "children", "aside", "wraps", "comments", "text", "landmark", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Node | None, aside: bool = False):
        self.name, self.parent, self.aside = name, parent, aside
        self.depth: int = parent.depth + 1 if parent else 0
        self.children: list[Node | str] = []
        self.wraps = self.comments = False
        self.text = self.landmark = 0
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def parse(html: str) -> Node:
    """The tree of a page. Missing end tags are supplied; stray ones and a cut-off last tag are dropped."""
    root = Node("html", None)
    here, at = root, 0
    while m := MARKUP.search(html, at):
        if m.start() > at:
            here.children.append(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            node = here
            while node and node.name != name:
                node = node.parent
            if node and node.parent:
                here = node.parent
            continue
        if at == len(html) and html[-1] != ">":
            break
        if name in ENDS:
            ended, holders = ENDS[name]
            node = here
            while node.parent and node.name not in ended and node.name not in holders:
                node = node.parent
            if node.name in ended and node.parent:
                here = node.parent
        named = bool(m[3]) and ASIDE_NAMES.search(m[3])
        if named or name == "header":
            node = here
            while node and node.name not in ("article", "main"):
                node = node.parent
            named = named and (node is None or ARTICLE_ASIDE_NAMES.search(m[3]))
        aside = name in ASIDE or bool(named or m[3] and HIDDEN.search(m[3])) and name not in ("html", "body", "article", "main")
        if name == "header":
            aside = aside or node is None  # a header of the page, not of an article
        node = Node(name, here, aside)
        if aside and (name == "form" or name not in ASIDE and name != "header"):
            node.wraps = not HIDDEN.search(m[3])
            node.comments = bool(COMMENT_NAMES.search(m[3]))
        here.children.append(node)
        if name in RAW_TEXT:
            end = RAW_TEXT[name].search(html, at)
            at = end.start() if end else len(html)
            here = node if end else here
        elif name not in EMPTY and node.depth < MAX_DEPTH:
            here = node
    else:
        if at < len(html):
            here.children.append(html[at:])
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes outside asides, parents first."""
    found = [root]
    for node in found:
        found += [c for c in node.children if isinstance(c, Node) and not c.aside]
    return found


def unwrap(root: Node) -> None:
    """Keep an element that was taken for an aside if the page's own text is inside it.

    A form or a layout element such as ``class="has-sidebar"`` may enclose the whole page. It
    is one if it holds a surer landmark and more text than what lies outside all asides, or if
    hardly any text lies there. Asides inside it stay asides.
    """
    nodes, wrappers = [root], []
    for node in nodes:
        for c in node.children:
            if isinstance(c, Node) and (c.wraps or not c.aside):
                nodes.append(c)
                if c.aside:
                    wrappers.append(c)
    if not wrappers:
        return
    for node in reversed(nodes):
        if node.name == "a" or node.name in HEADINGS:
            node.text = 0
        else:
            node.text += sum(len(c) for c in node.children if isinstance(c, str) and not c.isspace())
        if node.text or node.name == "h1":
            node.landmark = max(node.landmark, LANDMARKS.get(node.name, 0))
        if node.parent and not node.aside:
            node.parent.text += node.text
            node.parent.landmark = max(node.parent.landmark, node.landmark)
    best = max(wrappers, key=lambda n: (n.landmark, not n.comments, n.text))
    surer = best.landmark > root.landmark and best.text > root.text
    if surer or root.landmark < 2 and not best.comments and best.text > 10 * root.text:
        node = best
        while node:
            node.aside, node = False, node.parent


def measure(nodes: list[Node]) -> None:
    """Set every node's density and the sum of its children's."""
    for node in reversed(nodes):
        node.chars += sum(len(c) - c.count(" ") for c in node.children if isinstance(c, str) and not c.isspace())
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + linked * c + math.e)
            node.density = max(0.0, c / t * math.log(c / lc * t / lt + 1) / math.log(base + 1))
        if node.parent:
            node.parent.total += node.density


def _content(nodes: list[Node]) -> tuple[Node, set[Node] | None]:
    """The subtree that holds the main text, and those of its children that are dense; None if all belong to it."""
    best = max(nodes, key=lambda n: n.total)  # of equals, the outer one
    while best.parent and not any(isinstance(c, Node) and c.name in BLOCKS for c in best.children):
        best = best.parent  # a lone paragraph: its heading stands beside it
    threshold, node, marked = best.density, best, None
    while node:
        marked = marked or (node if node.name in ("article", "main") else None)
        threshold, node = min(threshold, node.density), node.parent
    if marked:  # the page itself says where the article begins and ends
        return marked, None
    dense = {n for n in nodes if n.density >= threshold and n.parent is best.parent}
    return (best if len(dense) == 1 else best.parent or best), dense


def main_text(html: str | None) -> str:
    """The article's blocks of text, a line each; empty if there are none."""
    if not html:
        return ""
    root = parse(html)
    unwrap(root)
    nodes = _in_order(root)
    body = next((n for n in nodes if n.name == "body"), root)
    if body is not root:
        body.parent = None
        nodes = _in_order(body)
    measure(nodes)
    top, dense = _content(nodes)
    lines: list[str] = []
    words: list[str] = []

    def end_block() -> None:
        if line := " ".join(unescape("".join(words)).split()):
            lines.append(line)
        words.clear()

    todo: list[Node | str | None] = [top]
    while todo:
        node = todo.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            words.append(node)
        elif node.name == "br" or node.name in ("td", "th"):
            words.append(" ")
            todo += reversed(node.children)
        elif not node.aside and not (dense is not None and node.parent is top and node not in dense and node.name not in HEADINGS and 2 * node.link_chars > node.chars):
            if node.name in BLOCKS:
                end_block()
                todo.append(None)
            todo += reversed(node.children)
    end_block()
    return "\n".join(lines)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` (code points) of every page.

    Left out: menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by a line break in page order.

    In a page with several articles and no element around them that is marked as the main one,
    the text is that of the article with the densest part. A null, empty or text-free page has an empty text. Null ids and urls and repeated rows are
    kept; an empty table gives no rows; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
