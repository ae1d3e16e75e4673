"""The main text of web pages by composite text density over the document tree."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that never hold the main text.
LEFT_OUT = frozenset("aside button dialog footer head header iframe nav noscript object script select style svg template textarea".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like, or the layout of what holds the main text.
LEFT_OUT_NAMES = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus "
                           "footer header menu nav navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar "
                           "social sponsor sponsored subscribe".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that can hold an article or a part of it.
CONTAINERS = frozenset("article body center div form main section td".split())
#: An element that starts ends these open ones, up to the nearest of the third.
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCKS - {"li", "dd", "dt", "tr", "tbody", "thead", "tfoot"}, (frozenset({"p"}), frozenset({"td", "th", "li", "div", "article", "section", "body"}))),
    "li": (frozenset({"li"}), frozenset({"ul", "ol"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})), "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})), "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})), "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
}


class Node:
    """An element with the signs and tags below it, in all and within links, without those left out.

    ``doubtful`` ones are forms or named like side matter, ``heads`` marks the header of an article,
    of which only headings count.  ``plain`` counts signs outside links, ``articles`` and ``mains``
    such elements, and ``free`` the articles not within a doubtful element below.
    """

    __slots__ = ("tag", "parent", "number", "last", "out", "doubtful", "heads", "link", "chars", "link_chars", "tags", "link_tags", "density",
                 "children_density", "plain", "articles", "mains", "free", "beside", "within")

    def __init__(self, tag: str, parent: Node | None, number: int, out: bool, doubtful: bool = False, heads: bool = False):
        self.tag, self.parent, self.number, self.last, self.out, self.doubtful, self.heads = tag, parent, number, number, out, doubtful, heads
        self.plain = 0
        self.articles = self.free = int(tag == "article" and not out)
        self.mains = int(tag == "main" and not out)
        self.beside = self.within = False
        self.link = tag == "a" or bool(parent and parent.link)
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.children_density = 0.0

    def holds(self, other: Node) -> bool:
        return self.number <= other.number <= self.last

    def is_menu(self) -> bool:
        """Whether it is a block with several links that hold most of its text."""
        return self.tag in BLOCKS and self.link_tags > 1 and 2 * self.link_chars > self.chars


class Tree(HTMLParser):
    """Reads a page into nodes in page order and the pieces of text they hold; None ends a block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = Node("#page", None, 0, False)
        self.nodes, self.pieces = [self.open], []
        self.feed(html)
        self.close()
        for node in reversed(self.nodes[1:]):
            up = node.parent
            up.last = max(up.last, node.last)
            up.plain += node.plain
            up.articles += node.articles
            up.mains += node.mains
            up.free += 0 if node.doubtful else node.free
        for node in self.nodes[1:]:
            up = node.parent
            node.beside, node.within = up.beside or up.free > 0, up.within or up.tag == "article"
            node.out = node.out or up.out or node.doubtful and not self.holds_main_text(node)
        for node in reversed(self.nodes[1:]):
            if not node.out:
                up = node.parent
                up.chars += node.chars
                up.link_chars += node.link_chars
                up.tags += node.tags + 1
                up.link_tags += node.link_tags + node.link

    def holds_main_text(self, node: Node) -> bool:
        """Whether a doubtful element is a wrapper of the main text: comments and teasers stand beside an article, wrappers around it."""
        most = 2 * node.plain > self.nodes[0].plain
        return node.mains > 0 or node.articles > 0 and not node.beside or most and (node.within or not node.beside)

    def handle_starttag(self, tag, attrs):
        closes, within = IMPLIED_ENDS.get(tag, ((), ()))
        node = self.open
        while closes and node.parent and node.tag not in within:
            if node.tag in closes:
                self.open = node.parent
                break
            node = node.parent
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        heads = self.open.heads and tag not in HEADINGS or tag == "header" and self.in_article()
        out = self.open.out or tag in LEFT_OUT and not (heads and tag == "header") or any(k == "hidden" for k, _ in attrs)
        doubtful = tag == "form" or not heads and tag not in ("html", "body", "article", "main") and not LEFT_OUT_NAMES.isdisjoint(re.split(r"[^a-z]+", names.lower()))
        node = Node(tag, self.open, len(self.nodes), out, doubtful, heads)
        self.nodes.append(node)
        if tag in BLOCKS:
            self.pieces.append((node.number, None))
        elif tag in ("br", "td", "th"):
            self.pieces.append((node.number, " "))
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):  # what follows still belongs to the body
            return
        node = self.open
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.open = node.parent
            if tag in BLOCKS:
                self.pieces.append((node.number, None))

    def handle_data(self, data):
        node = self.open
        if node.heads:
            return
        if not node.out:
            self.pieces.append((node.number, data))
        if node.tag not in ("script", "style"):
            n = len(data.strip())
            node.chars += n
            node.link_chars += n * node.link
            node.plain += n * (not node.link and not node.out)

    def in_article(self) -> bool:
        node = self.open
        while node and node.tag != "article":
            node = node.parent
        return node is not None

    def weigh(self, body: Node) -> None:
        """Give every node of the body its signs per tag, weighed down by links, and the sum over its children.

        Links count by their share in the node, and more so on pages full of links.
        """
        link_share = body.link_chars / max(body.chars, 1)
        for node in self.nodes[body.number:body.last + 1]:
            if node.out or not node.chars:
                continue
            plain = node.chars - node.link_chars
            base = log(node.chars / max(plain, 1) * node.link_chars + link_share * node.chars + e) + e - 1
            gain = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * log(max(gain, 1)) / log(base)
            if node is not body:
                node.parent.children_density += node.density

    def densest(self, body: Node) -> tuple[Node, float]:
        """The container whose children's densities add up to most, and the least density on the way from it to the body.

        Within an article element, that whole element is taken.
        """
        best = max((n for n in self.nodes[body.number:body.last + 1] if not n.out), key=lambda n: n.children_density, default=body)
        while best is not body and best.tag not in CONTAINERS:
            best = best.parent
        path = [best]
        while path[-1] is not body:
            path.append(path[-1].parent)
        return next((n for n in path if n.tag == "article"), best), min(n.density for n in path)

    def main_nodes(self, body: Node, best: Node, threshold: float) -> list[Node]:
        """``best`` and the containers beside it that reach the threshold, in page order; beside an article element only others of its kind."""
        kinds = {"article"} if best.tag == "article" else CONTAINERS
        found, number = [], body.number + 1
        while number <= body.last:
            node = self.nodes[number]
            if node is not best and node.holds(best):
                number += 1
                continue
            if node is best or not node.out and node.tag in kinds and node.density >= threshold and not node.is_menu():
                found.append(node)
            number = node.last + 1
        return found

    def headline(self, body: Node, found: list[Node]) -> Node | None:
        """The last heading before the main text that ranks above all within; an article element has its own."""
        own = min((n.tag for top in found for n in self.nodes[top.number:top.last + 1] if n.tag in HEADINGS and not n.out), default="h7")
        before = [n for n in self.nodes[body.number:found[0].number] if n.tag in HEADINGS and n.tag < own and not n.out and n.parent.holds(found[0])]
        return before[-1] if before and found[0].tag != "article" else None

    def shown(self) -> list[bool]:
        """Per node, whether its own text belongs to the main text.

        Where several containers hold it, so do text, paragraphs and lists
        between them.  A body without a container for the article is such a
        case from end to end; its paragraphs raise its density to their own,
        so half of it is asked of containers.
        """
        body = next((n for n in self.nodes if n.tag == "body"), self.nodes[0])
        self.weigh(body)
        best, threshold = self.densest(body)
        flat = best is body
        found = self.main_nodes(body, best, threshold / 2 if flat else threshold)
        whole, common = {n.number for n in found}, body
        if not flat:
            head = self.headline(body, found)
            whole |= {head.number} if head else set()
            common = found[0]
            while not common.holds(found[-1]):
                common = common.parent
        shown = [common is self.nodes[0]]
        for node in self.nodes[1:]:
            if node.out or node is common or node.number in whole:
                shown.append(not node.out)
            elif node.parent is common and common.number not in whole:
                between = flat or node.tag not in BLOCKS or found[0].number < node.number < found[-1].number
                shown.append(between and node.tag not in CONTAINERS and not node.is_menu())
            else:
                shown.append(shown[node.parent.number])
        return shown


def main_text(html: str) -> str:
    """The blocks of a page's main part in order, two line breaks between them; empty if it has none.

    White space within a block becomes one space and character references are
    decoded.  Broken markup is read as browsers do: missing ends are implied.
    """
    tree = Tree(html)
    shown = tree.shown()
    blocks, held = [], []
    for number, piece in [*((n, p) for n, p in tree.pieces if p is None or shown[n]), (0, None)]:
        if piece is not None:
            held.append(piece)
        elif held:
            if text := " ".join("".join(held).split()):
                blocks.append(text)
            held = []
    return "\n\n".join(blocks)


def extracted(html: Column) -> Column:
    """The main text of each page; a null page has an empty text."""
    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(html, F.lit("")))
