"""Main text of web pages by scoring the element tree.

Each paragraph earns points for its length and its commas. Its parent gets all
of them, the grandparent half and further ancestors less. A container's points
are discounted by the share of its text that stands in links. The best container
is kept with those siblings that score well themselves; if it stands in an
``article`` or ``main`` element, that whole element is kept.

Menus, page headers and footers, sidebars, notices, adverts, forms, reader
comments, scripts and styles are left out wherever they stand. They are known by
element, role, or a word of their class or id.

Null and empty pages, and pages without text, give an empty text. Markup may be
unclosed or wrongly nested. Rows are independent, so repeated rows and an empty
table need nothing special; other columns are passed through.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.workers import send_package

# Elements whose content is never part of an article.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form head iframe input label map math menu nav "
    "noscript object option script select style svg template textarea title video".split()
)
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a line of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# ARIA roles of page furniture.
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in a class or id that mark page furniture.
FURNITURE = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer footnav gdpr header masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promoted promotion related respond replies reply share sharing shoutbox sidebar signup social "
    "sponsor sponsored subscribe subscription teaser toolbar topbar widget widgets".split()
)
MAIN = ("article", "main")
WORDS = re.compile(r"[a-z]+")
LAYOUT = re.compile(r"\b(?:has|with|no|without)-\w+")  # "has-sidebar" describes the page, not the element
SPLIT_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Node:
    """An element: children are elements, or blocks of text as (text, characters in links)."""

    __slots__ = ("tag", "parent", "children", "skipped", "points")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.children: list[Node | tuple[str, int]] = []
        self.points = 0.0


class TreeBuilder(HTMLParser):
    """Block elements as a tree; inline elements only tell what is a link."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.text: list[str] = []
        self.linked, self.in_link = 0, False

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in BLOCKS:
                self.end_block()
            elif tag == "br":
                self.text.append(" ")
            return
        inline = tag not in BLOCKS and tag not in SKIPPED
        skipped = (attrs or not inline) and self.is_furniture(tag, dict(attrs))
        if inline and not skipped:
            self.in_link = self.in_link or tag == "a"
            return
        self.end_block()
        if tag in BLOCKS:
            self.in_link = False
            self.close_implied(tag)
        self.at = Node(tag, self.at, skipped or self.at.skipped)
        self.at.parent.children.append(self.at)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash does not close an element

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        node = self.at
        while node.parent is not None and node.tag != tag:
            node = node.parent
        if node.parent is not None:
            self.end_block()
            self.at = node.parent

    def handle_data(self, data):
        if not self.at.skipped:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def close(self):
        super().close()
        self.end_block()

    def end_block(self):
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.at.children.append((text, self.linked))
            self.text, self.linked = [], 0

    def close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph; a new item, cell or row ends the one before it."""
        ends, within = {
            "li": (("li",), ("ul", "ol", "menu")),
            "dt": (("dt", "dd"), ("dl",)),
            "dd": (("dt", "dd"), ("dl",)),
            "td": (("td", "th"), ("tr", "table")),
            "th": (("td", "th"), ("tr", "table")),
            "tr": (("tr",), ("table",)),
        }.get(tag, (("p",), ("div", "article", "section", "main", "td", "li", "blockquote", "body")))
        node = self.at
        while node.parent is not None and node.tag not in within:
            if node.tag in ends:
                self.at = node.parent
                return
            node = node.parent

    def is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in SKIPPED or "hidden" in attrs or attrs.get("role") in SKIPPED_ROLES:
            return True
        if attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "").lower():
            return True
        in_main = self.inside_main()
        if tag == "header" and not in_main:
            return True
        if tag in ("html", "body", *MAIN) and not FURNITURE & {"comment", "comments"} & self.names(attrs):
            return False
        return bool(self.names(attrs) & (FURNITURE - {"header"} if in_main else FURNITURE))

    @staticmethod
    def names(attrs: dict[str, str | None]) -> set[str]:
        named = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        return set(WORDS.findall(LAYOUT.sub(" ", SPLIT_CASE.sub(" ", named).lower())))

    def inside_main(self) -> bool:
        node = self.at
        while node is not None:
            if node.tag in MAIN:
                return True
            node = node.parent
        return False


def _nodes(root: Node) -> list[Node]:
    """All kept elements, parents first."""
    found = [root]
    for node in found:
        found.extend(c for c in node.children if isinstance(c, Node) and not c.skipped)
    return found


def _blocks(root: Node) -> list[tuple[str, int]]:
    """Kept blocks of text below ``root`` in page order."""
    out, stack = [], [root]
    while stack:
        item = stack.pop()
        if isinstance(item, tuple):
            out.append(item)
        elif not item.skipped:
            stack.extend(reversed(item.children))
    return out


def _score(nodes: list[Node]) -> dict[int, float]:
    """Points of each container, discounted by its link density."""
    length, linked = {}, {}
    for node in reversed(nodes):
        parts = [(len(c[0]), c[1]) if isinstance(c, tuple) else (length.get(id(c), 0), linked.get(id(c), 0)) for c in node.children]
        length[id(node)], linked[id(node)] = sum(p[0] for p in parts), sum(p[1] for p in parts)
        own = [c for c in node.children if isinstance(c, tuple)]
        points = sum(1 + text.count(",") + min(len(text) // 100, 3) for text, links in own if len(text) >= 25 and 2 * links < len(text))
        ancestor, level = (node if node.tag in ("div", "section", *MAIN, "body", "html") else node.parent), 0
        while points and ancestor is not None and level < 5:
            ancestor.points += points / (1 if level == 0 else 2 if level == 1 else 3 * level)
            ancestor, level = ancestor.parent, level + 1
    return {id(n): n.points * (1 - linked[id(n)] / max(1, length[id(n)])) for n in nodes}


def main_text(html: str | None) -> str:
    """The page's article: its blocks of text with an empty line between them."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    nodes = _nodes(builder.root)
    scores = _score(nodes)
    best = max(nodes, key=lambda n: scores[id(n)])
    if not scores[id(best)]:  # nothing but short blocks
        best = next((n for n in nodes if n.tag in MAIN and _blocks(n)), builder.root)
    outer = best
    while outer is not None:
        if outer.tag in MAIN:
            best = outer
        outer = outer.parent
    kept = [best]
    if best.tag not in MAIN and best.parent is not None:
        least = 0.2 * scores[id(best)]
        siblings = [c for c in best.parent.children if isinstance(c, Node) and not c.skipped]
        kept = [c for c in siblings if c is best or scores[id(c)] >= max(least, 1) or _is_text(c)]
    return "\n\n".join(text for node in kept for text, _ in _blocks(node))


def _is_text(node: Node) -> bool:
    """A heading or paragraph beside the article that is mostly outside links."""
    blocks = _blocks(node)
    return node.tag in ("h1", "h2", "h3", "p", "blockquote", "pre") and 4 * sum(b[1] for b in blocks) < sum(len(b[0]) for b in blocks)


def extract(df: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add ``into``: the main text of the whole ``html`` column."""
    from pyspark.sql.pandas.functions import PandasUDFType, pandas_udf

    send_package(df.sparkSession)

    def texts(pages):
        return pages.map(main_text)

    return df.withColumn(into, pandas_udf(texts, "string", PandasUDFType.SCALAR)(F.coalesce(F.col(html), F.lit(""))))
