"""Main text of web pages by composite text density.

Every element gets the number of its characters per tag, lowered where much of it is link text. The element whose
children's densities sum up highest holds the main text. The least density on its path to the body is the threshold
at which other parts of the page belong to the text too.

Page furniture is left out before that, but never an element that holds the article or most of the page's plain text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import table, with_measures

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S)
#: The same without regard to quotes.
PLAIN_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S)
# How often tags with quotes that never close may be read to the page's end before quotes are ignored.
REREADS = 8
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "button", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Elements an open one of the same kind ends before, and where the search for it stops.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "div", "article", "section"}
FURNITURE = {"nav", "aside", "footer", "form", "head", "dialog", "menu"}
#: Words in class, id or role that mark page furniture.
MARKS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead",
         "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related",
         "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
KEPT = {"html", "body", "main"}


class Element:
    """One element with the counts of its whole subtree; ``parts`` holds text and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "gone", "own", "plain", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Element | None, gone: bool = False):
        self.tag, self.parent, self.parts, self.gone = tag, parent, [], gone
        self.own = self.plain = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class Path:
    """The open elements from the root down, and for each tag the depths at which it is open."""

    def __init__(self, root: Element):
        self.nodes, self.depths = [root], defaultdict(list)

    def nearest(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element of these tags, 0 if there is none."""
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=0)

    def open(self, node: Element) -> None:
        self.depths[node.tag].append(len(self.nodes))
        self.nodes.append(node)

    def close(self, tags: set[str], scopes: set[str] = frozenset()) -> None:
        """End the innermost element of ``tags`` with all it holds, unless one of ``scopes`` lies inside it."""
        depth = self.nearest(tags)
        if depth and depth >= self.nearest(scopes):
            while len(self.nodes) > depth:
                self.depths[self.nodes.pop().tag].pop()


def is_furniture(tag: str, attributes: str, path: Path) -> bool:
    if tag in KEPT:
        return False
    if tag in FURNITURE:
        return True
    if tag == "header":
        return not path.nearest(("article", "main"))
    return "=" in attributes and any(w.lower() in MARKS for m in NAMED.finditer(attributes)
                                     for w in WORD.findall(m[1] or m[2] or m[3] or ""))


def spare(every: list[Element]) -> None:
    """Keep furniture that holds the largest article or most of the page's text outside links; the rest goes with all it holds."""
    for node in reversed(every):
        node.own = sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        node.plain = 0 if node.tag == "a" else node.plain + node.own
        if node.parent:
            node.parent.plain += node.plain
    aside, article = set(), None
    for node in every:
        if node.tag in FURNITURE - {"form"} or id(node.parent) in aside:
            aside.add(id(node))
        elif node.tag in ("article", "main") and node.plain > (article.plain if article else 0):
            article = node
    holders = set()
    while article:
        holders.add(id(article))
        article = article.parent
    for node in every:
        held = id(node) in holders or 2 * node.plain > every[0].plain
        node.gone = (node.gone and not held) or (node.parent is not None and node.parent.gone)


def parse(html: str) -> tuple[Element, list[Element]]:
    """The root and all elements, parents before children; furniture is marked ``gone``.

    Takes time in proportion to the page, also where tags are never closed or close nothing.
    """
    root = Element("html", None)
    every, path, at = [root], Path(root), 0
    # no tag ends after the last ">"
    last, markup, reread, unclosed = html.rfind(">") + 1, MARKUP, 0, set()
    while at < len(html):
        found = markup.search(html, at, last) if at < last else None
        text = html[at:found.start()] if found else html[at:].partition("<!--")[0]
        if text:
            path.nodes[-1].parts.append(unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        if found[0].startswith("<!--"):
            if not found[0].endswith("-->"):
                break
            continue
        groups = found.groups()
        end, tag, attributes = groups[:3] if groups[1] else groups[-3:]
        if not tag:
            continue
        if markup is MARKUP and not groups[1]:
            reread += last - found.start()
            if reread > REREADS * len(html):
                markup = PLAIN_MARKUP
        tag = tag.lower()
        if end:
            path.close({tag})
        elif tag in RAW:
            stop = None if tag in unclosed else re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            if stop:
                at = stop.end()
            elif tag in ("script", "style"):
                break
            else:
                unclosed.add(tag)
        elif tag in VOID:
            path.nodes[-1].parts.append(" " if tag in INLINE else Element(tag, path.nodes[-1]))
        elif tag not in ("html", "body"):
            if tag in SIBLINGS:
                path.close(SIBLINGS[tag], SCOPES)
            elif tag not in INLINE:
                path.close({"p"}, SCOPES | {"td", "li"})
            node = path.nodes[-1]
            child = Element(tag, node, is_furniture(tag, attributes, path))
            node.parts.append(child)
            every.append(child)
            path.open(child)
    spare(every)
    return root, every


def weigh(every: list[Element]) -> None:
    """Fill in the counts and the composite density of all elements that stay."""
    for node in reversed(every):
        if node.gone:
            continue
        node.chars += node.own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    root = every[0]
    whole = root.link_chars / max(1, root.chars)
    for node in every:
        if node.chars and not node.gone:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + whole * node.chars + math.e)
            share = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(max(share, 1.0) + 1) / math.log(base + 1)


def main_text(html: str) -> str:
    """The page's main text, one line for each block."""
    root, every = parse(html)
    weigh(every)
    sums = {id(n): sum(p.density for p in n.parts if isinstance(p, Element)) for n in every if not n.gone}
    best = max((n for n in every if not n.gone), key=lambda n: sums[id(n)], default=root)
    if not sums[id(best)]:
        best = root
    threshold, at, top = best.density, best, best
    while at.parent:
        at = at.parent
        threshold = min(threshold, at.density)
        if at.tag in ("article", "main"):
            top = at
    blocks: list[list[str]] = [[]]

    def read(node: Element, inside: bool) -> None:
        # an explicit stack, since pages may nest deeply
        stack = [(node, inside, iter(node.parts))]
        while stack:
            node, inside, parts = stack[-1]
            for part in parts:
                if isinstance(part, str):
                    if inside:
                        blocks[-1].append(part)
                elif not part.gone:
                    if part.tag not in INLINE:
                        blocks.append([])
                    stack.append((part, inside or part is top or (part.density >= threshold and not holds(part)), iter(part.parts)))
                    break
            else:
                if node.tag not in INLINE:
                    blocks.append([])
                stack.pop()

    path = set()
    at = top
    while at:
        path.add(id(at))
        at = at.parent

    def holds(part: Element) -> bool:
        return id(part) in path

    read(root, top is root)
    return "\n".join(line for b in blocks if (line := " ".join("".join(b).split())))


def measure(texts: pa.Array) -> list:
    return [[main_text(t) for t in texts.to_pylist()]]


def extract(pages: DataFrame, carry: list[str], html: str = "html", name: str = "main") -> DataFrame:
    """The ``carry`` columns and a struct with the main ``text``.

    A null or empty page, or one without text, gives empty text; broken markup is read as browsers do in the main
    cases; equal pages give equal text; an empty table stays empty.
    """
    return with_measures(pages, html, carry, "text string", measure, name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract(table(spark, data_dir, "pages"), ["page_id", "url"])
    return found.select("page_id", "url", F.col("main.text").alias("text"), F.length("main.text").cast("long").alias("n_chars"))
