"""Main text of web pages by composite text density.

Every element of a page gets its characters per tag, weighed down by link text. The
element whose children add up to the most density holds the article; it must be at least
as dense as the sparsest element on the way from the page's body to the densest one.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millwright.llm.batches import schema_with, slices, with_arrays

#: Comments and declarations, elements with raw content, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph are all but the inline ones; these end their own kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: An article is one of these; a paragraph or heading is only a part of it.
CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements beside the article, by name or by a word of their class, id or role. Density can
#: overrule a word, and a form may span the page; the other names always hold.
ASIDE = frozenset("nav footer aside form menu dialog select button head".split())
ALWAYS_ASIDE = ASIDE - {"form"} | {"header"}
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer"
    " footer menu nav navbar navigation newsletter notice notices popup promo promoted related respond share sharing"
    " sidebar social sponsor sponsored subscribe toolbar complementary contentinfo".split()
)


#: A wrapper with a telling name holds at least this share of the page's text outside links.
WRAPPER_SHARE = 0.9


class Element:
    __slots__ = ("name", "parent", "children", "aside", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, name: str, parent: Element | None, aside: bool):
        self.name, self.parent, self.aside = name, parent, aside
        self.children: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def is_aside(name: str, attributes: str, parent: Element) -> bool:
    if name in ASIDE or name == "header" and parent.name in ("html", "body", "div"):
        return True
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    words = (w for found in ATTRIBUTES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower()))
    return any(w in ASIDE_WORDS for w in words)


def parse(page: str) -> Element:
    """The page's elements. Missing end tags are implied where another element needs them."""
    root = at = Element("html", None, False)
    end = 0
    # a tag that the page's end cuts off is closed there, so no search runs to the end twice
    for found in MARKUP.finditer(page + ">"):
        if found.start() > end:
            at.children.append(unescape(page[end : found.start()]))
        end = found.end()
        name = (found[3] or found[6] or "").lower()
        if not name or name == "html":
            continue
        if found[2] or found[5]:
            inner = at
            while inner is not root and inner.name != name:
                inner = inner.parent
            if inner is not root:
                at = inner.parent
            continue
        ends = SIBLINGS.get(name, set()) if name in INLINE or name in SIBLINGS else {"p"}
        inner = at
        while ends and inner is not root and (inner.name in INLINE or inner.name in ends):
            if inner.name in ends:
                at = inner.parent
                break
            inner = inner.parent
        new = Element(name, at, is_aside(name, found[4] or found[7] or "", at))
        at.children.append(new)
        if name not in VOID:
            at = new
    if end < len(page):
        at.children.append(unescape(page[end:]))
    return root


def measure(root: Element) -> list[Element]:
    """Counts characters and tags, links apart, and returns the elements in page order."""
    order, waiting = [], [root]
    while waiting:
        one = waiting.pop()
        order.append(one)
        waiting += [c for c in reversed(one.children) if isinstance(c, Element) and not c.aside]
    for one in reversed(order):
        for child in one.children:
            if isinstance(child, str):
                one.chars += len(child.strip())
            elif not child.aside:
                one.chars += child.chars
                one.tags += child.tags + 1
                one.link_chars += child.link_chars
                one.link_tags += child.link_tags + (child.name == "a")
        if one.name == "a":
            one.link_chars = one.chars
    share = root.link_chars / max(root.chars, 1)
    for one in order:
        if one.chars:
            links, plain = max(one.link_chars, 1), max(one.chars - one.link_chars, 1)
            base = log(one.chars / plain * one.link_chars + share * one.chars + e)
            weight = log(max(one.chars / links * max(one.tags, 1) / max(one.link_tags, 1), 1.0)) / base
            one.density = one.chars / max(one.tags, 1) * weight
    return order


def unhide(root: Element) -> None:
    """Lets density overrule names: what holds the page's densest text is not beside the article.

    A wrapper may be called ``no-sidebar`` or be a form around the whole page. Its text counts
    if it holds the densest element of the page and nearly all of its text outside links.
    """
    order, waiting = [root], [root]
    while waiting:
        inner = [c for c in waiting.pop().children if isinstance(c, Element)]
        order += inner
        waiting += inner
    marked = [one for one in order if one.aside and one.name not in ALWAYS_ASIDE]
    for one in marked:
        one.aside = False
    densest = max(measure(root), key=lambda one: one.density)
    plain = {id(one): one.chars - one.link_chars for one in marked}
    around, total = set(), root.chars - root.link_chars
    while densest is not None:
        around.add(id(densest))
        densest = densest.parent
    for one in marked:
        one.aside = id(one) not in around or plain[id(one)] < WRAPPER_SHARE * total
    for one in order:
        one.chars = one.tags = one.link_chars = one.link_tags = 0
        one.density = 0.0


def article(root: Element) -> Element:
    """The element whose children's densities have the largest sum, above the body's threshold."""
    unhide(root)
    order = measure(root)
    densest = max(order, key=lambda one: one.density)
    threshold, one = densest.density, densest
    while one is not None:
        threshold = min(threshold, one.density)
        one = one.parent

    def total(one: Element) -> float:
        return sum(c.density for c in one.children if isinstance(c, Element) and not c.aside)

    best = max((one for one in order if one.density >= threshold), key=total)
    # text beside the best element that is as dense as the threshold belongs to the article too
    while best.parent is not None and (
        best.name not in CONTAINERS
        or any(
            c.strip() if isinstance(c, str) else c is not best and not c.aside and c.density >= threshold
            for c in best.parent.children
        )
    ):
        best = best.parent
    return best


def blocks(top: Element) -> list[str]:
    """The element's text by blocks, white space in each made single spaces."""
    out, now = [], []

    def close() -> None:
        if text := " ".join("".join(now).split()):
            out.append(text)
        now.clear()

    waiting: list[Element | str | None] = [top]
    while waiting:
        one = waiting.pop()
        if one is None:
            close()
        elif isinstance(one, str):
            now.append(one)
        elif one.name == "br":
            now.append(" ")
        elif not one.aside:
            if one.name not in INLINE:
                close()
                waiting.append(None)
            waiting += reversed(one.children)
    close()
    return out


def main_text(page: str) -> str:
    return "\n".join(blocks(article(parse(page))))


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of each whole page, blocks joined by line breaks.

    A null or empty page, and one without text outside menus and the like, gives an empty
    text. A column already named ``into`` is replaced; all others stay.
    """
    kept = pages.drop(*{into} - {html})

    def run(batches):
        for batch, found in slices(batches, html):
            yield with_arrays(batch, **{into: pa.array(map(main_text, found.to_pylist()), pa.string())})

    return kept.mapInArrow(run, schema_with(kept, **{into: T.StringType()}))
