"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas, less the share of
its text that is links, and passes them to its ancestors. The container with
most points holds the article. All text beside that container is kept too, unless it is
mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelshock.llm.texts import map_columns

#: Comments, declarations, elements whose content is no markup, and tags. No part
#: reads past the next "<" in vain, so broken pages cost no more than sound ones.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|xmp|iframe|noembed|noframes|annotation)\b[^<>]*+>.*?(?:</(?P=raw)[^<>]*+>|\Z)"
    r"|<[!?][^<>]*+>"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<rest>[^<>"']*+(?:"[^"<]*+"[^<>"']*+|'[^'<]*+'[^<>"']*+)*+|[^<>]*+)>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Elements that hold no article text.
DROPPED = frozenset(
    "nav footer aside form noscript template svg canvas object embed audio video select button dialog menu head datalist fieldset".split()
)
#: Words in a class, id, role or label that hint at an element beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer hidden login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A name with one of these, such as "has-sidebar", tells what else is on the page.
MODIFIERS = frozenset(["has", "no", "with", "without"])
#: What the points in an element with such a name count, against those of the rest.
ASIDE_WEIGHT = 0.1
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr nobr picture source "
    # The parts of a formula.
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
ARTICLES = frozenset(["article", "main"])
HEADLINES = frozenset(["h1", "h2"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: An opening tag ends an open element of these kinds, up to the nearest of the others.
ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
#: Share of link text from which on a block or section beside the best container is dropped.
MAX_LINK_SHARE = 0.5

#: By what a paragraph's points are divided on their way up, from its container on.
DIVISORS = (1, 2, 6, 9, 12, 15)


class Element:
    """A block-level element: its place in the tree, its points, whether it is dropped,
    whether its names hint at an aside, whether it lies in an article, how many articles
    and main elements it holds, and what its text is worth."""

    __slots__ = ("articles", "aside", "dropped", "in_article", "mains", "parent", "points", "tag", "worth")

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag, self.parent, self.points = tag, parent, 0.0
        self.in_article = parent is not None and (parent.in_article or parent.tag in ARTICLES)
        # An article's own header may hold its headline.
        self.dropped = parent is not None and (parent.dropped or tag in DROPPED or (tag == "header" and not self.in_article))
        self.aside = bool(attributes) and tag not in ARTICLES and tag not in HEADINGS and self._is_aside(attributes)
        self.articles, self.mains = int(tag == "article" and not self.dropped), int(tag == "main" and not self.dropped)
        self.worth = 0.0

    def _is_aside(self, attributes: str) -> bool:
        # Sections of an article often get their id from the words of their heading.
        own_words = self.tag == "section" and self.in_article
        values = (value for kind, value in NAMES.findall(attributes) if not (own_words and kind.lower() == "id"))
        names = (re.split("[^a-z]+", name) for value in values for name in value.lower().split())
        return any(ASIDE_WORDS.intersection(words) and not MODIFIERS.intersection(words) for words in names)


class Reader:
    """Reads a page into blocks of text in page order. A block has the element that
    holds it, its text with references decoded and white space joined, and its share
    of link text."""

    def __init__(self, html: str) -> None:
        self.here = self.root = Element("html", "", None)
        self.elements: list[Element] = []
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, float]] = []
        self.parts: list[str] = []
        self.links, self.in_link = 0, False
        position = 0
        for match in MARKUP.finditer(html):
            self._text(html[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._tag(match["tag"].lower(), bool(match["close"]), match["rest"])
        self._text(html[position:])
        self._finish()
        self._drop_asides()

    def _text(self, text: str) -> None:
        if text:
            self.parts.append(text)
            self.links += self.in_link * len(text)

    def _finish(self) -> None:
        if not self.here.dropped and (text := " ".join(unescape("".join(self.parts)).split())):
            self.blocks.append((self.here, text, min(1.0, self.links / len(text))))
        self.parts, self.links = [], 0

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.in_link = not closing
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag == "button" and not self.open[tag] and (closing or "".join(self.parts).strip()):
            return  # its label is part of a sentence
        self._finish()
        self.in_link = False
        if closing:
            self._leave(frozenset([tag]), frozenset())
        elif tag not in VOID and tag not in ("html", "body"):
            if self.here.tag == "p":
                self._leave(frozenset(["p"]), frozenset())
            if tag in ENDS:
                self._leave(*ENDS[tag])
            self.here = Element(tag, attributes, self.here)
            self.elements.append(self.here)
            self.open[tag] += 1

    def _leave(self, tags: frozenset[str], bounds: frozenset[str]) -> None:
        """Leaves the nearest open element of these kinds, if no bound lies before it."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.here
        while element.tag not in tags:
            if element.tag in bounds:
                return
            element = element.parent
        while self.here is not element.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def _drop_asides(self) -> None:
        """Drops elements whose names hint at an aside. One that holds the page's article,
        or most of its text even at a lower weight, is a wrapper and stays."""
        for element, text, link_share in self.blocks:
            element.worth += text_points(text, link_share)
        for element in reversed(self.elements):
            element.parent.worth += element.worth * (ASIDE_WEIGHT if element.aside else 1)
            element.parent.articles += element.articles
            element.parent.mains += element.mains
        page = self.root.worth
        for element in self.elements:
            if element.parent.dropped:
                element.dropped = True
            elif element.aside and not element.dropped:
                holds_article = element.mains or (element.articles and element.articles == self.root.articles)
                if holds_article or 2 * ASIDE_WEIGHT * element.worth > page:
                    page += (1 - ASIDE_WEIGHT) * element.worth
                else:
                    element.dropped = True
        self.blocks = [block for block in self.blocks if not block[0].dropped]


def text_points(text: str, link_share: float) -> float:
    """What a block of text earns for its length and commas, less its share of links."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link_share)


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    reader = Reader(html)
    best = reader.root
    for element, text, link_share in reader.blocks:
        points = text_points(text, link_share)
        ancestor = element.parent or element
        for divisor in DIVISORS:
            ancestor.points += points / divisor
            best = max(best, ancestor, key=lambda one: one.points)
            if ancestor.parent is None:
                break
            ancestor = ancestor.parent
    # Parts of one article may sit in sections of their own, so the whole article is taken.
    if best.in_article:
        while best.in_article:
            best = best.parent

    kept = beside_container(reader, best)
    return "\n".join(text for (_, text, _), keep in zip(reader.blocks, kept, strict=True) if keep)


def beside_container(reader: Reader, best: Element) -> list[bool]:
    """Which blocks lie in the best container, or beside it or one of its ancestors
    without being links for the most part, by themselves or as a whole section."""
    ancestors = {reader.root}  # the page itself is no container that would tell anything apart
    above = best.parent
    while above is not None:
        ancestors.add(above)
        above = above.parent
    sections = {reader.root: reader.root}
    for element in reader.elements:  # parents come first
        sections[element] = element if element.parent in ancestors else sections[element.parent]
    length: Counter[Element] = Counter()
    links: Counter[Element] = Counter()
    for element, text, link_share in reader.blocks:
        length[sections[element]] += len(text)
        links[sections[element]] += len(text) * link_share

    def kept(element: Element, link_share: float) -> bool:
        section = sections[element]
        return section is best or section.tag in HEADLINES or link_share <= MAX_LINK_SHARE or links[section] <= MAX_LINK_SHARE * length[section]

    return [kept(element, link_share) for element, _, link_share in reader.blocks]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: (id, url, text, n_chars).

    NULL and empty pages, and pages without text, have an empty text. Whole pages are
    read, and broken markup is read as far as it makes sense.
    """

    def extract(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
        return {
            "id": batch.column("id"),
            "url": batch.column("url"),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
        }

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    return map_columns(source, f"id {kind}, url string, text string, n_chars bigint", extract).withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
