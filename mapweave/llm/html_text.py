"""Main text of web pages, without what a site repeats on its pages.

Every element of a page gets a hash of its whole subtree. The subtrees are counted for each host,
and those that recur on many of its pages are its template and are deleted, wherever they stand. From what
is left, elements go that are no main text by their tag, role or class (menus, forms, adverts, comments),
because a site may fill them differently on each page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import stored, text_slices
from mapweave.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr img".split())
HIDDEN = frozenset("head title script style noscript template button select textarea iframe object svg canvas audio "
                   "video".split())
DROPPED = frozenset("nav footer aside form dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu".split())
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored cookie cookies consent sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs comment comments disqus footer masthead".split())
"""Names of elements that are no article text."""

DOUBTFUL_WORDS = frozenset(
    "sponsor promo promotion banner notice related share sharing social newsletter subscribe signup login popup modal".split())
"""Names of elements that are no article text unless they hold a good part of the page's."""

HOLDERS = frozenset("area bar block box container content inner links list section widget wrap wrapper".split())
"""Words that may follow an element's name without changing what it is, as in "comment-list"."""

DENIALS = frozenset("has hide is no not with without".split())
"""Words before a name that speak of the element's surroundings, as in "with-sidebar"."""

TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li td th dd dt blockquote pre html body article main".split()) | INLINE
"""Elements that no class name marks as anything but text."""

DOUBTFUL_SHARE = 0.25

CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
"""Elements that an opening tag of the same kind closes."""

SHORT = 20
"""Texts of fewer characters, such as an answer "Yes.", recur on a large host by chance."""


class Element:
    """An element of a page: a range of its text parts, and the hash of its subtree."""

    __slots__ = ("tag", "first", "last", "digest", "value", "unwanted", "doubtful", "inside", "main", "speaks", "phrases", "counts")

    def __init__(self, tag: str, first: int, inside: bool):
        self.tag, self.first, self.last, self.inside = tag, first, first, inside
        self.unwanted = self.doubtful = False
        self.digest, self.value = xxhash.xxh3_64(tag), 0
        self.main = tag in ("h1", "main")  # holds the page's heading or main part
        self.speaks = False  # has text of its own, outside its child elements
        self.phrases: list[Element] = []  # inline elements in it that may be parts of a sentence
        self.counts = tag not in ("html", "body") and tag not in HIDDEN


class Page(HTMLParser):
    """A parsed page: its text parts in order, and each element as a range of them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.blocks: list[int] = []  # where blocks stand among the open elements
        self.places: dict[str, list[int]] = {}  # where elements of a tag stand there
        self.headings: list[str] = []
        self.feed(html)
        self.close()
        while self.open:
            self._pop()
        self.shown = self._without([element for element in self.elements if element.tag in HIDDEN], [True] * len(self.parts))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.parts.append(" ")
            if self.blocks and self.open[self.blocks[-1]].tag == "p":
                self._pop_to(self.blocks[-1])  # a block ends an open paragraph
        if tag in VOID:
            return
        if tag in CLOSED_BY and self.open and self.open[-1].tag in CLOSED_BY[tag]:
            self._pop()
        inside = bool(self.open) and (self.open[-1].inside or self.open[-1].tag == "article")
        element = Element(tag, len(self.parts), inside)
        named = _named(tag, attrs)
        element.unwanted = tag in DROPPED or tag == "header" and not inside or named == "unwanted"
        element.doubtful = named == "doubtful"
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.parts.append(" ")
        places = self.places.get(tag)
        # Inline end tags don't close the blocks they stand in.
        if places and (tag not in INLINE or not self.blocks or places[-1] > self.blocks[-1]):
            self._pop_to(places[-1])

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.open and not data.isspace():
            self.open[-1].digest.update(data)
            self.open[-1].speaks = self.open[-1].speaks or any(map(str.isalnum, data))
            if self.open[-1].tag in ("title", "h1"):
                self.headings.append(data)

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self._pop()

    def _pop(self) -> None:
        element = self.open.pop()
        self.places[element.tag].pop()
        if self.blocks and self.blocks[-1] == len(self.open):
            self.blocks.pop()
        element.last, element.value = len(self.parts), element.digest.intdigest() - 2**63
        if element.speaks:
            for phrase in element.phrases:
                phrase.counts = False
            element.phrases = []
        if self.open:
            above = self.open[-1]
            above.digest.update(element.value.to_bytes(8, "little", signed=True))
            above.main = above.main or element.main
            if element.tag in INLINE:
                above.phrases, element.phrases = sorted((above.phrases, element.phrases), key=len, reverse=True)
                above.phrases += [*element.phrases, element]
        element.phrases = []
        self.elements.append(element)

    @staticmethod
    def _without(elements: list[Element], kept: list[bool]) -> list[bool]:
        """``kept`` without the elements' parts. Elements come in the order in which they end."""
        kept, start = kept.copy(), len(kept)
        for element in reversed(elements):
            if element.first < start:  # else it lies in one that is gone already
                kept[element.first:element.last] = [False] * (element.last - element.first)
                start = element.first
        return kept

    def _sizes(self, kept: list[bool]) -> list[int]:
        return list(accumulate((len(part.strip()) * own for part, own in zip(self.parts, kept)), initial=0))

    def candidates(self) -> list[int]:
        """Hashes of the subtrees that may be a site's template; those of SHORT texts are even, all others odd.

        Links and other inline elements count only where no sentence runs around them. What lies within a menu,
        footer or the like counts with it.
        """
        size, found, start = self._sizes(self.shown), set(), len(self.parts) + 1
        for element in reversed(self.elements):
            if element.first >= start:
                continue
            if element.unwanted and not element.main:
                start = element.first
            if element.counts and size[element.last] > size[element.first]:
                found.add(_marked(element.value, size[element.last] - size[element.first] >= SHORT))
        return list(found)

    def heading(self) -> int:
        """Hash of the title and main headings, which versions of one page share."""
        return xxhash.xxh3_64_intdigest(" ".join(" ".join(self.headings).split())) - 2**63

    def text(self, template: frozenset[int] = frozenset(), by_name: bool = True) -> str:
        """The page's text in one line: without its site's template, then without what is none by its name."""
        kept = self.shown
        if template:
            kept = self._without([element for element in self.elements if element.counts and (
                _marked(element.value, True) in template or _marked(element.value, False) in template)], kept)
        if by_name:
            kept = self._without([element for element in self.elements if element.unwanted and not element.main], kept)
            size = self._sizes(kept)
            kept = self._without([element for element in self.elements if element.doubtful and not element.main
                                  and size[element.last] - size[element.first] < DOUBTFUL_SHARE * size[-1]], kept)
        return " ".join("".join(part if own else " " * (part == " ") for part, own in zip(self.parts, kept)).split())


def _marked(value: int, long: bool) -> int:
    return value & ~1 | long


def _named(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    """Whether attributes mark an element as ``unwanted`` or ``doubtful``.

    A class or id counts by its last word, as in "site-footer". Names such as "with-sidebar" or
    "share-price" say something else.
    """
    found = None
    for name, value in attrs:
        if name == "role" and value in DROPPED_ROLES or name == "hidden" or (name, value) == ("aria-hidden", "true"):
            return None if tag in ("html", "body") else "unwanted"
        if name not in ("class", "id") or not value or tag in TEXT_TAGS:
            continue
        for full in value.lower().split():
            words = re.findall("[a-z]+", full)
            while len(words) > 1 and words[-1] in HOLDERS:
                words.pop()
            if not words or words[0] in DENIALS:
                continue
            if words[-1] in DROPPED_WORDS:
                return "unwanted"
            found = "doubtful" if words[-1] in DOUBTFUL_WORDS else found
    return found


def page_hosts(pages: DataFrame) -> DataFrame:
    """``pages`` as ``(page_id, url, html, host)``; pages without a readable host share an empty one."""
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        host.alias("host"))


def site_templates(hosted: DataFrame, min_pages: int, min_share: float, many_pages: int) -> DataFrame:
    """``(page_id, template)``: hashes of each page's subtrees that recur on its host's pages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            pages = [Page(html or "") for html in batch.column("html").to_pylist()]
            texts = [xxhash.xxh3_64_intdigest(page.text()) - 2**63 for page in pages]
            yield pa.record_batch([batch.column("page_id"), batch.column("host"), pa.array(texts, pa.int64()),
                                   pa.array([page.heading() for page in pages], pa.int64()),
                                   pa.array([page.candidates() for page in pages], pa.list_(pa.int64()))],
                                  ["page_id", "host", "content", "heading", "subtrees"])

    parsed = stored(hosted.select("page_id", F.xxhash64("host").alias("host"), "html").mapInArrow(
        run, "page_id long, host long, content long, heading long, subtrees array<long>"), "page-subtrees")
    subtrees = parsed.select("page_id", "host", "content", "heading", F.explode("subtrees").alias("subtree"))
    sizes = parsed.groupBy("host").agg(F.countDistinct("content").alias("pages"))
    often = stored(subtrees.groupBy("host", "subtree").count().where(F.col("count") >= min_pages).drop("count"),
                   "frequent-subtrees")
    shared = subtrees.join(often, ["host", "subtree"])
    recurring = (shared.groupBy("host", "subtree")
                 .agg(F.countDistinct("content").alias("found_on"), F.countDistinct("heading").alias("headings"))
                 .where(F.col("found_on") >= min_pages).join(sizes, "host")
                 .where((F.col("found_on") >= min_share * F.col("pages"))
                        | (F.col("headings") >= many_pages) & (F.col("subtree").bitwiseAND(F.lit(1)) == 1))
                 .select("host", "subtree"))
    return (shared.select("page_id", "host", "subtree").join(recurring, ["host", "subtree"])
            .groupBy("page_id").agg(F.collect_set("subtree").alias("template")))


def main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.3, many_pages: int = 50,
              by_name: bool = True) -> DataFrame:
    """The main text of every page: ``(page_id, url, text)``.

    Subtrees found on at least ``min_pages`` pages of their host are removed as its template if these are
    ``min_share`` of its pages, or if they have ``many_pages`` different headings, however large the host
    is. From the rest, menus, adverts, comments and the like go by their tags and class names, unless
    ``by_name`` is false. Short texts need the share. Copies of a page count once, so that an article stays that is found
    under many addresses. Character references are decoded, white space becomes single spaces,
    and blocks are joined by one space. A null or empty page has an empty text; repeated rows give
    repeated results. Broken markup is read as far as it goes.
    """
    hosted = page_hosts(pages)
    templates = site_templates(hosted, min_pages, min_share, many_pages).withColumnRenamed("page_id", "template_of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [Page(html or "").text(frozenset(template or ()), by_name)
                     for html, template in zip(*(batch.column(c).to_pylist() for c in ("html", "template")))]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    return (hosted.join(templates, F.col("page_id") == F.col("template_of"), "left")
            .select("page_id", "url", "html", "template").mapInArrow(run, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text and its length for every crawled page."""
    return main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
