"""Main text of web pages by the layout that a host's pages agree on.

Every page votes for the smallest container that holds nearly all of its running
text. Votes are for generalised paths (tags and classes, without digits), counted
per host; each page is then read again and gives the text under its host's winning
path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.staging import read_table, staged
from tillflow.operators.joins import broadcast_if_small

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements without main text, by tag, by ARIA role, and by a word in class or id; the
#: last not if the element is the page's own wrapper.
BOILERPLATE_TAGS = set(
    "head script style noscript template nav header footer aside form button select textarea menu dialog iframe svg object".split()
)
BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup "
    "modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar footer header masthead comment comments disqus "
    "reply replies respond share sharing social related recommended newsletter subscribe signup login search pagination pager "
    "widget toolbar copyright disclaimer".split()
)
#: Words that say nothing of a part's content, only of its place or form.
FORM_WORDS = set(
    "area article articles aside author bar block body bottom box button buttons container content form group header icons inner item "
    "items left link links list main outer page panel post posts right row section slot stories text thread title top user unit wrap wrapper".split()
)
#: Share of a page's running text that its main container holds at least.
NEARLY_ALL = 0.95


class Block(NamedTuple):
    """A run of text: the place and element it lies in, and its characters inside links."""

    place: int
    element: int
    text: str
    link_chars: int


class Place(NamedTuple):
    """All elements of a page with the same generalised path."""

    parent: int
    step: str
    #: The outermost article around or at this place; without one, the place itself.
    article: int


class Element(NamedTuple):
    """An open element: tag, place, and the innermost marked element around or at it."""

    tag: str
    place: int
    marked: int


def says_boilerplate(names: str, in_article: bool) -> bool:
    """Whether class names or ids mark an element as boilerplate: by one listed word, or
    inside an article by a name without words of another kind (``share-buttons``, but
    not ``share-price``)."""
    for name in names.lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        listed = words & BOILERPLATE_WORDS
        if listed and (not in_article or len(listed) > 1 or words <= listed | FORM_WORDS):
            return True
    return False


class PageReader(HTMLParser):
    """Splits a page into blocks; forgiving about missing and stray end tags.

    Elements and places know their parents by number, parents first, so deeply
    nested pages need no more room or time than flat ones."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.places = [Place(0, "", 0)]
        self.inside: dict[tuple[int, str], int] = {}
        #: Marked elements: the next marked one around it, and whether a tag or role, not
        #: only a word, marks it. The first stands for the whole page.
        self.marks: list[tuple[int, bool]] = [(0, False)]
        self.open = [Element("", 0, 0)]
        self.open_tags: Counter = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.open[-1].place, self.open[-1].marked, text, self.link_chars))
        self.parts, self.link_chars = [], 0

    def _close(self, tag: str) -> None:
        closed = None
        while closed != tag:
            closed = self.open.pop().tag
            self.open_tags[closed] -= 1

    def _place(self, outer: int, step: str) -> int:
        if (outer, step) not in self.inside:
            number = self.inside[outer, step] = len(self.places)
            around = self.places[outer].article
            within = is_tag(self.places[around].step, "article")
            self.places.append(Place(outer, step, around if within else number))
        return self.inside[outer, step]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append("\n" if tag != "wbr" else "")
            if tag == "hr":
                self._flush()
            return
        if tag not in INLINE:
            self._flush()
            if self.open_tags["p"] and tag != "head":
                self._close("p")
            if self.open_tags["head"] and tag == "body":
                self._close("head")
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1].tag == tag:
                self._close(tag)
        given = {k: v or "" for k, v in attrs}
        _, place, marked = self.open[-1]
        sure = tag in BOILERPLATE_TAGS or given.get("role", "").lower() in BOILERPLATE_ROLES or "hidden" in given
        names = f"{given.get('class', '')} {given.get('id', '')}"
        if tag not in INLINE:
            classes = sorted({re.sub(r"\d+", "", c) for c in given.get("class", "").lower().split()} - {""})
            place = self._place(place, ".".join([tag, *classes]))
            named = tag not in ("html", "body", "main", "article") and says_boilerplate(names, self.open_tags["article"] > 0)
            if sure or named:
                self.marks.append((marked, sure))
                marked = len(self.marks) - 1
        self.open.append(Element(tag, place, marked))
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._flush()
        if self.open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag in ("script", "style"):
            return
        self.parts.append(data)
        if self.open_tags["a"]:
            self.link_chars += len(data)

    def find(self, path: str) -> int | None:
        """Number of the place with this path."""
        place: int | None = 0
        for step in path.split():
            place = self.inside.get((place, step))
        return place

    def path(self, place: int) -> str:
        """Steps from the whole page inwards, parted by spaces."""
        steps = []
        while place:
            steps.append(self.places[place].step)
            place = self.places[place].parent
        return " ".join(reversed(steps))


def is_tag(step: str, *tags: str) -> bool:
    return step.split(".", 1)[0] in tags


def summed(parents: list[int], own: Counter) -> list[int]:
    """Each node's own number plus those of all nodes below it."""
    sums = [own[i] for i in range(len(parents))]
    for i in range(len(parents) - 1, 0, -1):
        sums[parents[i]] += sums[i]
    return sums


def clean_blocks(page: PageReader) -> list[Block]:
    """Blocks outside boilerplate.

    An element that only a word marks is no boilerplate if it holds most of the page's
    running text and its headline; without a headline, nearly all of the text."""
    parents = [outer for outer, _ in page.marks]
    sure = [False]
    for outer, by_tag in page.marks[1:]:
        sure.append(by_tag or sure[outer])
    held, headlines = Counter(), Counter()
    for b in page.blocks:
        weight = len(b.text) - 2 * b.link_chars
        if weight > 0 and not sure[b.element]:
            held[b.element] += weight
            headlines[b.element] += is_tag(page.places[b.place].step, "h1")
    text, heads = summed(parents, held), summed(parents, headlines)
    share = 0.5 if heads[0] else NEARLY_ALL
    clean = [True]
    for i, outer in enumerate(parents[1:], 1):
        clean.append(clean[outer] and not sure[i] and text[i] > share * text[0] and heads[i] == heads[0])
    return [b for b in page.blocks if clean[b.element]]


def main_place(page: PageReader, blocks: list[Block]) -> int | None:
    """The smallest container with nearly all running text of the clean ``blocks`` and
    their headline; text in links doesn't count. An article element is not split, so
    that a long body doesn't part from its lead."""
    held, headlines = Counter(), Counter()
    for b in blocks:
        weight = len(b.text) - 2 * b.link_chars
        if weight > 0:
            place = page.places[b.place]
            paragraph = is_tag(place.step, "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td")
            holder = place.parent if paragraph else b.place
            article = page.places[holder].article
            holder = article if is_tag(page.places[article].step, "article") else holder
            held[holder] += weight
            headlines[holder] += is_tag(place.step, "h1")
    parents = [p.parent for p in page.places]
    text, heads = summed(parents, held), summed(parents, headlines)
    # Places that hold nearly all lie inside each other, and the innermost came last.
    enough = (i for i, n in enumerate(text) if n and n >= NEARLY_ALL * text[0] and heads[i] == heads[0])
    return max(enough, default=None)


def main_path(html: str) -> str | None:
    """Path of the page's main container; None for a page without running text."""
    page = PageReader(html)
    place = main_place(page, clean_blocks(page))
    return None if place is None else page.path(place)


def main_text(html: str, path: str | None) -> str:
    """Text of the blocks under ``path``, without boilerplate inside it. A page
    that has no text there is read by its own best container."""
    page = PageReader(html)
    blocks = clean_blocks(page)

    def under(target: int | None) -> list[bool]:
        inside = [target == 0]
        for i, place in enumerate(page.places[1:], 1):
            inside.append(i == target or inside[place.parent])
        return inside

    inside = under(None if path is None else page.find(path))
    if not any(inside[b.place] for b in page.blocks):
        inside = under(main_place(page, blocks))
    return "\n\n".join(b.text for b in blocks if inside[b.place])


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` with the lower-case ``host`` of their url; empty if there is none."""
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(host).alias("host"))


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path with most votes among a host's pages."""

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter = Counter()
            for host, html in zip(batch.host, batch.html):
                path = main_path(html)
                if path is not None:
                    total[host, path] += 1
            yield pd.DataFrame([(*k, v) for k, v in total.items()], columns=["host", "path", "votes"])

    cast = pages.select("host", "html").mapInPandas(votes, "host string, path string, votes long")
    sums = cast.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return sums.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    Blocks are joined by an empty line, white space inside one is a single
    space. Pages without running text, or with NULL html, give an empty text;
    pages without a url count as one host."""
    hosted = with_host(pages)
    winners = staged(host_paths(hosted), "host-paths")

    @F.pandas_udf("string")
    def text(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html, path)], dtype="object")

    return (
        hosted.join(broadcast_if_small(winners), "host", "left")
        .select("page_id", "url", text("html", "path").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
