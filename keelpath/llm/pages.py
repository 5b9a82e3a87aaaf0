"""Main text of web pages, by a style tree of each site.

The pages of a host are laid over one another: texts at the same place of the document tree
are compared across pages.  How much a text tells about the page follows from the share of the
pages with such a place that have it there: one that stands on all of them tells nothing.  How an
element presents itself (its tag, class, id and role) adds what one page alone can tell: menus,
footers or adverts are unimportant however much their words vary.  What is unimportant is left
out of every page.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelpath.llm.arrow import struct_udf
from keelpath.sources.workspace import stored

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are page furniture, and words in a class, id or role that say so.
FURNITURE = frozenset("nav footer aside form menu dialog button".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay "
    "pagination paywall popup promo promoted promotion related search share sharing sidebar social sponsor sponsored "
    "subscribe subscription teaser toolbar widget".split()
)
MAIN = frozenset(("article", "main"))
#: Parts of an article whose id names their subject for links, not their style.
TITLED = frozenset("section h1 h2 h3 h4 h5 h6 p li dt figure table".split())


class Block(NamedTuple):
    """A paragraph-like piece of text, its place in the document tree, and if that is in the article."""

    place: str
    text: str
    main: bool


class Element(NamedTuple):
    tag: str
    place: str
    main: bool
    furniture: bool


def blocks(page: str) -> list[Block]:
    """The page's blocks outside its furniture, in page order."""
    found: list[Block] = []
    open_elements = [Element("", "", False, False)]
    line: list[str] = []

    def end_block() -> None:
        if line:
            if text := " ".join("".join(line).split()):
                found.append(Block(open_elements[-1].place, text, open_elements[-1].main))
            line.clear()

    at = 0
    for tag in TAG.finditer(page):
        if tag.start() > at and not open_elements[-1].furniture:
            line.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                line.append(" ")
            continue
        end_block()
        if tag[2]:
            depth = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k].tag == name), 0)
            if depth:
                del open_elements[depth:]
        elif name not in EMPTY:
            if name == "p" and open_elements[-1].tag == "p":
                open_elements.pop()
            open_elements.append(inside(open_elements[-1], name, tag[4]))
    if not open_elements[-1].furniture:
        line.append(html.unescape(page[at:]))
    end_block()
    return found


def inside(parent: Element, tag: str, attributes: str) -> Element:
    """A new element below ``parent``; what is in page furniture is furniture."""
    names = {k.lower(): v.strip("\"'").lower() for k, v in NAMED.findall(attributes)} if attributes else {}
    main = parent.main or tag in MAIN
    style = [v for k, v in names.items() if k != "id" or not (main and tag in TITLED)]
    words = {w for v in style for w in re.split(r"[\s_-]+", v)}
    furniture = parent.furniture or tag in FURNITURE or bool(words & FURNITURE_WORDS) or tag == "header" and not main
    return Element(tag, f"{parent.place}/{tag}.{names.get('class', '')}", main, furniture)


def key(block: Block) -> int:
    """The block's place and text as a signed 64-bit number."""
    return xxh3_64_intdigest(f"{block.place}\n{block.text}") - (1 << 63)


def place_key(block: Block) -> int:
    return xxh3_64_intdigest(block.place) - (1 << 63)


def site_furniture(pages: DataFrame, min_pages: int = 8, min_importance: float = 0.1) -> DataFrame:
    """Per host, the ``keys`` of unimportant blocks, from rows (host, html).

    A text that k of the m pages with its place have there is worth ``1 - log(k) / log(m)``.  Places
    on fewer than ``min_pages`` pages tell nothing.  In an article only what all pages have is
    unimportant.  Pages with the same article count once, so copies of a page are no evidence.
    As few texts can be on most pages, a host has few keys.
    """

    def listed(page: str | None) -> tuple[int, list[dict]]:
        found = blocks(page or "")
        article = "\n".join(b.text for b in ([b for b in found if b.main] or found))
        rows = {key(b): {"key": key(b), "place": place_key(b), "main": b.main} for b in found}
        return xxh3_64_intdigest(article) - (1 << 63), list(rows.values())

    parts = struct_udf("article long, blocks array<struct<key: long, place: long, main: boolean>>", listed)
    found = pages.where("host is not null").select("host", parts("html").alias("p"))
    rows = found.select("host", "p.article", F.inline("p.blocks"))
    texts = rows.groupBy("host", "place", "key", "main", "article").count().groupBy("host", "place", "key", "main").agg(F.count("*").alias("k"))
    places = rows.groupBy("host", "place", "article").count().groupBy("host", "place").agg(F.count("*").alias("m"))
    worth = 1 - F.log("k") / F.log("m")
    return (
        texts.where("k > 1")
        .join(places.where(F.col("m") >= min_pages), ["host", "place"])
        .where(F.when(F.col("main"), F.col("k") == F.col("m")).otherwise(worth < min_importance))
        .groupBy("host")
        .agg(F.collect_set("key").alias("keys"))
    )


def main_text(page: Column | str, unimportant: Column | str) -> Column:
    """Struct ``text``: the page's important blocks, one to a line; those of its article, if
    it has one.  Null and empty pages, and pages of furniture alone, have an empty text."""

    def row(value: str | None, keys: list[int] | None) -> tuple[str]:
        without = frozenset(keys or ())
        kept = [b for b in blocks(value or "") if not without or key(b) not in without]
        return ("\n".join(b.text for b in ([b for b in kept if b.main] or kept)),)

    return struct_udf("text string", row)(page, unimportant)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Each page's id, url, main text and its length in characters, from (page_id, url, html).

    Repeated rows have a result each.  A page without a host in its url is judged by itself."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    # Stored, the few keys have a known size and mostly travel to the pages, not the pages to them.
    found = pages.join(stored(site_furniture(pages), "site-furniture"), "host", "left")
    text = main_text("html", "keys").getField("text")
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
