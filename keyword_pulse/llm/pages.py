"""The main text of web pages, without the template of their site."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Set
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyword_pulse.llm.common import checkpointed, slices, texts

#: A subtree is part of the template if it stands on so many different pages of its host.
PAGES = 10
#: Template subtrees of all hosts up to which they are broadcast; beyond it, pages are joined with theirs.
BROADCAST = 1_000_000

#: Elements whose content is never part of the main text.
DROPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Elements whose content is plain text up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
#: Elements that have no content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stay inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold the main text where a page has them.
MAIN = {"article", "main"}
#: Elements that, in a main element, are its own text even if many pages quote them.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "blockquote", "pre", "figure", "figcaption"}
#: Elements that an open element of the same row ends.
ENDED_BY = {"p": {"p", "h1", "h2", "h3", "h4", "h5", "h6", "div", "ul", "ol", "table", "section", "article", "pre", "blockquote", "hr"},
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}
#: Whole classes, ids and roles that mark what isn't part of the article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
         "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
         "popup", "promo", "promoted", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
         "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "adsbygoogle", "comment-form", "comment-list", "comments-area",
         "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "footer-menu", "main-menu", "main-nav", "main-navigation",
         "nav-menu", "newsletter-form", "newsletter-signup", "page-footer", "related-articles", "related-posts", "search-form",
         "share-buttons", "site-footer", "site-nav", "site-navigation", "social-links", "social-share"}
#: Elements whose id is a link target and marks nothing.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# A quote opens a value only behind an equals sign.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*?)(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


class _Element:
    __slots__ = ("dropped", "first", "holds_main", "main", "marked", "parts", "tag")

    def __init__(self, tag: str, first: int, dropped: bool, main: bool, marked: bool) -> None:
        self.tag, self.first, self.dropped, self.main, self.marked, self.parts = tag, first, dropped, main, marked, [tag]
        self.holds_main = tag == "main"


class _Cut:
    """A hidden or marked element inside a line, whose text goes; program listings mark their words likewise and are left alone."""
    __slots__ = ("depth", "hidden", "open", "place", "tag")

    def __init__(self, tag: str, hidden: bool, depth: int, place: int) -> None:
        self.tag, self.hidden, self.depth, self.place, self.open = tag, hidden, depth, place, 1


def _marks(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is hidden, and whether its class, id or role is one of ``MARKS``."""
    hidden = marked = False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _NOT_SHOWN.search(value):
            hidden = True
        elif name in ("class", "role") or name == "id" and tag not in HEADINGS:
            marked = marked or not MARKS.isdisjoint(value.strip("\"'").lower().split())
    return hidden, marked


def _sizes(blocks: list[tuple[str, bool]]) -> list[int]:
    """Characters before each block, and of all."""
    return [0, *accumulate(len(text) for text, _ in blocks)]


def _unmarked(blocks: list[tuple[str, bool]], marked: list[tuple[int, int]], mains: list[tuple[str, int, int]]) -> list[bool]:
    """Which blocks stay when marked subtrees go, but none that is or holds the longest article."""
    before = _sizes(blocks)
    longest = max(((first, end) for tag, first, end in mains if tag == "article"), key=lambda a: before[a[1]] - before[a[0]], default=(-1, -1))
    depth = [0] * (len(blocks) + 1)
    for first, end in marked:
        if not first <= longest[0] < longest[1] <= end:
            depth[first] += 1
            depth[end] -= 1
    return [not d for d in accumulate(depth[:-1])]


def read_page(page: str, host: str = "") -> tuple[list[tuple[str, bool]], list[tuple[int, int, int]]]:
    """The text blocks of a page and its subtrees.

    A block is ``(text, whether it is in a main element)``, without those that tags and class names rule
    out.  A subtree is ``(hash of host, tags and text, first block, block behind the last)``.  Single paragraphs of main
    elements are left out, and so is what holds a main element with most of the page's text.
    """
    blocks: list[tuple[str, bool]] = []
    subtrees: list[tuple[int, int, int]] = []
    marked: list[tuple[int, int]] = []
    mains: list[tuple[str, int, int]] = []
    open_ = [_Element("", 0, False, False, False)]
    line: list[str] = []
    seed = xxhash.xxh64_intdigest(host)
    cut: _Cut | None = None

    def end_block() -> None:
        if cut and len(open_) == cut.depth:
            del line[cut.place:]
            cut.place = 0
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            top = open_[-1]
            top.parts.append(text)
            if not top.dropped:
                blocks.append((text, top.main))

    def close() -> None:
        nonlocal cut
        end_block()
        element = open_.pop()
        if cut and len(open_) < cut.depth:
            cut = None
        value = xxhash.xxh64_intdigest("\x01".join(element.parts), seed) >> 1
        open_[-1].parts.append(f"\x02{value:x}")
        if len(blocks) > element.first:
            open_[-1].holds_main |= element.holds_main
            if element.marked and not element.holds_main:
                marked.append((element.first, len(blocks)))
            if element.tag in MAIN:
                mains.append((element.tag, element.first, len(blocks)))
            if not element.main or element.tag not in PROSE:
                subtrees.append((value, element.first, len(blocks)))

    at = 0
    while tag := _TAG.search(page, at):
        line.append(page[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            line.append(" ")
        elif tag[1]:
            if name in INLINE:
                if cut and name == cut.tag:
                    cut.open -= 1
                    if not cut.open:
                        del line[cut.place:]
                        cut = None
                continue
            if any(e.tag == name for e in open_):
                while open_[-1].tag != name:
                    close()
                close()
        elif name in INLINE:
            if cut:
                cut.open += name == cut.tag
            elif tag[3] and name not in VOID and not any(e.tag == "pre" for e in open_):
                hidden, named = _marks(name, tag[3])
                if hidden or named:
                    cut = _Cut(name, hidden, len(open_), len(line))
        else:
            end_block()
            if name not in VOID:
                while len(open_) > 1 and name in ENDED_BY.get(open_[-1].tag, ()):
                    close()
                top = open_[-1]
                main = top.main or name in MAIN
                hidden, named = _marks(name, tag[3]) if tag[3] and name not in ("html", "body") else (False, False)
                if cut:
                    hidden, named = hidden or cut.hidden, True
                dropped = top.dropped or name in DROPPED or name == "header" and not main or hidden
                open_.append(_Element(name, len(blocks), dropped, main, named))
                if name in RAW:
                    end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
                    line.append(page[at:end.start() if end else len(page)])
                    at = end.start() if end else len(page)
    line.append(page[at:])
    while len(open_) > 1:
        close()
    end_block()
    if marked:
        stays = _unmarked(blocks, marked, mains)
        places = [0, *accumulate(stays)]
        blocks = [block for block, stay in zip(blocks, stays, strict=True) if stay]
        subtrees, mains = ([(name, places[first], places[end]) for name, first, end in found if places[first] < places[end]]
                           for found in (subtrees, mains))
    before = _sizes(blocks)
    most = [(end - first, first, end) for _, first, end in mains if 2 * (before[end] - before[first]) > before[-1]]
    if most:
        _, start, stop = min(most)
        subtrees = [(value, first, end) for value, first, end in subtrees if not first <= start < stop <= end]
    return blocks, subtrees


def main_text(page: str, template: Set[int], host: str = "") -> str:
    """The blocks outside ``template`` subtrees; where main elements hold most of that text, theirs alone."""
    blocks, subtrees = read_page(page, host)
    gone = {i for value, first, end in subtrees if value in template for i in range(first, end)}
    left = [block for i, block in enumerate(blocks) if i not in gone]
    inside = [text for text, main in left if main]
    return "\n".join(inside if 2 * sum(map(len, inside)) > _sizes(left)[-1] else [text for text, _ in left])


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


def _subtrees(pages: DataFrame) -> DataFrame:
    """``value``, the hash of each subtree, with the ``text`` hash and the ``page`` of the page that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows, values, read = [], [], []
            for row, (host, page) in enumerate(zip(batch.column("host").to_pylist(), texts(batch.column("html")), strict=True)):
                blocks, subtrees = read_page(page, host)
                found = {value for value, _, _ in subtrees}
                rows += [row] * len(found)
                values += found
                read += [xxhash.xxh64_intdigest("\n".join(text for text, _ in blocks)) >> 1] * len(found)
            yield pa.record_batch([pa.array(values, pa.int64()), pa.array(read, pa.int64()), batch.column("page").take(pa.array(rows, pa.int64()))],
                                  ["value", "text", "page"])

    return pages.select("host", "html", "page").mapInArrow(run, "value long, text long, page long")


def site_templates(pages: DataFrame, least: int = PAGES) -> DataFrame:
    """``value``, the hashes of host and subtree of those that recur on ``least`` pages of a host.

    ``pages`` has ``host``, ``html`` and ``page``, a hash of both.  Pages with the same text count once, so copies of a page don't make it a template.
    """
    return _subtrees(pages).select("value", "text").distinct().groupBy("value").count().where(F.col("count") >= least).select("value")


def extract_main_text(pages: DataFrame, least: int = PAGES, broadcast: int = BROADCAST) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and comments go by their tags and class names.
    Subtrees that recur on at least ``least`` pages of a host with different texts go as its template; a
    single paragraph that many articles quote stays.  Where article and main elements then hold most of the
    text that is left, the rest goes too.

    White space in a block becomes one space, and blocks are joined by a line feed.  Null or
    empty pages have the empty text; a null address is a host of its own;
    repeated rows stay; no pages give no rows; further columns are left out.
    Up to ``broadcast`` template subtrees are sent to all executors.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).withColumn("page", F.xxhash64("host", "html"))
    found = checkpointed(site_templates(rows, least))
    small = found.count() <= broadcast
    sent = pages.sparkSession.sparkContext.broadcast(found.toPandas()["value"].to_numpy() if small else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frozenset(sent.value.tolist()) if small else frozenset()
        for batch in slices(batches, "html"):
            own = [known] * len(batch) if small else [frozenset(t or ()) for t in batch.column("template").to_pylist()]
            made = [main_text(*row) for row in zip(texts(batch.column("html")), own, batch.column("host").to_pylist(), strict=True)]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(made, pa.string())], ["page_id", "url", "text"])

    if not small:
        used = _subtrees(rows).select("page", "value").distinct().join(found, "value").groupBy("page").agg(F.collect_list("value").alias("template"))
        rows = rows.join(used, "page", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.drop("page").mapInArrow(run, f"page_id {kind}, url string, text string")
