"""Main text of web pages, with the pages of a host agreeing on where it is.

Each page's containers are scored by the clean text below them. The best one's path
of tags and classes, with digits generalised, is the page's vote; votes are
counted per host in Spark. Every page is then read again at its host's winning
path, or at its own best container where it has no such path.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.tables import broadcast_if_small, saved

#: Elements without content, whose text is never shown, and that hold no main text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math select object xmp".split())
ASIDE = frozenset("head nav footer aside form menu dialog button".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a slash can close at once.
FOREIGN = frozenset("svg math".split())
#: Elements that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: A class, id or role that marks navigation, notices, adverts or comments. Names such as has-sidebar say what lies elsewhere.
ASIDE_NAME = re.compile(r"(?:(?:site|page|main|post|entry|article|blog|global|top|bottom|left|right|primary|secondary|cookie|social|user|reader)[-_]+)*"
                        r"(?:ads?|advert\w*|banner|breadcrumbs?|byline-share|comments?|consent|cookies?|disqus|footer|masthead|menu|"
                        r"nav|navbar|navigation|newsletter|notices?|pagination|pager|popup|modal|promo\w*|recommend\w*|related|replies|respond|share|sharing|"
                        r"sidebar|site-header|social|sponsor\w*|subscribe|toolbar|widget|alert|contentinfo|complementary|search)(?:[-_].*)?")
#: A tag's attributes may hold quotes and, inside quoted values, angle brackets.
_ATTRIBUTES = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+"""
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)", re.S)
_NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: An article or main element is the best container if it holds at least this part of a page's clean text.
MAIN_PART = 0.8
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Page:
    """Elements in document order and text blocks, each with the element it lies in."""

    parent: list[int] = field(default_factory=lambda: [-1])
    path: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters outside links
    dropped: Counter[str] = field(default_factory=Counter)  # characters dropped for the name of an element around them


def parse_page(source: str) -> Page:
    """Visible blocks outside menus, notices, comments and the like.

    A name that would drop the page's text itself, leaving no paragraph, marks nothing on that page.
    """
    ignored: set[str] = set()
    while True:
        page = _parse(source, ignored)
        clean = sum(size for *_, size in page.blocks)
        name, size = max(page.dropped.items(), key=lambda d: d[1], default=("", 0))
        if size <= 10 * clean or any(page.tag[element] == "p" for element, *_ in page.blocks):
            return page
        ignored.add(name)


def _parse(source: str, ignored: set[str]) -> Page:
    page, open_, aside = Page(), [0], 0  # aside: depth from which text is dropped, or 0
    reason = ""  # the name for which it is dropped
    places: defaultdict[str, list[int]] = defaultdict(list)  # depths of the open elements of each tag
    outer = [0]  # depths of the open elements that are not inline
    text: list[str] = []
    linked, at = 0, 0

    def close_block() -> None:
        nonlocal linked
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                page.blocks.append((open_[-1], block, max(0, len(block) - linked)))
            text.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal aside
        while len(open_) > depth:
            tag = page.tag[open_.pop()]
            places[tag].pop()
            if tag not in INLINE:
                outer.pop()
        if aside >= depth:
            aside = 0

    def add(part: str) -> None:
        nonlocal linked
        if part and not aside:
            text.append(part)
            linked += len(part) if places["a"] else 0
        elif reason and not places["a"]:
            page.dropped[reason] += len(part.strip())

    while (m := _TAG.search(source, at)):
        add(source[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in VOID:
            if tag not in INLINE:
                close_block()
            continue
        if m[1]:
            if tag not in INLINE:
                close_block()
            if places[tag]:
                leave(places[tag][-1])
            continue
        if tag in RAW:
            if tag in FOREIGN and m[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag not in INLINE:
            close_block()
        for ended in ("p",) if tag in ENDS_P else ("li",) if tag == "li" else ():
            if page.tag[open_[outer[-1]]] == ended:
                leave(outer[-1])
        names = " ".join(a or b or c for _, a, b, c in _NAME.findall(m[3])).lower() if m[3] else ""
        inside = bool(places["article"] or places["main"])
        page.parent.append(open_[-1])
        step = f"{page.path[open_[-1]]}/{tag}.{re.sub('[0-9]+', '#', names)}"
        page.path.append(xxhash.xxh64_intdigest(step) >> 1)
        page.tag.append(tag)
        open_.append(len(page.tag) - 1)
        places[tag].append(len(open_) - 1)
        if tag not in INLINE:
            outer.append(len(open_) - 1)
        if not aside:
            named = tag not in ("html", "body") and (inside or tag not in ("article", "main"))
            reason = next((n for n in names.split() if n not in ignored and ASIDE_NAME.fullmatch(n)), "") if named else ""
            if reason or tag in ASIDE or tag == "header" and not inside or m[3] and _HIDDEN.search(m[3]):
                aside = len(open_) - 1
    add(source[at:])
    close_block()
    return page


def _innermost(page: Page, sizes: list[int], part: float) -> int:
    """The innermost element with more than ``part`` of all blocks' ``sizes``, or the first article on the way to it."""
    weight = [0] * len(page.tag)
    for (element, _, _), size in zip(page.blocks, sizes):
        weight[element] += size
    for k in range(len(weight) - 1, 0, -1):
        weight[page.parent[k]] += weight[k]
    best = 0
    for k in range(1, len(weight)):
        if page.parent[k] == best and page.tag[k] not in INLINE | HEADINGS | {"p"} and weight[k] > part * weight[0]:
            best = k
            if page.tag[k] == "article":
                break
    return best


def _is_content(page: Page, block: tuple[int, str, int]) -> bool:
    """Whether a block is more than links: a heading, a paragraph with words of its own, or mostly text outside links."""
    element, text, clean = block
    while page.tag[element] in INLINE:
        element = page.parent[element]
    return page.tag[element] in HEADINGS or clean > (0 if page.tag[element] == "p" else len(text) / 2)


def best_container(page: Page) -> int:
    """The article or main part around most of the clean text; without one, the innermost element that leaves out nothing but links."""
    k = _innermost(page, [clean for *_, clean in page.blocks], MAIN_PART)
    while k > 0 and page.tag[k] not in ("article", "main"):
        k = page.parent[k]
    if k > 0:
        return k
    content = [int(_is_content(page, block)) for block in page.blocks]
    return _innermost(page, content, 1 - 0.5 / max(1, sum(content)))


def text_at(page: Page, path: int | None) -> str:
    """All blocks below the elements at ``path``, or below the best container if the page has none there."""
    inside = [path is not None and p == path for p in page.path]
    if not any(inside):
        inside[best_container(page)] = True
    for k in range(1, len(inside)):
        inside[k] = inside[k] or inside[page.parent[k]]
    return " ".join(block for element, block, _ in page.blocks if inside[element])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page.

    Null and empty pages have an empty text; pages whose url names no host vote
    together; repeated rows stay; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[int, int]] = Counter()
            for key, source in zip(batch["host"].to_pylist(), batch["html"]):
                page = parse_page(source.as_py() or "")
                if page.blocks:
                    votes[key, page.path[best_container(page)]] += 1
            yield pa.record_batch({"host": pa.array([h for h, _ in votes], pa.int64()), "path": pa.array([p for _, p in votes], pa.int64()),
                                   "votes": pa.array(votes.values(), pa.int64())})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_at(parse_page(source.as_py() or ""), path) for source, path in zip(batch["html"], batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])
    votes = keyed.select("host", "html").mapInArrow(vote, "host long, path long, votes long")
    winners = saved(votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).groupBy("host").agg(
        F.max(F.struct("votes", "path"))["path"].alias("path")), "paths")
    kind = pages.schema["page_id"].dataType.simpleString()
    return keyed.join(broadcast_if_small(winners), "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {kind}, url string, text string")
