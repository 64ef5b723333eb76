"""Extract the main text of web pages with a template deduced from pages of the same host.

Tags and words that a host's template wrote occur equally often on the same pages, unlike
those of an author.  Tokens are therefore grouped by their occurrence vector over the pages:

1. A token is a tag, a word or a whole block of text, each with the element around it.
2. Tokens with the same vector on most pages form an equivalence class.
3. A class is valid as far as its tokens keep their order on every page, and if each of its
   occurrences lies in one gap between the tokens of the classes around it.
4. The gaps of the nested classes are the slots, which hold what varies between pages.

Names of elements only choose among slots: those in an ``article`` or ``main`` element if the
page has one, else all but menus, footers, adverts and the like, and slots that mostly hold links.

Pages are dealt by host, and busy hosts further by page, so that no task gets most of a host;
each part of a host deduces the template anew from a few megabytes of pages at a time.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import table_path

#: Comments, elements without readable text, and tags; a quoted value may hold any character.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?/]?[a-z](?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

ARTICLE = {"article", "main"}
#: Elements that hold the article whatever their class, id or role says.
HOLDERS = ARTICLE | {"body"}
#: Elements around the article, and words in the class, id or role of such elements.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu"}
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer "
    "form header menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Those of them that name parts of an article too.
ARTICLE_WORDS = {"header", "related"}
#: Elements that hold others; those that end a block of text.
CONTAINERS = ARTICLE | ASIDE | {"body", "div", "section", "ul", "ol", "dl", "table", "figure", "details", "fieldset"}
HEADLINES = set("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADLINES | set("p li dt dd tr caption blockquote pre figcaption summary address hr title".split())

#: A class must be on this share of the pages, and on so many different ones.
MOST, FEWEST = 0.5, 3
#: A block with this share of template words was written by the template.
WRITTEN = 0.8
#: Characters of pages from which a template is deduced at a time.
CHUNK = 4_000_000
#: A host's pages are split above this number and above this share of all pages.
HOST_PAGES, HOST_SHARE = 200, 1000


class Place(NamedTuple):
    """An open element: its tag, and whether it is in an article, set aside, or so only if it holds links."""

    name: str = ""
    tag: str = ""
    article: bool = False
    aside: bool = False
    doubtful: bool = False


class Block(NamedTuple):
    """A stretch of text with the tags before it; ``linked`` is the number of its characters in links."""

    tags: list[str]
    text: str
    place: Place
    slot: str
    linked: int

    def words(self) -> list[str]:
        return [f"{self.place.tag}|{word}" for word in self.text.split()]

    def tokens(self) -> list[str]:
        return [*self.tags, *self.words(), f"{self.place.tag}||{self.text}"] if self.text else self.tags


def _opened(name: str, tag: str, outer: Place) -> Place:
    article = outer.article or name in ARTICLE and not outer.aside
    named = ASIDE_WORDS.intersection(re.split(r"[\s_-]+", tag)[1:]) if name not in HOLDERS else set()
    own = ARTICLE_WORDS if article else set()
    aside = outer.aside or name in ASIDE - own or bool(named - own)
    return Place(name, tag, article, aside, outer.doubtful or bool(named & own))


def read_page(page: str) -> list[Block]:
    """The blocks of a page in order, white space as single spaces; the last one may have no text."""
    blocks, tags, words, stack = [], [], [], []
    place, slot, in_link, linked, last = Place(), "", False, 0, 0
    line = place  # where the text of the open block is

    def end_block() -> None:
        nonlocal tags, linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append(Block(tags, text, line, slot, linked))
            tags = []
        words.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        piece = page[last : found.start()]
        last = found.end()
        words.append(piece)
        linked += len(piece) if in_link else 0
        tag = TAG.match(found[0]) if not found[1] else None
        if not tag:
            continue
        slash, name = tag[1], tag[2].lower()
        labels = " ".join(sorted({w for m in NAMED.findall(found[0]) for w in "".join(m).lower().split()})) if "=" in found[0] else ""
        token = f"{slash}{name} {labels}".strip()
        if name in BLOCKS:
            end_block()
            slot = f"{place.tag}>{token}"
        elif name in ("br", "td", "th"):
            words.append(" ")
        elif name == "a":
            in_link = not slash
        tags.append(f"{place.tag}>{token}")
        if name not in CONTAINERS:
            if name in BLOCKS:
                line = place if slash or name in HEADLINES else _opened(name, token, place)._replace(tag=place.tag)
            continue
        if not slash:
            stack.append(place)
            place = _opened(name, token, place)
        elif name == place.name or any(name == outer.name for outer in stack):
            while place.name != name:
                place = stack.pop()
            place = stack.pop()
        line = place
    words.append(page[last:])
    linked += len(page) - last if in_link else 0
    end_block()
    return [*blocks, Block(tags, "", place, slot, 0)]


def _longest_rising(values: list[int]) -> list[int]:
    """Places of a longest rising part of ``values``."""
    ends, at, before = [], [], []
    for i, value in enumerate(values):
        place = bisect_left(ends, value)
        before.append(at[place - 1] if place else -1)
        ends[place : place + 1], at[place : place + 1] = [value], [i]
    kept, i = [], at[-1] if at else -1
    while i >= 0:
        kept.append(i)
        i = before[i]
    return kept[::-1]


def _spans(tokens: list[str], places: dict[str, list[int]]) -> list[tuple[int, int]] | None:
    """First and last place of each occurrence of a class on a page; none if its tokens don't take turns."""
    turns = list(zip(*(places[t] for t in tokens), strict=True))
    flat = [place for turn in turns for place in turn]
    return [(turn[0], turn[-1]) for turn in turns] if all(a < b for a, b in zip(flat, flat[1:], strict=False)) else None


def deduce_template(pages: list[list[Block]]) -> set[str]:
    """The tokens of all valid classes; empty for fewer than ``FEWEST`` different pages."""
    pages = list({hash(tuple(b.text for b in page)): page for page in pages}.values())
    least = max(FEWEST, MOST * len(pages))
    if len(pages) < least:
        return set()
    vectors: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for i, page in enumerate(pages):
        for token, times in Counter(t for block in page for t in block.tokens()).items():
            vector = vectors[token]
            vector[0] += 1
            vector[1] += hash((i, times))
    classes = defaultdict(list)
    for token, (support, code) in vectors.items():
        if support >= least:
            classes[support, code].append(token)
    classes = [tokens for tokens in classes.values() if len(tokens) > 1]
    del vectors
    wanted = {t for tokens in classes for t in tokens}
    found = []
    for page in pages:
        places = defaultdict(list)
        for i, token in enumerate(t for block in page for t in block.tokens()):
            if token in wanted:
                places[token].append(i)
        found.append(places)

    valid, taken = set(), [[] for _ in pages]
    # Outer classes occur less often than those in their gaps.
    for tokens in sorted(classes, key=lambda c: (sum(len(p.get(c[0], ())) for p in found), -len(c))):
        on = [i for i, places in enumerate(found) if tokens[0] in places]
        tokens = sorted(tokens, key=lambda t: found[on[0]][t][0])
        for i in on:
            tokens = [tokens[k] for k in _longest_rising([found[i][t][0] for t in tokens])]
        spans = [_spans(tokens, found[i]) for i in on] if len(tokens) > 1 else [None]
        if None in spans or any(bisect_left(taken[i], a) != bisect_left(taken[i], b) for i, s in zip(on, spans, strict=True) for a, b in s):
            continue
        valid.update(tokens)
        for i in on:
            taken[i] = sorted(taken[i] + [place for t in tokens for place in found[i][t]])
    return valid


def link_slots(pages: Iterable[list[Block]]) -> set[str]:
    """Slots whose text lies mostly in links, over all pages."""
    sizes = defaultdict(lambda: [0, 0])
    for page in pages:
        for block in page:
            sizes[block.slot][0] += block.linked
            sizes[block.slot][1] += len(block.text)
    return {slot for slot, (linked, size) in sizes.items() if 2 * linked > size}


def main_text(page: list[Block], template: set[str], links: set[str]) -> str:
    """The text of the article's slots, one line for each block."""
    kept = [b for b in page if b.text and not b.place.aside and not (b.place.doubtful and b.slot in links)]
    article = [b for b in kept if b.place.article]
    if not article:
        varying = [b for b in kept if sum(w in template for w in b.words()) < WRITTEN * len(b.text.split())]
        article = [b for b in varying if b.slot not in links] or varying or kept
    return "\n".join(b.text for b in article)


def _chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size > CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null page has an empty text.  Pages with a null url count as one host; hosts with fewer
    than three different pages have no template, and names alone choose their text.  Repeated
    rows are returned as often as they occur and count once for the template.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/?#]+)", 1), F.lit(""))
    pages = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host")
    )
    key = pages.schema["page_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zstandard.compress(p.encode(), 1) for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(packed, pa.binary())], ["page_id", "url", "host", "packed"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("page_id").type
                for *row, packed in zip(*(batch.column(c).to_pylist() for c in ("host", "part", "page_id", "url", "packed")), strict=True):
                    yield *row, zstandard.decompress(packed).decode()

        for _, of_host in groupby(rows(), key=itemgetter(0, 1)):
            template, learned_from = set(), 0
            for chunk in _chunks(of_host):
                read = [read_page(row[-1]) for row in chunk]
                if 2 * len(chunk) > learned_from:  # a short rest keeps the template of the chunk before
                    template, learned_from = deduce_template(read), len(chunk)
                links = link_slots(read)
                texts = [main_text(page, template, links) for page in read]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[2] for r in chunk], kind), pa.array([r[3] for r in chunk], pa.string()), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    # At most HOST_SHARE hosts are busy, whatever the number of pages.
    most = max(HOST_PAGES, pages.count() / HOST_SHARE)
    busy = pages.groupBy("host").agg(F.ceil(F.count("*") / most).alias("parts")).where("parts > 1")
    packed = pages.mapInArrow(pack, f"page_id {key}, url string, host string, packed binary")
    part = F.coalesce(F.pmod(F.xxhash64("page_id", "url"), F.col("parts")), F.lit(0)).alias("part")
    dealt = packed.join(F.broadcast(busy), "host", "left").select("page_id", "url", "packed", "host", part)
    ordered = dealt.repartition("host", "part").sortWithinPartitions("host", "part")
    return ordered.mapInArrow(extract, f"page_id {key}, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the crawl."""
    return page_texts(spark.read.parquet(table_path(tables_dir, "pages")))
