"""Main text of web pages, found by comparing each page with those whose addresses are nearest.

A page is read as a list of lines, one per block element. The pages of a host,
sorted by path, are each aligned with their neighbours by a longest common
subsequence of lines. Lines that both have are the site's own and go, however
much of the page they are. A copy has hardly any line of its own and tells
nothing, so copies in a row are all compared with the pages before and after
them.

Markup has its say too. Blocks whose elements or class names say that they are
menus, adverts, forms, comments and the like always go. What lies inside an
element marked as the article stays, for articles may quote or repeat each
other. Around it, only lines that no neighbour has stay, such as a title.

Only digests of lines travel to be compared. The lines that go are then taken
out of the page's own text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate, chain, groupby, islice
from operator import attrgetter, itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.samples import kept
from riverbed.llm.urls import host, path

#: The content of these elements is not markup or not shown.
RAW = "script style title noscript iframe template textarea".split()
#: Elements that hold something other than the article.
ASIDE = set("nav footer aside form button select dialog menu svg math object canvas audio video".split())
#: Words in class names, ids and roles of such elements.
ASIDE_NAMES = set("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies disqus footer form header menu modal nav navbar "
                  "navigation newsletter notice notices popup promo related replies search share sharing sidebar "
                  "social sponsor sponsored subscribe toolbar widget".split())
#: Elements that start and end a line.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section "
             "summary table tbody td tfoot th thead tr ul".split())
ARTICLE = {"article", "main"}
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Of two pages, one is a copy if no more than this share of its lines is its own.
OWN_SHARE = 0.1
#: Pages compared in one go, and how many beyond either end are looked at.
BLOCK_PAGES = 1024
EDGE_PAGES = 32

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW)})(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class Line(NamedTuple):
    """A line of a page. A digest in place of its text is enough to compare it."""
    text: str | int
    in_article: bool
    aside: bool


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name in " ".join(map("".join, _NAMES.findall(attributes))).lower().split():
        words = _WORD.findall(name)
        if words and words[0] not in ("has", "with", "no") and not ASIDE_NAMES.isdisjoint((words[0], words[-1])):
            if not (in_article and "header" in words):
                return True
    return bool(_HIDDEN.search(attributes))


def page_lines(source: str) -> list[Line]:
    """The text of each block in page order, with character references decoded and white space collapsed."""
    lines: list[Line] = []
    parts: list[str] = []
    article = aside_depth = 0
    aside_tag = ""

    def flush() -> None:
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, article > 0, bool(aside_tag)))
        parts.clear()

    at = 0
    for found in _MARKUP.finditer(source):
        if found.start() > at:
            parts.append(html.unescape(source[at:found.start()]))
        at = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4] or ""
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        starts_aside = not closing and not aside_tag and _is_aside(tag, attributes, article > 0)
        if tag in BLOCKS or starts_aside or tag == aside_tag:
            flush()
        if aside_tag == "p" and tag in BLOCKS:  # a paragraph ends where the next block starts
            aside_tag = ""
            starts_aside = not closing and _is_aside(tag, attributes, article > 0)
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            continue
        if starts_aside:
            aside_tag, aside_depth = tag, 1
        elif tag == aside_tag:
            aside_depth += -1 if closing else 1
            if not aside_depth:
                aside_tag = ""
        elif tag in ARTICLE and not aside_tag:
            article = max(0, article + (-1 if closing else 1))
    parts.append(html.unescape(source[at:]))
    flush()
    return lines


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    last = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row = last.copy()
        np.maximum(row[1:], last[:-1] + (b == x), out=row[1:])
        last = np.maximum.accumulate(row)
    return last


def shared_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which elements of ``a`` are in a longest common subsequence with ``b``; memory is linear."""
    if not len(a) or not len(b):
        return np.zeros(len(a), bool)
    if len(a) == 1:
        return np.array([a[0] in b])
    middle = len(a) // 2
    cut = int((_lengths(a[:middle], b) + _lengths(a[middle:][::-1], b[::-1])[::-1]).argmax())
    return np.concatenate([shared_lines(a[:middle], b[:cut]), shared_lines(a[middle:], b[cut:])])


def _is_own(lines: list[Line], other: list[Line]) -> np.ndarray:
    """Which of ``lines`` are not in ``other`` too, in the same order."""
    number: dict[str | int, int] = {}
    a = np.array([number.setdefault(x.text, len(number)) for x in lines], np.int64)
    b = np.array([number[x.text] for x in other if x.text in number], np.int64)
    return ~shared_lines(a, b)


def _shown(lines: list[Line]) -> list[Line]:
    return [x for x in lines if not x.aside]


def _outside(lines: list[Line]) -> list[Line]:
    return [x for x in lines if not x.in_article]


def are_copies(a: list[Line], b: list[Line]) -> bool:
    """Whether one of two pages has hardly any line that the other has not."""
    a, b = _shown(a), _shown(b)
    least = (1 - OWN_SHARE) * min(len(a), len(b))
    texts = {x.text for x in b}
    return sum(x.text in texts for x in a) >= least and len(a) - _is_own(a, b).sum() >= least


def own_text(lines: list[Line]) -> str | None:
    """The text inside the elements marked as the article, empty for a page without any text, else None."""
    marked = "\n".join(x.text for x in lines if x.in_article and not x.aside)
    return marked or (None if _shown(lines) else "")


def site_lines(lines: list[Line], marked: bool, neighbours: list[list[Line]]) -> list[int]:
    """Which of a page's shown lines, counted from 0, are not its text, given other pages of its host, the most telling first.

    With a marked article, these are the lines around it that a neighbour has
    too, or all of them without a neighbour. Else the first page beside which
    this one has lines of its own decides. Without such a page, all lines stay.
    """
    shown = np.array([not x.aside for x in lines], bool)
    if marked:
        own = np.array([x.in_article for x in lines], bool)
        around = ~own
        if neighbours:
            own[around] = np.all([_is_own(_outside(lines), _outside(x)) for x in neighbours], axis=0)
    else:
        found = (_is_own(lines, _outside(x)) for x in neighbours)
        own = next((x for x in found if (x & shown).any()), shown)
    return np.flatnonzero(~own[shown]).tolist()


class _Page(NamedTuple):
    row: bytes
    path: str
    marked: bool
    wanted: bool
    lines: list[Line]


Found = tuple[bytes, list[int]]


def _run_lines(run: list[_Page], before: _Page | None, after: _Page | None) -> Iterator[Found]:
    """The site's lines in copies in a row, by the pages around them, or by each other if those tell nothing."""
    variants = [list(same) for _, same in groupby(run, attrgetter("lines"))]
    for k, same in enumerate(variants):
        similar = [x[0].lines for x in variants[max(0, k - 1):k] + variants[k + 1:k + 2] if not x[0].marked]
        for page in same:
            if page.wanted:
                around = [x for x in (before, after) if x]
                around.sort(key=lambda x: (len(run) > 1 and not x.marked and are_copies(page.lines, x.lines),
                                           -len(commonprefix([x.path, page.path]))))
                yield page.row, site_lines(page.lines, page.marked, [x.lines for x in around] + similar)


def _host_lines(pages: Iterable[_Page]) -> Iterator[Found]:
    """The site's lines in a host's pages, sorted by path.

    Copies in a row wait for the page after them. They share most lines, and
    each line is held once.
    """
    before: _Page | None = None
    run: list[_Page] = []
    held: dict[Line, Line] = {}
    for page in pages:
        if run and (page.marked != run[-1].marked or not are_copies(page.lines, run[-1].lines)):
            yield from _run_lines(run, before, page)
            before, run, held = run[-1], [], {}
        run.append(page._replace(lines=[held.setdefault(x, x) for x in page.lines]))
    yield from _run_lines(run, before, None)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), schema.types)], schema=schema)


SHOWN = pa.schema([("row", pa.binary()), ("key", pa.int64()), ("url", pa.string()), ("shown", pa.string())])
LINES = pa.schema([("row", pa.binary()), ("key", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("path", pa.string()),
                   ("marked", pa.bool_()), ("lines", pa.list_(pa.int64())), ("kinds", pa.binary())])
SITE_LINES = pa.schema([("row", pa.binary()), ("places", pa.list_(pa.int32()))])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return ({name: x.as_py() for name, x in zip(batch.schema.names, row)} for batch in batches for row in zip(*batch.columns))


def _row(r: dict) -> bytes:
    """A digest that tells a row from all others but its exact copies."""
    return blake2b(f"{r['key']} {r['url']!r} {r['html'] or ''}".encode(), digest_size=16).digest()


def _shown_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((_row(r), r["key"], r["url"], "\n".join(x.text for x in _shown(page_lines(r["html"] or ""))))
                     for r in _rows(batches)), SHOWN)


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _lines_to_compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest and a kind for each line of the pages that have text; kinds add 1 aside and 2 in the article."""
    def rows() -> Iterator[tuple]:
        for r in _rows(batches):
            lines = page_lines(r["html"] or "")
            own = own_text(lines)
            if own != "":
                marked = own is not None
                yield (_row(r), *(r[c] for c in ("key", "url", "host", "path")), marked,
                       [_digest(x.text) for x in lines], bytes(x.aside + 2 * (marked and x.in_article) for x in lines))
    return _batches(rows(), LINES)


def _compared_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted by block, host and path."""
    def page(r: dict) -> _Page:
        lines = [Line(x, kind > 1, kind % 2 == 1) for x, kind in zip(r["lines"], r["kinds"])]
        return _Page(r["row"], r["path"], r["marked"], r["wanted"], lines)

    runs = groupby(_rows(batches), itemgetter("block", "host"))
    return _batches(chain.from_iterable(_host_lines(map(page, found)) for _, found in runs), SITE_LINES)


def in_blocks(rows: DataFrame, order: list[str], size: int, edge: int) -> DataFrame:
    """``rows`` in the given order, cut into blocks of ``size``, each with ``edge`` more rows at either end.

    Adds ``block``, ``place`` (from 0, over all rows) and ``wanted``, which is
    false for the additional rows. Blocks depend on the rows alone, not on how
    they are partitioned. The driver gets one number a partition.
    """
    within = F.monotonically_increasing_id()
    ordered = kept(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", within), "ordered-rows")
    part = F.shiftright("_at", 33)
    counts = sorted(map(tuple, ordered.groupBy(part).count().collect()))
    starts = zip((p for p, _ in counts), accumulate((n for _, n in counts), initial=0))
    first = rows.sparkSession.createDataFrame(list(starts), "_part long, _start long")
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.withColumn("_part", part).join(F.broadcast(first), "_part").withColumn("place", place)
    block = lambda shift: F.floor((F.col("place") + shift) / size)
    return (placed.withColumn("block", F.explode(F.sequence(F.greatest(block(-edge), F.lit(0)), block(edge))))
            .withColumn("wanted", F.col("block") == block(0)).drop("_part", "_start", "_at"))


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html",
                  block_pages: int = BLOCK_PAGES, edge_pages: int = EDGE_PAGES) -> DataFrame:
    """``key``, ``url`` and ``text`` for every row; pages without an article, or with NULL, give empty text.

    Pages sorted by host, path and key are compared in blocks of fixed size, so
    a large host is spread over tasks and the number of partitions changes no
    text. A page sees ``edge_pages`` pages beyond its block. Only where more
    copies than that follow each other may a block's end change which page
    they are compared with.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), host(F.col(url)).alias("host"),
                        path(F.col(url)).alias("path"), F.col(source).alias("html"))
    shown = rows.select("key", "url", "html").mapInArrow(_shown_lines, "row binary, key long, url string, shown string")
    lines = rows.mapInArrow(_lines_to_compare, "row binary, key long, url string, host string, path string, marked boolean, "
                                               "lines array<long>, kinds binary")
    blocks = in_blocks(kept(lines, "page-lines"), ["host", "path", "key", "url", "lines"], block_pages, edge_pages)
    compared = (blocks.repartition("block").sortWithinPartitions("block", "place")
                .mapInArrow(_compared_lines, "row binary, places array<int>")
                .groupBy("row").agg(F.min("places").alias("places")))
    own = F.filter(F.split("shown", "\n"), lambda _, k: ~F.array_contains("places", k))
    return (shown.join(compared.hint("shuffle_hash"), "row", "left")
            .select(F.col("key").alias(key), F.col("url").alias(url),
                    F.when(F.size("places") > 0, F.array_join(own, "\n")).otherwise(F.col("shown")).alias("text")))
