"""Main text of web pages, without the page furniture that a site repeats.

The words outside the articles of a host's pages form long token streams. Suffix arrays
show the runs that distinct pages share: menus, notices, footers. The runs of all streams
are counted per host before any is removed, so the result does not depend on how pages
are spread. What the markup itself names as furniture is removed too, which also covers
hosts with a single page. The content of ``article`` and ``main`` elements stays whole,
as copies and quotations are text and not furniture.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.suffixes import common_prefixes, suffix_array
from martwright.llm.tables import fingerprint, materialize

#: Words of the shortest shared run that counts as furniture.
MIN_RUN = 6
#: Characters of the streams that share one suffix array, and so are held in memory.
SLICE_CHARS = 8_000_000
_READ = "page_id long, url string, host string, text string, blocks array<struct<zone: int, text: string>>, outside string"
_TEXT = "page_id long, url string, text string"

_FURNITURE_TAGS = frozenset(
    "nav footer aside form button select script style noscript template svg iframe head dialog object".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer cookie cookies consent notice popup modal newsletter subscribe share social "
    "comment comments related".split())
#: Words that may stand beside a furniture name, as in "ad-box"; "has-sidebar" or "related-work" name something else.
_NAME_COMPANIONS = frozenset(
    "area bar block body bottom box button buttons container content footer form global header inner item items left "
    "link links list main message outer overlay panel post posts primary right secondary section site slot text top "
    "unit widget widgets wrap wrapper".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME_PARTS = re.compile(r"[^a-z0-9]+")

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of an article whose id is the target of a link and tells nothing about their kind.
_LINK_TARGETS = _HEADINGS | frozenset("a dd dt figure li p section span".split())

_P_SCOPE = frozenset("button caption html object table td template th".split())
_ENDS_P = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li dd dt main nav ol p pre section summary table ul".split())
#: Elements without an end tag that a start tag ends, and those it does not look beyond.
_IMPLIED_ENDS = {
    "li": (frozenset(["li"]), _BLOCK_TAGS - {"li", "address", "div", "p"}),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), _BLOCK_TAGS - {"dd", "dt", "address", "div", "p"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
}

OTHER, ARTICLE, FURNITURE = range(3)
#: Zones while a page is read: furniture by its name only, and articles in it outside and inside of ``main``.
_NAMED, _DOUBTFUL, _DOUBTFUL_IN_MAIN = range(3, 6)


def _names_furniture(value: str) -> bool:
    """Whether one of the names is a furniture name, alone or with words that usually go with it."""
    for name in value.lower().split():
        parts = {part for part in _NAME_PARTS.split(name) if part}
        if parts & _FURNITURE_NAMES and parts <= _FURNITURE_NAMES | _NAME_COMPANIONS:
            return True
    return False


@dataclass
class Page(HTMLParser):
    """The text blocks of one page, each with the zone that the markup puts it in."""

    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open: list[tuple[str, int]] = []
        self._text: list[str] = []
        self._plain_article = False

    @property
    def _zone(self) -> int:
        return self._open[-1][1] if self._open else OTHER

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._zone, text))
        self._text.clear()

    def _end_open(self, tags: frozenset[str], scope: frozenset[str]) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in tags:
                self._end_block()
                del self._open[i:]
                return
            if self._open[i][0] in scope:
                return

    def _zone_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The zone of a new element inside the current one."""
        zone = self._zone
        if tag in ("html", "body") or zone == FURNITURE:
            return zone
        inside = zone in (ARTICLE, _DOUBTFUL, _DOUBTFUL_IN_MAIN)
        if tag in _FURNITURE_TAGS or tag == "header" and not inside:
            return FURNITURE
        is_target = tag in _HEADINGS or inside and tag in _LINK_TARGETS
        named = any(value and _names_furniture(value) for key, value in attrs
                    if key in ("class", "role") or key == "id" and not is_target)
        if tag == "main" and not inside:
            return ARTICLE
        open_tags = {name for name, _ in self._open} if named or tag == "article" else set()
        if tag == "article" and "article" not in open_tags:
            if named or zone == _NAMED:
                return _DOUBTFUL_IN_MAIN if "main" in open_tags else _DOUBTFUL
            self._plain_article = True
            return ARTICLE
        if named:
            return FURNITURE if "article" in open_tags else _NAMED
        return zone

    def zoned_blocks(self) -> list[tuple[int, str]]:
        """The blocks as text of articles, furniture or other.

        An article in a wrapper with a furniture name is a teaser or a comment if the
        page has a main text elsewhere, and the main text itself if not.
        """
        zones = {_NAMED: FURNITURE, _DOUBTFUL_IN_MAIN: FURNITURE if self._plain_article else ARTICLE}
        has_text = any(zones.get(zone, zone) == ARTICLE for zone, _ in self.blocks)
        zones[_DOUBTFUL] = FURNITURE if has_text else ARTICLE
        return [(zones.get(zone, zone), text) for zone, text in self.blocks]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_ENDS:
            self._end_open(*_IMPLIED_ENDS[tag])
        if tag in _ENDS_P:
            self._end_open(frozenset(["p"]), _P_SCOPE)
        zone = self._zone_of(tag, attrs)
        if tag in _BLOCK_TAGS or zone != self._zone:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append((tag, zone))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in html

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                if tag in _BLOCK_TAGS or self._zone != (self._open[i - 1][1] if i else OTHER):
                    self._end_block()
                del self._open[i:]
                break
        else:
            if tag in _BLOCK_TAGS:
                self._end_block()

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def read_page(html: str | None) -> list[tuple[int, str]]:
    page = Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    return page.zoned_blocks()


def page_text(blocks: list[tuple[int, str]], shared: Iterable[int] = (), min_run: int = MIN_RUN) -> str:
    """The main text of a page, whose words outside articles are in shared runs from some places on."""
    covered = {place for start in shared for place in range(start, start + min_run)}
    kept, at = [], 0
    for zone, text in blocks:
        if zone == ARTICLE:
            kept.append(text)
            continue
        words = text.split(" ")
        unique = [word for place, word in enumerate(words, at) if place not in covered]
        at += len(words)
        if zone == OTHER and unique:
            kept.append(" ".join(unique))
    return " ".join(kept)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of pages whose markup tells articles from furniture, and the blocks of the others."""
    types = [pa.int64(), pa.string(), pa.string(), pa.string(),
             pa.list_(pa.struct([("zone", pa.int32()), ("text", pa.string())])), pa.string()]
    names = ["page_id", "url", "host", "text", "blocks", "outside"]
    for batch in batches:
        columns: list[list] = [batch.column(i).to_pylist() for i in range(3)] + [[], [], []]
        for html in batch.column(3):
            page = read_page(html.as_py())
            clear = all(zone != OTHER for zone, _ in page)
            columns[3].append(page_text(page) if clear else None)
            columns[4].append(None if clear else [{"zone": zone, "text": text} for zone, text in page])
            columns[5].append(" ".join(text for zone, text in page if zone != ARTICLE))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def count_runs(streams: list[list[str]], min_run: int = MIN_RUN) -> list[tuple[str, int]]:
    """Each distinct run of ``min_run`` words, with 2 if several of the streams hold it and 1 if not."""
    sizes = np.array([len(s) + 1 for s in streams], np.int64)
    number: dict[str, int] = {}
    values = np.empty(int(sizes.sum()), np.int64)
    room = np.empty(len(values), np.int64)  # words from a place to the end of its stream
    at = 0
    for i, stream in enumerate(streams):  # each stream ends in a value of its own
        values[at:at + len(stream)] = [number.setdefault(word, len(number)) for word in stream]
        values[at + len(stream)] = -1 - i
        room[at:at + len(stream) + 1] = np.arange(len(stream), -1, -1)
        at += len(stream) + 1
    order = suffix_array(values)
    starts = np.flatnonzero(common_prefixes(values, order, min_run) < min_run)
    owner = np.repeat(np.arange(len(streams)), sizes)[order]
    several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
    first, words = order[starts], list(number)
    whole = room[first] >= min_run
    return [(" ".join(words[v] for v in values[place:place + min_run]), 1 + int(many))
            for place, many in zip(first[whole], several[whole], strict=True)]


def _runs_of_slices(min_run: int, slice_chars: int):
    def finish(host: str, streams: list[list[str]]) -> pa.RecordBatch:
        runs, counts = zip(*(count_runs(streams, min_run) or [(None, 0)]), strict=True)
        return pa.RecordBatch.from_arrays([pa.array([host] * len(runs), pa.string()), pa.array(runs, pa.string()),
                                           pa.array(counts, pa.int32())], ["host", "run", "streams"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, host, size = [], None, 0
        for batch in batches:
            for own, stream in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if held and (own != host or size > slice_chars):
                    yield finish(host, held)
                    held, size = [], 0
                host = own
                size += len(stream)
                held.append(stream.split(" "))
        if held:
            yield finish(host, held)

    return run


def _write_text(min_run: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text([(b["zone"], b["text"]) for b in blocks.as_py()], starts.as_py() or (), min_run)
                     for blocks, starts in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return run


def extract_main_text(pages: DataFrame, min_run: int = MIN_RUN, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """One row per page: page_id, url and its main text (empty if there is none).

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by one space. A null html is an empty page; pages without
    a url are compared with each other. A copied page is no second witness of what it
    repeats. Repeated rows each get their text, other columns are ignored, and an empty
    table gives no rows.

    Only hosts with a page whose markup leaves text undecided have their runs counted, and
    only such pages are joined with them.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:\w+:)?//([^/?#]*)", 1))
    read = materialize(pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInArrow(
        _read_pages, _READ), "read-pages")
    undecided = read.filter(F.col("blocks").isNotNull())
    streams = read.join(undecided.select("host").distinct(), "host", "left_semi").filter("outside <> ''").select(
        "host", "outside").distinct()
    runs = streams.repartitionByRange("host", F.xxhash64("outside")).sortWithinPartitions("host").mapInArrow(
        _runs_of_slices(min_run, slice_chars), "host string, run string, streams int")
    shared = materialize(runs.filter(F.col("run").isNotNull()).groupBy("host", fingerprint(F.col("run")).alias("run")).agg(
        F.sum("streams").alias("streams")).filter("streams > 1").select("host", "run"), "shared-runs")

    words = F.split("outside", " ")
    starts = F.when(F.size(words) >= min_run, F.sequence(F.lit(0), F.size(words) - min_run))
    own_runs = undecided.select("host", "outside").distinct().select(
        "host", fingerprint(F.col("outside")).alias("stream"),
        F.explode(F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_join(
            F.slice(words, i + 1, min_run), " ").alias("run")))).alias("own"))
    covered = materialize(own_runs.select("host", "stream", "own.start", fingerprint(F.col("own.run")).alias("run")).join(
        shared, ["host", "run"]).groupBy("host", "stream").agg(F.collect_set("start").alias("starts")), "covered-words")
    judged = undecided.withColumn("stream", fingerprint(F.col("outside"))).join(covered, ["host", "stream"], "left").select(
        "page_id", "url", "blocks", "starts").mapInArrow(_write_text(min_run), _TEXT)
    return read.filter(F.col("blocks").isNull()).select("page_id", "url", "text").unionByName(judged)
