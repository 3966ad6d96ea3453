"""Finding benchmark questions and answers inside a corpus.

Benchmark texts are cut into windows of ten consecutive words. One Aho-Corasick
automaton over all windows scans each document once; matches are mapped back to
the words and bytes of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import add_results, materialize, with_outputs

WINDOW = 10
#: Characters of benchmark text in one automaton, which needs some 400 times as much memory in each
#: worker. A larger benchmark is searched for in several passes.
BLOCK_CHARS = 1_000_000
OUTPUT = "benchmark"
OUTPUT_TYPE = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, stop: bigint>>>"
_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

#: Words are runs of digits, letters and non-ASCII characters; only A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Maps each window, as spaced words, to its length in words and the items that hold it."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            passage = found[i:i + window]
            owners.setdefault(f" {b' '.join(passage).decode('latin-1')} ", (len(passage), set()))[1].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for passage, (length, held_by) in owners.items():
        automaton.add_word(passage, (length, sorted(held_by)))
    automaton.make_automaton()
    return automaton


def search(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, the merged runs of hit words (first, last + 1) and the items found."""
    found = words(text)
    if automaton is None or not found:
        return len(found), [], set()
    spaced = f" {b' '.join(found).decode('latin-1')} "
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    seen = word = 0
    hits = []
    for end, (length, held_by) in automaton.iter(spaced):
        word += spaced.count(" ", seen, end)  # words that end before this place
        seen = end
        hits.append((word - length, word))
        items.update(held_by)
    for start, stop in sorted(hits):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    return len(found), runs, items


def _merge(old: dict | None, n_words: int, runs: list[tuple[int, int]], items: set[str], text: str | None) -> dict:
    """The result of one pass joined with that of the passes before."""
    spans = []
    if runs:
        places = [m.span() for m in _WORD.finditer(text.encode().translate(_FOLD))]
        spans = [(places[start][0], places[stop - 1][1]) for start, stop in runs]
    if old and old["spans"]:
        spans = sorted(spans + [(s["start"], s["stop"]) for s in old["spans"]])
        items = items | set(old["items"])
    merged: list[list[int]] = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(stop, merged[-1][1])
        else:
            merged.append([start, stop])
    raw = text.encode().translate(_FOLD) if merged else b""
    n_hit = sum(len(raw[start:stop].split()) for start, stop in merged)
    return {"n_words": n_words, "n_hit": n_hit, "items": sorted(items),
            "spans": [{"start": start, "stop": stop} for start, stop in merged]}


def _scan(items: Broadcast, window: int) -> Callable:
    def start() -> Callable[[pa.RecordBatch], list[dict]]:
        automaton = _automaton(items.value, window)

        def results(batch: pa.RecordBatch) -> list[dict]:
            texts = batch.column(batch.schema.names.index("text"))
            before = batch.column(batch.schema.names.index(OUTPUT)) if OUTPUT in batch.schema.names else None
            return [_merge(before[i].as_py() if before else None, *search(text := texts[i].as_py(), automaton), text)
                    for i in range(len(texts))]

        return results

    return start


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[tuple[str, str], ...]]:
    """The benchmark in parts of bounded size, read one after another."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").filter(
            F.col("text").isNotNull()).toLocalIterator():
        if block and size + len(row.text) > limit:
            yield tuple(block)
            block, size = [], 0
        block.append((row.item_id if row.item_id is not None else "", row.text))
        size += len(row.text)
    yield tuple(block)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_text: bool = True,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` plus a struct ``benchmark``: n_words, n_hit, the items found and the spans hit.

    A document word is hit if it lies in an occurrence of any window; spans give the
    UTF-8 byte range of each run of hit words in the original text. Items of fewer than ten words
    are one window, items without words match nothing, and a null item_id counts as
    an empty one. A null text has no words. Repeated rows each get their result,
    an existing column ``benchmark`` is replaced, and an empty table gives no rows.
    """
    docs = with_outputs(docs, [OUTPUT])
    context = docs.sparkSession.sparkContext
    blocks = _blocks(benchmark, block_chars)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        docs = add_results(docs, OUTPUT, OUTPUT_TYPE, _ARROW_TYPE, _scan(context.broadcast(block), window),
                           drop=() if keep_text or following else ("text",))
        if following:  # written out, so that no worker holds two automata
            docs = materialize(docs, "benchmark-pass")
        block = following
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window."""
    return find_benchmark(docs, benchmark).filter(F.col(f"{OUTPUT}.n_hit") == 0).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() != OUTPUT])
