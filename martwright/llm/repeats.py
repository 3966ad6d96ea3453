"""Removal of long byte strings that occur more than once in a corpus.

Every string of 400 bytes that also starts somewhere else is found exactly:

1. Each text marks anchors: the 256-byte strings with the smallest hash among the 145
   that a 400-byte string holds. Equal strings have equal anchors, so a string with an
   anchor that occurs once is unique and needs no further look.
2. The text around each repeated anchor goes to the shard of that anchor, which sorts
   the suffixes of all of them and reads repeated strings off neighbouring suffixes
   with a common prefix of 400 bytes.
3. An anchor that occurs very often is spread over several shards. Each of those also
   hands on the strings it has found once, and the shards' sorted lists are matched by
   binary search.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.suffixes import common_prefixes, suffix_array
from martwright.llm.tables import add_results, materialize, with_outputs

LENGTH = 400
GRAM = 256
#: Bytes of text whose suffixes are sorted together.
SHARD_BYTES = 3_000_000
#: Occurrences of one anchor that meet in one shard.
ANCHOR_LIMIT = 5000
#: Strings looked at in one go, for texts of any length.
PIECE = 1 << 21
OUTPUT = "repeats"
OUTPUT_TYPE = "struct<n_bytes: bigint, spans: array<struct<start: bigint, stop: bigint>>, kept: binary, kept_sha256: string>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_ARROW_TYPE = pa.struct([("n_bytes", pa.int64()), ("spans", _SPANS), ("kept", pa.binary()), ("kept_sha256", pa.string())])
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 24) - 1)


def _packed(raw: bytes) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    return np.ndarray((len(raw) - 7,), ">u8", raw, strides=(1,)).astype(np.uint64)


def anchors(raw: bytes, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """Runs of string starts with the same anchor: columns hash, first start, last start, first and last anchor place.

    ``gram`` is a power of two from 8 on.
    """
    found = []
    width = length - gram + 1
    for piece in range(0, len(raw) - length + 1, PIECE):
        hashes = _packed(raw[piece:piece + PIECE + length - 1])
        size = 8
        while size < gram:
            hashes = (hashes[:-size] * _A) ^ (hashes[size:] * _B)
            hashes ^= hashes >> np.uint64(31)
            size *= 2
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & _PLACE).astype(np.int64)
        own = hashes[place].view(np.int64)
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        last = np.append(first[1:] - 1, len(own) - 1)
        found.append(np.stack([own[first], first + piece, last + piece, place[first] + piece, place[last] + piece]))
    return np.hstack(found) if found else np.zeros((5, 0), np.int64)


def repeated_starts(texts: list[bytes], length: int = LENGTH,
                    name_all: bool = False) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """For each text which of its strings start elsewhere too; with ``name_all`` also a place (text, start) of every string."""
    count: dict[bytes, int] = defaultdict(int)
    for text in texts:
        count[text] += 1
    distinct = list(count)
    # No byte of UTF-8 text is 255, so the padding makes every suffix different.
    raw = b"".join(distinct) + b"\xff" * 8
    order = suffix_array(_packed(raw)[:-1], known=8, end_last=True)
    data = np.frombuffer(raw, np.uint8)[:len(order)]
    string = np.cumsum(common_prefixes(data, order, length) < length)  # equal strings share a number
    sizes = np.array([len(text) for text in distinct])
    ends = np.cumsum(sizes)
    valid = np.ones(len(order), bool)
    for end in ends:
        valid[end - length + 1:end] = False
    copies = np.repeat([count[text] for text in distinct], sizes)
    weight = np.where(valid, copies, 0)[order]
    found = np.zeros(len(order), bool)
    found[order] = np.bincount(string, weight)[string] > 1
    found &= valid
    by_text = {text: found[end - size:end - length + 1] for text, size, end in zip(distinct, sizes, ends, strict=True)}
    if not name_all:
        return [by_text[text] for text in texts], []
    place = order[valid[order]]
    _, one = np.unique(string[valid[order]], return_index=True)
    owner = np.searchsorted(ends, place[one], "right")
    number = {text: i for i, text in reversed(list(enumerate(texts)))}
    holders = np.array([number[text] for text in distinct])[owner]
    starts = place[one] - (ends - sizes)[owner]
    return [by_text[text] for text in texts], list(zip(holders.tolist(), starts.tolist(), strict=True))


def runs_of(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_id, version, texts = (batch.column(batch.schema.names.index(c)) for c in ("doc_id", "version", "text"))
        found = []
        for text in texts:
            own, _, _, place, last_place = anchors((text.as_py() or "").encode())
            found.append(np.repeat(own, 1 + (last_place > place)))  # a run of several places is a repeat by itself
        yield pa.RecordBatch.from_arrays([doc_id, version, pa.array(found, pa.list_(pa.int64()))],
                                         ["doc_id", "version", "anchors"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor."""
    schema = pa.schema([("anchor", pa.int64()), ("held", pa.int64()), ("version", pa.binary()), ("start", pa.int64()),
                        ("part", pa.binary())])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            raw = row["text"].encode()
            held = {r["anchor"]: r["held"] for r in row["repeated"]}
            for anchor, first, last, _, _ in anchors(raw).T.tolist():
                if anchor in held:
                    rows.append((anchor, held[anchor], row["version"], first, raw[first:last + LENGTH]))
            if len(rows) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans repeated inside a shard, and single strings of anchors that other shards hold too."""
    schema = pa.schema([("version", pa.binary()), ("start", pa.int64()), ("stop", pa.int64()), ("string", pa.binary())])

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        parts = [r[4] for r in rows]
        found, single = repeated_starts(parts, name_all=any(r[1] > 1 for r in rows))
        out = [(r[2], r[3] + a, r[3] + b + LENGTH - 1, None) for r, flags in zip(rows, found, strict=True) for a, b in runs_of(flags)]
        for i, start in single:
            if rows[i][1] > 1:  # a span of no length if the string is known to be repeated here
                stop = start if found[i][start] else start + LENGTH
                out.append((rows[i][2], rows[i][3] + start, rows[i][3] + stop,
                            xxhash.xxh128_digest(parts[i][start:start + LENGTH])))
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], f.type) for k, f in enumerate(schema)], schema=schema)

    rows: list[tuple] = []
    size = 0
    for batch in batches:
        columns = [batch.column(batch.schema.names.index(c)) for c in ("anchor", "shards", "version", "start", "part", "shard")]
        for i in range(batch.num_rows):
            row = tuple(c[i].as_py() for c in columns)
            if rows and size > SHARD_BYTES and (row[0], row[5]) != (rows[-1][0], rows[-1][5]):
                yield finish(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield finish(rows)


def _match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that several shards have handed on, looked up in the sorted list of a partition."""
    strings = list(batches)
    if not sum(batch.num_rows for batch in strings):
        return
    table = pa.Table.from_batches(strings)
    keys = np.array(table["string"].to_pylist(), "S16")
    ranked = np.sort(keys)
    times = np.searchsorted(ranked, keys, "right") - np.searchsorted(ranked, keys, "left")
    open_here = table["stop"].to_numpy() > table["start"].to_numpy()
    yield from table.select(["version", "start", "stop"]).filter(pa.array((times > 1) & open_here)).to_batches()


def _spans(docs: DataFrame, anchor_limit: int) -> DataFrame:
    """One row (version, spans) per text with repeated strings; ``docs`` has doc_id, version and text."""
    marked = materialize(docs.mapInArrow(_mark, "doc_id long, version binary, anchors array<long>"), "anchors")
    texts = materialize(marked.filter(F.size("anchors") > 0).groupBy("version").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("holder"), F.any_value("anchors").alias("anchors")), "long-texts")
    each = texts.select("version", F.explode("anchors").alias("anchor"))
    held = materialize(each.groupBy("anchor").agg(F.count("*").alias("held")).filter("held > 1"), "repeated-anchors")
    repeated = F.collect_set(F.struct("anchor", "held")).alias("repeated")
    wanted = materialize(each.join(held, "anchor").groupBy("version").agg(repeated).join(
        texts.select("version", "holder"), "version"), "texts-with-repeats")

    with_text = docs.join(wanted, "version").filter(F.col("doc_id").eqNullSafe(F.col("holder"))).dropDuplicates(["version"])
    parts = with_text.select("version", "text", "repeated").mapInArrow(
        _cut_out, "anchor long, held long, version binary, start long, part binary")
    shards = F.ceil(F.col("held") / anchor_limit).cast("int")
    parts = parts.withColumn("shards", shards).withColumn("shard", F.pmod(F.xxhash64("version"), "shards"))
    sorted_parts = parts.drop("held").repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    found = materialize(sorted_parts.mapInArrow(
        _sort_shard, "version binary, start long, stop long, string binary"), "repeated-strings")
    across = found.filter("string IS NOT NULL").repartition("string").mapInArrow(
        _match_shards, "version binary, start long, stop long")
    copies = texts.filter("copies > 1").select("version", F.lit(0).cast("long").alias("start"),
                                               F.lit(2 ** 62).alias("stop"))
    spans = found.filter("string IS NULL").select("version", "start", "stop").unionByName(across).unionByName(copies)
    return materialize(spans.groupBy("version").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans")


def cut(raw: bytes, spans: list[dict] | None) -> tuple[list[dict], bytes]:
    """The spans merged and clipped, and the bytes outside them."""
    merged: list[dict] = []
    kept, at = [], 0
    for span in sorted(spans or [], key=lambda s: s["start"]):
        stop = min(span["stop"], len(raw))
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(stop, merged[-1]["stop"])
        else:
            merged.append({"start": span["start"], "stop": stop})
    for span in merged:
        kept.append(raw[at:span["start"]])
        at = span["stop"]
    return merged, b"".join([*kept, raw[at:]])


def find_repeats(docs: DataFrame, keep_text: bool = True, anchor_limit: int = ANCHOR_LIMIT) -> DataFrame:
    """``docs`` plus a struct ``repeats``: n_bytes, the spans removed, the bytes kept and their SHA-256.

    A byte goes if any 400-byte string over it also starts at another place in the
    corpus, in the same text or another; every holder loses it, the first one too.
    Strings never reach across documents. A null text is empty, and repeated rows are
    copies of each other. An existing column ``repeats`` is replaced, others pass
    through, and an empty table gives no rows. Without ``keep_text`` neither the text
    nor the bytes kept are returned.
    """
    docs = with_outputs(docs, [OUTPUT])
    version = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    spans = _spans(docs.select("doc_id", version.alias("version"), "text"), anchor_limit).select(
        F.col("version").alias("repeats_version"), F.col("spans").alias(OUTPUT))
    marked = docs.join(spans, version == spans["repeats_version"], "left").drop(spans["repeats_version"])

    def start() -> Callable[[pa.RecordBatch], list[dict]]:
        def results(batch: pa.RecordBatch) -> list[dict]:
            texts, found = (batch.column(batch.schema.names.index(c)) for c in ("text", OUTPUT))
            rows = []
            for i in range(batch.num_rows):
                raw = (texts[i].as_py() or "").encode()
                merged, kept = cut(raw, found[i].as_py())
                rows.append({"n_bytes": len(raw), "spans": merged, "kept": kept if keep_text else None,
                             "kept_sha256": hashlib.sha256(kept).hexdigest()})
            return rows

        return results

    return add_results(marked, OUTPUT, OUTPUT_TYPE, _ARROW_TYPE, start, drop=() if keep_text else ("text",))
