"""All pairs of documents whose sets of five-word shingles overlap by 80 % or more.

Chosen-path join: every text samples a few of its shingles, and texts that sample the
same one meet in a bucket. Two similar texts sample alike, as the choice depends on
the shingle and the size of the set only. Buckets that are too large are split again and
again by further sampled shingles, as long as that makes them smaller. Independent runs
are repeated until a pair at the threshold is found with the wanted probability.

In a bucket, texts first compare sketches: the smallest hashes of their shingles. Only texts
that look alike there send their whole sets, which are compared by exact Jaccard similarity.
Copies of one text are compared once and counted by their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.components import join_groups
from martwright.llm.tables import mark_partners, materialize

SHINGLE = 5
SIMILARITY = 0.8
#: Share of the pairs exactly at the threshold that the runs together find; more similar pairs are found more surely.
RECALL = 0.9995
#: Texts compared with each other in one go. Larger buckets are split, and what remains large is compared in tiles.
BUCKET = 1000
#: Shingles of a text sampled for each further split, so that 95 % of the pairs in a bucket stay together.
SPLIT = 3
#: Hashes in a sketch. Of two texts at the threshold, 38 are expected in common.
SKETCH = 48
#: Share of the sketch that texts worth a full comparison have in common. A pair at 0.8 falls below it once in 20,000.
ALIKE = 0.55

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _B
    values = (values ^ (values >> np.uint64(29))) * _A
    return values ^ (values >> np.uint64(32))


class _WordHashes(dict):
    """64-bit hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of five consecutive words; a shorter text is one shingle."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        mixed = mixed * _A + each[i:i + n]
    return np.unique(_mix(mixed))


def runs_for(recall: float) -> int:
    """Runs needed to find a pair at the threshold with this probability: each one misses it with 1 / e."""
    return math.ceil(-math.log(1 - recall))


def sampled_buckets(tokens: np.ndarray, similarity: float, runs: int) -> np.ndarray:
    """The buckets a set enters."""
    if not len(tokens):
        return np.zeros(0, np.int64)
    rate = min(1.0, 1 / (similarity * len(tokens)))
    seeds = _mix(np.arange(1, runs + 1, dtype=np.uint64))
    draws = _mix(tokens[None, :] ^ seeds[:, None])
    run, token = np.nonzero(draws <= np.uint64(int(rate * (2 ** 64 - 2049))))
    return np.unique(_mix(tokens[token] + seeds[run])).view(np.int64)


def _short(tokens: np.ndarray) -> np.ndarray:
    """Shingles shortened to 32 bits: enough to compare two texts."""
    return np.unique((tokens >> np.uint64(32)).astype(np.uint32)).view(np.int32)


def _sample(similarity: float, runs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            doc_id, version, texts = (batch.column(batch.schema.names.index(c)) for c in ("doc_id", "version", "text"))
            sets = [shingles(t.as_py(), hashes) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [doc_id, version, pa.array([sampled_buckets(s, similarity, runs) for s in sets], pa.list_(pa.int64())),
                 pa.array([_short(s)[:SKETCH] for s in sets], pa.list_(pa.int32()))], ["doc_id", "version", "buckets", "sketch"])

    return run


def _shared(rows: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted arrays have in common."""
    n = len(rows)
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    _, column, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    several = count > 1
    number = np.cumsum(several) - 1
    keep = several[column]
    owner, column = owner[keep], number[column[keep]]
    total = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(256, 8_000_000 // n)
    for start in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, min(width, int(several.sum()) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def compare_bucket(bucket: int, block: np.ndarray, tokens: list[np.ndarray], buckets: list[np.ndarray],
                   copies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a bucket its new links and the first text it hangs together with.

    A pair that meets in several buckets counts in the smallest of them only. If the
    texts belong to two blocks, those of one block are compared elsewhere.
    """
    sizes = np.array([len(t) for t in tokens], np.float32)
    common = _shared(tokens)
    linked = common >= np.float32(similarity) * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if (block != block[0]).any():
        linked &= block[:, None] != block[None, :]
    label = np.arange(len(tokens))
    if not linked.any():
        return np.zeros(len(tokens), np.int64), label
    while True:
        found = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        if (found == label).all():
            break
        label = found
    earlier = [b[b < bucket] for b in buckets]
    fresh = linked & (_shared(earlier) == 0) if sum(map(len, earlier)) else linked
    return fresh @ copies, label


def _groups(batches: Iterator[pa.RecordBatch], numbers: tuple[str, ...], lists: tuple[str, ...]) -> Iterator[list[dict]]:
    """The rows of each tile that holds at least two; they arrive sorted by bucket and tile."""
    rows: list[dict] = []
    for batch in batches:
        columns = {c: batch.column(i) for i, c in enumerate(batch.schema.names)}
        for i in range(batch.num_rows):
            row = {c: columns[c][i].as_py() for c in ("bucket", "tile", "block", "version", *numbers)}
            row |= {c: columns[c][i].values.to_numpy() for c in ("buckets", *lists)}
            if rows and (row["bucket"], row["tile"]) != (rows[0]["bucket"], rows[0]["tile"]):
                if len(rows) > 1:
                    yield rows
                rows = []
            rows.append(row)
    if len(rows) > 1:
        yield rows


def alike(bucket: int, block: np.ndarray, sketches: list[np.ndarray], buckets: list[np.ndarray]) -> np.ndarray:
    """Which texts of a bucket look like another one that they meet in no smaller bucket."""
    sizes = np.array([len(s) for s in sketches], np.float32)
    close = _shared(sketches) >= np.float32(ALIKE) * np.maximum(sizes[:, None], sizes[None, :])
    np.fill_diagonal(close, False)
    if (block != block[0]).any():
        close &= block[:, None] != block[None, :]
    earlier = [b[b < bucket] for b in buckets]
    if close.any() and sum(map(len, earlier)):
        close &= _shared(earlier) == 0
    return close.any(axis=1)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places where a text has to be compared in full."""
    for rows in _groups(batches, (), ("sketch",)):
        found = alike(rows[0]["bucket"], np.array([r["block"] for r in rows]), [r["sketch"] for r in rows],
                      [r["buckets"] for r in rows])
        kept = [rows[i] for i in np.flatnonzero(found)]
        if kept:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["version"] for r in kept], pa.binary()), pa.array([r["bucket"] for r in kept], pa.int64()),
                 *(pa.array([r[c] for r in kept], pa.int32()) for c in ("tile", "block"))],
                ["version", "bucket", "tile", "block"])


def _compare(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ("copies",), ("tokens",)):
            links, label = compare_bucket(
                rows[0]["bucket"], np.array([r["block"] for r in rows]), [r["tokens"] for r in rows],
                [r["buckets"] for r in rows], np.array([r["copies"] for r in rows], np.int64), similarity)
            kept = np.flatnonzero(np.bincount(label, minlength=len(rows))[label] > 1)
            versions = [r["version"] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([versions[i] for i in kept], pa.binary()), pa.array([versions[label[i]] for i in kept], pa.binary()),
                 pa.array(links[kept], pa.int64())], ["version", "first", "links"])

    return run


def _add_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its shingles."""
    hashes = _WordHashes()
    for batch in batches:
        at = batch.schema.names.index("text")
        tokens = [_short(shingles(t.as_py(), hashes)) for t in batch.column(at)]
        yield batch.set_column(at, "tokens", pa.array(tokens, pa.list_(pa.int32())))


def _with_partner(rows: DataFrame, key: str, partners: DataFrame) -> DataFrame:
    """``rows`` joined with ``partners``, of which the rows without a partner move nowhere."""
    marked = mark_partners(rows, [F.col(key)], partners, [F.col(key)])
    return marked.filter("partner").select("row.*").join(partners, key)


def _buckets(texts: DataFrame, similarity: float, bucket_size: int) -> DataFrame:
    """Rows (version, bucket, texts in it) of all buckets that hold at least two texts.

    A bucket above ``bucket_size`` is split by shingles sampled from the sketches of its
    texts, and its parts again if need be. If a part keeps more than half of the texts, they are
    so similar that splitting does not pay, and the bucket stays whole.
    """
    def shared(paths: DataFrame) -> DataFrame:
        sizes = materialize(paths.groupBy("bucket").agg(F.count("*").alias("held")).filter("held > 1"), "bucket-sizes")
        return materialize(_with_partner(paths, "bucket", sizes), "buckets")

    columns = ["version", "bucket", "held"]
    found = shared(texts.select("version", F.explode("buckets").alias("bucket")))
    final = found.filter(F.col("held") <= bucket_size).select(columns)
    large = found.filter(F.col("held") > bucket_size).select(columns)
    while not large.isEmpty():
        share = F.lit(SPLIT * 2 ** 20) / (F.lit(similarity) * F.size("sketch"))
        sampled = F.filter("sketch", lambda t: F.pmod(F.xxhash64(F.col("bucket"), t), F.lit(2 ** 20)) < share)
        parts = shared(_with_partner(texts.select("version", "sketch"), "version", large).select(
            "version", F.col("bucket").alias("whole"), F.col("held").alias("whole_held"), F.explode(sampled).alias("token")).select(
            "version", "whole", "whole_held", F.xxhash64("token", "whole").alias("bucket")))
        kept = materialize(parts.filter(F.col("held") * 2 > F.col("whole_held")).select("whole").distinct(), "whole-buckets")
        parts = parts.join(kept, "whole", "left_anti")
        final = final.unionByName(large.join(kept, F.col("bucket") == F.col("whole"), "left_semi")).unionByName(
            parts.filter(F.col("held") <= bucket_size).select(columns))
        large = parts.filter(F.col("held") > bucket_size).select(columns)
    return final


def _by_tile(places: DataFrame) -> DataFrame:
    return places.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", "version")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    bucket_size: int = BUCKET) -> DataFrame:
    """One row per document: doc_id, version, class_id, class_version and n_links.

    ``n_links`` counts the other documents at least as similar as ``similarity``, copies
    included. ``class_id`` is the smallest doc_id among all documents reached through
    such links. ``version`` is the MD5 of the text, and ``class_version`` the smallest
    one of the class, which tells classes without doc_id apart. Words are separated by ASCII white
    space and compared as written. Null and empty texts are copies of each other;
    repeated rows count as documents; rows without doc_id take part, and a class of only
    such rows has no class_id. Other columns are ignored, an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.md5(text.cast("binary"))).alias("version"), text.alias("text"))
    members = materialize(rows.mapInArrow(
        _sample(similarity, runs_for(recall)), "doc_id long, version binary, buckets array<long>, sketch array<int>"), "sampled")
    texts = materialize(members.groupBy("version").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("holder"), F.any_value("buckets").alias("buckets"),
        F.any_value("sketch").alias("sketch")), "distinct-texts")

    # Large buckets are compared in tiles: each block of texts with itself and with every other block.
    blocks = F.ceil(F.col("held") / bucket_size).cast("int")
    block = F.pmod(F.xxhash64("version"), blocks).cast("int")
    place = F.struct("bucket", blocks.alias("blocks"), block.alias("block"))
    places = materialize(_buckets(texts, similarity, bucket_size).groupBy("version").agg(
        F.collect_list(place).alias("places")), "places")
    met = materialize(_with_partner(texts.drop("buckets"), "version", places).withColumn(
        "buckets", F.sort_array("places.bucket")), "texts-that-meet")
    tile = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    tiles = met.select("version", "sketch", "buckets", F.inline("places")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", tile.alias("tile"), "block", "version", "sketch", "buckets")
    chosen = materialize(_by_tile(tiles).mapInArrow(
        _choose, "version binary, bucket long, tile int, block int"), "places-to-compare")

    wanted = materialize(_with_partner(met.select("version", "copies", "holder", "buckets"), "version", chosen.groupBy("version").agg(
        F.collect_list(F.struct("bucket", "tile", "block")).alias("places"))), "texts-to-compare")
    named = mark_partners(rows, [F.col("version"), F.col("doc_id")], wanted, [F.col("version"), F.col("holder")])
    with_text = named.filter("partner").select("row.*").join(wanted, "version").filter(
        F.col("doc_id").eqNullSafe(F.col("holder"))).dropDuplicates(["version"])
    tokens = with_text.select("version", "copies", "buckets", "places", "text").mapInArrow(
        _add_tokens, "version binary, copies long, buckets array<long>, "
                     "places array<struct<bucket: long, tile: int, block: int>>, tokens array<int>")
    compared = materialize(_by_tile(tokens.select("version", "copies", "tokens", "buckets", F.inline("places"))).mapInArrow(
        _compare(similarity), "version binary, first binary, links long"), "links")

    ends = compared.select(F.col("first").alias("group"), F.col("version").alias("member"))
    labels = join_groups(materialize(ends.distinct(), "linked-texts"))
    links = compared.groupBy("version").agg(F.sum("links").alias("links"))
    known = texts.select("version", "copies", "holder").join(links, "version", "left").join(
        labels.withColumnRenamed("member", "version"), "version", "left").withColumn("label", F.coalesce("label", "version"))
    known = materialize(known, "labelled-texts")
    classes = materialize(known.groupBy("label").agg(F.min("holder").alias("class_id")), "classes")
    known = materialize(known.join(classes, "label").select(
        "version", "class_id", F.col("label").alias("class_version"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "text-classes")
    return members.select("doc_id", "version").join(known, "version").select(
        "doc_id", "version", "class_id", "class_version", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each class, whole; one row if several are equal in it."""
    found = materialize(near_duplicates(docs), "classes-of-documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")

    def row_key(doc_id: Column, version: Column) -> Column:
        return F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("none")).cast("binary"), version)).alias("key")

    def version(text: Column) -> Column:
        return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))

    classes = materialize(found.groupBy("class_version").agg(
        F.count("*").alias("held"), F.min(order).alias("first")), "kept-documents")
    first = classes.select(row_key(F.col("first.doc_id"), F.col("first.version")))
    several = _with_partner(found, "class_version", classes.filter("held > 1").select("class_version")).select(
        row_key(F.col("doc_id"), F.col("version")))
    # A document alone in its class stays without being moved; the others meet the one that is kept.
    marked = mark_partners(docs, [row_key(F.col("doc_id"), version(F.col("text")))], several, [F.col("key")])
    doubtful = marked.filter("partner").select("row", row_key(F.col("row.doc_id"), version(F.col("row.text"))))
    return marked.filter("NOT partner").select("row.*").unionByName(
        doubtful.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))
