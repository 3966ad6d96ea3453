"""Shards of near-equal bytes that never split a group of equal texts.

Longest-processing-time scheduling: the largest group goes first, each one to the
shard with the least load. Groups above a 16,384th of all bytes are scheduled one
by one (there cannot be more than 16,384 of those); smaller groups travel in
16,384 bundles chosen by the hash of their text. So the heap sees at most 32,768
units however large the corpus is, and shards differ by about one bundle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.tables import fingerprint, materialize

BUNDLES = 16_384
#: Rows of one shard that are numbered together.
ROWS_PER_RUN = 100_000


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Give each (unit, size) to the least-loaded shard, largest first; returns (unit, shard)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((unit, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, bundles: int = BUNDLES) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot (gapless from 0 in a shard).

    ``size`` is the UTF-8 length of the text plus 1. A null text counts as an empty
    one and shares its group. Repeated rows are separate documents with slots of
    their own. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), fingerprint(text).alias("same")), "shard-rows")

    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total, count = groups.agg(F.sum("bytes"), F.sum("n")).first()
    large = groups.filter(F.col("bytes") >= F.lit((total or 0) / bundles)).select("same", "bytes")
    large = materialize(large.withColumn("unit", F.lit(bundles) + F.row_number().over(
        Window.orderBy(F.desc("bytes"), "same"))), "shard-large-groups")
    bundle = F.pmod(F.col("same.a"), F.lit(bundles)).cast("int")

    def with_unit(df: DataFrame) -> DataFrame:
        own = F.broadcast(large.select("same", "unit"))
        return df.join(own, "same", "left").withColumn("unit", F.coalesce("unit", bundle))

    units = with_unit(rows).groupBy("unit").agg(F.sum("size").alias("bytes")).collect()
    placed = spark.createDataFrame(schedule([(u.unit, u.bytes) for u in units], shards), "unit int, shard int")

    runs = 1 + (count or 0) // ROWS_PER_RUN
    rows = with_unit(rows).join(F.broadcast(placed), "unit").withColumn(
        "run", F.pmod(F.xxhash64("doc_id", "same", "unit"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "same"))
    return rows.withColumn("number", number).join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
