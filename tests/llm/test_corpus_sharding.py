"""Shards: near-equal bytes, equal texts together, gapless slots."""

from __future__ import annotations

import zlib
from collections import defaultdict

from martwright.llm import sharding


def test_schedule_takes_the_largest_first():
    assert sharding.schedule([(1, 3), (2, 9), (3, 6), (4, 3)], 2) == [(2, 0), (3, 1), (1, 1), (4, 0)]


def test_documents(spark):
    texts = [f"text {i % 900} " + "x" * (i % 97) for i in range(3000)] + [None, "", None] + ["hot"] * 500
    rows = [(i, t, 9) for i, t in enumerate(texts)] + [(None, "a", 9), (5, texts[5], 9)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, slot int"), 4).collect()
    assert len(found) == len(rows)
    slots, load, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    text_of = dict((i, t or "") for i, t, _ in rows)
    for r in found:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
        homes[text_of[r.doc_id]].add(r.shard)
        raw = text_of[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    assert all(len(h) == 1 for h in homes.values())
    assert max(load.values()) - min(load.values()) < 0.02 * sum(load.values())
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_slots_over_several_runs(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 10)
    docs = spark.range(200).selectExpr("id AS doc_id", "'same' AS text")
    assert sorted(r.slot for r in sharding.assign_shards(docs).collect()) == list(range(200))
