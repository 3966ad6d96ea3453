"""Near-duplicate classes and link counts against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martwright.llm import tables
from martwright.llm.similarity_join import (
    RECALL,
    SIMILARITY,
    alike,
    keep_one_of_each,
    near_duplicates,
    runs_for,
    sampled_buckets,
)


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(rows):
    sets = {i: _shingles(t) for i, t in rows}
    texts = {i: t or "" for i, t in rows}

    def linked(a, b):
        x, y = sets[a], sets[b]
        return texts[a] == texts[b] or bool(x | y) and len(x & y) >= 0.8 * len(x | y)

    links = {a: [b for b in sets if b != a and linked(a, b)] for a in sets}
    classes = {}
    for start in sorted(sets):
        todo = [start] if start not in classes else []
        while todo:
            if (a := todo.pop()) not in classes:
                classes[a] = start
                todo += links[a]
    return {i: (classes[i], len(links[i])) for i in sets}


def _corpus(seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=25)
    rows = []
    for base in range(12):
        text = draw.choices(words, k=draw.randint(30, 120)) + passage * (base % 2)
        for _ in range(draw.randint(1, 12)):
            copy = list(text)
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows + [(900, None), (901, ""), (902, "one two"), (903, "one two"), (904, "one")]


@pytest.mark.parametrize("bucket_size", [1000, 4])
def test_against_all_pairs(spark, bucket_size):
    rows = _corpus(7)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, version string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, recall=0.9999999, bucket_size=bucket_size).collect()}
    assert found == _brute(rows)


@pytest.mark.parametrize("words", [tables.MAP_WORDS, 1])
def test_one_of_each_class_stays(spark, monkeypatch, words):
    monkeypatch.setattr(tables, "MAP_WORDS", words)
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, "a"), (1, text + " end", "b"), (1, text + " end", "b"), (7, "something else", "c"), (None, "lone text", "d"), (None, "other text", "g"),
            (8, None, "e"), (9, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    assert sorted((r.doc_id or 0, r.class_id) for r in keep_one_of_each(docs).collect()) == [(0, "d"), (0, "g"), (1, "b"), (7, "c"), (8, "e")]
    assert keep_one_of_each(docs.limit(0)).count() == 0
    extended = docs.selectExpr("*", "1 AS _row", "2 AS doc")
    assert {(r._row, r.doc) for r in keep_one_of_each(extended).collect()} == {(1, 2)}


def test_pairs_at_the_threshold_meet():
    """A text and its first four fifths are the hardest pair: few shingles in common for their similarity."""
    draw, pairs = np.random.default_rng(3), 20_000
    missed = unlike = 0
    for _ in range(pairs):
        tokens = draw.integers(0, 2 ** 64, 100, np.uint64)
        first, other = (sampled_buckets(np.sort(t), SIMILARITY, runs_for(RECALL)) for t in (tokens, tokens[:80]))
        missed += not set(first.tolist()) & set(other.tolist())
        sketches = [np.sort(t >> np.uint64(32)).astype(np.uint32).view(np.int32)[:48] for t in (tokens, tokens[:80])]
        unlike += not alike(1, np.zeros(2), sketches, [np.array([1])] * 2).all()
    assert missed <= 0.001 * pairs
    assert unlike <= 0.0005 * pairs


def test_pairs_at_the_threshold_survive_splits(spark):
    """All texts share a passage, so its buckets hold every text and are split; the pairs are made up to be at 0.8."""
    draw, pairs = random.Random(11), 1500
    passage = [f"p{i}" for i in range(24)]
    rows = []
    for pair in range(pairs):
        text = passage + [f"w{draw.randrange(10 ** 9)}" for _ in range(80)]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(text[:84]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bucket_size=100).collect()
    assert len(found) == 2 * pairs and all(r.class_id == r.doc_id // 2 * 2 for r in found if r.doc_id % 2 == 0)
    assert sum(r.n_links == 1 and r.class_id == r.doc_id - 1 for r in found if r.doc_id % 2) >= 0.999 * pairs
