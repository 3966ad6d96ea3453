"""Repeated strings against counting every string, on texts full of copies and periods."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from martwright.llm import repeats

L = repeats.LENGTH


def _brute(texts):
    strings = Counter(t[i:i + L] for t in texts for i in range(len(t) - L + 1))
    kept = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - L + 1):
            if strings[t[i:i + L]] > 1:
                gone[i:i + L] = b"\x01" * L
        kept.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return kept


def _corpus(seed):
    draw = random.Random(seed)
    words = ["ab", "é", "the", "x", "long", "\0", "zz"]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    shared = [prose(200), prose(140), "of " * 400, prose(170)]
    texts = [prose(draw.randint(0, 150)) + draw.choice([*shared, ""]) + prose(draw.randint(0, 150)) for _ in range(40)]
    texts += [texts[3], texts[3], "a" * 399, "b" * 400, "c" * 401, "d" * 1500, shared[0][5:500], "", None]
    return texts + [t[:600] + "!" + t[600:] for t in texts[:8]]


@pytest.mark.parametrize("anchor_limit", [repeats.ANCHOR_LIMIT, 2])
def test_against_counting_all_strings(spark, monkeypatch, anchor_limit):
    texts = _corpus(11)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, repeats int")
    found = {r.doc_id: r.repeats for r in repeats.find_repeats(docs, anchor_limit=anchor_limit).collect()}
    expected = _brute([(t or "").encode() for t in texts])
    assert [bytes(found[i].kept) for i in range(len(texts))] == expected
    for i, kept in enumerate(expected):
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert found[i].n_bytes - sum(s.stop - s.start for s in found[i].spans) == len(kept)


def test_long_texts_are_marked_in_pieces(monkeypatch):
    raw = _corpus(5)[0].encode() * 9
    whole = set(repeats.anchors(raw)[0].tolist())
    monkeypatch.setattr(repeats, "PIECE", 500)
    assert set(repeats.anchors(raw)[0].tolist()) == whole


def test_empty_table(spark):
    assert repeats.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
