"""Packing: nothing lost, nothing overlaps, sequences well filled."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import packing


@given(st.lists(st.integers(0, 64), max_size=60))
def test_pieces_do_not_overlap_and_sequences_are_tight(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset, capacity = packing.best_fit(lengths, (64, 16, 32))
    held = defaultdict(list)
    for length, target, start in zip(lengths.tolist(), sequence.tolist(), offset.tolist(), strict=True):
        held[target].append((start, length))
    assert len(held) == len(capacity)
    for target, pieces in held.items():
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert capacity[target] == min(c for c in (16, 32, 64) if c >= at)


def test_sequences_are_nearly_full():
    lengths = np.random.default_rng(5).lognormal(6.5, 1, 20_000).astype(np.int64).clip(1, 8192)
    _, _, capacity = packing.best_fit(lengths, packing.CAPACITIES)
    assert lengths.sum() > 0.98 * capacity.sum()


def test_documents_are_cut_and_covered(spark):
    rows = [(1, "x" * 20_000, 5), (2, "é", 5), (3, None, 5), (2, "é", 5), (None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, capacity int")
    packed = packing.pack_documents(docs).collect()
    assert sorted((r.start, r.n_tokens) for r in packed if r.doc_id == 1) == [(0, 8192), (8192, 8192), (16384, 3617)]
    assert [r.n_tokens for r in packed if r.doc_id == 2] == [3, 3]
    assert sum(r.n_tokens for r in packed) == 20_001 + 3 + 3 + 1 + 1
    many = packing.pack_documents(docs, tokens_per_task=100).collect()
    assert sum(r.n_tokens for r in many) == 20_009 and len({(r.sequence, r.offset) for r in many}) == len(many)
    assert packing.pack_documents(docs.limit(0)).count() == 0
