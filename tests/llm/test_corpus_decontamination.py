"""Benchmark passages: against brute force, spans in the original, several passes."""

from __future__ import annotations

import re

from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _fold(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _brute(text, items, window):
    doc, hit, found = _fold(text), set(), set()
    for item, other in items:
        words = _fold(other)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            for j in range(len(doc) - len(part) + 1):
                if doc[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(item)
    return len(doc), len(hit), found


TEXT = st.lists(st.sampled_from(["a", "B", "b", "é", "É", "-", "\n", "7"]), max_size=25).map(" ".join)


@given(TEXT, st.lists(TEXT, max_size=4))
def test_search_against_brute_force(text, others):
    items = tuple((str(i), t) for i, t in enumerate(others))
    n_words, runs, found = d.search(text, d._automaton(items, 3))
    assert (n_words, sum(b - a for a, b in runs), found) == _brute(text, items, 3)


def test_documents_in_one_and_several_passes(spark):
    quote = "Which planet of the solar system has the most known moons today?"
    other = "Name three rivers that flow into the northern sea from the mainland."
    benchmark = spark.createDataFrame([(1, quote), (12, other), (3, None), (4, "—"), (5, "only short")],
                                      "item_id long, text string")
    rows = [(1, f"É. {quote.upper()} So. {other}", "b"), (2, "clean text", "b"), (3, None, "b"), (4, "", "b"),
            (5, "it is ONLY, short", "b"), (5, "it is ONLY, short", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, benchmark string")
    once = sorted(d.find_benchmark(docs, benchmark).collect())
    assert once == sorted(d.find_benchmark(docs, benchmark, block_chars=20).collect())
    found = {r.doc_id: r.benchmark for r in once}
    assert (found[1]["items"], found[1].n_hit, found[1].n_words) == (["1", "12", "4"][:2], 24, 26)
    assert [rows[0][1].encode()[s.start:s.stop].decode() for s in found[1].spans] == [quote.upper()[:-1], other[:-1]]
    assert [found[i].n_hit for i in (2, 3, 4, 5)] == [0, 0, 0, 2]
    assert sorted(r.doc_id for r in d.drop_contaminated(docs.drop("benchmark"), benchmark).collect()) == [2, 3, 4]
    assert d.find_benchmark(docs, benchmark.limit(0)).filter("benchmark.n_hit > 0").count() == 0
    assert d.find_benchmark(docs.limit(0), benchmark).count() == 0
