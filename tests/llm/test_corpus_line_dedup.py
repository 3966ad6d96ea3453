"""Repeated passages of lines against a plain loop over the documents."""

from __future__ import annotations

import random

import pytest

from martwright.llm import tables
from martwright.llm.line_dedup import remove_repeated_lines


def _brute(rows):
    seen, results = {}, {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        cut = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if any(line.strip() for line in window) and seen.setdefault(window, (doc_id, i)) != (doc_id, i):
                cut |= {i, i + 1, i + 2}
        results[doc_id] = ("\n".join(x for i, x in enumerate(lines) if i not in cut), len(cut))
    return results


@pytest.mark.parametrize("words", [tables.MAP_WORDS, 1])
def test_against_a_plain_loop(spark, monkeypatch, words):
    """With a map of one word nearly every key seems to have a partner, and only the joins tell."""
    monkeypatch.setattr(tables, "MAP_WORDS", words)
    draw = random.Random(3)
    rows = [(i, "\n".join(draw.choice(["a", "b", "", "c c", "é"]) for _ in range(draw.randint(1, 9)))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()} == _brute(rows)


def test_odd_rows(spark):
    text = "one\ntwo\nthree\nfour"
    rows = [(1, text, 7), (1, text, 7), (2, f"x\n{text}\ny", 7), (3, None, 7), (4, "", 7), (None, "p\nq\nr", 7),
            (9, "p\nq\nr", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    found = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(docs).collect() if r.text is not None)
    assert found == [(0, "p\nq\nr", 3, 0), (1, text, 4, 0), (1, text, 4, 0), (2, "x\ny", 6, 4), (4, "", 1, 0), (9, "", 3, 3)]
    assert remove_repeated_lines(docs).filter("text IS NULL").first().n_lines == 0
    assert remove_repeated_lines(docs.limit(0)).count() == 0
    other = docs.selectExpr("doc_id", "'a' AS starts", "5 AS cut_id", "text", "6 AS cut_version", "7 AS line", "8 AS same")
    extended = remove_repeated_lines(other)
    assert extended.columns == [*other.columns, "n_lines", "n_removed"]
    assert {(r.starts, r.cut_id, r.cut_version, r.line, r.same) for r in extended.collect()} == {("a", 5, 6, 7, 8)}
