"""Fill-in-the-middle texts: the plain version's output, and the original text back."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from martwright.llm import infilling


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in infilling.MARKERS) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_equal_a_plain_version_and_come_back(spark, monkeypatch):
    monkeypatch.setattr(infilling, "SLICE_BYTES", 500)
    texts = ["", None, "a", "é", "𝒳y\n", "a <P> b", "<", "<P", "S>", "long " * 3000] + ["tëxt 𝒳 " * (i % 9) + str(i) for i in range(400)]
    rows = [(i, t, "kept", i, "old") for i, t in enumerate(texts)] + [(12, texts[12], None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, columns string, row int, output string")
    made = infilling.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "columns", "row", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_other_markers_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(30)], "doc_id long, text string")
    markers = ("[pre]", "[suf]", "[mid]")
    made = infilling.fill_in_middle(docs, rearranged=100, suffix_first=50, markers=markers)
    assert made.filter(infilling.restore(F.col("output"), F.col("form"), markers) == F.col("text")).count() == 30
    assert made.filter("contains(output, '[mid]')").count() == 30
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        infilling.fill_in_middle(docs, markers=("<a>", "<b>", "x<"))
