"""Archives: round trip of payloads, references between equal pages, reading a selection."""

from __future__ import annotations

import base64
import hashlib

from martwright.llm import archive

SCHEMA = "page_id long, url string, html string, payload string"


def _write(spark, tmp_path, rows, **options):
    path = f"file://{tmp_path}/archive"
    archive.write_archive(spark.createDataFrame(rows, SCHEMA), path, **options)
    return archive.index_archive(spark, path)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_payloads_survive_the_round_trip(spark, tmp_path):
    texts = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "", None, "x" * 300_000, "<p>same</p>", "<p>same</p>"]
    index = _write(spark, tmp_path, [(i, f"http://a.example/{i} b\n", t, "extra") for i, t in enumerate(texts)])
    records = {r.page_id: r for r in index.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        0: ("response", None), 1: ("revisit", 2), 2: ("response", None), 3: ("response", None),
        4: ("revisit", 5), 5: ("response", None)}
    assert all(records[i].payload_digest == _digest(t) for i, t in enumerate(texts))
    read = {r.page_id: bytes(r.payload) for r in archive.read_payloads(index).collect()}
    assert read == {i: (texts[i] or "").encode() for i in (0, 2, 3, 5)}
    chosen = archive.read_payloads(index.filter("page_id = 3")).collect()
    assert [len(r.payload) for r in chosen] == [300_000]


def test_small_payloads_can_be_stored_again(spark, tmp_path):
    index = _write(spark, tmp_path, [(1, "u", "ab", ""), (2, "u", "ab", "")], min_revisit_bytes=3)
    assert {r.record_type for r in index.collect()} == {"response"}


def test_missing_ids_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = [(None, None, "a", ""), (None, None, "a", ""), (7, "u", "b", ""), (7, "u", "b", ""), (None, "u", "b", "")]
    found = sorted((str(r.page_id), r.record_type, r.refers_to or 0) for r in _write(spark, tmp_path, rows).collect())
    assert found == [("7", "response", 0), ("7", "response", 0), ("None", "response", 0), ("None", "response", 0),
                     ("None", "revisit", 7)]
    assert _write(spark, tmp_path / "none", []).count() == 0
