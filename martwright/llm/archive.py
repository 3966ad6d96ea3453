"""Web archives (WARC 1.1): writing pages, indexing the records, reading them by byte range.

Spark's text writer lays the records down on any file system Spark can write, one file
per task. The index then holds file, offset, length, url and digest of each record,
and a reader fetches only the records asked for, in file order, with neighbouring
ranges joined into one read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.tables import materialize

#: Bytes read at once, and the gap between two records that is read over rather than skipped.
READ_BYTES = 8_000_000
GAP_BYTES = 64_000
INDEX_SCHEMA = ("file string, offset long, length long, page_id long, url string, record_type string, "
                "payload_digest string, refers_to long")
_INDEX_ARROW = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
    ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
_END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives state it: five hex digits make four letters."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to a new folder ``path``.

    Among pages with equal payloads of at least ``min_revisit_bytes`` the one with the
    largest page_id is stored and the others refer to it. Rows that repeat this page_id
    are all stored, and so are pages without a page_id whose payload no numbered page has. A null html is an empty payload, a null url or page_id
    leaves its header out, and other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", payload_digest(html.cast("binary")).alias("digest"),
                           F.octet_length(html).alias("size")).filter(F.col("size") >= min_revisit_bytes)
    # Only payloads that occur again: a small table, which Spark broadcasts if its written size allows.
    repeated = materialize(digests.groupBy("digest").agg(
        F.count("*").alias("n"), F.max("page_id").alias("stored_id")).filter("n > 1 AND stored_id IS NOT NULL").drop("n"),
        "repeated-payloads")

    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(_END))).otherwise("")

    page = pages.select("page_id", "url", html.alias("html"), payload_digest(html.cast("binary")).alias("digest"))
    page = page.join(repeated, "digest", "left")
    revisit = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=UTF-8{_END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    safe_url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                                          F.lit(">"))),
        header("WARC-Date", F.lit(captured)), header("WARC-Target-URI", safe_url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("stored_id").cast("string"), F.lit(">"))),
            header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(_END), block)
    page.select(record.alias("value")).write.option("lineSep", _END * 2).text(path)


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split(_END)[1:] if ": " in line)


def _page_number(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk each archive from record to record; payloads larger than the read window are skipped."""
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            system, path = pyarrow.fs.FileSystem.from_uri(uri)
            rows, at, window, start = [], 0, b"", 0
            with system.open_input_file(path) as archive:
                size = archive.size()
                while at < size:
                    want = 16_384
                    while (stop := window.find(b"\r\n\r\n", at - start) if start <= at < start + len(window) else -1) < 0:
                        want = max(want * 2, READ_BYTES // 8)
                        start, window = at, archive.read_at(min(want, size - at), at)
                        if b"\r\n\r\n" not in window and at + len(window) >= size:
                            raise ValueError(f"{uri}: no record at byte {at}")
                    found = _headers(window[at - start:stop])
                    length = stop + 4 + start - at + int(found["Content-Length"])
                    rows.append((uri, at, length, _page_number(found["WARC-Record-ID"]), found.get("WARC-Target-URI"),
                                 found["WARC-Type"], found["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 _page_number(found.get("WARC-Refers-To"))))
                    at += length + 4
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(_INDEX_ARROW.names, r, strict=True)) for r in rows], _INDEX_ARROW)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(_INDEX_ARROW.names, r, strict=True)) for r in rows], _INDEX_ARROW)


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """File, offset, length, page_id, url, type, digest and reference of each record under ``path``."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path")
    tasks = max(1, min(files.count(), 10_000))
    return materialize(files.repartition(tasks).mapInArrow(_read_index, INDEX_SCHEMA), "archive-index")


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The payloads of records that arrive in file order; neighbours share a read."""
    uri, archive = None, None

    def fetch(group: list[dict]) -> pa.RecordBatch:
        start, stop = group[0]["offset"], max(r["offset"] + r["length"] for r in group)
        data = archive.read_at(stop - start, start)
        payloads = []
        for row in group:
            record = data[row["offset"] - start:row["offset"] - start + row["length"]]
            payloads.append(record.split(b"\r\n\r\n", 2)[2])
        return pa.RecordBatch.from_arrays(
            [pa.array([r["page_id"] for r in group], pa.int64()), pa.array([r["payload_digest"] for r in group]),
             pa.array(payloads, pa.binary())], ["page_id", "payload_digest", "payload"])

    group: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            stop = group[-1]["offset"] + group[-1]["length"] if group else 0
            if group and (row["file"] != uri or row["offset"] > stop + GAP_BYTES
                          or row["offset"] + row["length"] - group[0]["offset"] > READ_BYTES):
                yield fetch(group)
                group = []
            if row["file"] != uri:
                if archive:
                    archive.close()
                uri = row["file"]
                system, path = pyarrow.fs.FileSystem.from_uri(uri)
                archive = system.open_input_file(path)
            group.append(row)
    if group:
        yield fetch(group)
        archive.close()


def read_payloads(index: DataFrame) -> DataFrame:
    """page_id, payload_digest and payload of the stored records in ``index``, which may be any part of one.

    Records that only refer to another page have no payload of their own and are
    left out; ask for the page they refer to.
    """
    stored = index.filter(F.col("record_type") == "response").select(
        "file", "offset", "length", "page_id", "payload_digest")
    return stored.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        _read_ranges, "page_id long, payload_digest string, payload binary")
