"""Loading the change feed from delivered text files, with an account of every record.

A file holds comma-separated records below a header row; quoted text may hold commas, quotes
and line breaks. Sound records go to the feed table and damaged ones, as they were delivered,
to a table of their own. A file's records appear together with its entry in the log of loaded
files, so a file delivered again is not loaded twice and a stopped load leaves nothing behind.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.sources.storage import TableStore
from martwright.sources.tables import FEED_TABLE, SOURCE_SCHEMAS, blank_to_null

RECORDS, LOADED = "delivered_records", "loaded_files"
MISSING_FIELD, BAD_VALUE = "missing_field", "bad_value"
#: What a record must be told by, also if other fields are damaged.
IDENTITY = ("reported_crime_id", "batch_no")
_FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
           "columnNameOfCorruptRecord": "raw_record"}
_SCHEMA = SOURCE_SCHEMAS[FEED_TABLE]
_RAW = T.StructField("raw_record", T.StringType())
RECORD_SCHEMA = T.StructType([*_SCHEMA.fields, T.StructField("reject_reason", T.StringType()), _RAW])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The feed columns of each record; a damaged one has a ``reject_reason`` and its text in ``raw_record``.

    Of a damaged record only the columns that identify it are filled. Empty strings are
    NULL; spaces, case and microseconds are kept. One task reads a file, as line breaks
    inside quotes forbid splitting it.
    """
    rows = spark.read.options(**_FORMAT).schema(T.StructType([*_SCHEMA.fields, _RAW])).csv(path)
    # Read as plain text fields, a record is damaged only if their number is wrong.
    as_text = T.StructType([*[T.StructField(c, T.StringType()) for c in _SCHEMA.fieldNames()], _RAW])
    again = F.from_csv("raw_record", as_text.simpleString()[len("struct<"):-1].replace(":", " "),
                       {k: v for k, v in _FORMAT.items() if k not in ("header", "multiLine")})
    sound = F.col("raw_record").isNull()
    reason = F.when(~sound, F.when(again["raw_record"].isNotNull(), MISSING_FIELD).otherwise(BAD_VALUE))
    columns = [c if c in IDENTITY else F.when(sound, F.col(c)).alias(c) for c in _SCHEMA.fieldNames()]
    return blank_to_null(rows.select(*columns, reason.alias("reject_reason"), "raw_record"))


def load_file(store: TableStore, path: str, name: str) -> bool:
    """Load one delivered file under its ``name``; False if a file of that name is loaded already.

    Records are counted while they are written, and the log of loaded files keeps the counts.
    """
    if name in store.entries(LOADED):
        return False
    counts, damaged = Observation(), F.col("reject_reason").isNotNull()
    records = read_records(store.spark, path).observe(
        counts, F.count(F.lit(1)).alias("records"), F.count_if(damaged).alias("damaged"))
    # One pass reads and splits the file, so no record is in both tables or in none.
    folders = store.save_parts(RECORDS, records, damaged.cast("int"))
    return store.publish_entry(LOADED, name, {"feed": folders.get("0"), "rejects": folders.get("1"), **counts.get})


def _table(store: TableStore, kinds: tuple[str, ...]) -> DataFrame:
    entries = store.entries(LOADED).values()
    return store.open([e[kind] for kind in kinds for e in entries if e[kind]], RECORD_SCHEMA)


def stored_feed(store: TableStore) -> DataFrame:
    """The sound records of all loaded files."""
    return _table(store, ("feed",)).select(*_SCHEMA.fieldNames())


def rejected_records(store: TableStore) -> DataFrame:
    """The damaged records of all loaded files, with the reason and their text."""
    return _table(store, ("rejects",)).select(*IDENTITY, "reject_reason", "raw_record")


def loaded_records(store: TableStore) -> DataFrame:
    """Every record of every loaded file: the feed columns, why it was set aside and its text."""
    return _table(store, ("feed", "rejects"))


def load_files(store: TableStore, files: dict[str, str], at_once: int = 4) -> DataFrame:
    """Load delivered files, given as path by name, several at once, and return all that is loaded."""
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda name: load_file(store, files[name], name), files))
    return loaded_records(store)
