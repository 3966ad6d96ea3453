"""Crime history and crime keys across the base extract and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.history import type2_history
from martwright.operators.keys import assign_dense_keys
from martwright.operators.merge import new_members
from martwright.sources.storage import TableStore
from martwright.sources.tables import FEED_TABLE, SOURCE_SCHEMAS, Sources

# The base extract is a snapshot taken at this moment.
SNAPSHOT_AT = "2025-01-01 00:00:00"
TRACKED = ["date_reported", "date_closed", "crime_status", "crime_postcode", "fk1_crime_type_id", "fk2_station_id"]


def crime_versions(src: Sources, snapshot_at: str = SNAPSHOT_AT) -> DataFrame:
    """Every version of every PRCS crime: the base row dated at the snapshot
    (batch 0), then each distinct feed row dated by its extraction time."""
    base = src.raw("pl_reported_crime").select(
        "reported_crime_id", F.lit(snapshot_at).cast("timestamp_ntz").alias("version_at"),
        F.lit(0).alias("batch_no"), *TRACKED)
    feed = (src.raw("pl_crime_updates").dropDuplicates(["reported_crime_id", "batch_no", "extracted_at"])
            .select("reported_crime_id", F.col("extracted_at").alias("version_at"), "batch_no", *TRACKED))
    return base.unionByName(feed)


def crime_status_history(src: Sources) -> DataFrame:
    """Type-2 history: one row per run of versions with unchanged tracked attributes."""
    return type2_history(crime_versions(src), "reported_crime_id", ["version_at", "batch_no"], TRACKED,
                         date_col="version_at")


def assign_crime_keys(src: Sources) -> DataFrame:
    """Dense crime keys that never move when a later batch adds crimes.

    Batch 1 (the base extract) is keyed 1..n1 in id order; ids first seen in
    the feed get n1+1.. in id order.
    """
    batch1 = src.raw("pl_reported_crime").select(F.col("reported_crime_id").alias("crime_id")).distinct()
    keyed1 = assign_dense_keys(batch1, "crime_key", ["crime_id"]).withColumn("batch", F.lit(1))
    feed_ids = src.raw("pl_crime_updates").select(F.col("reported_crime_id").alias("crime_id"))
    fresh = new_members(batch1, feed_ids, ["crime_id"])
    keyed2 = (assign_dense_keys(fresh, "crime_key", ["crime_id"], start=batch1.agg(F.count(F.lit(1))).scalar())
              .withColumn("batch", F.lit(2)))
    return keyed1.unionByName(keyed2).select("crime_id", "crime_key", F.col("batch").cast("int"))


#: Parts by crime of the stored versions and changes; a batch reads only those of its crimes.
HISTORY_PARTS = 64
APPLIED = "history_batches"
_VERSION_SCHEMA = T.StructType([
    T.StructField("reported_crime_id", T.LongType()), T.StructField("version_at", T.TimestampNTZType()),
    T.StructField("batch_no", T.IntegerType()), *[SOURCE_SCHEMAS[FEED_TABLE][c] for c in TRACKED]])
_PERIOD = ["reported_crime_id", "valid_from", "valid_to", *TRACKED]
_CHANGE_SCHEMA = T.StructType([
    T.StructField("reported_crime_id", T.LongType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), *[SOURCE_SCHEMAS[FEED_TABLE][c] for c in TRACKED],
    T.StructField("batch_no", T.IntegerType()), T.StructField("change", T.IntegerType())])


def extend_history(store: TableStore, src: Sources, batch_no: int) -> bool:
    """Apply one batch to the stored type-2 history; False if it is applied already.

    The batch's versions are stored beside the earlier ones, split by crime. Only crimes with
    a version in the batch are looked at: their history is derived anew from their stored
    versions, and the periods that differ from the stored ones are kept as changes, 1 for a
    period that the batch added and -1 for one that it withdrew. Both are published together,
    so a stopped run can be repeated. Batches are applied in ascending order, 0 (the base
    extract) first.
    """
    earlier = store.entries(APPLIED)
    if f"b{batch_no:06d}" in earlier:
        return False
    part = F.pmod(F.xxhash64("reported_crime_id"), F.lit(HISTORY_PARTS))
    fresh = crime_versions(src).filter(F.col("batch_no") == batch_no)
    added = store.save_parts("crime_versions", fresh.select(*_VERSION_SCHEMA.fieldNames()), part)
    known = store.open(list(added.values()), _VERSION_SCHEMA)
    touched = known.select("reported_crime_id").distinct()

    def stored(kind: str, schema: T.StructType) -> DataFrame:
        folders = [folder for entry in earlier.values() for number, folder in entry[kind].items() if number in added]
        return store.open(folders, schema).join(touched, "reported_crime_id", "left_semi")

    # Of versions with the same date only the one delivered last counts.
    latest = (known.unionByName(stored("versions", _VERSION_SCHEMA)).groupBy("reported_crime_id", "version_at")
              .agg(F.max_by(F.struct(*TRACKED), "batch_no").alias("state"))
              .select("reported_crime_id", "version_at", "state.*"))
    periods = type2_history(latest, "reported_crime_id", ["version_at"], TRACKED, date_col="version_at")
    difference = (periods.select(*_PERIOD, F.lit(1).alias("change"))
                  .unionByName(stored("changes", _CHANGE_SCHEMA).select(*_PERIOD, (-F.col("change")).alias("change")))
                  .groupBy(*_PERIOD).agg(F.sum("change").cast("int").alias("change")).filter("change <> 0"))
    changes = store.save_parts("crime_history_changes",
                               difference.select(*_PERIOD, F.lit(batch_no).alias("batch_no"), "change"), part)
    return store.publish_entry(APPLIED, f"b{batch_no:06d}", {"versions": added, "changes": changes})


def crime_history_as_known(store: TableStore, src: Sources) -> DataFrame:
    """The type-2 history with the batches between which each period was believed.

    Rows with ``known_from`` at most b and ``known_to`` NULL or above b are the history as
    it was known at batch b, so a past report can be explained after late rows arrived.
    """
    # One number per weekly batch.
    batches = sorted(r[0] for r in src.raw(FEED_TABLE).select("batch_no").distinct().collect())
    for batch_no in [0, *batches]:
        extend_history(store, src, batch_no)
    folders = [folder for entry in store.entries(APPLIED).values() for folder in entry["changes"].values()]
    changes = store.open(folders, _CHANGE_SCHEMA)
    next_change = F.lead("batch_no").over(Window.partitionBy(*_PERIOD).orderBy("batch_no"))
    return changes.withColumn("known_to", next_change).filter("change = 1").select(
        "reported_crime_id", "valid_from", "valid_to", F.col("batch_no").alias("known_from"), "known_to", *TRACKED)
