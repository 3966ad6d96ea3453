"""Structured Streaming jobs over the PRCS extract and its change feed.

Each job's state lives in Spark's checkpointed state store, so a restarted
query resumes where it stopped, and each sink is exactly-once: either a
versioned upsert table (one version per micro-batch) or Spark's file sink,
whose commit log drops the output of unfinished batches.

No job sets a watermark: late rows must never be dropped. The state each job
keeps is bounded by what it counts (crimes, or station-days over a bounded
time span), and the state store spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.text import normalised_word
from martwright.operators.merge import upsert
from martwright.operators.quality import definitely
from martwright.plans.cleaning import RULES, quality_rules
from martwright.plans.history import SNAPSHOT_AT
from martwright.plans.staging import lead_officers, stage_prcs_rows
from martwright.sources.storage import TableStore
from martwright.sources.tables import SOURCE_SCHEMAS, Sources
from martwright.streaming.sinks import UpsertSink, stream_source

FEED = "pl_crime_updates"
FEED_KEY = "reported_crime_id"
FEED_COLUMNS = SOURCE_SCHEMAS[FEED].fieldNames()


def _start(query_builder, checkpoint: str, sink_fn=None, output_mode: str = "update",
           processing_time: str | None = None):
    """Start the query: on everything available now, or every ``processing_time``."""
    writer = query_builder.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if sink_fn is not None:
        writer = writer.foreachBatch(sink_fn)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def _run(query_builder, checkpoint: str, sink_fn=None, output_mode: str = "update"):
    query = _start(query_builder, checkpoint, sink_fn, output_mode)
    query.awaitTermination()
    return query


def latest_per_crime(stream: DataFrame, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Streaming aggregate: each crime's greatest version by ``order_cols``.

    ``max(struct)`` is an ordinary aggregate, so the state store keeps one
    row per crime; a late, older version never wins and repeats change nothing.
    """
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in value_cols if c not in order_cols])
    return stream.groupBy(FEED_KEY).agg(F.max(packed).alias("_v"))


def _latest_state_parts(spark: SparkSession, source_root: str, work: str,
                        max_files_per_trigger: int | None = None):
    store = TableStore(spark, f"{work}/tables")
    feed = stream_source(spark, source_root, FEED, max_files_per_trigger=max_files_per_trigger)
    latest = latest_per_crime(feed, ["extracted_at", "batch_no"], FEED_COLUMNS[1:])

    def unpack(batch: DataFrame) -> DataFrame:
        return batch.select(FEED_KEY, *[F.col(f"_v.{c}").alias(c) for c in FEED_COLUMNS[1:]])

    return latest, UpsertSink(store, "latest_crime_state", SOURCE_SCHEMAS[FEED], [FEED_KEY], prepare=unpack)


def stream_latest_crime_state(spark: SparkSession, source_root: str, work: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest version of each crime from the change feed, upserted per micro-batch.

    Processes everything available now and returns the state table."""
    latest, sink = _latest_state_parts(spark, source_root, work, max_files_per_trigger)
    _run(latest, f"{work}/checkpoint", sink)
    return sink.current()


def start_latest_crime_state(spark: SparkSession, source_root: str, work: str,
                             processing_time: str = "1 minute"):
    """The same job as a long-running query that picks up new feed files every
    ``processing_time``. Returns the running query; read the state with
    :func:`latest_crime_state` at any time."""
    latest, sink = _latest_state_parts(spark, source_root, work)
    return _start(latest, f"{work}/checkpoint", sink, processing_time=processing_time)


def latest_crime_state(spark: SparkSession, work: str) -> DataFrame:
    """The last published state of a latest-crime-state job kept under ``work``."""
    return TableStore(spark, f"{work}/tables").read("latest_crime_state", schema=SOURCE_SCHEMAS[FEED])


def stream_station_day_counts(spark: SparkSession, source_root: str, work: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of reported crimes per station and report day; late rows count too."""
    store = TableStore(spark, f"{work}/tables")
    crimes = stream_source(spark, source_root, "pl_reported_crime", max_files_per_trigger=max_files_per_trigger)
    counts = (crimes.filter(F.col("date_reported").isNotNull())
              .groupBy(F.col("fk2_station_id").alias("station_id"), F.to_date("date_reported").alias("report_day"))
              .agg(F.count(F.lit(1)).alias("crime_count")))
    schema = T.StructType([T.StructField("station_id", T.LongType()), T.StructField("report_day", T.DateType()),
                           T.StructField("crime_count", T.LongType())])
    sink = UpsertSink(store, "station_day_counts", schema, ["station_id", "report_day"])
    _run(counts, f"{work}/checkpoint", sink)
    return sink.current()


class BacklogSink:
    """Maintains each crime's current station and open state, and per-station totals.

    For the crimes whose current version changed in a micro-batch, the old
    version's contribution is subtracted from its station and the new one's
    added, so a micro-batch costs work in proportion to the changed crimes.
    """

    CURRENT = T.StructType([T.StructField(FEED_KEY, T.LongType()), T.StructField("station_id", T.LongType()),
                            T.StructField("is_open", T.IntegerType())])
    BACKLOG = T.StructType([T.StructField("station_id", T.LongType()), T.StructField("crimes", T.LongType()),
                            T.StructField("open_crimes", T.LongType())])

    def __init__(self, store: TableStore):
        self.store = store

    def _previous(self, name: str, version: int, schema) -> DataFrame:
        older = [v for v in self.store.versions(name) if v < version]
        return self.store.read(name, older[-1] if older else None, schema=schema)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        current = self._previous("crime_current", version, self.CURRENT)
        backlog = self._previous("station_backlog", version, self.BACKLOG)
        status = F.col("_v.crime_status")
        changed = batch.select(
            FEED_KEY, F.col("_v.fk2_station_id").alias("station_id"),
            (status.isNotNull() & (normalised_word(status) != F.lit("CLOSED"))).cast("int").alias("is_open"))
        old = current.join(changed.select(FEED_KEY), FEED_KEY, "left_semi")
        deltas = (changed.select("station_id", F.lit(1).alias("d_crimes"), F.col("is_open").alias("d_open"))
                  .unionByName(old.select("station_id", F.lit(-1).alias("d_crimes"),
                                          (-F.col("is_open")).alias("d_open"))))
        per_station = deltas.groupBy("station_id").agg(F.sum("d_crimes").alias("d_crimes"),
                                                       F.sum("d_open").alias("d_open"))
        b = backlog.alias("b")
        p = per_station.alias("p")
        joined = b.join(p, F.col("b.station_id").eqNullSafe(F.col("p.station_id")), "full_outer")
        new_backlog = joined.select(
            F.coalesce(F.col("b.station_id"), F.col("p.station_id")).alias("station_id"),
            (F.coalesce(F.col("b.crimes"), F.lit(0)) + F.coalesce(F.col("p.d_crimes"), F.lit(0))).cast("long")
            .alias("crimes"),
            (F.coalesce(F.col("b.open_crimes"), F.lit(0)) + F.coalesce(F.col("p.d_open"), F.lit(0))).cast("long")
            .alias("open_crimes"))
        # Station totals first: they are computed from the previous crime table.
        self.store.write_version("station_backlog", new_backlog, version)
        self.store.write_version("crime_current", upsert(current, changed, [FEED_KEY]), version)

    def result(self) -> DataFrame:
        backlog = self.store.read("station_backlog", schema=self.BACKLOG)
        return backlog.filter(F.col("crimes") > 0).select("station_id", "open_crimes")


def stream_open_backlog(spark: SparkSession, source_root: str, work: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Open crimes per station as versions arrive: the base extract, then the change feed."""
    store = TableStore(spark, f"{work}/tables")
    cols = ["version_at", "batch_no", "fk2_station_id", "crime_status"]
    base = (stream_source(spark, source_root, "pl_reported_crime", max_files_per_trigger=max_files_per_trigger)
            .select(FEED_KEY, F.lit(SNAPSHOT_AT).cast("timestamp_ntz").alias("version_at"),
                    F.lit(0).alias("batch_no"), "fk2_station_id", "crime_status"))
    feed = (stream_source(spark, source_root, FEED, max_files_per_trigger=max_files_per_trigger)
            .select(FEED_KEY, F.col("extracted_at").alias("version_at"), "batch_no", "fk2_station_id",
                    "crime_status"))
    latest = latest_per_crime(base.unionByName(feed), ["version_at", "batch_no"], cols)
    sink = BacklogSink(store)
    _run(latest, f"{work}/checkpoint", sink)
    return sink.result()


def stream_quarantine_feed(spark: SparkSession, source_root: str, work: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine change-feed versions that break a quality rule, into their own table.

    Each distinct feed row is staged against the (static) lookups exactly as a
    base crime, tested by the four quality rules, and appended to a file sink
    if any rule holds.
    """
    src = Sources(spark, source_root)
    feed = (stream_source(spark, source_root, FEED, max_files_per_trigger=max_files_per_trigger)
            .dropDuplicates([FEED_KEY, "batch_no", "extracted_at"]))
    blanks = {c: F.when(F.col(c) != F.lit(""), F.col(c)) for c in ("crime_status", "crime_postcode")}
    officers = lead_officers(src["pl_work_allocation"], src["pl_police_employee"])
    staged = stage_prcs_rows(feed.withColumns(blanks), src["pl_crime_type"], src["pl_station"], src["pl_area"],
                             officers, keep=["batch_no", "extracted_at"])
    flagged = staged.withColumns({name: definitely(rule) for name, rule in quality_rules().items()})
    any_rule = F.col(RULES[0])
    for r in RULES[1:]:
        any_rule = any_rule | F.col(r)
    out = flagged.filter(any_rule).select("crime_id", "batch_no", "extracted_at", *RULES)
    path = f"{work}/quarantine"
    query = (out.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work}/checkpoint").option("path", path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType([T.StructField("crime_id", T.LongType()), T.StructField("batch_no", T.IntegerType()),
                           T.StructField("extracted_at", T.TimestampNTZType()),
                           *[T.StructField(r, T.BooleanType()) for r in RULES]])
    return spark.read.schema(schema).parquet(path)
