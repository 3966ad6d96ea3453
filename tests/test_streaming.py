"""Streaming jobs: any split of the feed into micro-batches, any order, and a restart
give the same final state as a batch computation."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.plans.expected_sql import EXPECTED_SQL
from martwright.sources.tables import ALL_TABLES, Sources
from martwright.streaming import feeds
from sqlcheck import compare, duckdb_connection


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_extract(spark, small):
    """The small extract with the feed and the crimes split into many files, newest first."""
    root = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    src = Sources(spark, small)
    for name in ALL_TABLES:
        df = src.raw(name)
        if name == "pl_crime_updates":
            df = df.orderBy(F.col("batch_no").desc(), "reported_crime_id").repartition(6, "reported_crime_id")
        elif name == "pl_reported_crime":
            df = df.repartition(4)
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _latest_batch(src):
    w = Window.partitionBy("reported_crime_id").orderBy(F.col("extracted_at").desc(), F.col("batch_no").desc())
    return (src.raw("pl_crime_updates").withColumn("_r", F.row_number().over(w))
            .filter("_r = 1").drop("_r"))


def test_latest_state_is_split_and_order_independent(spark, small, split_extract):
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    got = feeds.stream_latest_crime_state(spark, split_extract, work, max_files_per_trigger=1)
    assert _bag(got) == _bag(_latest_batch(Sources(spark, small)))


def test_latest_state_survives_a_restart(spark, small, split_extract):
    src = Sources(spark, split_extract)
    feed = src.raw("pl_crime_updates")
    partial = tempfile.mkdtemp(prefix="stream-part-", dir="/tmp")
    first, second = feed.filter("batch_no <= 4"), feed.filter("batch_no > 4")
    first.write.parquet(os.path.join(partial, "pl_crime_updates.parquet"))
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    feeds.stream_latest_crime_state(spark, partial, work, max_files_per_trigger=2)
    second.write.mode("append").parquet(os.path.join(partial, "pl_crime_updates.parquet"))
    again = feeds.stream_latest_crime_state(spark, partial, work, max_files_per_trigger=2)
    assert _bag(again) == _bag(_latest_batch(Sources(spark, small)))
    rerun = feeds.stream_latest_crime_state(spark, partial, work)
    assert _bag(rerun) == _bag(again)


def test_station_day_counts_keep_late_rows(spark, small, split_extract):
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    got = feeds.stream_station_day_counts(spark, split_extract, work, max_files_per_trigger=1)
    crimes = Sources(spark, small).raw("pl_reported_crime").filter(F.col("date_reported").isNotNull())
    want = crimes.groupBy(F.col("fk2_station_id").alias("station_id"),
                          F.to_date("date_reported").alias("report_day")).agg(F.count(F.lit(1)).alias("crime_count"))
    assert _bag(got) == _bag(want)


def test_open_backlog_matches_batch(spark, small, split_extract):
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    got = feeds.stream_open_backlog(spark, split_extract, work, max_files_per_trigger=1)
    ok, msg = compare(got, duckdb_connection(small), EXPECTED_SQL["stream_open_backlog"])
    assert ok, msg


def test_quarantine_feed_matches_batch(spark, small, split_extract):
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    got = feeds.stream_quarantine_feed(spark, split_extract, work, max_files_per_trigger=1)
    ok, msg = compare(got, duckdb_connection(small), EXPECTED_SQL["stream_quarantine_feed"])
    assert ok, msg
    assert got.count() == got.dropDuplicates(["crime_id", "batch_no", "extracted_at"]).count()


def test_long_running_latest_state_picks_up_new_files(spark, small, split_extract):
    src = Sources(spark, split_extract)
    feed = src.raw("pl_crime_updates")
    landing = tempfile.mkdtemp(prefix="stream-land-", dir="/tmp")
    feed.filter("batch_no <= 4").write.parquet(os.path.join(landing, "pl_crime_updates.parquet"))
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    query = feeds.start_latest_crime_state(spark, landing, work, processing_time="1 second")
    try:
        query.processAllAvailable()
        feed.filter("batch_no > 4").write.mode("append").parquet(os.path.join(landing, "pl_crime_updates.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert _bag(feeds.latest_crime_state(spark, work)) == _bag(_latest_batch(Sources(spark, small)))
