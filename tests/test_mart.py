"""The crime mart end to end: laws of the load, reruns, refreshes and restarts."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.plans import cleaning, jobs, staging, star
from martwright.plans.mart import CrimeMart, fact_orphans
from martwright.sources.tables import Sources


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def loaded(spark, small):
    """A mart with its full load and its refresh from the whole feed."""
    mart = CrimeMart(spark, tempfile.mkdtemp(prefix="mart-test-", dir="/tmp"))
    src = Sources(spark, small)
    return mart, mart.load_base(src), mart.apply_feed(src)


def test_load_laws_and_rerun(spark, small):
    mart = CrimeMart(spark, tempfile.mkdtemp(prefix="mart-test-", dir="/tmp"))
    src = Sources(spark, small)
    first = mart.load_base(src)
    conformed = first.table("conformed").count()
    view = first.view()
    assert view.agg(F.sum("total_crime")).first()[0] == conformed
    assert view.filter(F.col("resolved_crime") + F.col("unresolved_crime") > F.col("total_crime")).count() == 0
    assert fact_orphans(first.fact(), first.dims()).count() == 0
    classes = {r.quality_class: r["count"] for r in first.classified().groupBy("quality_class").count().collect()}
    assert classes["unclassified"] and not first.quality_class("unclassified").count()
    assert sum(classes.values()) == first.table("staging").count()

    second = mart.load_base(src)
    assert _bag(second.view()) == _bag(view)
    for name in star.DIMENSIONS:
        assert _bag(second.table(name)) == _bag(first.table(name))
    assert _bag(second.fact()) == _bag(first.fact())
    assert _bag(second.table("staging")) == _bag(first.table("staging"))


def test_refresh_is_idempotent_and_keys_never_move(spark, small, loaded):
    mart, base, refreshed = loaded
    again = mart.apply_feed(Sources(spark, small))
    assert _bag(again.view()) == _bag(refreshed.view())
    assert refreshed.view().agg(F.sum("total_crime")).first()[0] == refreshed.table("conformed").count()
    for name, (key, attrs, _) in star.DIMENSIONS.items():
        old = {tuple(r[a] for a in attrs): r[key] for r in base.table(name).collect()}
        new = {tuple(r[a] for a in attrs): r[key] for r in refreshed.table(name).collect()}
        assert all(new[m] == k for m, k in old.items())
        assert sorted(new.values()) == list(range(1, len(new) + 1))
    old_ids = {(r.crime_id, r.source_system): r.gb_id for r in base.table("conformed").collect()}
    new_ids = {(r.crime_id, r.source_system): r.gb_id for r in refreshed.table("conformed").collect()}
    assert all(new_ids[k] == v for k, v in old_ids.items())


def test_a_stopped_run_is_never_read(spark, small, loaded):
    root = tempfile.mkdtemp(prefix="mart-test-", dir="/tmp")
    mart = CrimeMart(spark, root)
    src = Sources(spark, small)
    base = mart.load_base(src)
    # A run that stopped after writing staging: its snapshot exists but no manifest names it.
    mart.store.write("staging", base.table("staging").limit(5))
    assert mart.committed().run == 1
    assert mart.committed().table("staging").count() == base.table("staging").count()
    restarted = CrimeMart(spark, root).apply_feed(src)
    assert _bag(restarted.view()) == _bag(loaded[2].view())


def test_reports_read_the_published_view(spark, small):
    jobs.reporting_view(spark, small)
    assert spark.table("reporting_view").count() == jobs.fact_crime(spark, small).count()
    top = jobs.report_top_stations(spark, small).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a.total_crime >= b.total_crime for a, b in zip(top, top[1:]))


@pytest.mark.parametrize("order", [("batch_no > 4", "batch_no <= 4"), ("batch_no <= 4", "batch_no > 4")])
def test_refresh_does_not_depend_on_how_the_feed_is_split(spark, small, order, loaded):
    src = Sources(spark, small)
    expected = _bag(loaded[2].view())

    feed = src.raw("pl_crime_updates")
    parts = []
    for cond in order:
        root = tempfile.mkdtemp(prefix="feed-part-", dir="/tmp")
        for name in ("pl_reported_crime", "pl_crime_type", "pl_station", "pl_area", "pl_work_allocation",
                     "pl_police_employee", "crime_register", "offence", "wales_location", "wales_region",
                     "officer"):
            src.raw(name).write.parquet(f"{root}/{name}.parquet")
        feed.filter(cond).write.parquet(f"{root}/pl_crime_updates.parquet")
        parts.append(Sources(spark, root))
    split = CrimeMart(spark, tempfile.mkdtemp(prefix="mart-test-", dir="/tmp"))
    split.load_base(src)
    split.apply_feed(parts[0])
    assert _bag(split.apply_feed(parts[1]).view()) == expected


def test_mart_does_not_depend_on_partition_count(spark, small, loaded):
    src = Sources(spark, small)
    default = loaded[1]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        single = CrimeMart(spark, tempfile.mkdtemp(prefix="mart-test-", dir="/tmp")).load_base(src)
        for name in ("staging", "conformed", "transform_time", "dim_location", "fact_crime"):
            assert _bag(single.table(name)) == _bag(default.table(name)), name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


class _FirstBatches(Sources):
    """The extract as it was when only two batches of the feed had arrived."""

    def raw(self, name):
        rows = super().raw(name)
        return rows.filter("batch_no <= 2") if name == "pl_crime_updates" else rows


class _SmallBatch(Sources):
    """A made-up batch 3 that closes a single crime."""

    def raw(self, name):
        rows = super().raw(name)
        if name != "pl_crime_updates":
            return rows
        return rows.filter("batch_no = 2").orderBy("reported_crime_id").limit(1).withColumns({
            "batch_no": F.lit(3), "crime_status": F.lit("Closed"), "extracted_at": F.lit("2026-01-01").cast("timestamp_ntz")})


def test_a_refresh_by_changed_crimes_equals_one_by_all(spark, small, loaded):
    base, refreshed = loaded[1], loaded[2]
    stored = base.store.open(base.folders["conformed"])
    split = cleaning.split_good_bad(refreshed.table("staging"))
    formatted = cleaning.format_names(
        split.filter("quality_class = 'good'"), cleaning.repair_bad_rows(split.filter("quality_class = 'bad'")))
    whole = star.conform(stored, formatted, origin="feed")
    assert _bag(refreshed.store.open(refreshed.folders["conformed"])) == _bag(whole)
    assert refreshed.classified().count() < split.count() / 2


def test_a_refresh_stores_only_the_crimes_that_it_names(loaded):
    refreshed = loaded[2]
    changes = refreshed.store.open(refreshed.folders["conformed"]["changes"])
    named = refreshed.store.open(refreshed.folders["staging_changes"]).select("crime_id", "source_system")
    assert not changes.join(named, ["crime_id", "source_system"], "left_anti").count()
    assert 0 < changes.count() < refreshed.table("conformed").count() / 2


def test_changes_that_are_left_out_keep_the_conformed_row(spark):
    row = dict.fromkeys(staging.STAGING_COLUMNS) | {"source_system": "PRCS"}

    def rows(**named):
        return spark.createDataFrame(
            [row | {"crime_id": int(k[1:]), "crime_type": v} for k, v in named.items()], star.STAGING_SCHEMA)

    current = rows(c1="Fraud", c2="Fraud", c3="Fraud").withColumn("origin", F.lit("base"))
    merged = star.conform_changes(current, rows(c2="Arson", c5="Arson"), rows(c3="Theft", c4="Theft"))
    assert sorted(tuple(r) for r in merged.select("crime_id", "crime_type", "merge_action").collect()) == [
        (1, "Fraud", "matched"), (2, "Arson", "matched"), (3, "Fraud", "kept"), (5, "Arson", "inserted")]


def test_a_report_writes_only_the_tables_it_needs(spark, small):
    mart = CrimeMart(spark, tempfile.mkdtemp(prefix="mart-test-", dir="/tmp"))
    base = mart.load_base(Sources(spark, small))
    refreshed = mart.apply_feed(Sources(spark, small))
    assert refreshed.view().count() and mart.store.versions("fact_crime") == [2]
    assert not mart.store.versions("transform_time") and not mart.store.versions("dim_crime_type_per_crime")
    base.complete()
    assert mart.store.versions("fact_crime") == [1, 2] and mart.store.versions("transform_time") == [1]


def test_crime_keys_tell_systems_and_missing_ids_apart(spark):
    rows = spark.createDataFrame(
        [(None, "PRCS"), (None, "PS_WALES"), (0, "PRCS"), (0, "PS_WALES"), (1, "PRCS"), (-1, "PS_WALES"), (-1, "PRCS")],
        "crime_id long, source_system string")
    assert rows.select(staging.crime_key()).distinct().count() == 7
