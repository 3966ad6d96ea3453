"""Generic operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators import (
    action_counts,
    add_dimension_members,
    assign_dense_keys,
    classify,
    densify,
    foreign_key_orphans,
    insert_missing,
    null_counts,
    primary_key_violations,
    top_k_per_group,
    type2_history,
    type2_merge,
    upsert,
    width_overruns,
)
from martwright.operators.versions import latest_version
from martwright.sources.storage import TableStore, empty_like


def test_upsert_overwrites_with_null_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", "x", 10), (2, "b", "y", 20), (3, "c", "z", 30)],
                                   "k int, v string, w string, sid int")
    source = spark.createDataFrame([(1, None, "x2"), (4, "d", "w4")], "k int, v string, w string")
    out = upsert(target, source, ["k"], update_cols=["v"], action_col="action")
    rows = {r.k: r for r in out.collect()}
    assert rows[1].v is None and rows[1].w == "x" and rows[1].sid == 10 and rows[1].action == "matched"
    assert rows[2].v == "b" and rows[2].action == "kept"
    assert rows[4].v == "d" and rows[4].w == "w4" and rows[4].sid is None and rows[4].action == "inserted"
    counts = {r.action: r.row_count for r in action_counts(out, "action").collect()}
    assert counts == {"inserted": 1, "matched": 1, "merged": 2}


def test_upsert_matches_null_keys_null_safely(spark):
    target = spark.createDataFrame([(None, "a")], "k string, v string")
    source = spark.createDataFrame([(None, "b")], "k string, v string")
    assert [tuple(r) for r in upsert(target, source, ["k"]).collect()] == [(None, "b")]


def test_insert_missing_adds_each_new_member_once(spark):
    target = spark.createDataFrame([("a", None)], "x string, y string")
    source = spark.createDataFrame([("a", None), ("b", "1"), ("b", "1")], "x string, y string")
    assert sorted(tuple(r) for r in insert_missing(target, source, ["x", "y"]).collect()) == [("a", None), ("b", "1")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_equal_a_global_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice([None, "a", "b", "é", "Z"]), rng.randint(-5, 500), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "s string, n int, i int").repartition(partitions)
    keyed = assign_dense_keys(df, "key", ["s", "n", "i"], start=100, num_partitions=partitions)
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy(F.col("s").asc_nulls_first(), "n", "i")) + 100)
    joined = keyed.join(ref.select("i", "ref"), "i")
    assert joined.count() == 3000
    assert joined.filter(F.col("key") != F.col("ref")).count() == 0


def test_dimension_load_is_insert_only_and_keeps_keys(spark):
    dim = spark.createDataFrame([(1, "m", None), (2, "z", "x")], "key long, a string, b string")
    candidates = spark.createDataFrame([("m", None), ("a", "q"), ("zz", None), ("a", "q")], "a string, b string")
    out = add_dimension_members(dim, candidates, ["a", "b"], "key")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "m", None), (2, "z", "x"), (3, "a", "q"), (4, "zz", None)]
    again = add_dimension_members(out, candidates, ["a", "b"], "key")
    assert again.count() == 4


def test_classify_partitions_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "ok"), (3, "bad,"), (None, "ok")], "a int, s string")
    rules = {"s_null": F.col("s").isNull(), "comma": F.col("s").contains(",")}
    out = classify(df, rules, F.col("a").isNotNull())
    got = {(r.a, r.s): (r.s_null, r.comma, r.quality_class) for r in out.collect()}
    assert got[(1, None)] == (True, False, "bad")
    assert got[(2, "ok")] == (False, False, "good")
    assert got[(3, "bad,")] == (False, True, "bad")
    assert got[(None, "ok")] == (False, False, "unclassified")


def test_constraint_audits(spark):
    df = spark.createDataFrame([(1, "abc"), (1, "abc"), (None, "é" * 3), (2, None)], "k long, s string")
    pk = {(r.key_value, r.row_count) for r in primary_key_violations(df, "k", "t").collect()}
    assert pk == {(1, 2), (None, 1)}
    nulls = {r.column_name: (r.null_count, r.row_count) for r in null_counts(df, "t").collect()}
    assert nulls == {"k": (1, 4), "s": (1, 4)}
    widths = width_overruns(df, "t", {"s": 3}).first()
    assert widths.over_count == 1 and widths.max_bytes == 6
    parent = spark.createDataFrame([(1,)], "id long")
    orphans = {(r.fk_value, r.row_count) for r in foreign_key_orphans(df, "k", parent, "id", "rel").collect()}
    assert orphans == {(2, 1)}


def test_latest_version_ignores_order_and_repeats(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (1, 3, "c"), (2, 1, "x")]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    assert sorted(tuple(r) for r in latest_version(df, "k", ["v"]).collect()) == [(1, 3, "c"), (2, 1, "x")]


def _brute_history(versions):
    out = {}
    for key in {v[0] for v in versions}:
        mine = sorted([v for v in versions if v[0] == key], key=lambda v: (v[1], v[2]))
        runs = []
        for v in mine:
            if not runs or runs[-1][3] != v[3]:
                runs.append(v)
        for i, r in enumerate(runs):
            nxt = runs[i + 1][1] if i + 1 < len(runs) else None
            out[(key, r[1])] = (nxt, nxt is None, r[3])
    return out


def test_type2_history_matches_brute_force(spark):
    rng = random.Random(7)
    versions = []
    for key in range(40):
        for j in range(rng.randint(1, 6)):
            versions.append((key, dt.datetime(2025, 1, 1 + j), j, rng.choice([None, "OPEN", "CLOSED"])))
    df = spark.createDataFrame(versions, "k int, at timestamp_ntz, b int, s string")
    got = {(r.k, r.valid_from): (r.valid_to, r.is_current, r.s)
           for r in type2_history(df, "k", ["at", "b"], ["s"], "at").collect()}
    assert got == _brute_history(versions)


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["g1", "g2", None]), f"p{rng.randint(0, 30)}", rng.randint(1, 9)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, p string, n int").groupBy("g", "p").agg(F.sum("n").alias("n"))
    got = {(r.g, r.rank): (r.p, r.n) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("p")], 5).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        totals = {}
        for rg, p, n in rows:
            if rg == g:
                totals[p] = totals.get(p, 0) + n
        for i, (p, n) in enumerate(sorted(totals.items(), key=lambda t: (-t[1], t[0]))[:5]):
            expected[(g, i + 1)] = (p, n)
    assert got == expected


def test_densify_fills_every_pair(spark):
    df = spark.createDataFrame([("a", "1", 5), ("b", "2", 7), (None, "1", 1)], "s string, l string, v long")
    got = {(r.s, r.l): r.v for r in densify(df, "s", "l", "v").collect()}
    assert got == {("a", "1"): 5, ("a", "2"): 0, ("b", "1"): 0, ("b", "2"): 7, (None, "1"): 1, (None, "2"): 0}


def test_store_create_append_and_empty_like(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    schema = "k long, v string"
    rows = spark.createDataFrame([(1, "a")], schema)
    assert store.create("t", empty_like(rows).schema).count() == 0
    store.append("t", rows)
    assert sorted(tuple(r) for r in store.append("t", rows).collect()) == [(1, "a"), (1, "a")]
    assert store.versions("t") == [1, 2, 3]


def test_type2_merge_equals_rebuilding_the_history(spark):
    rng = random.Random(11)
    versions = []
    for key in range(30):
        for j in range(3):
            versions.append((key, dt.datetime(2025, 1, 1 + j), j, rng.choice([None, "OPEN", "CLOSED"])))
    df = spark.createDataFrame(versions, "k int, at timestamp_ntz, b int, s string")
    history = type2_history(df.filter("b = 0"), "k", ["at", "b"], ["s"], "at")
    for batch in (1, 2):
        history = type2_merge(history, df.filter(f"b = {batch}").drop("b"), "k", ["s"], "at")
    rebuilt = type2_history(df, "k", ["at", "b"], ["s"], "at")
    assert Counter(tuple(r) for r in history.collect()) == Counter(tuple(r) for r in rebuilt.collect())
