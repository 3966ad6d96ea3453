"""Property checks of the merge, key and title-case operators on generated input."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import title_case
from martwright.operators import add_dimension_members, upsert

rows = st.lists(st.tuples(st.integers(0, 6), st.sampled_from([None, "a", "b", "Ü"])), max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, data):
    return spark.createDataFrame(data, "k int, v string")


def _unique(data):
    return list({k: (k, v) for k, v in data}.values())


@SETTINGS
@given(target=rows, source=rows)
def test_upsert_is_idempotent_and_keeps_every_key(spark, target, source):
    t, s = _frame(spark, _unique(target)), _frame(spark, _unique(source))
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
    keys = {k for k, _ in target} | {k for k, _ in source}
    assert sorted(r.k for r in once.collect()) == sorted(keys)
    expected = {**dict(_unique(target)), **dict(_unique(source))}
    assert {r.k: r.v for r in once.collect()} == expected


@SETTINGS
@given(first=rows, second=rows)
def test_dimension_keys_never_move_and_stay_dense(spark, first, second):
    empty = spark.createDataFrame([], "key long, k int, v string")
    dim1 = add_dimension_members(empty, _frame(spark, first), ["k", "v"], "key")
    dim2 = add_dimension_members(dim1, _frame(spark, second), ["k", "v"], "key")
    before = {(r.k, r.v): r.key for r in dim1.collect()}
    after = {(r.k, r.v): r.key for r in dim2.collect()}
    assert all(after[m] == key for m, key in before.items())
    assert sorted(after.values()) == list(range(1, len(set(first) | set(second)) + 1))


TEXT = st.text(alphabet="abcXYZéÉñÑøØ019 '-.,/()", max_size=24)


def _title_case_rule(s: str) -> str:
    out, start = [], True
    for ch in s:
        if ch.isalnum():
            out.append(ch.upper() if start else ch.lower())
            start = False
        else:
            out.append(ch)
            start = True
    return "".join(out)


@SETTINGS
@given(texts=st.lists(TEXT, min_size=1, max_size=10))
def test_title_case_follows_the_rule_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", title_case("s").alias("t"), title_case(title_case(F.upper("s"))).alias("u")).collect()
    for r in out:
        assert r.t == _title_case_rule(r.s)
        assert r.u == r.t
