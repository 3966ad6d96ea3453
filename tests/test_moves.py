"""How often the load of the mart moves its crimes, and that fewer moves change no result."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from martwright.operators.keys import assign_dense_keys, into_ranges
from martwright.operators.partners import replace_rows
from martwright.plans import staging, star
from martwright.sources.storage import TableStore


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


@pytest.fixture(scope="module")
def keyed(spark):
    """Crimes with their fact keys; every second one shares its keys with another."""
    return spark.range(200).select(
        *[((F.col("id") * (i + 3)) % 100).alias(k) for i, k in enumerate(star.FACT_KEYS)],
        F.lit("Closed").alias("crime_status"), F.lit("HIGH").alias("type_severity"))


def test_crimes_are_counted_where_their_fact_keys_are_given(keyed):
    assert _shuffles(star.fact_measures(into_ranges(keyed, star.FACT_KEYS))) == 1
    fact = star.fact_crime(keyed).orderBy("fact_crime_key").collect()
    expected = assign_dense_keys(star.fact_measures(keyed), "fact_crime_key", star.FACT_KEYS)
    assert fact == expected.select(*star.FACT_COLUMNS).orderBy("fact_crime_key").collect()
    assert [row.fact_crime_key for row in fact] == list(range(1, 101)) and {row.total_crime for row in fact} == {2}


def test_allocations_are_moved_once(spark):
    allocations = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 9), (3, None)],
                                        "s_reported_crime_id long, lead_police_officer long")
    employees = spark.createDataFrame([(7, "Zoe"), (8, "Ann")], "emp_id long, emp_name string")
    officers = staging.lead_officers(allocations, F.broadcast(employees))
    assert _shuffles(officers) == 1
    assert [tuple(row) for row in officers.collect()] == [(1, 8, "Zoe")]


def test_a_refresh_joins_only_the_crimes_that_it_names(spark):
    row = dict.fromkeys(staging.STAGING_COLUMNS) | {"source_system": "PRCS", "crime_type": "Fraud"}
    current = spark.createDataFrame([row | {"crime_id": i} for i in range(300)], star.STAGING_SCHEMA)
    changes = spark.createDataFrame([row | {"crime_id": 5, "crime_type": "Arson"}], star.STAGING_SCHEMA)
    stored = current.withColumn("origin", F.lit("base"))
    assert star.mark_named(stored, changes).filter("partner").count() < 10
    merged = star.conform_changes(stored, changes, changes.limit(0))
    assert {r.crime_id for r in merged.filter("crime_type = 'Arson'").collect()} == {5} and merged.count() == 300


def test_snapshots_are_stored_densely(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="moves-test-", dir="/tmp"))
    folder = store.save("numbers", spark.range(10))
    assert glob.glob(f"{store.root}/{folder}/*.zstd.parquet")


def test_crimes_are_moved_to_their_location_by_two_numbers(spark):
    places = [(1, "Ashgrove", None, "Trefach"), (1, None, "Ashgrove", "Trefach"), (None, "Ashgrove", "Trefach", None), (2, "", None, None)]
    crime = dict.fromkeys(staging.STAGING_COLUMNS) | {"source_system": "PRCS"}
    names = ["region_id", "region_name", "crime_location", "station_name"]
    crimes = spark.createDataFrame([crime | {"crime_id": i} | dict(zip(names, place, strict=True)) for i, place in enumerate(places)],
                                   star.STAGING_SCHEMA)
    dims = {name: spark.createDataFrame([], star.DIMENSION_SCHEMAS[name]) for name in star.DIMENSION_SCHEMAS}
    dims["dim_location"] = spark.createDataFrame([(10 + i, *place, "PRCS") for i, place in enumerate(places[:3])],
                                                 star.DIMENSION_SCHEMAS["dim_location"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = star.resolve_keys(crimes, dims)
        moves = [line for line in keyed._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
        assert moves and not [line for line in moves if "crime_location" in line]
        assert {row.crime_id: row.fk1_region_key for row in keyed.collect()} == {0: 10, 1: 11, 2: 12, 3: None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_refresh_looks_for_members_among_the_crimes_that_it_names(spark):
    row = dict.fromkeys(staging.STAGING_COLUMNS) | {"source_system": "PRCS"}
    conformed = spark.createDataFrame([row | {"crime_id": i} for i in range(300)], star.STAGING_SCHEMA)
    named = star.named_crimes(conformed, conformed.filter("crime_id IN (5, 7)"))
    assert named.columns == conformed.columns
    found = {r.crime_id for r in named.collect()}
    assert {5, 7} <= found and len(found) < 10


@pytest.mark.parametrize("words", [1, 2 ** 10])
def test_changed_rows_replace_stored_ones(spark, words):
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (2, "a"), (3, "a")], "id long, v string")
    changes = spark.createDataFrame([(None, "b"), (2, "b"), (9, "b")], "id long, v string")
    result = replace_rows(rows, changes, ["id"], words)
    assert {tuple(r) for r in result.collect()} == {(None, "b"), (1, "a"), (2, "b"), (3, "a"), (9, "b")} and result.count() == 5
