"""Jobs without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from martwright.plans import jobs
from martwright.plans.mart import dimension_key_violations

PC = "NULLIF(regexp_replace(upper(crime_postcode), '\\s+', '', 'g'), '')"


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small, odd):
    return small if request.param == "small" else odd


def test_distinct_postcodes_within_five_percent(spark, folder):
    exact = dict(duckdb.sql(
        f"SELECT fk2_station_id, count(DISTINCT {PC}) FROM '{folder}/pl_reported_crime.parquet' "
        f"WHERE {PC} IS NOT NULL GROUP BY 1").fetchall())
    crimes = dict(duckdb.sql(
        f"SELECT fk2_station_id, count(*) FROM '{folder}/pl_reported_crime.parquet' WHERE {PC} IS NOT NULL GROUP BY 1"
    ).fetchall())
    rows = jobs.approx_distinct_postcodes_by_station(spark, folder).collect()
    assert {r.station_id for r in rows} == set(exact)
    assert all(r.crimes == crimes[r.station_id] and r.approx_postcodes <= r.crimes for r in rows)
    close = sum(abs(r.approx_postcodes - exact[r.station_id]) <= 0.05 * exact[r.station_id] for r in rows)
    assert close >= 0.95 * len(rows)


def test_days_to_close_quantiles_within_one_percent_of_rank(spark, folder):
    pdf = duckdb.sql(f"""
        SELECT t.crime_type_desc, epoch_us(c.date_closed - c.date_reported) / 86400e6 AS days
        FROM '{folder}/pl_reported_crime.parquet' c
        LEFT JOIN '{folder}/pl_crime_type.parquet' t ON c.fk1_crime_type_id = t.crime_type_id
        WHERE c.date_reported IS NOT NULL AND c.date_closed IS NOT NULL AND c.date_closed >= c.date_reported
    """).df()
    groups = {k: sorted(v) for k, v in pdf.groupby(pdf["crime_type_desc"].fillna("<null>"))["days"]}
    rows = jobs.approx_days_to_close_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[r.crime_type_desc if r.crime_type_desc is not None else "<null>"]
        n = len(values)
        assert r.crimes == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo = values[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(q * n + 0.01 * n))]
            assert lo <= got <= hi


def test_forecast_follows_its_rule(spark, small):
    out = {(r.source_system, r.station_id): r for r in jobs.forecast_station_month(spark, small).collect()}
    months = duckdb.sql(f"""
        SELECT 'PRCS' AS s, fk2_station_id AS st, year(date_reported) * 12 + month(date_reported) - 1 AS m
        FROM '{small}/pl_reported_crime.parquet' WHERE date_reported IS NOT NULL
        UNION ALL
        SELECT 'PS_WALES', location_id, year(reported_date) * 12 + month(reported_date) - 1
        FROM (SELECT DISTINCT * FROM '{small}/crime_register.parquet') WHERE reported_date IS NOT NULL
    """).df()
    last = int(months["m"].max())
    for (s, st), g in months.groupby(["s", "st"], dropna=False):
        st = None if pd.isna(st) else int(st)
        age = last - g["m"]
        recent, prior = ((age >= 0) & (age <= 2)).sum() / 3, ((age >= 3) & (age <= 5)).sum() / 3
        row = out[(s, st)]
        assert math.isclose(row.recent_mean, recent) and math.isclose(row.prior_mean, prior)
        assert math.isclose(row.forecast_crimes, max(0.0, recent + (recent - prior) / 3))
        assert row.same_month_last_year == (age == 11).sum()
    assert len(out) == months.groupby(["s", "st"], dropna=False).ngroups


def test_dimension_key_audit_finds_repeats(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "region_key long, region_name string")
    found = {(r.key_value, r.row_count) for r in dimension_key_violations({"dim_location": dim}).collect()}
    assert found == {(1, 2), (None, 1)}
