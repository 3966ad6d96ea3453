"""Plan checks: no Python in the hot path, no cartesian products, filters and
column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from martwright.plans import jobs, staging
from martwright.sources.tables import Sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stage_prcs", "stage_wales", "apply_crime_updates", "report_top_stations",
                                  "report_station_month", "postcode_hotspots",
                                  "link_cross_system_crimes", "crime_status_history", "fact_crime_threshold",
                                  "heavy_hitter_postcodes", "forecast_station_month", "source_orphans"])
def test_no_python_or_cartesian_operators(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_dense_series_hold_every_pair_once(spark, small):
    dense, months = jobs.densify_series(spark, small).collect(), jobs.report_station_month(spark, small).collect()
    stations, labels = {r[0] for r in dense}, {r[1] for r in dense}
    assert len(dense) == len({(r[0], r[1]) for r in dense}) == len(stations) * len(labels)
    assert sum(r[2] for r in dense) == sum(r[2] for r in months)


def test_window_filter_is_pushed_into_the_scan(spark, small):
    plan = _plan(staging.stage_prcs_window(Sources(spark, small)))
    assert "PushedFilters: [IsNotNull(date_reported), GreaterThanOrEqual(date_reported" in plan


def test_scans_read_only_the_needed_columns(spark, small):
    plan = _plan(jobs.approx_distinct_postcodes_by_station(spark, small))
    assert "ReadSchema: struct<crime_postcode:string,fk2_station_id:bigint>" in plan


def test_fixed_size_lookups_are_broadcast(spark, small):
    plan = _plan(jobs.stage_prcs(spark, small))
    assert plan.count("BroadcastHashJoin") >= 3
