"""Filters chosen by the caller, package staging that grows, and history kept batch by batch."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.__main__ import main
from martwright.plans import audits, jobs, reports
from martwright.plans.staging import STAGING_COLUMNS
from martwright.sources.storage import TableStore
from martwright.sources.tables import Sources


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


VIEW = ("region_name string, crime_type_name string, station_name string, year int, month int, "
        "total_crime long, resolved_crime long, unresolved_crime long")


def test_reports_filter_by_type_region_and_year(spark):
    view = spark.createDataFrame([
        ("North", "Fraud", "A", 2015, 1, 4, 1, 3), ("North", "Theft", "A", 2015, 1, 2, 2, 0),
        ("South", "Fraud", "B", 2020, 2, 1, 1, 0), (None, "Fraud", "A", 2015, 1, 1, 1, 0), ("North", None, "A", None, None, 1, 0, 1)], VIEW)
    found = {tuple(r) for r in reports.dashboard_selection(view, ["Fraud"], ["North"], (2015, 2016)).collect()}
    assert found == {
        ("resolution_by_region", "North", None, None, None, None, 4, 1, 3, 25.0, 25.0),
        ("resolution_by_region", None, None, None, None, None, 1, 1, 0, 100.0, 100.0),
        ("trend_by_type", None, "Fraud", None, 2015, 1, 5, 2, 3, None, None),
        ("trend_by_type", None, "Fraud", None, 2020, 2, 1, 1, 0, None, None),
        ("yearly_trend", None, None, None, 2015, None, 6, 3, 3, None, None),
        ("yearly_trend", None, None, None, None, None, 1, 0, 1, None, None),
        ("station_performance", None, None, "A", None, None, 4, 1, 3, 25.0, 25.0)}
    everything = reports.dashboard_selection(view).groupBy("sheet").agg(F.sum("total")).collect()
    assert {r[1] for r in everything} == {9} and len(everything) == 4


def test_command_line_rejects_a_filter_the_job_lacks(small):
    with pytest.raises(SystemExit):
        main(["report_yearly_trend", small, "--crime-type", "Fraud"])


def test_package_staging_keeps_earlier_rows_and_ids(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = _bag(jobs.load_package_staging(spark, small, store))
    both = jobs.load_package_staging(spark, small, store)
    assert first and not first - _bag(both)
    assert both.select("staging_crime_id").distinct().count() == both.count() == 2 * sum(first.values())
    one_run = _bag(jobs.stage_prcs_window(spark, small).unionByName(jobs.stage_wales_window(spark, small)))
    assert _bag(both.select(*STAGING_COLUMNS)) == one_run + one_run


def test_applying_history_batches_again_changes_nothing(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = _bag(jobs.crime_history_as_known(spark, small, store))
    assert _bag(jobs.crime_history_as_known(spark, small, store)) == first


def test_an_unexplained_loss_is_reported(spark, small):
    lost = jobs.trace_lost_crimes(spark, small)
    with pytest.raises(audits.LostCrimesError):
        audits.check_all_crimes_accounted(Sources(spark, small), lost.filter("reason <> 'no_status'"),
                                          jobs.base_snapshot(spark, small).table("conformed"))
