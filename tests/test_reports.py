"""Reports on small built view rows: ties, NULL groups, zero totals and ordering."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright.plans import reports

VIEW = ("region_name string, area string, city string, station_name string, year int, month int, "
        "crime_type_name string, crime_status string, total_crime bigint, resolved_crime bigint, "
        "unresolved_crime bigint, escalated_flag int, crime_severity int")


def _view(spark, rows):
    full = [(r.get("region"), None, r.get("city"), r.get("station"), r.get("year"), r.get("month"), r.get("type"),
             None, r.get("total", 1), r.get("resolved", 0), 0, 0, r.get("severity", 0)) for r in rows]
    return spark.createDataFrame(full, VIEW)


def test_top_stations_break_ties_by_name_with_null_last(spark):
    rows = [{"station": s} for s in ["b", "a", None, "c", "c"]]
    star = _view(spark, rows).select(F.col("station_name").alias("_station"), "total_crime")
    got = [(r["rank"], r.station, r.total_crime) for r in reports.top_stations(star, k=3).collect()]
    assert got == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]


def test_station_month_labels_sort_as_text(spark):
    rows = [{"station": "s", "year": 2012, "month": m} for m in (2, 10, 10)] + [{"station": "s"}]
    star = _view(spark, rows).select(F.col("station_name").alias("_station"), F.col("year").alias("_year"),
                                     F.col("month").alias("_month"), "total_crime")
    got = [(r.time_period, r.crime_count) for r in reports.station_month(star).collect()]
    assert got == [("-", 1), ("2012-10", 2), ("2012-2", 1)]
    calendar = [r.time_period for r in reports.station_month(star, calendar_order=True).collect()]
    assert calendar == ["2012-2", "2012-10", "-"]


def test_rates_sum_row_rates_and_skip_zero_totals(spark):
    rows = [{"region": "r", "year": 2015, "total": 2, "resolved": 1}, {"region": "r", "year": 2015, "total": 4,
                                                                      "resolved": 4},
            {"region": "r", "year": 2015, "total": 0, "resolved": 0}, {"region": "r", "year": 2011, "total": 5},
            {"region": "z", "year": 2016, "total": 0, "resolved": 0}]
    got = {r.region_name: r for r in reports.resolution_by_region(_view(spark, rows)).collect()}
    assert got["r"].summed_rate == 150.0 and got["r"].resolution_rate == 500 / 6
    assert (got["r"].resolved, got["r"].total) == (5, 6)
    assert got["z"].summed_rate is None and got["z"].resolution_rate is None


def test_busiest_month_ranks_share_ties(spark):
    rows = [{"month": 1}, {"month": 1}, {"month": 2}, {"month": 2}, {"month": 3}, {}]
    got = {r.month: r.busy_rank for r in reports.busiest_month(_view(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, None: 3}


def test_crime_change_and_histogram(spark):
    rows = [{"year": 2012, "total": 3}, {"year": 2014, "total": 5}, {"total": 7}]
    got = [(r.year, r.total_crime, r.crime_change) for r in reports.crime_change(_view(spark, rows)).orderBy("year").collect()]
    assert got == [(2012, 3, None), (2014, 5, 2)]
    hist_rows = _view(spark, [{"resolved": 0}, {"resolved": 1}, {"resolved": 1}]).union(
        _view(spark, [{}]).withColumn("resolved_crime", F.lit(None).cast("bigint")))
    bins = {r.bin_index: r.row_count for r in reports.resolved_histogram(hist_rows).collect()}
    assert bins == {0: 1, 3: 2, None: 1}


def test_wide_pivot_matches_long_form(spark):
    rows = [{"region": "r", "type": "A"}, {"region": "r", "type": "B", "total": 2}, {"region": "s", "type": "A"}]
    view = _view(spark, rows)
    wide = {r.region_name: (r.A, r.B) for r in reports.type_by_region_matrix(view, ["A", "B"]).collect()}
    assert wide == {"r": (1, 2), "s": (1, None)}
    long = {(r.region_name, r.crime_type_name): r.total_crime for r in reports.type_by_region(view).collect()}
    assert long == {("r", "A"): 1, ("r", "B"): 2, ("s", "A"): 1}


def test_slices_and_row_cap(spark):
    view = _view(spark, [{"type": "A", "year": 2012}, {"type": None, "year": 2013}, {"type": "B", "year": 2020}])
    assert reports.slice_members(view, "crime_type_name", None).count() == 3
    assert reports.slice_members(view, "crime_type_name", ["A"]).count() == 1
    assert reports.slice_years(view, (2012, 2019)).count() == 2
    assert reports.cap_rows(view, [F.col("year").desc()], 2).count() == 2
