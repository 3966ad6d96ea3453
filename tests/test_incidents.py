"""Repeat incidents, escalation rates and feed delays on rows checked by hand; appends to package staging."""

from __future__ import annotations

import datetime as dt

from martwright.plans import incidents, jobs
from martwright.sources.storage import TableStore
from martwright.sources.tables import SOURCE_SCHEMAS


class _Tables(dict):
    """Source tables made up for a test."""

    def __init__(self, spark, **rows):
        super().__init__({name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SOURCE_SCHEMAS.items()})


def test_feed_latency(spark):
    def row(crime, batch, day):
        return (crime, None, None, None, None, None, None, batch, dt.datetime(2025, 1, day))

    feed = spark.createDataFrame(
        [row(1, 1, 6), row(1, 1, 6), row(2, 2, 12), row(3, 2, 13), row(4, 3, 5), row(5, 1, 30)], SOURCE_SCHEMAS["pl_crime_updates"])
    found = {r.batch_no: tuple(r)[1:] for r in incidents.feed_latency(feed).collect()}
    assert found == {1: (2, 0, 0.0, 0), 2: (2, 1, 0.5, 1), 3: (1, 1, 1.0, 3)}


def test_repeat_location_incidents(spark):
    monday, sunday, next_monday = dt.datetime(2024, 5, 6, 8), dt.datetime(2024, 5, 12, 23), dt.datetime(2024, 5, 13)
    tables = _Tables(
        spark, pl_crime_type=[(1, " Theft "), (2, None)], wales_location=[(7, "Town", "ab1 2cd", 1)],
        pl_reported_crime=[(1, monday, None, None, "AB1 2CD", 1, 1), (2, next_monday, None, None, "AB12CD", 1, 1),
                           (3, sunday, None, None, "AB12CD", 2, 1), (4, monday, None, None, "X1", 1, 1),
                           (5, monday, None, None, "X1", 1, 1)],
        crime_register=[(9, sunday, None, "THEFT", None, 7, 1), (9, sunday, None, "THEFT", None, 7, 1)])
    assert [tuple(r) for r in incidents.repeat_location_incidents(tables).collect()] == [
        ("AB12CD", "theft", dt.date(2024, 5, 6), 2, 2, monday, sunday)]


def test_station_escalation_rate(spark):
    rows = [("PRCS", 1, dt.datetime(2012, 1, 1), "Y"), ("PRCS", 1, dt.datetime(2019, 12, 31), "N"),
            ("PRCS", 1, dt.datetime(2020, 1, 1), "Y"), ("PS_WALES", 1, dt.datetime(2015, 1, 1), "N"),
            ("PRCS", None, dt.datetime(2015, 1, 1), "Y"), ("PRCS", 1, None, "Y")]
    conformed = spark.createDataFrame(
        rows, "source_system string, station_id long, report_date timestamp_ntz, escalated_flag string")
    tables = _Tables(spark, pl_station=[(1, "north END", 1)], wales_location=[(1, "cardiff", None, 1)])
    found = {tuple(r) for r in incidents.station_escalation_rate(conformed, tables).collect()}
    assert found == {("PRCS", 1, "North End", 2, 1, 0.5), ("PS_WALES", 1, "Cardiff", 1, 0, 0.0), ("PRCS", None, None, 1, 1, 1.0)}


def test_package_staging_grows_with_each_run(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    once = jobs.stage_prcs_window(spark, small, store).count()
    assert once > 0 and jobs.stage_prcs_window(spark, small, store).count() == 2 * once
