"""Edge rows through the quality split, the repairs and the name formatting."""

from __future__ import annotations

import datetime as dt

import pytest

from martwright.plans import cleaning
from martwright.plans.staging import lead_officers
from martwright.plans.star import STAGING_SCHEMA, fact_measures

D = dt.datetime
VALID = dict(staging_crime_id=None, crime_id=1, report_date=D(2024, 3, 10, 9, 0), crime_type="Fraud", station_id=7,
             station_name="Ashgrove Central", region_id=3, region_name="North", crime_location="JW1 9FS",
             lead_officer_id=5, officer_name="Ann Lee", close_date=None, crime_status="OPEN", escalated_flag="N",
             crime_severity="Low", source_system="PRCS")


def _rows(spark, *changes):
    rows = []
    for i, change in enumerate(changes):
        row = {**VALID, **change, "crime_id": i + 1}
        rows.append(tuple(row[f.name] for f in STAGING_SCHEMA.fields))
    return spark.createDataFrame(rows, STAGING_SCHEMA)


CASES = [
    ({}, "good"),
    ({"crime_type": None}, "bad"),
    ({"crime_status": " Closed "}, "bad"),
    ({"close_date": D(2024, 3, 1, 9, 0)}, "bad"),
    ({"close_date": D(2024, 3, 10, 9, 0)}, "good"),
    ({"region_name": "North, Wales"}, "bad"),
    ({"region_name": None}, "unclassified"),
    ({"crime_status": None, "close_date": D(2024, 3, 12)}, "unclassified"),
    ({"crime_status": "CLOSED", "report_date": None}, "bad"),
    ({"report_date": None, "close_date": D(2024, 3, 12)}, "unclassified"),
]


@pytest.mark.parametrize("change,expected", CASES)
def test_quality_class_of_edge_rows(spark, change, expected):
    assert cleaning.split_good_bad(_rows(spark, change)).first().quality_class == expected


def test_classes_partition_staging(spark):
    classified = cleaning.split_good_bad(_rows(spark, *[c for c, _ in CASES]))
    counts = {r.metric: r.row_count for r in cleaning.quality_rule_counts(classified).collect()}
    assert counts["good"] + counts["bad"] + counts["unclassified"] == counts["staged"] == len(CASES)
    assert all(counts[r] <= counts["bad"] for r in cleaning.RULES)


def test_repairs(spark):
    bad = _rows(spark, {"crime_type": None}, {"crime_status": " Closed "}, {"close_date": D(2024, 3, 1, 9, 0)},
                {"region_name": "North, Wales"}, {"crime_status": "CLOSED", "report_date": None})
    out = {r.crime_id: r for r in cleaning.repair_bad_rows(bad).collect()}
    assert out[1].type_imputed and out[1].crime_type in {t for t, _ in cleaning.IMPUTED_TYPES}
    assert out[1].crime_severity == "Low"
    assert D(2024, 3, 11, 9, 0) <= out[2].close_date <= D(2024, 4, 8, 9, 0)
    assert out[2].close_date.time() == dt.time(9, 0) and not out[2].type_imputed
    assert (out[3].report_date, out[3].close_date) == (D(2024, 3, 1, 9, 0), D(2024, 3, 10, 9, 0))
    assert out[4].region_name == "North Wales"
    assert out[5].close_date is None


def test_repairs_are_reproducible(spark):
    bad = _rows(spark, *[{"crime_type": None, "crime_status": "closed"}] * 50)
    first = sorted(tuple(r) for r in cleaning.repair_bad_rows(bad.repartition(1)).collect())
    second = sorted(tuple(r) for r in cleaning.repair_bad_rows(bad.repartition(5)).collect())
    assert first == second


def test_format_names(spark):
    good = _rows(spark, {"officer_name": "o'brien-SMITH", "station_name": "KESTREL MOOR", "crime_status": "OPEN"})
    bad = cleaning.repair_bad_rows(_rows(spark, {"crime_type": None}))
    out = {r.quality_class: r for r in cleaning.format_names(good, bad).collect()}
    assert out["good"].officer_name == "O'Brien-Smith" and out["good"].station_name == "Kestrel Moor"
    assert out["good"].crime_status == "OPEN" and out["bad"].quality_class == "bad"


def test_closed_audits(spark):
    rows = _rows(spark, {"crime_status": "Closed", "close_date": D(2024, 3, 11)}, {"crime_status": "CLOSED",
                                                                                   "close_date": D(2024, 3, 11)})
    assert [r.crime_id for r in cleaning.closed_with_date(rows).collect()] == [1]
    good = cleaning.split_good_bad(rows).filter("quality_class = 'good'")
    assert cleaning.closed_without_date(good).count() == 0


def test_officer_pick_and_exact_word_matching(spark):
    alloc = spark.createDataFrame([(1, 10), (1, 20), (1, 20)], "s_reported_crime_id long, lead_police_officer long")
    staff = spark.createDataFrame([(10, "Zed"), (20, "Amy")], "emp_id long, emp_name string")
    assert tuple(lead_officers(alloc, staff).first())[1:] == (20, "Zed")
    assert tuple(lead_officers(alloc, staff, consistent=True).first())[1:] == (20, "Amy")

    keyed = spark.createDataFrame([("OPEN", "High", 1, 1, 1, 1, 1)],
                                  "crime_status string, type_severity string, fk1_region_key long, "
                                  "fk2_time_key long, fk3_crime_type_key long, fk4_police_station_key long, "
                                  "fk5_crime_status_key long")
    normal = fact_measures(keyed).first()
    exact = fact_measures(keyed, normalise_words=False).first()
    assert (normal.crime_severity, normal.escalated_flag) == (3, 1)
    assert exact.escalated_flag == 0
