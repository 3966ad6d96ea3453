"""Edge rows through PRCS, Wales and window staging."""

from __future__ import annotations

import datetime as dt

from martwright.plans import staging

D = dt.datetime
CRIMES = ("reported_crime_id long, date_reported timestamp_ntz, date_closed timestamp_ntz, crime_status string, "
          "crime_postcode string, fk1_crime_type_id long, fk2_station_id long")


def _lookups(spark):
    types = spark.createDataFrame([(1, "Robbery"), (2, "Fraud"), (3, None)], "crime_type_id long, crime_type_desc string")
    stations = spark.createDataFrame([(10, "Ashgrove", 100), (11, "Nowhere", 999)],
                                     "station_id long, station_name string, fk1_area_id long")
    areas = spark.createDataFrame([(100, "North, Wales")], "area_id long, area_name string")
    alloc = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, None), (3, 99)],
                                  "s_reported_crime_id long, lead_police_officer long")
    staff = spark.createDataFrame([(7, "Zed Ash"), (8, "Amy Lee")], "emp_id long, emp_name string")
    return types, stations, areas, staging.lead_officers(alloc, staff)


def test_prcs_staging_drops_failed_lookups_and_keeps_officer_maxima(spark):
    types, stations, areas, officers = _lookups(spark)
    crimes = spark.createDataFrame([
        (1, D(2024, 3, 1), None, "ESCALATE", "JW1 9FS", 1, 10),
        (2, D(2024, 3, 2), None, "Escalated", None, 3, 10),
        (3, D(2024, 3, 3), None, "OPEN", None, 4, 10),   # type matches nothing: dropped
        (4, D(2024, 3, 4), None, "OPEN", None, 2, 11),   # station area matches nothing: dropped
    ], CRIMES)
    rows = {r.crime_id: r for r in staging.stage_prcs_rows(crimes, types, stations, areas, officers).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].lead_officer_id, rows[1].officer_name) == (8, "Zed Ash")
    assert (rows[1].escalated_flag, rows[1].crime_severity, rows[1].region_name) == ("Y", "High", "North, Wales")
    assert (rows[2].escalated_flag, rows[2].crime_severity, rows[2].lead_officer_id) == ("N", "Unknown", None)


def test_window_is_inclusive_and_ends_at_midnight(spark):
    types, stations, _, officers = _lookups(spark)
    crimes = spark.createDataFrame([
        (1, D(2024, 1, 1), None, "Escalated", None, 1, 10),
        (2, D(2024, 12, 31), None, "OPEN", None, 1, 10),
        (3, D(2024, 12, 31, 9), None, "OPEN", None, 1, 10),
        (4, D(2023, 12, 31, 23, 59), None, "OPEN", None, 1, 10),
    ], CRIMES)
    out = staging.stage_window_rows(crimes, types, stations, officers, *staging.PACKAGE_WINDOW,
                                    staging.PACKAGE_ESCALATE_TOKEN, staging.PRCS)
    rows = {r.crime_id: r for r in out.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].escalated_flag == "Y" and rows[1].region_id is None and rows[1].crime_status is None


def test_wales_staging_collapses_offences_and_repeats(spark):
    register = spark.createDataFrame([
        (1, D(2024, 5, 1), None, "Theft", "OPEN", 50, 5),
        (1, D(2024, 5, 1), None, "Theft", "OPEN", 50, 5),
        (2, D(2024, 5, 2), None, "Fraud", "ESCALATE", None, None),
    ], "crime_id long, reported_date timestamp_ntz, closed_date timestamp_ntz, crime_name string, "
       "crime_status string, location_id long, police_id long")
    offences = spark.createDataFrame([(1, "Theft"), (1, "Murder"), (1, None), (9, "Robbery")],
                                     "crime_id long, offence_type string")
    locations = spark.createDataFrame([(50, "Aberdŵr", "CF1 1AA", 3)],
                                      "location_id long, city_name string, post_code string, region_id long")
    regions = spark.createDataFrame([(3, "Gwernydd")], "region_id long, region_name string")
    officers = spark.createDataFrame([(5, "Ann", None, "Lee")],
                                     "officer_id long, first_name string, middle_name string, last_name string")
    rows = {r.crime_id: r for r in staging.stage_wales_rows(register, offences, locations, regions, officers).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].crime_severity, rows[1].officer_name, rows[1].station_name) == ("HIGH", "Ann  Lee", "Aberdŵr")
    assert (rows[1].region_name, rows[1].crime_location, rows[1].source_system) == ("Gwernydd", "CF1 1AA", "PS_WALES")
    assert (rows[2].crime_severity, rows[2].officer_name, rows[2].escalated_flag) == ("LOW", "  ", "Y")
    assert rows[2].station_id is None and rows[2].region_id is None
