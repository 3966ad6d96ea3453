"""Reference SQL for DuckDB: each job's result restated as plain SQL over the
source tables (registered as views under their own names).

The SQL is written independently of the DataFrame code, straight from the
rules each job follows, and the tests compare every job with it. It shares
the values that must agree (severity lists, repair seed, hash and draw
thresholds) through the constants of the modules that define them.
"""

from __future__ import annotations

from martwright.functions.hashing import TWO_POW_32
from martwright.functions.scoring import PRCS_SEVERITY, WALES_SEVERITY
from martwright.plans.cleaning import CLOSE_DAYS, DEFAULT_SEED, IMPUTED_TYPES
from martwright.plans.history import SNAPSHOT_AT
from martwright.plans.reports import (
    DASHBOARD_REGIONS,
    DASHBOARD_TYPES,
    DASHBOARD_YEARS,
    HISTOGRAM_WIDTH,
    RESOLUTION_YEARS,
)
from martwright.plans.staging import PACKAGE_WINDOW

STAGING_COLS = ("crime_id, report_date, crime_type, station_id, station_name, region_id, region_name, "
                "crime_location, lead_officer_id, officer_name, close_date, crime_status, escalated_flag, "
                "crime_severity, source_system")
# Unique per crime id and source system.
CRIME_KEY = "(coalesce(crime_id * 8, 4) + CASE source_system WHEN 'PRCS' THEN 0 ELSE 1 END)"


def _in(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def _uniform(step: str) -> str:
    return (f"(('0x' || substr(md5(concat_ws('|', source_system, CAST(crime_id AS VARCHAR), '{DEFAULT_SEED}', "
            f"'{step}')), 1, 8))::BIGINT / {TWO_POW_32!r})")


def _imputed_type() -> str:
    parts, acc = [], 0.0
    for value, weight in IMPUTED_TYPES[:-1]:
        acc += weight
        parts.append(f"WHEN {_uniform('crime_type')} < {acc!r} THEN '{value}'")
    return f"CASE {' '.join(parts)} ELSE '{IMPUTED_TYPES[-1][0]}' END"


def _prcs_severity(c: str) -> str:
    whens = " ".join(f"WHEN {c} IN ({_in(members)}) THEN '{label}'" for label, members in PRCS_SEVERITY.items())
    return f"CASE {whens} ELSE 'Unknown' END"


def _wales_rank(c: str) -> str:
    ranks = {"HIGH": 3, "MEDIUM": 2}
    whens = " ".join(f"WHEN {c} IN ({_in(members)}) THEN {ranks[label]}" for label, members in WALES_SEVERITY.items())
    return f"CASE {whens} ELSE 1 END"


def _nn(c: str) -> str:
    return f"NULLIF({c}, '') AS {c}"


SOURCES = f"""
c_type AS (SELECT crime_type_id, {_nn('crime_type_desc')} FROM pl_crime_type),
c_station AS (SELECT station_id, {_nn('station_name')}, fk1_area_id FROM pl_station),
c_area AS (SELECT area_id, {_nn('area_name')} FROM pl_area),
c_emp AS (SELECT emp_id, {_nn('emp_name')} FROM pl_police_employee),
officers AS (
  SELECT a.s_reported_crime_id AS crime, max(e.emp_id) AS lead_officer_id, max(e.emp_name) AS officer_name
  FROM (SELECT DISTINCT s_reported_crime_id, lead_police_officer FROM pl_work_allocation
        WHERE lead_police_officer IS NOT NULL) a
  JOIN c_emp e ON a.lead_police_officer = e.emp_id
  GROUP BY a.s_reported_crime_id),
c_crime AS (SELECT reported_crime_id, date_reported, date_closed, {_nn('crime_status')}, {_nn('crime_postcode')},
                   fk1_crime_type_id, fk2_station_id FROM pl_reported_crime),
feed_latest AS (
  SELECT reported_crime_id, date_reported, date_closed, {_nn('crime_status')}, {_nn('crime_postcode')},
         fk1_crime_type_id, fk2_station_id
  FROM (SELECT *, row_number() OVER (PARTITION BY reported_crime_id ORDER BY extracted_at DESC, batch_no DESC) AS rn
        FROM pl_crime_updates) WHERE rn = 1),
w_crime AS (SELECT DISTINCT crime_id, reported_date, closed_date, {_nn('crime_name')}, {_nn('crime_status')},
                   location_id, police_id FROM crime_register),
w_sev AS (SELECT crime_id, max({_wales_rank("NULLIF(offence_type, '')")}) AS r FROM offence GROUP BY crime_id),
w_loc AS (SELECT location_id, {_nn('city_name')}, {_nn('post_code')}, region_id FROM wales_location),
w_reg AS (SELECT region_id, {_nn('region_name')} FROM wales_region),
w_off AS (SELECT officer_id, {_nn('first_name')}, {_nn('middle_name')}, {_nn('last_name')} FROM officer)"""


def _stage_prcs(crimes: str) -> str:
    return f"""
  SELECT c.reported_crime_id AS crime_id, c.date_reported AS report_date, t.crime_type_desc AS crime_type,
         s.station_id, s.station_name, a.area_id AS region_id, a.area_name AS region_name,
         c.crime_postcode AS crime_location, o.lead_officer_id, o.officer_name, c.date_closed AS close_date,
         c.crime_status, CASE WHEN c.crime_status = 'ESCALATE' THEN 'Y' ELSE 'N' END AS escalated_flag,
         {_prcs_severity('t.crime_type_desc')} AS crime_severity, 'PRCS' AS source_system
  FROM {crimes} c
  JOIN c_type t ON c.fk1_crime_type_id = t.crime_type_id
  JOIN c_station s ON c.fk2_station_id = s.station_id
  JOIN c_area a ON s.fk1_area_id = a.area_id
  LEFT JOIN officers o ON o.crime = c.reported_crime_id"""


STAGE_WALES = """
  SELECT c.crime_id, c.reported_date AS report_date, c.crime_name AS crime_type, l.location_id AS station_id,
         l.city_name AS station_name, r.region_id, r.region_name, l.post_code AS crime_location,
         c.police_id AS lead_officer_id,
         coalesce(o.first_name, '') || ' ' || coalesce(o.middle_name, '') || ' ' || coalesce(o.last_name, '')
           AS officer_name,
         c.closed_date AS close_date, c.crime_status,
         CASE WHEN c.crime_status = 'ESCALATE' THEN 'Y' ELSE 'N' END AS escalated_flag,
         CASE coalesce(s.r, 1) WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' ELSE 'LOW' END AS crime_severity,
         'PS_WALES' AS source_system
  FROM w_crime c
  LEFT JOIN w_sev s ON s.crime_id = c.crime_id
  LEFT JOIN w_loc l ON c.location_id = l.location_id
  LEFT JOIN w_reg r ON l.region_id = r.region_id
  LEFT JOIN w_off o ON c.police_id = o.officer_id"""


def _cleaning(n: int, staging: str) -> str:
    """Classified, repaired and formatted rows of staging ``staging`` (suffix ``n``)."""
    closed_like = "lower(trim(crime_status)) = 'closed'"
    title_cols = ", ".join(f"{_title(c)} AS {c}" for c in ("crime_type", "station_name", "region_name", "officer_name"))
    lo, hi = CLOSE_DAYS
    return f"""
classified{n} AS (
  SELECT *, CASE WHEN type_null OR closed_no_date OR inverted_dates OR region_comma THEN 'bad'
                 WHEN coalesce(crime_type IS NOT NULL AND crime_status IS NOT NULL AND region_name IS NOT NULL
                      AND NOT contains(region_name, ',')
                      AND (close_date IS NULL OR (report_date IS NOT NULL AND coalesce(close_date >= report_date, false))),
                      false) THEN 'good'
                 ELSE 'unclassified' END AS quality_class
  FROM (SELECT {STAGING_COLS},
               crime_type IS NULL AS type_null,
               coalesce({closed_like} AND close_date IS NULL, false) AS closed_no_date,
               coalesce(close_date < report_date, false) AS inverted_dates,
               coalesce(contains(region_name, ','), false) AS region_comma
        FROM {staging})),
swapped{n} AS (
  SELECT * REPLACE (CASE WHEN inv THEN close_date ELSE report_date END AS report_date,
                    CASE WHEN inv THEN report_date ELSE close_date END AS close_date)
  FROM (SELECT {STAGING_COLS}, coalesce(close_date < report_date, false) AS inv
        FROM classified{n} WHERE quality_class = 'bad')),
repaired{n} AS (
  SELECT crime_id, report_date, coalesce(crime_type, {_imputed_type()}) AS crime_type, station_id, station_name,
         region_id, replace(region_name, ',', '') AS region_name, crime_location, lead_officer_id, officer_name,
         CASE WHEN coalesce({closed_like}, false) AND close_date IS NULL
              THEN report_date + to_days(CAST({lo} + floor({_uniform('close_date')} * {hi - lo + 1}) AS INTEGER))
              ELSE close_date END AS close_date,
         crime_status, escalated_flag, crime_severity, source_system, crime_type IS NULL AS type_imputed
  FROM swapped{n}),
formatted{n} AS (
  SELECT * REPLACE ({title_cols})
  FROM (SELECT {STAGING_COLS}, 'good' AS quality_class FROM classified{n} WHERE quality_class = 'good'
        UNION ALL
        SELECT {STAGING_COLS}, 'bad' AS quality_class FROM repaired{n}))"""


def _transforms(n: int, conformed: str, prev: int | None) -> str:
    """Transform tables after merging ``conformed`` into run ``prev``'s (None: first load)."""
    def prev_or_empty(name: str, cols: str) -> str:
        return f"{name}{prev}" if prev else f"(SELECT {cols} WHERE false)"

    loc_attrs = ["region_id", "region_name", "area", "city", "source_system"]
    loc_prev = prev_or_empty("transform_location", "NULL::BIGINT AS region_key, " + ", ".join(
        f"NULL::{'BIGINT' if a == 'region_id' else 'VARCHAR'} AS {a}" for a in loc_attrs))
    sta_attrs = ["station_id", "station_name", "region_id", "source_system"]
    sta_prev = prev_or_empty("transform_station", "NULL::BIGINT AS station_key, NULL::BIGINT AS station_id, "
                             "NULL::VARCHAR AS station_name, NULL::BIGINT AS region_id, NULL::VARCHAR AS source_system")

    def insert_only(name: str, prev_t: str, attrs: list[str], members: str, key: str) -> str:
        match = " AND ".join(f"m.{a} IS NOT DISTINCT FROM p.{a}" for a in attrs)
        order = ", ".join(f"{a} NULLS FIRST" for a in attrs)
        cols = ", ".join(attrs)
        return f"""
{name}{n} AS (
  SELECT {key}, {cols} FROM {prev_t}
  UNION ALL
  SELECT (SELECT coalesce(max({key}), 0) FROM {prev_t}) + row_number() OVER (ORDER BY {order}) AS {key}, {cols}
  FROM (SELECT DISTINCT {cols} FROM ({members}) m
        WHERE NOT EXISTS (SELECT 1 FROM {prev_t} p WHERE {match})))"""

    time_rows = f"""SELECT crime_id, source_system, date_type, full_date, year(full_date)::INTEGER AS year,
            month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day,
            coalesce(quarter(full_date), 4)::INTEGER AS quarter
     FROM (SELECT crime_id, source_system, 'Reported' AS date_type, report_date AS full_date FROM {conformed}
           UNION ALL SELECT crime_id, source_system, 'Closed', close_date FROM {conformed})"""
    return ",".join([
        insert_only("transform_location", loc_prev, loc_attrs,
                    f"SELECT region_id, region_name, crime_location AS area, station_name AS city, source_system "
                    f"FROM {conformed}", "region_key"),
        insert_only("transform_station", sta_prev, sta_attrs,
                    f"SELECT station_id, station_name, region_id, source_system FROM {conformed}", "station_key"),
        f"""
transform_time{n} AS (
  SELECT {CRIME_KEY} * 2 + (date_type = 'Closed')::INTEGER AS date_id, crime_id, source_system, date_type, full_date,
         year, month, day, quarter FROM ({time_rows}))""",
        f"""
transform_crime_type{n} AS (
  SELECT {CRIME_KEY} AS crime_type_key, crime_id, source_system, crime_type, region_id,
         NULL::VARCHAR AS crime_category, crime_severity AS severity_level FROM {conformed})""",
        f"""
transform_status{n} AS (
  SELECT {CRIME_KEY} AS crime_status_key, crime_id AS crime_status_id, source_system, crime_status FROM {conformed})""",
    ])


DIMENSION_SQL = {
    # name: (key, attrs with types, members from the run's transforms)
    "dim_location": ("region_key", [("region_id", "BIGINT"), ("region_name", "VARCHAR"), ("area", "VARCHAR"),
                                    ("city", "VARCHAR"), ("data_source", "VARCHAR")],
                     "SELECT region_id, region_name, area, city, source_system AS data_source FROM transform_location{n}"),
    "dim_time": ("time_key", [("year", "INTEGER"), ("month", "INTEGER"), ("day", "INTEGER"), ("quarter", "INTEGER")],
                 "SELECT year, month, day, quarter FROM transform_time{n}"),
    "dim_crime_type": ("crime_type_key", [("crime_type_name", "VARCHAR"), ("crime_category", "VARCHAR"),
                                          ("severity_level", "VARCHAR"), ("data_source", "VARCHAR")],
                       "SELECT crime_type AS crime_type_name, crime_category, severity_level, "
                       "source_system AS data_source FROM transform_crime_type{n}"),
    "dim_crime_type_per_crime": ("crime_type_key", [("crime_id", "BIGINT"), ("crime_type_name", "VARCHAR"),
                                                    ("crime_category", "VARCHAR"), ("severity_level", "VARCHAR"),
                                                    ("data_source", "VARCHAR")],
                                 "SELECT crime_id, crime_type AS crime_type_name, crime_category, severity_level, "
                                 "source_system AS data_source FROM transform_crime_type{n}"),
    "dim_police_station": ("police_station_key", [("station_id", "BIGINT"), ("station_name", "VARCHAR"),
                                                  ("data_source", "VARCHAR")],
                           "SELECT station_id, station_name, source_system AS data_source FROM transform_station{n}"),
    "dim_crime_status": ("crime_status_key", [("crime_status", "VARCHAR"), ("data_source", "VARCHAR")],
                         "SELECT crime_status, source_system AS data_source FROM transform_status{n}"),
}


def _dimensions(n: int, prev: int | None) -> str:
    out = []
    for name, (key, typed, members) in DIMENSION_SQL.items():
        attrs = [a for a, _ in typed]
        cols = ", ".join(attrs)
        prev_t = (f"{name}{prev}" if prev else
                  f"(SELECT NULL::BIGINT AS {key}, " + ", ".join(f"NULL::{t} AS {a}" for a, t in typed) + " WHERE false)")
        match = " AND ".join(f"m.{a} IS NOT DISTINCT FROM p.{a}" for a in attrs)
        order = ", ".join(f"{a} NULLS FIRST" for a in attrs)
        out.append(f"""
{name}{n} AS (
  SELECT {key}, {cols} FROM {prev_t}
  UNION ALL
  SELECT (SELECT coalesce(max({key}), 0) FROM {prev_t}) + row_number() OVER (ORDER BY {order}) AS {key}, {cols}
  FROM (SELECT DISTINCT {cols} FROM ({members.format(n=n)}) m
        WHERE NOT EXISTS (SELECT 1 FROM {prev_t} p WHERE {match})))""")
    return ",".join(out)


def _fact(n: int, conformed: str) -> str:
    word = "upper(trim(c.crime_status))"
    return f"""
keyed{n} AS (
  SELECT c.crime_status, t.severity_level AS type_severity,
         l.region_key AS fk1_region_key, d.time_key AS fk2_time_key, t.crime_type_key AS fk3_crime_type_key,
         s.police_station_key AS fk4_police_station_key, u.crime_status_key AS fk5_crime_status_key
  FROM {conformed} c
  LEFT JOIN dim_location{n} l ON c.region_id IS NOT DISTINCT FROM l.region_id
       AND c.region_name IS NOT DISTINCT FROM l.region_name AND c.crime_location IS NOT DISTINCT FROM l.area
       AND c.station_name IS NOT DISTINCT FROM l.city AND c.source_system IS NOT DISTINCT FROM l.data_source
  LEFT JOIN dim_time{n} d ON year(c.report_date) IS NOT DISTINCT FROM d.year
       AND month(c.report_date) IS NOT DISTINCT FROM d.month AND day(c.report_date) IS NOT DISTINCT FROM d.day
       AND coalesce(quarter(c.report_date), 4) IS NOT DISTINCT FROM d.quarter
  LEFT JOIN dim_crime_type{n} t ON c.crime_type IS NOT DISTINCT FROM t.crime_type_name AND t.crime_category IS NULL
       AND c.crime_severity IS NOT DISTINCT FROM t.severity_level AND c.source_system IS NOT DISTINCT FROM t.data_source
  LEFT JOIN dim_police_station{n} s ON c.station_id IS NOT DISTINCT FROM s.station_id
       AND c.station_name IS NOT DISTINCT FROM s.station_name AND c.source_system IS NOT DISTINCT FROM s.data_source
  LEFT JOIN dim_crime_status{n} u ON c.crime_status IS NOT DISTINCT FROM u.crime_status
       AND c.source_system IS NOT DISTINCT FROM u.data_source),
fact{n} AS (
  SELECT row_number() OVER (ORDER BY fk1_region_key, fk2_time_key, fk3_crime_type_key, fk4_police_station_key,
                                     fk5_crime_status_key) AS fact_crime_key, *
  FROM (SELECT count(*) AS total_crime,
               count(*) FILTER (WHERE {word} = 'CLOSED') AS resolved_crime,
               count(*) FILTER (WHERE c.crime_status IS NOT NULL AND {word} IS DISTINCT FROM 'CLOSED') AS unresolved_crime,
               max(CASE WHEN upper(trim(c.type_severity)) = 'HIGH' AND c.crime_status IS NOT NULL
                         AND {word} IS DISTINCT FROM 'CLOSED' THEN 1 ELSE 0 END) AS escalated_flag,
               max(CASE upper(trim(c.type_severity)) WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1
                   ELSE 0 END) AS crime_severity,
               fk1_region_key, fk2_time_key, fk3_crime_type_key, fk4_police_station_key, fk5_crime_status_key
        FROM keyed{n} c
        GROUP BY fk1_region_key, fk2_time_key, fk3_crime_type_key, fk4_police_station_key, fk5_crime_status_key)),
view{n} AS (
  SELECT l.region_name, l.area, l.city, s.station_name, d.year, d.month, t.crime_type_name, u.crime_status,
         f.total_crime, f.resolved_crime, f.unresolved_crime, f.escalated_flag, f.crime_severity
  FROM fact{n} f
  JOIN dim_location{n} l ON f.fk1_region_key = l.region_key
  JOIN dim_police_station{n} s ON f.fk4_police_station_key = s.police_station_key
  JOIN dim_time{n} d ON f.fk2_time_key = d.time_key
  JOIN dim_crime_type{n} t ON f.fk3_crime_type_key = t.crime_type_key
  JOIN dim_crime_status{n} u ON f.fk5_crime_status_key = u.crime_status_key)"""


MART_CTES = "WITH " + ",".join([
    SOURCES,
    f"\nstage_prcs AS ({_stage_prcs('c_crime')})",
    f"\nstage_wales AS ({STAGE_WALES})",
    f"\nstaging1 AS (SELECT {CRIME_KEY} AS staging_crime_id, * "
    f"FROM (SELECT * FROM stage_prcs UNION ALL SELECT * FROM stage_wales))",
    _cleaning(1, "staging1"),
    f"\nconformed1 AS (SELECT {CRIME_KEY} AS gb_id, {STAGING_COLS} FROM formatted1)",
    _transforms(1, "conformed1", None),
    _dimensions(1, None),
    _fact(1, "conformed1"),
    f"\nstaged_feed AS ({_stage_prcs('feed_latest')})",
    f"""
staging2 AS (
  SELECT * FROM staging1 s WHERE NOT EXISTS (
    SELECT 1 FROM staged_feed f WHERE f.crime_id = s.crime_id AND f.source_system = s.source_system)
  UNION ALL
  SELECT {CRIME_KEY} AS staging_crime_id, {STAGING_COLS} FROM staged_feed)""",
    _cleaning(2, "staging2"),
    f"""
conformed2_merge AS (
  SELECT coalesce(c.crime_id, f.crime_id) AS crime_id,
         CASE WHEN c.gb_id IS NULL THEN f.report_date ELSE c.report_date END AS report_date,
         CASE WHEN f.crime_id IS NULL THEN c.crime_type ELSE f.crime_type END AS crime_type,
         CASE WHEN c.gb_id IS NULL THEN f.station_id ELSE c.station_id END AS station_id,
         CASE WHEN f.crime_id IS NULL THEN c.station_name ELSE f.station_name END AS station_name,
         CASE WHEN c.gb_id IS NULL THEN f.region_id ELSE c.region_id END AS region_id,
         CASE WHEN f.crime_id IS NULL THEN c.region_name ELSE f.region_name END AS region_name,
         CASE WHEN f.crime_id IS NULL THEN c.crime_location ELSE f.crime_location END AS crime_location,
         CASE WHEN c.gb_id IS NULL THEN f.lead_officer_id ELSE c.lead_officer_id END AS lead_officer_id,
         CASE WHEN f.crime_id IS NULL THEN c.officer_name ELSE f.officer_name END AS officer_name,
         CASE WHEN f.crime_id IS NULL THEN c.close_date ELSE f.close_date END AS close_date,
         CASE WHEN f.crime_id IS NULL THEN c.crime_status ELSE f.crime_status END AS crime_status,
         CASE WHEN f.crime_id IS NULL THEN c.escalated_flag ELSE f.escalated_flag END AS escalated_flag,
         CASE WHEN f.crime_id IS NULL THEN c.crime_severity ELSE f.crime_severity END AS crime_severity,
         coalesce(c.source_system, f.source_system) AS source_system,
         CASE WHEN c.gb_id IS NULL THEN 'inserted' WHEN f.crime_id IS NULL THEN 'kept' ELSE 'matched' END AS action
  FROM conformed1 c FULL OUTER JOIN formatted2 f ON c.crime_id = f.crime_id AND c.source_system = f.source_system)""",
    f"\nconformed2 AS (SELECT {CRIME_KEY} AS gb_id, {STAGING_COLS} FROM conformed2_merge)",
    _transforms(2, "conformed2", 1),
    _dimensions(2, 1),
    _fact(2, "conformed2"),
]) + "\n"

EXPECTED_SQL: dict[str, str] = {}


def _q(name: str, body: str, ctes: str | None = "mart") -> str:
    """Register ``body`` under ``name``, after the mart's CTEs, the cleaned sources' CTEs or nothing."""
    prefix = {"mart": MART_CTES, "sources": "WITH " + SOURCES + "\n", None: ""}[ctes]
    EXPECTED_SQL[name] = prefix + body
    return EXPECTED_SQL[name]


STAGE_PRCS_SQL = _q("stage_prcs", "SELECT * FROM stage_prcs")
STAGE_WALES_SQL = _q("stage_wales", "SELECT * FROM stage_wales")
LOAD_STAGING_SQL = _q("load_staging", "SELECT * FROM staging1")
STAGE_PRCS_WINDOW_SQL = _q("stage_prcs_window", f"""
SELECT c.reported_crime_id AS crime_id, c.date_reported AS report_date, t.crime_type_desc AS crime_type,
       s.station_id, s.station_name, NULL::BIGINT AS region_id, NULL::VARCHAR AS region_name,
       NULL::VARCHAR AS crime_location, o.lead_officer_id, o.officer_name, c.date_closed AS close_date,
       NULL::VARCHAR AS crime_status, CASE WHEN c.crime_status = 'Escalated' THEN 'Y' ELSE 'N' END AS escalated_flag,
       NULL::VARCHAR AS crime_severity, 'PRCS' AS source_system
FROM c_crime c
JOIN c_type t ON c.fk1_crime_type_id = t.crime_type_id
JOIN c_station s ON c.fk2_station_id = s.station_id
LEFT JOIN officers o ON o.crime = c.reported_crime_id
WHERE c.date_reported BETWEEN TIMESTAMP '{PACKAGE_WINDOW[0]}' AND TIMESTAMP '{PACKAGE_WINDOW[1]}'""")
APPLY_CRIME_UPDATES_SQL = _q("apply_crime_updates", """
SELECT * FROM stage_prcs p WHERE NOT EXISTS (SELECT 1 FROM staged_feed f WHERE f.crime_id = p.crime_id)
UNION ALL SELECT * FROM staged_feed""")
OFFICER_MISMATCH_SQL = _q("officer_mismatch_audit", """
SELECT p.crime_id, p.lead_officer_id, p.officer_name, e.emp_name AS id_officer_name
FROM stage_prcs p LEFT JOIN c_emp e ON p.lead_officer_id = e.emp_id
WHERE p.lead_officer_id IS NOT NULL AND p.officer_name IS DISTINCT FROM e.emp_name""")
SPLIT_GOOD_BAD_SQL = _q("split_good_bad", "SELECT * FROM classified1")
QUALITY_RULE_COUNTS_SQL = _q("quality_rule_counts", """
SELECT metric, row_count FROM (
  SELECT 'staged' AS metric, count(*) AS row_count FROM classified1
  UNION ALL SELECT 'type_null', count(*) FILTER (WHERE type_null) FROM classified1
  UNION ALL SELECT 'closed_no_date', count(*) FILTER (WHERE closed_no_date) FROM classified1
  UNION ALL SELECT 'inverted_dates', count(*) FILTER (WHERE inverted_dates) FROM classified1
  UNION ALL SELECT 'region_comma', count(*) FILTER (WHERE region_comma) FROM classified1
  UNION ALL SELECT 'good', count(*) FILTER (WHERE quality_class = 'good') FROM classified1
  UNION ALL SELECT 'bad', count(*) FILTER (WHERE quality_class = 'bad') FROM classified1
  UNION ALL SELECT 'unclassified', count(*) FILTER (WHERE quality_class = 'unclassified') FROM classified1)""")
REPAIR_BAD_ROWS_SQL = _q("repair_bad_rows", "SELECT * FROM repaired1")
FORMAT_NAMES_SQL = _q("format_names", "SELECT * FROM formatted1")
AUDIT_CLOSED_WITH_DATE_SQL = _q("audit_closed_with_date",
                                f"SELECT {STAGING_COLS} FROM staging1 WHERE crime_status = 'Closed' AND close_date IS NOT NULL")
AUDIT_CLOSED_WITHOUT_DATE_SQL = _q("audit_closed_without_date", f"""
SELECT {STAGING_COLS} FROM classified1
WHERE quality_class = 'good' AND lower(trim(crime_status)) = 'closed' AND close_date IS NULL""")
CONFORM_CRIMES_SQL = _q("conform_crimes", "SELECT * FROM conformed2")
MERGE_COUNTS_SQL = _q("merge_counts", """
SELECT 'inserted' AS action, count(*) FILTER (WHERE action = 'inserted') AS row_count FROM conformed2_merge
UNION ALL SELECT 'matched', count(*) FILTER (WHERE action = 'matched') FROM conformed2_merge
UNION ALL SELECT 'merged', count(*) FILTER (WHERE action IN ('inserted', 'matched')) FROM conformed2_merge""")
for _name in ("transform_location", "transform_time", "transform_crime_type", "transform_station", "transform_status",
              *DIMENSION_SQL):
    _q(_name, f"SELECT * FROM {_name}2")
FACT_CRIME_SQL = _q("fact_crime", "SELECT * FROM fact2")
FACT_THRESHOLD_SQL = _q("fact_crime_threshold", """
SELECT fk2_time_key, fk3_crime_type_key, fk4_police_station_key, fk5_crime_status_key, count(*) AS total_crime,
       CASE WHEN count(*) > 100 THEN 1 ELSE 0 END AS escalated_flag,
       max(CASE upper(trim(type_severity)) WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END)
         AS crime_severity
FROM keyed2 GROUP BY fk2_time_key, fk3_crime_type_key, fk4_police_station_key, fk5_crime_status_key""")
REPORTING_VIEW_SQL = _q("reporting_view", "SELECT * FROM view2")
BUILD_CRIME_MART_SQL = _q("build_crime_mart", "SELECT * FROM view1")
INCREMENTAL_MART_REFRESH_SQL = _q("incremental_mart_refresh", "SELECT * FROM view2")
REPORT_EXTRACT_CSV_SQL = _q("report_extract_csv", "SELECT * FROM view2")

STAR2 = """(SELECT f.*, l.region_name AS _region, l.area AS _area, s.station_name AS _station, d.year AS _year,
        d.month AS _month, t.crime_type_name AS _type
 FROM fact2 f JOIN dim_location2 l ON f.fk1_region_key = l.region_key
 JOIN dim_police_station2 s ON f.fk4_police_station_key = s.police_station_key
 JOIN dim_time2 d ON f.fk2_time_key = d.time_key JOIN dim_crime_type2 t ON f.fk3_crime_type_key = t.crime_type_key) r"""
STATION_MONTH = f"""(SELECT _station AS station,
        coalesce(CAST(_year AS VARCHAR), '') || '-' || coalesce(CAST(_month AS VARCHAR), '') AS time_period,
        sum(total_crime)::BIGINT AS crime_count FROM {STAR2} GROUP BY _station, _year, _month)"""

REPORT_STATION_REGION_SQL = _q("report_station_region",
                               f"SELECT _region AS region, _station AS station, sum(total_crime)::BIGINT AS crime_count "
                               f"FROM {STAR2} GROUP BY 1, 2")
REPORT_TOP_STATIONS_SQL = _q("report_top_stations", f"""
SELECT row_number() OVER (ORDER BY total_crime DESC, station ASC NULLS LAST)::INTEGER AS rank, station, total_crime
FROM (SELECT _station AS station, sum(total_crime)::BIGINT AS total_crime FROM {STAR2} GROUP BY 1)
ORDER BY total_crime DESC, station ASC NULLS LAST LIMIT 10""")
REPORT_SEVERITY_SQL = _q("report_severity", """
SELECT crime_severity, CASE crime_severity WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' END AS severity_level,
       sum(total_crime)::BIGINT AS severity_count FROM fact2 GROUP BY crime_severity""")
REPORT_TYPE_BY_AREA_SQL = _q("report_type_by_area",
                             f"SELECT _area AS area, _type AS crime_type, sum(total_crime)::BIGINT AS crime_count "
                             f"FROM {STAR2} GROUP BY 1, 2")
REPORT_STATION_MONTH_SQL = _q("report_station_month", f"SELECT * FROM {STATION_MONTH}")
DENSIFY_SERIES_SQL = _q("densify_series", f"""
SELECT s.station, p.time_period, coalesce(m.crime_count, 0) AS crime_count
FROM (SELECT DISTINCT station FROM {STATION_MONTH}) s
CROSS JOIN (SELECT DISTINCT time_period FROM {STATION_MONTH}) p
LEFT JOIN {STATION_MONTH} m ON m.station IS NOT DISTINCT FROM s.station AND m.time_period = p.time_period""")


def _rates(group: str, where: str = "") -> str:
    return f"""
SELECT {group}, sum(CASE WHEN total_crime <> 0 THEN 100.0 * resolved_crime / total_crime END) AS summed_rate,
       CASE WHEN sum(total_crime)::BIGINT <> 0 THEN 100.0 * sum(resolved_crime)::BIGINT / sum(total_crime)::BIGINT END AS resolution_rate,
       sum(resolved_crime)::BIGINT AS resolved, sum(total_crime)::BIGINT AS total
FROM view2 {where} GROUP BY {group}"""


REPORT_RESOLUTION_BY_REGION_SQL = _q("report_resolution_by_region", _rates(
    "region_name", f"WHERE year BETWEEN {RESOLUTION_YEARS[0]} AND {RESOLUTION_YEARS[1]}"))
REPORT_STATION_PERFORMANCE_SQL = _q("report_station_performance", _rates("station_name"))
REPORT_TREND_BY_TYPE_SQL = _q("report_trend_by_type", "SELECT crime_type_name, year, month, sum(total_crime)::BIGINT AS total "
                                                      "FROM view2 GROUP BY 1, 2, 3")
REPORT_YEARLY_TREND_SQL = _q("report_yearly_trend", "SELECT year, sum(resolved_crime)::BIGINT AS resolved, "
                                                    "sum(total_crime)::BIGINT AS total, sum(unresolved_crime)::BIGINT AS unresolved "
                                                    "FROM view2 GROUP BY year")
REPORT_STATION_BY_TYPE_SQL = _q("report_station_by_type", "SELECT crime_type_name, station_name, "
                                                          "sum(total_crime)::BIGINT AS total FROM view2 GROUP BY 1, 2")
RESOLVED_HISTOGRAM_SQL = _q("resolved_histogram", f"""
SELECT CAST(floor(resolved_crime / {HISTOGRAM_WIDTH!r}) AS BIGINT) AS bin_index,
       CAST(floor(resolved_crime / {HISTOGRAM_WIDTH!r}) AS BIGINT) * CAST({HISTOGRAM_WIDTH!r} AS DOUBLE) AS bin_start,
       count(*) AS row_count FROM view2 GROUP BY 1""")
CRIME_CHANGE_SQL = _q("crime_change", """
SELECT year, total_crime, total_crime - lag(total_crime) OVER (ORDER BY year) AS crime_change
FROM (SELECT year, sum(total_crime)::BIGINT AS total_crime FROM view2 WHERE year IS NOT NULL GROUP BY year)""")
PIVOT_RESOLVED_BY_STATION_SQL = _q("pivot_resolved_by_station", "SELECT station_name, sum(resolved_crime)::BIGINT AS "
                                                                "resolved_crime FROM view2 GROUP BY 1")
PIVOT_TYPE_BY_REGION_SQL = _q("pivot_type_by_region", "SELECT region_name, crime_type_name, sum(total_crime)::BIGINT AS "
                                                      "total_crime FROM view2 GROUP BY 1, 2")
PIVOT_BUSIEST_MONTH_SQL = _q("pivot_busiest_month", """
SELECT month, total_crime, rank() OVER (ORDER BY total_crime DESC)::INTEGER AS busy_rank
FROM (SELECT month, sum(total_crime)::BIGINT AS total_crime FROM view2 GROUP BY month)""")
PIVOT_TOTAL_BY_CITY_SQL = _q("pivot_total_by_city", "SELECT city, sum(total_crime)::BIGINT AS total_crime FROM view2 GROUP BY 1")
PIVOT_REPEAT_OFFENCES_SQL = _q("pivot_repeat_offences", "SELECT station_name, crime_type_name, sum(total_crime)::BIGINT AS "
                                                        "total_crime FROM view2 GROUP BY 1, 2 HAVING sum(total_crime)::BIGINT > 1")
POSTCODE_HOTSPOTS_SQL = _q("postcode_hotspots", """
SELECT source_system, region_name, rank, postcode, crimes FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system, region_name ORDER BY crimes DESC, postcode)::INTEGER AS rank
  FROM (SELECT source_system, region_name, pc AS postcode, count(*) AS crimes
        FROM (SELECT source_system, region_name, NULLIF(regexp_replace(upper(crime_location), '\\s+', '', 'g'), '') AS pc
              FROM conformed2) WHERE pc IS NOT NULL GROUP BY 1, 2, 3)) WHERE rank <= 5""")
PARTITION_BY_YEAR_SQL = _q("partition_by_year", "SELECT year(report_date)::INTEGER AS report_year, count(*) AS "
                                                "crime_count FROM conformed2 GROUP BY 1")
SPLIT_VERTICAL_SQL = _q("split_vertical", "SELECT * FROM conformed2")
CHECK_FOREIGN_KEYS_SQL = _q("check_foreign_keys", """
SELECT 'fk1_region_key' AS fk_column, fk1_region_key AS fk_value, count(*) AS orphan_rows FROM fact2
WHERE fk1_region_key IS NULL OR fk1_region_key NOT IN (SELECT region_key FROM dim_location2) GROUP BY 1, 2
UNION ALL SELECT 'fk2_time_key', fk2_time_key, count(*) FROM fact2
WHERE fk2_time_key IS NULL OR fk2_time_key NOT IN (SELECT time_key FROM dim_time2) GROUP BY 1, 2
UNION ALL SELECT 'fk3_crime_type_key', fk3_crime_type_key, count(*) FROM fact2
WHERE fk3_crime_type_key IS NULL OR fk3_crime_type_key NOT IN (SELECT crime_type_key FROM dim_crime_type2) GROUP BY 1, 2
UNION ALL SELECT 'fk4_police_station_key', fk4_police_station_key, count(*) FROM fact2
WHERE fk4_police_station_key IS NULL
   OR fk4_police_station_key NOT IN (SELECT police_station_key FROM dim_police_station2) GROUP BY 1, 2
UNION ALL SELECT 'fk5_crime_status_key', fk5_crime_status_key, count(*) FROM fact2
WHERE fk5_crime_status_key IS NULL
   OR fk5_crime_status_key NOT IN (SELECT crime_status_key FROM dim_crime_status2) GROUP BY 1, 2""")


def _width(table: str, column: str, width: int) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS declared_width, "
            f"count(*) FILTER (WHERE strlen({column}) > {width}) AS over_count, "
            f"max(strlen({column}))::INTEGER AS max_bytes FROM {table}2")


def _widths() -> str:
    from martwright.plans.audits import DIMENSION_WIDTHS

    return "\nUNION ALL ".join(_width(t, c, w) for t, cols in DIMENSION_WIDTHS.items() for c, w in cols.items())


CHECK_WIDTHS_SQL = _q("check_widths", _widths())


FACT_CRIME_MERGE_SQL = _q("fact_crime_merge", """
SELECT row_number() OVER (ORDER BY fk1_region_key, fk2_time_key, fk3_crime_type_key, fk4_police_station_key,
                                   fk5_crime_status_key) AS fact_crime_key, *
FROM (SELECT count(*) AS total_crime,
             count(*) FILTER (WHERE upper(trim(crime_status)) = 'CLOSED') AS resolved_crime,
             count(*) FILTER (WHERE crime_status IS NOT NULL AND upper(trim(crime_status)) <> 'CLOSED')
               AS unresolved_crime,
             count(*) FILTER (WHERE upper(trim(crime_status)) IN ('ESCALATE', 'ESCALATED'))::INTEGER AS escalated_flag,
             max(CASE upper(trim(type_severity)) WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1
                 ELSE 0 END) AS crime_severity,
             fk1_region_key, fk2_time_key, fk3_crime_type_key, fk4_police_station_key, fk5_crime_status_key
      FROM keyed2
      GROUP BY fk1_region_key, fk2_time_key, fk3_crime_type_key, fk4_police_station_key, fk5_crime_status_key)""")

PRIMARY_KEY_TABLES = {
    "pl_reported_crime": "reported_crime_id", "pl_crime_type": "crime_type_id", "pl_station": "station_id",
    "pl_area": "area_id", "pl_police_employee": "emp_id", "crime_register": "crime_id",
    "wales_location": "location_id", "wales_region": "region_id", "officer": "officer_id",
}
CHECK_PRIMARY_KEY_SQL = _q("check_primary_key", "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR count(*) > 1" for t, k in PRIMARY_KEY_TABLES.items()), ctes=None)


def _null_counts() -> str:
    from martwright.sources.tables import ALL_TABLES, SOURCE_SCHEMAS

    parts = []
    for t in ALL_TABLES:
        for c in SOURCE_SCHEMAS[t].fieldNames():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
                         f"AS null_count, count(*) AS row_count FROM {t}")
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _q("check_not_null", _null_counts(), ctes=None)

_ORPHAN_RELATIONS = [
    ("pl_reported_crime.fk1_crime_type_id", "pl_reported_crime", "fk1_crime_type_id",
     "SELECT crime_type_id AS v FROM pl_crime_type"),
    ("pl_reported_crime.fk2_station_id", "pl_reported_crime", "fk2_station_id", "SELECT station_id AS v FROM pl_station"),
    ("pl_station.fk1_area_id", "pl_station", "fk1_area_id", "SELECT area_id AS v FROM pl_area"),
    ("pl_work_allocation.s_reported_crime_id", "pl_work_allocation", "s_reported_crime_id",
     "SELECT reported_crime_id AS v FROM pl_reported_crime UNION ALL SELECT reported_crime_id FROM pl_crime_updates"),
    ("pl_work_allocation.lead_police_officer", "pl_work_allocation", "lead_police_officer",
     "SELECT emp_id AS v FROM pl_police_employee"),
    ("crime_register.location_id", "crime_register", "location_id", "SELECT location_id AS v FROM wales_location"),
    ("crime_register.police_id", "crime_register", "police_id", "SELECT officer_id AS v FROM officer"),
    ("wales_location.region_id", "wales_location", "region_id", "SELECT region_id AS v FROM wales_region"),
    ("offence.crime_id", "offence", "crime_id", "SELECT crime_id AS v FROM crime_register"),
]
SOURCE_ORPHANS_SQL = _q("source_orphans", "\nUNION ALL ".join(
    f"SELECT '{name}' AS relation, {col} AS fk_value, count(*) AS row_count FROM {child} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT v FROM ({parent}) WHERE v IS NOT NULL) GROUP BY {col}"
    for name, child, col, parent in _ORPHAN_RELATIONS), ctes=None)

ASSIGN_CRIME_KEYS_SQL = _q("assign_crime_keys", """
SELECT crime_id, row_number() OVER (ORDER BY crime_id) AS crime_key, 1 AS batch
FROM (SELECT DISTINCT reported_crime_id AS crime_id FROM pl_reported_crime)
UNION ALL
SELECT crime_id, (SELECT count(DISTINCT reported_crime_id) FROM pl_reported_crime)
                 + row_number() OVER (ORDER BY crime_id), 2
FROM (SELECT DISTINCT reported_crime_id AS crime_id FROM pl_crime_updates
      WHERE reported_crime_id NOT IN (SELECT reported_crime_id FROM pl_reported_crime))""", ctes=None)

_TRACKED = "date_reported, date_closed, crime_status, crime_postcode, fk1_crime_type_id, fk2_station_id"
CRIME_STATUS_HISTORY_SQL = _q("crime_status_history", f"""
SELECT reported_crime_id, version_at AS valid_from,
       lead(version_at) OVER (PARTITION BY reported_crime_id ORDER BY version_at, batch_no) AS valid_to,
       lead(version_at) OVER (PARTITION BY reported_crime_id ORDER BY version_at, batch_no) IS NULL AS is_current,
       {_TRACKED}
FROM (SELECT *, lag(struct_pack(date_reported, date_closed, crime_status, crime_postcode, fk1_crime_type_id,
                                fk2_station_id)) OVER (PARTITION BY reported_crime_id ORDER BY version_at, batch_no)
                  AS prev
      FROM (SELECT reported_crime_id, TIMESTAMP '{SNAPSHOT_AT}' AS version_at, 0 AS batch_no, {_TRACKED}
            FROM pl_reported_crime
            UNION ALL
            SELECT DISTINCT reported_crime_id, extracted_at, batch_no, {_TRACKED} FROM pl_crime_updates))
WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(date_reported, date_closed, crime_status, crime_postcode,
                                                        fk1_crime_type_id, fk2_station_id)""", ctes=None)

_PC = "NULLIF(regexp_replace(upper({c}), '\\s+', '', 'g'), '')"
LINK_CROSS_SYSTEM_CRIMES_SQL = _q("link_cross_system_crimes", f"""
WITH m AS (
  SELECT 'PRCS' AS source_system, c.reported_crime_id AS crime_id, {_PC.format(c='c.crime_postcode')} AS pc,
         CAST(c.date_reported AS DATE) AS d, lower(trim(t.crime_type_desc)) AS ty
  FROM pl_reported_crime c JOIN pl_crime_type t ON c.fk1_crime_type_id = t.crime_type_id
  UNION ALL
  SELECT 'PS_WALES', r.crime_id, {_PC.format(c='l.post_code')}, CAST(r.reported_date AS DATE), lower(trim(r.crime_name))
  FROM (SELECT DISTINCT * FROM crime_register) r JOIN wales_location l ON r.location_id = l.location_id),
k AS (SELECT * FROM m WHERE pc IS NOT NULL AND d IS NOT NULL AND ty IS NOT NULL),
g AS (SELECT pc, d, ty, min(crime_id) FILTER (WHERE source_system = 'PRCS') AS group_id, count(*) AS group_size
      FROM k GROUP BY pc, d, ty
      HAVING count(*) FILTER (WHERE source_system = 'PRCS') > 0 AND count(*) FILTER (WHERE source_system <> 'PRCS') > 0)
SELECT k.source_system, k.crime_id, g.group_id, g.group_size FROM k JOIN g USING (pc, d, ty)""", ctes=None)

HEAVY_HITTER_POSTCODES_SQL = _q("heavy_hitter_postcodes", f"""
WITH p AS (
  SELECT {_PC.format(c='crime_postcode')} AS postcode FROM pl_reported_crime
  UNION ALL
  SELECT {_PC.format(c='l.post_code')} FROM (SELECT DISTINCT * FROM crime_register) r
  JOIN wales_location l ON r.location_id = l.location_id),
c AS (SELECT postcode, count(*) AS approx_count FROM p WHERE postcode IS NOT NULL GROUP BY postcode)
SELECT postcode, approx_count, approx_count / (SELECT sum(approx_count) FROM c)::DOUBLE AS share
FROM c WHERE approx_count >= 0.01 * (SELECT sum(approx_count) FROM c)""", ctes=None)

STREAM_LATEST_CRIME_STATE_SQL = _q("stream_latest_crime_state", """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reported_crime_id ORDER BY extracted_at DESC, batch_no DESC) AS rn
  FROM pl_crime_updates) WHERE rn = 1""", ctes=None)
STREAM_STATION_DAY_COUNTS_SQL = _q("stream_station_day_counts", """
SELECT fk2_station_id AS station_id, CAST(date_reported AS DATE) AS report_day, count(*) AS crime_count
FROM pl_reported_crime WHERE date_reported IS NOT NULL GROUP BY 1, 2""", ctes=None)
STREAM_OPEN_BACKLOG_SQL = _q("stream_open_backlog", f"""
SELECT fk2_station_id AS station_id,
       count(*) FILTER (WHERE crime_status IS NOT NULL AND upper(trim(crime_status)) <> 'CLOSED') AS open_crimes
FROM (SELECT *, row_number() OVER (PARTITION BY reported_crime_id ORDER BY version_at DESC, batch_no DESC) AS rn
      FROM (SELECT reported_crime_id, TIMESTAMP '{SNAPSHOT_AT}' AS version_at, 0 AS batch_no, fk2_station_id,
                   crime_status FROM pl_reported_crime
            UNION ALL
            SELECT reported_crime_id, extracted_at, batch_no, fk2_station_id, crime_status FROM pl_crime_updates))
WHERE rn = 1 GROUP BY 1""", ctes=None)
STREAM_QUARANTINE_FEED_SQL = _q("stream_quarantine_feed", f"""
, feed_rows AS (
  SELECT DISTINCT reported_crime_id, date_reported, date_closed, {_nn('crime_status')}, {_nn('crime_postcode')},
         fk1_crime_type_id, fk2_station_id, batch_no, extracted_at FROM pl_crime_updates),
staged AS (
  SELECT c.reported_crime_id AS crime_id, c.batch_no, c.extracted_at, t.crime_type_desc AS crime_type,
         a.area_name AS region_name, c.date_reported AS report_date, c.date_closed AS close_date, c.crime_status
  FROM feed_rows c JOIN c_type t ON c.fk1_crime_type_id = t.crime_type_id
  JOIN c_station s ON c.fk2_station_id = s.station_id JOIN c_area a ON s.fk1_area_id = a.area_id),
flags AS (
  SELECT crime_id, batch_no, extracted_at, crime_type IS NULL AS type_null,
         coalesce(lower(trim(crime_status)) = 'closed' AND close_date IS NULL, false) AS closed_no_date,
         coalesce(close_date < report_date, false) AS inverted_dates,
         coalesce(contains(region_name, ','), false) AS region_comma
  FROM staged)
SELECT * FROM flags WHERE type_null OR closed_no_date OR inverted_dates OR region_comma""", ctes="sources")

STATION_MONTH_CHANGE_SQL = _q("station_month_change", f"""
SELECT station, year, month, crime_count,
       crime_count - lag(crime_count) OVER (PARTITION BY station ORDER BY year, month) AS crime_change
FROM (SELECT _station AS station, _year AS year, _month AS month, sum(total_crime)::BIGINT AS crime_count
      FROM {STAR2} WHERE _year IS NOT NULL AND _month IS NOT NULL GROUP BY 1, 2, 3)""")
OPEN_CRIMES_BY_REGION_SQL = _q("open_crimes_by_region", """
SELECT source_system, region_name, count(*) AS crimes,
       count(*) FILTER (WHERE crime_status IS NOT NULL AND upper(trim(crime_status)) <> 'CLOSED') AS open_crimes,
       count(*) FILTER (WHERE crime_status IS NOT NULL AND upper(trim(crime_status)) <> 'CLOSED') / count(*)::DOUBLE
         AS open_share
FROM conformed2 GROUP BY 1, 2""")

STAGE_WALES_WINDOW_SQL = _q("stage_wales_window", f"""
SELECT c.reported_crime_id AS crime_id, c.date_reported AS report_date, NULLIF(t.crime_type_desc, '') AS crime_type,
       s.station_id, NULLIF(s.station_name, '') AS station_name, NULL::BIGINT AS region_id, NULL::VARCHAR AS region_name,
       NULL::VARCHAR AS crime_location, e.emp_id AS lead_officer_id, NULLIF(e.emp_name, '') AS officer_name,
       c.date_closed AS close_date, NULL::VARCHAR AS crime_status,
       CASE WHEN c.crime_status = 'Escalated' THEN 'Y' ELSE 'N' END AS escalated_flag,
       NULL::VARCHAR AS crime_severity, 'PS_Wales' AS source_system
FROM ps_reported_crime c
JOIN ps_crime_type t ON c.fk1_crime_type_id = t.crime_type_id
JOIN ps_station s ON c.fk2_station_id = s.station_id
LEFT JOIN ps_police_employee e ON c.fk3_emp_id = e.emp_id
WHERE c.date_reported BETWEEN TIMESTAMP '{PACKAGE_WINDOW[0]}' AND TIMESTAMP '{PACKAGE_WINDOW[1]}'""", ctes=None)

_TYPES_PICKED = f"crime_type_name IN ({_in(DASHBOARD_TYPES)})"
_REGIONS_PICKED = f"region_name IN ({_in(DASHBOARD_REGIONS)})"
_SHEET_TOTALS = "sum(total_crime)::BIGINT AS total, sum(resolved_crime)::BIGINT AS resolved, sum(unresolved_crime)::BIGINT AS unresolved"
_SHEET_RATES = ("sum(100.0 * resolved_crime / total_crime)::DOUBLE AS summed_rate, "
                "(100.0 * sum(resolved_crime) / sum(total_crime))::DOUBLE AS resolution_rate")
DASHBOARD_SELECTION_SQL = _q("dashboard_selection", f"""
SELECT 'resolution_by_region' AS sheet, region_name, NULL::VARCHAR AS crime_type_name, NULL::VARCHAR AS station_name,
       NULL::INT AS year, NULL::INT AS month, {_SHEET_TOTALS}, {_SHEET_RATES}
FROM view2 WHERE {_TYPES_PICKED} AND year BETWEEN {DASHBOARD_YEARS[0]} AND {DASHBOARD_YEARS[1]} GROUP BY region_name
UNION ALL
SELECT 'trend_by_type', NULL, crime_type_name, NULL, year, month, {_SHEET_TOTALS}, NULL, NULL
FROM view2 WHERE {_TYPES_PICKED} GROUP BY crime_type_name, year, month
UNION ALL
SELECT 'yearly_trend', NULL, NULL, NULL, year, NULL, {_SHEET_TOTALS}, NULL, NULL
FROM view2 WHERE {_REGIONS_PICKED} GROUP BY year
UNION ALL
SELECT 'station_performance', NULL, NULL, station_name, NULL, NULL, {_SHEET_TOTALS}, {_SHEET_RATES}
FROM view2 WHERE {_TYPES_PICKED} AND {_REGIONS_PICKED} GROUP BY station_name""")

TIME_TO_RESOLUTION_CURVE_SQL = _q("time_to_resolution_curve", f"""
, crime AS (
  SELECT source_system, region_name,
         coalesce(lower(trim(crime_status)) = 'closed' AND close_date <= TIMESTAMP '{SNAPSHOT_AT}', false) AS done,
         (epoch_us(CASE WHEN done THEN close_date ELSE TIMESTAMP '{SNAPSHOT_AT}' END) - epoch_us(report_date))
           // 86400000000 AS age
  FROM classified1 WHERE report_date < TIMESTAMP '{SNAPSHOT_AT}' AND NOT closed_no_date AND NOT inverted_dates),
ages AS (SELECT source_system, region_name, age, count(*) FILTER (WHERE done) AS resolved, count(*) AS n
         FROM crime GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY source_system, region_name ORDER BY age DESC) AS at_risk FROM ages)
SELECT source_system, region_name, age::INT AS age_days, at_risk::BIGINT AS at_risk, resolved,
       product(1 - resolved / at_risk::DOUBLE) OVER (PARTITION BY source_system, region_name ORDER BY age) AS share_open
FROM risk WHERE resolved > 0""")

TRACE_LOST_CRIMES_SQL = _q("trace_lost_crimes", """
, looked_up AS (
  SELECT c.reported_crime_id AS crime_id, t.crime_type_id, s.station_id, a.area_id
  FROM c_crime c LEFT JOIN c_type t ON c.fk1_crime_type_id = t.crime_type_id
  LEFT JOIN c_station s ON c.fk2_station_id = s.station_id LEFT JOIN c_area a ON s.fk1_area_id = a.area_id),
left_out AS (SELECT * FROM classified1 WHERE quality_class = 'unclassified')
SELECT 'PRCS' AS source_system, crime_id, 'unknown_type' AS reason FROM looked_up WHERE crime_type_id IS NULL
UNION ALL SELECT 'PRCS', crime_id, 'unknown_station' FROM looked_up WHERE station_id IS NULL
UNION ALL SELECT 'PRCS', crime_id, 'unknown_area' FROM looked_up WHERE station_id IS NOT NULL AND area_id IS NULL
UNION ALL SELECT source_system, crime_id, 'no_status' FROM left_out WHERE crime_status IS NULL
UNION ALL SELECT source_system, crime_id, 'no_region' FROM left_out WHERE region_name IS NULL
UNION ALL SELECT source_system, crime_id, 'no_report_date' FROM left_out
WHERE close_date IS NOT NULL AND report_date IS NULL""")

_STATE = "date_reported, date_closed, crime_status, crime_postcode, fk1_crime_type_id, fk2_station_id"
CRIME_HISTORY_AS_KNOWN_SQL = _q("crime_history_as_known", f"""
WITH versions AS (
  SELECT reported_crime_id AS id, TIMESTAMP '{SNAPSHOT_AT}' AS dated, 0 AS batch_no, ({_STATE}) AS state FROM pl_reported_crime
  UNION SELECT reported_crime_id, extracted_at, batch_no, ({_STATE}) FROM pl_crime_updates),
batches AS (SELECT b, row_number() OVER (ORDER BY b) AS i, lead(b) OVER (ORDER BY b) AS next_b
            FROM (SELECT 0 AS b UNION SELECT batch_no FROM pl_crime_updates)),
known AS (SELECT b, i, id, dated, arg_max(state, batch_no) AS state FROM batches JOIN versions ON batch_no <= b GROUP BY ALL),
marked AS (SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS starts
           FROM known WINDOW w AS (PARTITION BY b, id ORDER BY dated)),
periods AS (SELECT b, i, id, dated, lead(dated) OVER (PARTITION BY b, id ORDER BY dated) AS until, state FROM marked WHERE starts),
stretches AS (SELECT *, i - row_number() OVER (PARTITION BY id, dated, until, state ORDER BY i) AS stretch FROM periods),
ends AS (SELECT id, dated, until, state, min(b) AS known_from, max(b) AS last_b FROM stretches GROUP BY id, dated, until, state, stretch)
SELECT id AS reported_crime_id, dated AS valid_from, until AS valid_to, known_from::INT AS known_from,
       next_b::INT AS known_to, state[1] AS date_reported, state[2] AS date_closed, state[3] AS crime_status,
       state[4] AS crime_postcode, state[5] AS fk1_crime_type_id, state[6] AS fk2_station_id
FROM ends JOIN batches ON b = last_b""", ctes=None)

OFFICER_CASELOAD_SQL = _q("officer_caseload", f"""
WITH led AS (
  SELECT DISTINCT 'PRCS' AS source_system, emp_id AS officer_id, reported_crime_id AS id, date_reported AS reported,
         date_closed AS closed, crime_status AS status
  FROM pl_reported_crime JOIN pl_work_allocation ON s_reported_crime_id = reported_crime_id
  JOIN pl_police_employee ON emp_id = lead_police_officer
  UNION SELECT 'PS_WALES', officer_id, crime_id, reported_date, closed_date, crime_status
  FROM crime_register JOIN officer ON officer_id = police_id),
crime AS (SELECT source_system, officer_id, id, reported, CASE WHEN lower(trim(status)) = 'closed' THEN closed END AS until
          FROM led WHERE reported <= TIMESTAMP '{SNAPSHOT_AT}'
          AND (lower(trim(status)) IS DISTINCT FROM 'closed' OR closed >= reported)),
changes AS (SELECT source_system, officer_id, reported AS moment, 1 AS change FROM crime
            UNION ALL SELECT source_system, officer_id, until, -1 FROM crime WHERE until <= TIMESTAMP '{SNAPSHOT_AT}'),
moments AS (SELECT source_system, officer_id, moment, sum(sum(change)) OVER (
              PARTITION BY source_system, officer_id ORDER BY moment) AS held FROM changes
            GROUP BY source_system, officer_id, moment),
peaks AS (SELECT source_system, officer_id, max(held) AS peak, arg_max(held, moment) AS now FROM moments GROUP BY ALL),
firsts AS (SELECT source_system, officer_id, min(moment) AS first_at FROM moments JOIN peaks USING (source_system, officer_id)
           WHERE held = peak GROUP BY ALL)
SELECT source_system, officer_id, count(*) AS crimes, any_value(peak)::BIGINT AS peak_open,
       CASE WHEN any_value(peak) > 0 THEN any_value(first_at) END AS peak_from, any_value(now)::BIGINT AS open_now
FROM crime JOIN peaks USING (source_system, officer_id) JOIN firsts USING (source_system, officer_id)
GROUP BY source_system, officer_id""", ctes=None)
