"""Staging: flatten each source system into one row per crime.

Both systems land in the same 15-column layout, tagged with their source
system, which is part of every business key (crime ids of the two systems
overlap). The lookups of fixed size (types, stations, areas, regions) are
small enough for Spark to broadcast by its size estimate; the bridge from
crime to officer and the offences are reduced to one row per crime before
they meet the crimes, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.dates import in_window
from martwright.functions.scoring import (
    escalation_flag,
    prcs_severity,
    rank_to_wales_severity,
    wales_offence_severity,
    wales_severity_rank,
)
from martwright.functions.text import join_name_parts
from martwright.operators.keys import max_key_of
from martwright.operators.merge import upsert
from martwright.operators.partners import mark_partners
from martwright.operators.versions import latest_version
from martwright.sources.storage import TableStore
from martwright.sources.tables import Sources, blank_to_null

PRCS = "PRCS"
PS_WALES = "PS_WALES"
PS_WALES_PACKAGE = "PS_Wales"

STAGING_COLUMNS = [
    "crime_id", "report_date", "crime_type", "station_id", "station_name", "region_id",
    "region_name", "crime_location", "lead_officer_id", "officer_name", "close_date",
    "crime_status", "escalated_flag", "crime_severity", "source_system",
]
STAGING_KEY = ["crime_id", "source_system"]
STAGING_ID = "staging_crime_id"

# Status token that marks an escalated crime in the scripts and in the package loaders.
ESCALATE_TOKEN = "ESCALATE"
PACKAGE_ESCALATE_TOKEN = "Escalated"

# Default window of the package loaders: calendar year 2024, both ends inclusive.
PACKAGE_WINDOW = ("2024-01-01 00:00:00", "2024-12-31 00:00:00")


def lead_officers(allocations: DataFrame, employees: DataFrame,
                  crime_col: str = "s_reported_crime_id", officer_col: str = "lead_police_officer",
                  consistent: bool = False) -> DataFrame:
    """One row per crime: the largest employee id and, independently, the largest name.

    Repeated allocations are removed first, then only allocations that find an
    employee count; both steps go by crime, so the allocations are moved once. The
    two maxima can come from different officers, as in the source system;
    ``consistent`` takes the name of the largest id instead.
    """
    pairs = (allocations.select(F.col(crime_col).alias("_crime"), F.col(officer_col).alias("_officer"))
             .filter(F.col("_officer").isNotNull()).repartition("_crime").distinct())
    staff = employees.select("emp_id", "emp_name")
    matched = pairs.join(staff, pairs["_officer"] == staff["emp_id"], "inner")
    name = F.max_by("emp_name", "emp_id") if consistent else F.max("emp_name")
    return matched.groupBy("_crime").agg(F.max("emp_id").alias("lead_officer_id"), name.alias("officer_name"))


def stage_prcs_rows(crimes: DataFrame, types: DataFrame, stations: DataFrame, areas: DataFrame,
                    officers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stage PRCS crimes (base rows or feed versions) against the lookups.

    Crimes whose type, station or station area finds no row are dropped.
    ``officers`` is the output of :func:`lead_officers`. ``keep`` lists extra
    crime columns to carry through (feed batch and extraction time, say).
    """
    keep = keep or []
    t = types.select(F.col("crime_type_id"), F.col("crime_type_desc").alias("crime_type"))
    s = stations.select("station_id", "station_name", F.col("fk1_area_id"))
    a = areas.select(F.col("area_id").alias("region_id"), F.col("area_name").alias("region_name"))
    # Officers come first: that join moves the crimes, which are narrow before they get their names.
    rows = (crimes
            .join(officers, crimes["reported_crime_id"] == officers["_crime"], "left")
            .join(t, crimes["fk1_crime_type_id"] == t["crime_type_id"], "inner")
            .join(s, crimes["fk2_station_id"] == s["station_id"], "inner")
            .join(a, s["fk1_area_id"] == a["region_id"], "inner"))
    return rows.select(
        F.col("reported_crime_id").alias("crime_id"),
        F.col("date_reported").alias("report_date"),
        "crime_type", "station_id", "station_name", "region_id", "region_name",
        F.col("crime_postcode").alias("crime_location"),
        "lead_officer_id", "officer_name",
        F.col("date_closed").alias("close_date"),
        "crime_status",
        escalation_flag("crime_status", ESCALATE_TOKEN).alias("escalated_flag"),
        prcs_severity("crime_type").alias("crime_severity"),
        F.lit(PRCS).alias("source_system"),
        *keep)


def stage_prcs(src: Sources) -> DataFrame:
    """One staging row per PRCS crime whose type, station and area resolve."""
    officers = lead_officers(src["pl_work_allocation"], src["pl_police_employee"])
    return stage_prcs_rows(src["pl_reported_crime"], src["pl_crime_type"], src["pl_station"],
                           src["pl_area"], officers)


def wales_severity(offences: DataFrame) -> DataFrame:
    """Highest offence severity per crime (one row per crime id)."""
    return (offences.groupBy("crime_id")
            .agg(F.max(wales_severity_rank(wales_offence_severity("offence_type"))).alias("_sev_rank")))


def stage_wales_rows(register: DataFrame, offences: DataFrame, locations: DataFrame,
                     regions: DataFrame, officers: DataFrame) -> DataFrame:
    """One staging row per distinct registered crime; every lookup is optional."""
    crimes = register.dropDuplicates(["crime_id"])
    sev = wales_severity(offences).withColumnRenamed("crime_id", "_sev_crime")
    loc = locations.select(F.col("location_id").alias("_loc_id"), "city_name", "post_code",
                           F.col("region_id").alias("_loc_region"))
    reg = regions.select(F.col("region_id"), "region_name")
    off = officers.select(F.col("officer_id"), "first_name", "middle_name", "last_name")
    rows = (crimes
            .join(sev, crimes["crime_id"] == sev["_sev_crime"], "left")
            .join(loc, crimes["location_id"] == loc["_loc_id"], "left")
            .join(reg, F.col("_loc_region") == reg["region_id"], "left")
            .join(off, crimes["police_id"] == off["officer_id"], "left"))
    return rows.select(
        "crime_id",
        F.col("reported_date").alias("report_date"),
        F.col("crime_name").alias("crime_type"),
        F.col("_loc_id").alias("station_id"),
        F.col("city_name").alias("station_name"),
        "region_id", "region_name",
        F.col("post_code").alias("crime_location"),
        F.col("police_id").alias("lead_officer_id"),
        join_name_parts("first_name", "middle_name", "last_name").alias("officer_name"),
        F.col("closed_date").alias("close_date"),
        "crime_status",
        escalation_flag("crime_status", ESCALATE_TOKEN).alias("escalated_flag"),
        rank_to_wales_severity(F.coalesce(F.col("_sev_rank"), F.lit(1))).alias("crime_severity"),
        F.lit(PS_WALES).alias("source_system"))


def stage_wales(src: Sources) -> DataFrame:
    return stage_wales_rows(src["crime_register"], src["offence"], src["wales_location"],
                            src["wales_region"], src["officer"])


def stage_sources(src: Sources) -> DataFrame:
    """Both systems in one staging layout (a bag union; keys never collide)."""
    return stage_prcs(src).unionByName(stage_wales(src))


def crime_key() -> Column:
    """One number per (crime_id, source_system): eight times the crime id plus the system's code.

    It follows from the row alone, so it never changes and needs no sort or lookup. A
    NULL crime id has its own keys. An id beyond 2**60 or an unknown system is an error.
    """
    system = F.col("source_system")
    code = F.when(system == PRCS, 0).when(system == PS_WALES, 1).when(system == PS_WALES_PACKAGE, 2).otherwise(
        F.raise_error(F.concat(F.lit("unknown source system: "), F.coalesce(system, F.lit("NULL")))).cast("int"))
    return (F.coalesce(F.col("crime_id") * 8, F.lit(4)) + code).cast("long")


def upsert_staging(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged rows on (crime_id, source_system).

    A match replaces every other column, NULLs included; a new key is inserted.
    ``staging_crime_id`` is the row's :func:`crime_key`.
    """
    merged = upsert(current.select(*STAGING_COLUMNS), staged.select(*STAGING_COLUMNS), STAGING_KEY)
    return merged.select(crime_key().alias(STAGING_ID), *STAGING_COLUMNS)


def latest_feed_versions(feed: DataFrame) -> DataFrame:
    """Latest version per crime of the change feed: greatest extraction time, then batch."""
    return latest_version(feed, "reported_crime_id", ["extracted_at", "batch_no"])


def stage_feed(src: Sources) -> DataFrame:
    """Staging rows of the latest feed version per crime (lookups as for base rows)."""
    return stage_feed_rows(src, src.raw("pl_crime_updates"))


def stage_feed_rows(src: Sources, feed: DataFrame) -> DataFrame:
    """Stage the latest version per crime of ``feed`` against the lookups of ``src``."""
    marked = mark_partners(src["pl_work_allocation"], [F.col("s_reported_crime_id")], feed, [F.col("reported_crime_id")])
    officers = lead_officers(marked.filter("partner").select("row.*"), src["pl_police_employee"])
    latest = latest_feed_versions(blank_to_null(feed))
    return stage_prcs_rows(latest, src["pl_crime_type"], src["pl_station"], src["pl_area"], officers)


def apply_crime_updates(base: DataFrame, staged_versions: DataFrame) -> DataFrame:
    """Upsert staged feed versions onto PRCS staging rows, keyed by crime id.

    A matched crime takes every staged column, NULLs included; a new crime is
    inserted; a crime whose latest version failed a lookup is not in
    ``staged_versions`` and so keeps its base row.
    """
    return upsert(base.select(*STAGING_COLUMNS), staged_versions.select(*STAGING_COLUMNS), ["crime_id"])


def stage_window_rows(crimes: DataFrame, types: DataFrame, stations: DataFrame, officers: DataFrame,
                      lo: str, hi: str, escalate_token: str, source_tag: str,
                      officer_on: tuple[str, str] = ("reported_crime_id", "_crime")) -> DataFrame:
    """The package loader: crimes reported in [lo, hi], 11 of the 15 columns filled.

    The window filter is applied to the scan first, so Parquet row groups
    outside it are skipped. Type and station must resolve; the officer is
    optional; ``officer_on`` names the columns of ``crimes`` and ``officers`` that
    match. Region, location, status and severity stay NULL.
    """
    inside = crimes.filter(in_window("date_reported", lo, hi))
    t = types.select("crime_type_id", F.col("crime_type_desc").alias("crime_type"))
    s = stations.select("station_id", "station_name")
    rows = (inside
            .join(t, inside["fk1_crime_type_id"] == t["crime_type_id"], "inner")
            .join(s, inside["fk2_station_id"] == s["station_id"], "inner")
            .join(officers, inside[officer_on[0]] == officers[officer_on[1]], "left"))
    return rows.select(
        F.col("reported_crime_id").alias("crime_id"),
        F.col("date_reported").alias("report_date"),
        "crime_type", "station_id", "station_name",
        F.lit(None).cast("long").alias("region_id"),
        F.lit(None).cast("string").alias("region_name"),
        F.lit(None).cast("string").alias("crime_location"),
        "lead_officer_id", "officer_name",
        F.col("date_closed").alias("close_date"),
        F.lit(None).cast("string").alias("crime_status"),
        escalation_flag("crime_status", escalate_token).alias("escalated_flag"),
        F.lit(None).cast("string").alias("crime_severity"),
        F.lit(source_tag).alias("source_system"))


def stage_prcs_window(src: Sources, lo: str = PACKAGE_WINDOW[0], hi: str = PACKAGE_WINDOW[1]) -> DataFrame:
    officers = lead_officers(src["pl_work_allocation"], src["pl_police_employee"])
    return stage_window_rows(src["pl_reported_crime"], src["pl_crime_type"], src["pl_station"],
                             officers, lo, hi, PACKAGE_ESCALATE_TOKEN, PRCS)


def stage_wales_window(src: Sources, lo: str = PACKAGE_WINDOW[0], hi: str = PACKAGE_WINDOW[1]) -> DataFrame:
    """The package loader over the Wales package extract, whose crimes name their officer themselves."""
    officers = src["ps_police_employee"].select(
        F.col("emp_id").alias("lead_officer_id"), F.col("emp_name").alias("officer_name"))
    return stage_window_rows(src["ps_reported_crime"], src["ps_crime_type"], src["ps_station"], officers, lo, hi,
                             PACKAGE_ESCALATE_TOKEN, PS_WALES_PACKAGE, officer_on=("fk3_emp_id", "lead_officer_id"))


def append_package_staging(store: TableStore, src: Sources, name: str = "package_staging") -> DataFrame:
    """Add the window's crimes of both systems to the stored staging table and return all of it.

    Every run adds its rows again under new ids; rows stored earlier are neither
    read nor rewritten, apart from the largest id.
    """
    rows = stage_prcs_window(src).unionByName(stage_wales_window(src)).select(*STAGING_COLUMNS)
    schema = T.StructType([T.StructField(STAGING_ID, T.LongType()), *rows.schema.fields])
    stored = store.read_parts(name, schema)
    # Unique within one write by partition and position, so numbering needs no sort.
    numbered = rows.withColumn(STAGING_ID, max_key_of(stored, STAGING_ID) + F.monotonically_increasing_id() + 1)
    store.write(name, numbered.select(STAGING_ID, *STAGING_COLUMNS))
    return store.read_parts(name, schema)
