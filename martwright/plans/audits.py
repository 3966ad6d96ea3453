"""Audits of the sources and of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.constraints import (
    foreign_key_orphans,
    key_orphans,
    null_counts,
    primary_key_violations,
    union_all,
    width_overruns,
)
from martwright.operators.quality import UNCLASSIFIED
from martwright.plans.cleaning import QUALITY_CLASS
from martwright.plans.staging import PRCS, PS_WALES
from martwright.sources.tables import ALL_TABLES, PRIMARY_KEYS, Sources

# Declared widths, in UTF-8 bytes, of the dimension columns.
DIMENSION_WIDTHS = {
    "dim_location": {"region_name": 25, "area": 20, "city": 20, "data_source": 15},
    "dim_crime_type": {"crime_type_name": 20, "crime_category": 15, "severity_level": 8, "data_source": 15},
    "dim_police_station": {"station_name": 20, "data_source": 15},
    "dim_crime_status": {"crime_status": 10, "data_source": 15},
}


def check_primary_keys(src: Sources) -> DataFrame:
    """NULL or repeated primary-key values of the source tables (as delivered)."""
    return union_all([primary_key_violations(src.raw(t), k, t) for t, k in PRIMARY_KEYS.items()])


def check_not_null(src: Sources, tables=ALL_TABLES) -> DataFrame:
    """NULLs per column of every source table; an empty string is not NULL here."""
    return union_all([null_counts(src.raw(t), t) for t in tables])


def source_orphans(src: Sources) -> DataFrame:
    """Foreign-key values of the sources that reference no row."""
    raw = src.raw
    crime_ids = (raw("pl_reported_crime").select(F.col("reported_crime_id").alias("_id"))
                 .unionByName(raw("pl_crime_updates").select(F.col("reported_crime_id").alias("_id"))))
    relations = [
        ("pl_reported_crime.fk1_crime_type_id", raw("pl_reported_crime"), "fk1_crime_type_id",
         raw("pl_crime_type"), "crime_type_id"),
        ("pl_reported_crime.fk2_station_id", raw("pl_reported_crime"), "fk2_station_id",
         raw("pl_station"), "station_id"),
        ("pl_station.fk1_area_id", raw("pl_station"), "fk1_area_id", raw("pl_area"), "area_id"),
        ("pl_work_allocation.s_reported_crime_id", raw("pl_work_allocation"), "s_reported_crime_id",
         crime_ids, "_id"),
        ("pl_work_allocation.lead_police_officer", raw("pl_work_allocation"), "lead_police_officer",
         raw("pl_police_employee"), "emp_id"),
        ("crime_register.location_id", raw("crime_register"), "location_id", raw("wales_location"), "location_id"),
        ("crime_register.police_id", raw("crime_register"), "police_id", raw("officer"), "officer_id"),
        ("wales_location.region_id", raw("wales_location"), "region_id", raw("wales_region"), "region_id"),
        ("offence.crime_id", raw("offence"), "crime_id", raw("crime_register"), "crime_id"),
    ]
    return union_all([foreign_key_orphans(child, cc, parent, pc, name)
                      for name, child, cc, parent, pc in relations])


def check_widths(dims: dict[str, DataFrame], widths=DIMENSION_WIDTHS) -> DataFrame:
    """Dimension values longer than their declared widths; nothing is truncated."""
    return union_all([width_overruns(dims[t], t, w) for t, w in widths.items()])


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame], key_dims: dict) -> DataFrame:
    """Fact key values that are NULL or missing from their dimension."""
    return union_all([key_orphans(fact, fk, dims[d], k) for fk, (d, k) in key_dims.items()])


def officer_mismatches(staged_prcs: DataFrame, employees: DataFrame) -> DataFrame:
    """Staged crimes whose officer name is not the name of the staged officer id.

    The staged id and name are separate maxima, so they can describe two
    different officers; this lists every such crime.
    """
    names = employees.select(F.col("emp_id"), F.col("emp_name").alias("id_officer_name"))
    rows = staged_prcs.filter(F.col("lead_officer_id").isNotNull()).select("crime_id", "lead_officer_id",
                                                                           "officer_name")
    joined = rows.join(names, rows["lead_officer_id"] == names["emp_id"], "left")
    return (joined.filter(~F.col("officer_name").eqNullSafe(F.col("id_officer_name")))
            .select("crime_id", "lead_officer_id", "officer_name", "id_officer_name"))


class LostCrimesError(RuntimeError):
    """Listed and conformed crimes do not add up to the crimes of the sources."""


def _reasons(found: dict):
    """One row per reason whose condition holds."""
    return F.explode(F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in found.items()])))


def lost_crimes(src: Sources, classified: DataFrame) -> DataFrame:
    """Source crimes that never reach the mart, one row per crime and reason.

    Staging drops PRCS crimes whose type, station or area is unknown; cleaning leaves
    out rows that are neither good nor repairable.
    """
    crimes = (src["pl_reported_crime"]
              .join(src["pl_crime_type"].select("crime_type_id"), F.col("fk1_crime_type_id") == F.col("crime_type_id"), "left")
              .join(src["pl_station"].select("station_id", "fk1_area_id"), F.col("fk2_station_id") == F.col("station_id"), "left")
              .join(src["pl_area"].select("area_id"), F.col("fk1_area_id") == F.col("area_id"), "left"))
    dropped = crimes.select(F.lit(PRCS).alias("source_system"), F.col("reported_crime_id").alias("crime_id"), _reasons({
        "unknown_type": F.col("crime_type_id").isNull(),
        "unknown_station": F.col("station_id").isNull(),
        "unknown_area": F.col("station_id").isNotNull() & F.col("area_id").isNull(),
    }).alias("reason"))
    left_out = classified.filter(F.col(QUALITY_CLASS) == UNCLASSIFIED).select("source_system", "crime_id", _reasons({
        "no_status": F.col("crime_status").isNull(),
        "no_region": F.col("region_name").isNull(),
        "no_report_date": F.col("close_date").isNotNull() & F.col("report_date").isNull(),
    }).alias("reason"))
    return dropped.unionByName(left_out)


def check_all_crimes_accounted(src: Sources, lost: DataFrame, conformed: DataFrame) -> None:
    """Raise unless, per system, lost and conformed crimes add up to the source crimes."""
    def counted(crimes: DataFrame, sign: int) -> DataFrame:
        return crimes.groupBy("source_system").agg((F.count("*") * sign).alias("crimes"))

    prcs = src.raw("pl_reported_crime").select(F.lit(PRCS).alias("source_system"))
    wales = src.raw("crime_register").select(F.lit(PS_WALES).alias("source_system"), "crime_id").distinct()
    gaps = union_all([
        counted(prcs, 1), counted(wales, 1), counted(conformed, -1),
        counted(lost.select("source_system", "crime_id").distinct(), -1),
    ]).groupBy("source_system").agg(F.sum("crimes").alias("unexplained")).filter("unexplained <> 0").collect()
    if gaps:
        raise LostCrimesError(f"crimes neither listed nor conformed: {gaps}")
