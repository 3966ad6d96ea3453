"""The station dimension with its history, and crimes under the station valid when they were reported.

Stations are renamed and move between regions. Each delivered list of stations extends the
stored dimension: changed stations get a new row, and facts keep pointing to the row that was
valid on the report date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.history import apply_listing
from martwright.plans import star
from martwright.sources.storage import TableStore

HISTORY = "dim_station_history"
FACT = "fact_crime_by_station_history"
LISTS = "station_lists"
STATION_KEY = ["source_system", "station_id"]
HISTORY_SCHEMA = ("station_history_key long, source_system string, station_id long, station_name string, "
                  "region_id long, region_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")


def station_history(store: TableStore) -> DataFrame:
    """The stored station dimension; empty before the first list."""
    state = store.read_manifest(LISTS)
    return store.open(state["folder"] if state else [], HISTORY_SCHEMA)


def apply_station_list(store: TableStore, stations: DataFrame, valid_from: str | None) -> DataFrame:
    """Extend the stored dimension by a list of stations valid from a moment on (None: since ever).

    Lists come in order of time. The table and the list's date are published together, so a
    stopped run is repeated, and a list that was applied before changes nothing. Fails if
    another session has applied a list in the meantime.
    """
    state = store.read_manifest(LISTS) or {"applied": []}
    applied = state["applied"]
    if valid_from in applied:
        return station_history(store)
    if applied and (valid_from is None or valid_from < (applied[-1] or "")):
        raise ValueError(f"the list valid from {valid_from} is older than the last one applied, {applied[-1]}")
    history = apply_listing(station_history(store), stations, STATION_KEY, ["station_name", "region_id"], valid_from,
                            "station_history_key")
    folder = store.save(HISTORY, history)
    store.write_manifest(LISTS, {"folder": folder, "applied": [*applied, valid_from]}, len(applied) + 1)
    return store.open(folder, HISTORY_SCHEMA)


def fact_by_station_history(store: TableStore, conformed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Write and return the crime fact whose station key names the row valid at the report date.

    A crime without a report date goes to the station's current row. Crimes without a
    station have a NULL station key, so no crime is lost.
    """
    keyed = star.resolve_keys(conformed, dims, station_history=station_history(store))
    return store.write(FACT, star.fact_crime(keyed))


def crimes_by_station_period(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every row of the station dimension with the crimes reported while it was valid."""
    crimes = fact.groupBy("fk4_police_station_key").agg(F.sum("total_crime").alias("crimes"))
    joined = history.join(crimes, history["station_history_key"] == crimes["fk4_police_station_key"], "left")
    return joined.select(*STATION_KEY, "station_name", "region_id", "region_name", "valid_from", "valid_to",
                         F.coalesce("crimes", F.lit(0)).alias("crimes"))
