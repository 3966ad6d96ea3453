"""Conformed table, transforms, dimensions and facts of the crime star schema.

A first load, a rerun and a refresh are the same code. Tables with a row per crime
take their keys from the crime itself; member tables are insert-only, so keys of
existing members never move and new ones get keys after the maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.dates import get_day, get_month, get_quarter, get_year
from martwright.functions.scoring import severity_score
from martwright.functions.text import normalised_word
from martwright.operators.keys import (
    add_dimension_members,
    assign_dense_keys,
    into_ranges,
    key_new_rows,
    max_key_of,
)
from martwright.operators.merge import ACTION_MATCHED, new_members, upsert
from martwright.operators.partners import mark_partners, replace_rows
from martwright.plans.staging import STAGING_COLUMNS, crime_key

LONG, INT, STR, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()

CONFORM_KEY = ["crime_id", "source_system"]
# Columns a later batch may change; report date, station, region and officer ids stay as first loaded.
CONFORM_UPDATES = ["crime_type", "station_name", "region_name", "officer_name", "crime_location",
                   "close_date", "crime_status", "escalated_flag", "crime_severity"]
MERGE_ACTION = "merge_action"
# Whether a conformed row was first loaded by the base load or by a change-feed refresh.
ORIGIN = "origin"
CONFORMED_COLUMNS = ["gb_id", *STAGING_COLUMNS]


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _staging_fields():
    types = {"crime_id": LONG, "report_date": TS, "station_id": LONG, "region_id": LONG,
             "lead_officer_id": LONG, "close_date": TS}
    return [(c, types.get(c, STR)) for c in STAGING_COLUMNS]


STAGING_SCHEMA = _schema(("staging_crime_id", LONG), *_staging_fields())
CONFORMED_SCHEMA = _schema(("gb_id", LONG), *_staging_fields(), (ORIGIN, STR), (MERGE_ACTION, STR))

TRANSFORM_SCHEMAS = {
    "transform_location": _schema(("region_key", LONG), ("region_id", LONG), ("region_name", STR),
                                  ("area", STR), ("city", STR), ("source_system", STR)),
    "transform_station": _schema(("station_key", LONG), ("station_id", LONG), ("station_name", STR),
                                 ("region_id", LONG), ("source_system", STR)),
}

# Dimension: (key column, natural attributes in key order, source transform).
DIMENSIONS = {
    "dim_location": ("region_key", ["region_id", "region_name", "area", "city", "data_source"],
                     "transform_location"),
    "dim_time": ("time_key", ["year", "month", "day", "quarter"], "transform_time"),
    "dim_crime_type": ("crime_type_key", ["crime_type_name", "crime_category", "severity_level",
                                          "data_source"], "transform_crime_type"),
    "dim_crime_type_per_crime": ("crime_type_key", ["crime_id", "crime_type_name", "crime_category",
                                                    "severity_level", "data_source"], "transform_crime_type"),
    "dim_police_station": ("police_station_key", ["station_id", "station_name", "data_source"],
                           "transform_station"),
    "dim_crime_status": ("crime_status_key", ["crime_status", "data_source"], "transform_status"),
}
_ATTR_TYPES = {"region_id": LONG, "crime_id": LONG, "station_id": LONG, "year": INT, "month": INT,
               "day": INT, "quarter": INT}
DIMENSION_SCHEMAS = {
    name: _schema((key, LONG), *[(a, _ATTR_TYPES.get(a, STR)) for a in attrs])
    for name, (key, attrs, _) in DIMENSIONS.items()
}

FACT_KEYS = ["fk1_region_key", "fk2_time_key", "fk3_crime_type_key", "fk4_police_station_key",
             "fk5_crime_status_key"]
FACT_COLUMNS = ["fact_crime_key", "total_crime", "resolved_crime", "unresolved_crime", "escalated_flag",
                "crime_severity", *FACT_KEYS]
FACT_SCHEMA = _schema(("fact_crime_key", LONG), ("total_crime", LONG), ("resolved_crime", LONG),
                      ("unresolved_crime", LONG), ("escalated_flag", INT), ("crime_severity", INT),
                      *[(k, LONG) for k in FACT_KEYS])

# Status words of the alternative fact load, compared trimmed and upper-cased.
RESOLVED_WORDS = ("CLOSED",)
ESCALATED_WORDS = ("ESCALATE", "ESCALATED")
# Groups with more crimes than this are flagged by the threshold fact variant.
ESCALATION_THRESHOLD = 100


# ---------------------------------------------------------------- conformed table

def conform(current: DataFrame, formatted: DataFrame, origin: str = "base") -> DataFrame:
    """Merge formatted rows into the conformed table on (crime_id, source_system).

    A matched row takes the nine changeable columns from the new rows, NULLs
    included. A row first loaded by the base load keeps its report date and
    station, region and officer ids; a row first seen in the change feed
    follows its latest version in every column, so refreshes do not depend on
    how the feed is split into runs. A new key is inserted whole with the given
    ``origin``; a conformed row the new rows lack stays. ``gb_id`` is the row's
    :func:`~martwright.plans.staging.crime_key`. ``merge_action`` records what
    happened to each row.
    """
    merged = upsert(current.select(*STAGING_COLUMNS, ORIGIN), formatted.select(*STAGING_COLUMNS), CONFORM_KEY,
                    update_cols=CONFORM_UPDATES, action_col=MERGE_ACTION, keep_if=F.col(ORIGIN) == F.lit("base"))
    return merged.select(crime_key().alias("gb_id"), *STAGING_COLUMNS,
                         F.coalesce(F.col(ORIGIN), F.lit(origin)).alias(ORIGIN), MERGE_ACTION)


def mark_named(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Conformed rows as ``row``, with ``partner`` False for crimes that ``changes`` surely does not name."""
    key = [F.col(c) for c in CONFORM_KEY]
    return mark_partners(current, key, changes, key)


def named_crimes(conformed: DataFrame, changes: DataFrame) -> DataFrame:
    """The conformed rows of all crimes that ``changes`` names, and of a few others."""
    return mark_named(conformed, changes).filter("partner").select("row.*")


def changed_crimes(current: DataFrame, formatted: DataFrame, left_out: DataFrame) -> DataFrame:
    """The conformed rows of the crimes that a refresh names, merged with their rows in ``current``.

    ``left_out`` are changed crimes whose latest row is unclassified; their conformed rows stay.
    """
    held = F.col("_held")
    changes = formatted.select(*STAGING_COLUMNS, F.lit(False).alias("_held")).unionByName(
        left_out.select(*STAGING_COLUMNS, F.lit(True).alias("_held")))
    merged = upsert(named_crimes(current.select(*STAGING_COLUMNS, ORIGIN), changes), changes, CONFORM_KEY,
                    update_cols=CONFORM_UPDATES, action_col=MERGE_ACTION, keep_if=F.col(ORIGIN) == F.lit("base"),
                    hold_if=held, unnamed_action="unnamed")
    return merged.filter(F.col(MERGE_ACTION) != "unnamed").select(
        crime_key().alias("gb_id"), *STAGING_COLUMNS, F.coalesce(F.col(ORIGIN), F.lit("feed")).alias(ORIGIN), MERGE_ACTION)


def conform_changes(current: DataFrame, formatted: DataFrame, left_out: DataFrame) -> DataFrame:
    """Merge a refresh into the conformed table by the rows of its changed PRCS crimes alone.

    The result equals :func:`conform` over the whole staging table: crimes the feed does not
    name are in it as before, so they count as matched.
    """
    before = current.select(crime_key().alias("gb_id"), *STAGING_COLUMNS, ORIGIN, F.lit(ACTION_MATCHED).alias(MERGE_ACTION))
    return replace_rows(before, changed_crimes(current, formatted, left_out), CONFORM_KEY)


# ---------------------------------------------------------------- transforms

def location_rows(conformed: DataFrame) -> DataFrame:
    """The location of each crime."""
    return conformed.select("region_id", "region_name", F.col("crime_location").alias("area"),
                            F.col("station_name").alias("city"), "source_system")


def transform_location(current: DataFrame, conformed: DataFrame) -> DataFrame:
    """Distinct (region id, region, postcode area, station city, source) members; insert-only."""
    attrs = ["region_id", "region_name", "area", "city", "source_system"]
    fresh = new_members(current, location_rows(conformed), attrs)
    keyed = assign_dense_keys(fresh, "region_key", attrs, start=max_key_of(current, "region_key"))
    return current.unionByName(keyed.select(*current.columns))


def time_rows(conformed: DataFrame) -> DataFrame:
    """A 'Reported' and a 'Closed' row per crime, even when the date is NULL."""
    both = conformed.select(
        "crime_id", "source_system",
        F.explode(F.array(
            F.struct(F.lit("Reported").alias("date_type"), F.col("report_date").alias("full_date")),
            F.struct(F.lit("Closed").alias("date_type"), F.col("close_date").alias("full_date")),
        )).alias("_d"))
    return both.select(
        "crime_id", "source_system", F.col("_d.date_type").alias("date_type"),
        F.col("_d.full_date").alias("full_date"),
        get_year("_d.full_date").alias("year"), get_month("_d.full_date").alias("month"),
        get_day("_d.full_date").alias("day"), get_quarter("_d.full_date").alias("quarter"))


def transform_time(conformed: DataFrame) -> DataFrame:
    """Calendar parts of both dates of each crime; ``date_id`` is twice the crime's key, plus 1 for 'Closed'."""
    date_id = crime_key() * 2 + (F.col("date_type") == "Closed").cast("int")
    return time_rows(conformed).select(date_id.alias("date_id"), "*")


def transform_crime_type(conformed: DataFrame) -> DataFrame:
    """Type, region and severity per crime with an always-NULL category."""
    return conformed.select(crime_key().alias("crime_type_key"), "crime_id", "source_system", "crime_type",
                            F.col("region_id").cast("long"), F.lit(None).cast("string").alias("crime_category"),
                            F.col("crime_severity").alias("severity_level"))


def transform_station(current: DataFrame, conformed: DataFrame) -> DataFrame:
    """Distinct (station id, name, region id, source) members; insert-only."""
    attrs = ["station_id", "station_name", "region_id", "source_system"]
    fresh = new_members(current, conformed.select(*attrs), attrs)
    keyed = assign_dense_keys(fresh, "station_key", attrs, start=max_key_of(current, "station_key"))
    return current.unionByName(keyed.select(*current.columns))


def transform_status(conformed: DataFrame) -> DataFrame:
    """Status per crime as conformed (not normalised)."""
    return conformed.select(crime_key().alias("crime_status_key"), F.col("crime_id").alias("crime_status_id"),
                            "source_system", "crime_status")


# Projections of the conformed table: every load derives them anew.
CRIME_TRANSFORMS = {
    "transform_time": transform_time,
    "transform_crime_type": transform_crime_type,
    "transform_status": transform_status,
}
# Insert-only member tables: a load adds to the current table.
MEMBER_TRANSFORMS = {
    "transform_location": transform_location,
    "transform_station": transform_station,
}


# What each transform takes from the crimes, before keys and duplicates.
TRANSFORM_ROWS = {**CRIME_TRANSFORMS, "transform_location": location_rows, "transform_station": lambda conformed: conformed}


# ---------------------------------------------------------------- dimensions

def dimension_candidates(name: str, transform: DataFrame) -> DataFrame:
    """Natural attributes of a dimension's members, from its transform."""
    src = F.col("source_system").alias("data_source")
    if name == "dim_location":
        return transform.select("region_id", "region_name", "area", "city", src)
    if name == "dim_time":
        return transform.select("year", "month", "day", "quarter")
    if name == "dim_crime_type":
        return transform.select(F.col("crime_type").alias("crime_type_name"), "crime_category",
                                "severity_level", src)
    if name == "dim_crime_type_per_crime":
        return transform.select("crime_id", F.col("crime_type").alias("crime_type_name"), "crime_category",
                                "severity_level", src)
    if name == "dim_police_station":
        return transform.select("station_id", "station_name", src)
    if name == "dim_crime_status":
        return transform.select("crime_status", src)
    raise KeyError(name)


def load_dimension(name: str, current: DataFrame, transform: DataFrame) -> DataFrame:
    """Insert-only: distinct new members, keys after the current maximum in attribute order."""
    key, attrs, _ = DIMENSIONS[name]
    return add_dimension_members(current, dimension_candidates(name, transform), attrs, key)


# ---------------------------------------------------------------- facts

def _null_safe_join(left: DataFrame, right: DataFrame, pairs: list[tuple[Column, str]]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [lc.eqNullSafe(right[rc]) for lc, rc in pairs])
    return left.join(right, cond, "left")


def _digest(*columns: Column) -> list[Column]:
    """Two 64-bit hashes that together stand for the values, NULLs included.

    Rows that are moved for a join carry them instead of long attributes. That two
    of 10**9 different members share both has a chance below 10**-20.
    """
    values = [part for c in columns for part in (c, c.isNull())]
    return [F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)]


def _location_digest(region_id: str, region_name: str, area: str, city: str, source: str) -> list[Column]:
    names = [F.col(c).cast("string") for c in (region_name, area, city, source)]
    first, second = _digest(F.col(region_id).cast("long"), *names)
    return [first.alias("_l_first"), second.alias("_l_second")]


def resolve_keys(conformed: DataFrame, dims: dict[str, DataFrame], type_dim: str = "dim_crime_type",
                 station_history: DataFrame | None = None) -> DataFrame:
    """Look up each conformed crime's member in the five dimensions, null-safely.

    The dimensions are small next to the crimes, so Spark broadcasts them when
    its size estimate allows and otherwise shuffles both sides on the
    attributes (adaptive execution splits a hot station or postcode). Each
    crime keeps its status and the type member's severity for the measures. With
    ``station_history`` the station key names the row of that table valid at the report
    date, or its current row if there is no date.
    """
    c = conformed.alias("c")
    loc = dims["dim_location"].select(
        F.col("region_key").alias("fk1_region_key"),
        *_location_digest("region_id", "region_name", "area", "city", "data_source"))
    tim = dims["dim_time"].select(F.col("time_key").alias("fk2_time_key"), F.col("year").alias("_t_y"),
                                  F.col("month").alias("_t_m"), F.col("day").alias("_t_d"),
                                  F.col("quarter").alias("_t_q"))
    if type_dim == "dim_crime_type_per_crime":
        typ = dims[type_dim].select(
            F.col("crime_type_key").alias("fk3_crime_type_key"), F.col("crime_id").alias("_y_id"),
            F.col("crime_type_name").alias("_y_name"), F.col("crime_category").alias("_y_cat"),
            F.col("severity_level").alias("_y_sev"), F.col("data_source").alias("_y_src"))
    else:
        typ = dims[type_dim].select(
            F.col("crime_type_key").alias("fk3_crime_type_key"), F.col("crime_type_name").alias("_y_name"),
            F.col("crime_category").alias("_y_cat"), F.col("severity_level").alias("_y_sev"),
            F.col("data_source").alias("_y_src"))
    sta = dims["dim_police_station"].select(
        F.col("police_station_key").alias("fk4_police_station_key"), F.col("station_id").alias("_s_id"),
        F.col("station_name").alias("_s_name"), F.col("data_source").alias("_s_src"))
    sts = dims["dim_crime_status"].select(
        F.col("crime_status_key").alias("fk5_crime_status_key"), F.col("crime_status").alias("_u_status"),
        F.col("data_source").alias("_u_src"))

    rows = c.select("crime_id", "source_system", "report_date",
                    *_location_digest("region_id", "region_name", "crime_location", "station_name", "source_system"),
                    "station_id", "station_name", "crime_type", "crime_severity", "crime_status",
                    get_year("report_date").alias("_y"), get_month("report_date").alias("_m"),
                    get_day("report_date").alias("_d"), get_quarter("report_date").alias("_q"))
    rows = _null_safe_join(rows, tim, [(F.col("_y"), "_t_y"), (F.col("_m"), "_t_m"), (F.col("_d"), "_t_d"),
                                       (F.col("_q"), "_t_q")])
    type_pairs = [(F.col("crime_type"), "_y_name"), (F.lit(None).cast("string"), "_y_cat"),
                  (F.col("crime_severity"), "_y_sev"), (F.col("source_system"), "_y_src")]
    if type_dim == "dim_crime_type_per_crime":
        type_pairs = [(F.col("crime_id"), "_y_id"), *type_pairs]
    rows = _null_safe_join(rows, typ, type_pairs)
    if station_history is None:
        rows = _null_safe_join(rows, sta, [(F.col("station_id"), "_s_id"), (F.col("station_name"), "_s_name"),
                                           (F.col("source_system"), "_s_src")])
    else:
        periods = station_history.select(
            F.col("station_history_key").alias("fk4_police_station_key"), F.col("station_id").alias("_s_id"),
            F.col("source_system").alias("_s_src"), F.col("valid_from").alias("_s_from"), F.col("valid_to").alias("_s_to"))
        at = F.col("report_date")
        started = F.col("_s_from").isNull() | at.isNull() | (at >= F.col("_s_from"))
        rows = rows.join(periods, [F.col("station_id") == F.col("_s_id"), F.col("source_system") == F.col("_s_src"),
                                   started, F.col("_s_to").isNull() | (at < F.col("_s_to"))], "left")
    rows = _null_safe_join(rows, sts, [(F.col("crime_status"), "_u_status"), (F.col("source_system"), "_u_src")])
    # Location, the largest dimension, comes last: if its join has to move the crimes, the other members are keys by then,
    # and the location is two numbers.
    rows = rows.join(loc, ["_l_first", "_l_second"], "left")
    return rows.select("crime_id", "source_system", "crime_status", F.col("_y_sev").alias("type_severity"),
                       *FACT_KEYS)


def _status_word(normalise: bool = True) -> Column:
    return normalised_word("crime_status") if normalise else F.col("crime_status")


def fact_measures(keyed: DataFrame, normalise_words: bool = True) -> DataFrame:
    """Per combination of the five keys: total, resolved, unresolved, escalation, severity.

    Status and severity words are compared trimmed and upper-cased; with
    ``normalise_words`` False they must match 'CLOSED' and 'HIGH' exactly.
    """
    word = _status_word(normalise_words)
    closed = word == F.lit("CLOSED")
    open_ = F.col("crime_status").isNotNull() & ~closed
    severity = normalised_word("type_severity") if normalise_words else F.col("type_severity")
    high = severity == F.lit("HIGH")
    return keyed.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("total_crime"),
        F.count_if(closed).alias("resolved_crime"),
        F.count_if(open_).alias("unresolved_crime"),
        F.max(F.when(high & open_, 1).otherwise(0)).cast("int").alias("escalated_flag"),
        F.max(severity_score("type_severity")).cast("int").alias("crime_severity"))


def fact_crime(keyed: DataFrame, normalise_words: bool = True) -> DataFrame:
    """The canonical fact, keyed 1..n in ascending order of the five foreign keys.

    It is rebuilt from the conformed table on every load and written as a new
    snapshot, so a rerun replaces rather than appends. Most crimes have a fact row of
    their own, so they are moved once, into the ranges of the keys, and counted there.
    """
    measures = fact_measures(into_ranges(keyed, FACT_KEYS), normalise_words)
    return assign_dense_keys(measures, "fact_crime_key", FACT_KEYS, in_ranges=True).select(*FACT_COLUMNS)


def fact_crime_merge(current: DataFrame, keyed: DataFrame,
                     resolved_words=RESOLVED_WORDS, escalated_words=ESCALATED_WORDS) -> DataFrame:
    """Alternative fact: upsert on the five keys with status-word counts and the highest score.

    A rerun replaces the measures of existing key tuples, never adds to them.
    """
    word = _status_word()
    resolved = word.isin(list(resolved_words))
    measures = keyed.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("total_crime"),
        F.count_if(resolved).alias("resolved_crime"),
        F.count_if(F.col("crime_status").isNotNull() & ~resolved).alias("unresolved_crime"),
        F.count_if(word.isin(list(escalated_words))).cast("int").alias("escalated_flag"),
        F.max(severity_score("type_severity")).cast("int").alias("crime_severity"))
    merged = upsert(current.select(*FACT_COLUMNS), measures, FACT_KEYS)
    return key_new_rows(merged, "fact_crime_key", start=max_key_of(current, "fact_crime_key"))


def fact_crime_threshold(keyed: DataFrame, threshold: int = ESCALATION_THRESHOLD) -> DataFrame:
    """Per time, type, station and status: crimes, and 1 when they exceed ``threshold``."""
    keys = FACT_KEYS[1:]
    return keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_crime"),
        F.when(F.count(F.lit(1)) > threshold, 1).otherwise(0).cast("int").alias("escalated_flag"),
        F.max(severity_score("type_severity")).cast("int").alias("crime_severity"))


def reporting_view(fact: DataFrame, dims: dict[str, DataFrame], type_dim: str = "dim_crime_type") -> DataFrame:
    """The flat 13-column view: each fact row with its members' attributes.

    Foreign keys are audited before the fact is published, so the inner joins
    lose no fact row.
    """
    loc = dims["dim_location"].select(F.col("region_key").alias("fk1_region_key"), "region_name", "area", "city")
    sta = dims["dim_police_station"].select(F.col("police_station_key").alias("fk4_police_station_key"),
                                            "station_name")
    tim = dims["dim_time"].select(F.col("time_key").alias("fk2_time_key"), "year", "month")
    typ = dims[type_dim].select(F.col("crime_type_key").alias("fk3_crime_type_key"), "crime_type_name")
    sts = dims["dim_crime_status"].select(F.col("crime_status_key").alias("fk5_crime_status_key"), "crime_status")
    rows = (fact.join(loc, "fk1_region_key").join(sta, "fk4_police_station_key").join(tim, "fk2_time_key")
            .join(typ, "fk3_crime_type_key").join(sts, "fk5_crime_status_key"))
    return rows.select("region_name", "area", "city", "station_name", "year", "month", "crime_type_name",
                       "crime_status", "total_crime", "resolved_crime", "unresolved_crime", "escalated_flag",
                       "crime_severity")


REPORTING_VIEW_COLUMNS = ["region_name", "area", "city", "station_name", "year", "month", "crime_type_name",
                          "crime_status", "total_crime", "resolved_crime", "unresolved_crime",
                          "escalated_flag", "crime_severity"]
