"""Reports over the star schema and the flat reporting view.

Dashboard reports read the fact with its dimensions; spreadsheet-style
reports read the 13-column reporting view. Each is one aggregation with
map-side partial aggregation, followed at most by a sort of the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import year_month_label
from martwright.functions.scoring import score_label
from martwright.functions.text import closed_like, normalise_postcode
from martwright.operators.densify import densify
from martwright.operators.ranking import change_from_previous, competition_rank, top_k, top_k_per_group

# Default year range of the resolution report, both ends inclusive.
RESOLUTION_YEARS = (2012, 2019)
# Bin width of the resolved-crime histogram, bins pegged at 0.
HISTOGRAM_WIDTH = 0.303
TOP_STATIONS = 10
TOP_POSTCODES = 5
# What the dashboard shows until its user picks other types, regions or years.
DASHBOARD_TYPES = ["Burglary", "Robbery"]
DASHBOARD_REGIONS = ["Ashgrove", "Gwernydd"]
DASHBOARD_YEARS = (2012, 2019)


def slice_members(rows: DataFrame, column: str, members: list | None) -> DataFrame:
    """Keep the listed members of ``column``; None keeps every row, NULLs included."""
    return rows if members is None else rows.filter(F.col(column).isin(members))


def slice_years(rows: DataFrame, years: tuple[int, int] | None, column: str = "year") -> DataFrame:
    """Inclusive year range; a NULL year is outside any range. None keeps every row."""
    return rows if years is None else rows.filter(F.col(column).between(*years))


def cap_rows(rows: DataFrame, order: list, max_rows: int | None) -> DataFrame:
    """At most ``max_rows`` rows of a total order (a chart's row cap); None keeps all."""
    ordered = rows.orderBy(*order)
    return ordered if max_rows is None else ordered.limit(max_rows)


def _measure(count_rows: bool):
    """Crimes as the sum of ``total_crime`` (default) or as the number of fact rows."""
    return F.count(F.lit(1)) if count_rows else F.sum("total_crime")


def star_rows(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the member attributes the dashboard reports group by."""
    loc = dims["dim_location"].select(F.col("region_key").alias("fk1_region_key"),
                                      F.col("region_name").alias("_region"), F.col("area").alias("_area"))
    sta = dims["dim_police_station"].select(F.col("police_station_key").alias("fk4_police_station_key"),
                                            F.col("station_name").alias("_station"))
    tim = dims["dim_time"].select(F.col("time_key").alias("fk2_time_key"), F.col("year").alias("_year"),
                                  F.col("month").alias("_month"))
    typ = dims["dim_crime_type"].select(F.col("crime_type_key").alias("fk3_crime_type_key"),
                                        F.col("crime_type_name").alias("_type"))
    return (fact.join(loc, "fk1_region_key").join(sta, "fk4_police_station_key")
            .join(tim, "fk2_time_key").join(typ, "fk3_crime_type_key"))


# ---------------------------------------------------------------- dashboard reports

def station_region(rows: DataFrame, count_rows: bool = False) -> DataFrame:
    """Crimes by region and station; shown by region (NULL last), then count descending."""
    out = rows.groupBy(F.col("_region").alias("region"), F.col("_station").alias("station")).agg(
        _measure(count_rows).cast("long").alias("crime_count"))
    return out.orderBy(F.col("region").asc_nulls_last(), F.col("crime_count").desc(),
                       F.col("station").asc_nulls_last())


def top_stations(rows: DataFrame, k: int = TOP_STATIONS, count_rows: bool = False) -> DataFrame:
    """The ``k`` station names with most crime; ties by name, NULL last."""
    totals = rows.groupBy(F.col("_station").alias("station")).agg(
        _measure(count_rows).cast("long").alias("total_crime"))
    ranked = top_k(totals, [F.col("total_crime").desc(), F.col("station").asc_nulls_last()], k)
    return ranked.select("rank", "station", "total_crime").orderBy("rank")


def severity(fact: DataFrame) -> DataFrame:
    """Crimes per severity score, highest first; score 0 has no label."""
    out = fact.groupBy("crime_severity").agg(F.sum("total_crime").cast("long").alias("severity_count"))
    return (out.select("crime_severity", score_label("crime_severity").alias("severity_level"), "severity_count")
            .orderBy(F.col("crime_severity").desc()))


def type_by_area(rows: DataFrame, count_rows: bool = False) -> DataFrame:
    """Crimes by postcode area and crime type; shown by area (NULL last), then count descending."""
    out = rows.groupBy(F.col("_area").alias("area"), F.col("_type").alias("crime_type")).agg(
        _measure(count_rows).cast("long").alias("crime_count"))
    return out.orderBy(F.col("area").asc_nulls_last(), F.col("crime_count").desc())


def station_month(rows: DataFrame, calendar_order: bool = False, count_rows: bool = False) -> DataFrame:
    """Crimes by station and unpadded ``year-month`` label.

    By default the label sorts as text ('2012-10' before '2012-2'), as the
    dashboard shows it; ``calendar_order`` sorts by year and month instead.
    """
    out = rows.groupBy(F.col("_station").alias("station"), F.col("_year").alias("_y"),
                       F.col("_month").alias("_m")).agg(_measure(count_rows).cast("long").alias("crime_count"))
    out = out.withColumn("time_period", year_month_label("_y", "_m"))
    order = ([F.col("_y").asc_nulls_last(), F.col("_m").asc_nulls_last()] if calendar_order
             else [F.col("time_period")])
    return out.orderBy(*order, F.col("crime_count").desc()).select("station", "time_period", "crime_count")


def densified_station_month(station_month_rows: DataFrame) -> DataFrame:
    """Every station and period pair, 0 where the station had no crime that month."""
    return densify(station_month_rows, "station", "time_period", "crime_count", fill=0)


# ---------------------------------------------------------------- view reports

def _rate_columns(view: DataFrame):
    row_rate = F.try_divide(F.col("resolved_crime") * F.lit(100.0), F.col("total_crime").cast("double"))
    return [
        F.sum(row_rate).alias("summed_rate"),
        F.try_divide(F.sum("resolved_crime") * F.lit(100.0), F.sum("total_crime").cast("double"))
        .alias("resolution_rate"),
        F.sum("resolved_crime").cast("long").alias("resolved"),
        F.sum("total_crime").cast("long").alias("total"),
    ]


def resolution_by_region(view: DataFrame, years: tuple[int, int] | None = RESOLUTION_YEARS,
                         crime_types: list[str] | None = None) -> DataFrame:
    """Summed row rates (can exceed 100, as the dashboard sums them) and the true rate.

    ``crime_types`` None keeps every type, NULL included.
    """
    rows = slice_members(slice_years(view, years), "crime_type_name", crime_types)
    return (rows.groupBy("region_name").agg(*_rate_columns(rows))
            .orderBy(F.col("summed_rate").desc_nulls_last()))


def station_performance(view: DataFrame, crime_types: list[str] | None = None,
                        regions: list[str] | None = None) -> DataFrame:
    rows = slice_members(slice_members(view, "crime_type_name", crime_types), "region_name", regions)
    return rows.groupBy("station_name").agg(*_rate_columns(rows))


def trend_by_type(view: DataFrame, crime_types: list[str] | None = None) -> DataFrame:
    rows = slice_members(view, "crime_type_name", crime_types)
    return rows.groupBy("crime_type_name", "year", "month").agg(F.sum("total_crime").cast("long").alias("total"))


def yearly_trend(view: DataFrame, regions: list[str] | None = None) -> DataFrame:
    rows = slice_members(view, "region_name", regions)
    return rows.groupBy("year").agg(
        F.sum("resolved_crime").cast("long").alias("resolved"),
        F.sum("total_crime").cast("long").alias("total"),
        F.sum("unresolved_crime").cast("long").alias("unresolved"))


def station_by_type(view: DataFrame) -> DataFrame:
    return view.groupBy("crime_type_name", "station_name").agg(F.sum("total_crime").cast("long").alias("total"))


def resolved_histogram(view: DataFrame, width: float = HISTOGRAM_WIDTH) -> DataFrame:
    """View rows per fixed-width bin of ``resolved_crime``; NULL forms its own bin."""
    idx = F.floor(F.col("resolved_crime") / F.lit(width)).cast("long")
    out = view.groupBy(idx.alias("bin_index")).agg(F.count(F.lit(1)).alias("row_count"))
    return out.select("bin_index", (F.col("bin_index") * F.lit(width)).alias("bin_start"), "row_count")


def crime_change(view: DataFrame) -> DataFrame:
    """Total crime per year and the change from the previous year present."""
    totals = (view.filter(F.col("year").isNotNull()).groupBy("year")
              .agg(F.sum("total_crime").cast("long").alias("total_crime")))
    return change_from_previous(totals, "year", "total_crime", "crime_change")


def resolved_by_station(view: DataFrame) -> DataFrame:
    return view.groupBy("station_name").agg(F.sum("resolved_crime").cast("long").alias("resolved_crime"))


def type_by_region(view: DataFrame) -> DataFrame:
    """The region-by-type matrix in long form: only pairs that occur."""
    return view.groupBy("region_name", "crime_type_name").agg(F.sum("total_crime").cast("long").alias("total_crime"))


def type_by_region_matrix(view: DataFrame, crime_types: list[str]) -> DataFrame:
    """The same matrix pivoted wide, one column per listed type (values must be given,
    so the pivot needs no extra pass to find them)."""
    return view.groupBy("region_name").pivot("crime_type_name", crime_types).agg(F.sum("total_crime"))


def busiest_month(view: DataFrame) -> DataFrame:
    totals = view.groupBy("month").agg(F.sum("total_crime").cast("long").alias("total_crime"))
    return competition_rank(totals, "total_crime", "busy_rank").orderBy("busy_rank", "month")


def total_by_city(view: DataFrame) -> DataFrame:
    return view.groupBy("city").agg(F.sum("total_crime").cast("long").alias("total_crime"))


def repeat_offences(view: DataFrame) -> DataFrame:
    """Crime types recorded more than once at a station."""
    out = view.groupBy("station_name", "crime_type_name").agg(F.sum("total_crime").cast("long").alias("total_crime"))
    return out.filter(F.col("total_crime") > 1)


def postcode_hotspots(conformed: DataFrame, k: int = TOP_POSTCODES) -> DataFrame:
    """Top ``k`` normalised postcodes by crimes within each source and region."""
    counts = (conformed.select("source_system", "region_name", normalise_postcode("crime_location").alias("postcode"))
              .filter(F.col("postcode").isNotNull())
              .groupBy("source_system", "region_name", "postcode").agg(F.count(F.lit(1)).alias("crimes")))
    top = top_k_per_group(counts, ["source_system", "region_name"],
                          [F.col("crimes").desc(), F.col("postcode").asc()], k)
    return top.select("source_system", "region_name", "rank", "postcode", "crimes")


def station_month_change(rows: DataFrame) -> DataFrame:
    """Crimes per station and calendar month with the change from the station's
    previous month present (NULL for its first). The window is partitioned by
    station over its monthly totals, so a task holds one station's months."""
    monthly = (rows.filter(F.col("_year").isNotNull() & F.col("_month").isNotNull())
               .groupBy(F.col("_station").alias("station"), F.col("_year").alias("year"),
                        F.col("_month").alias("month"))
               .agg(F.sum("total_crime").cast("long").alias("crime_count")))
    w = Window.partitionBy("station").orderBy("year", "month")
    return monthly.withColumn("crime_change", F.col("crime_count") - F.lag("crime_count").over(w))


def open_crimes_by_region(conformed: DataFrame) -> DataFrame:
    """Open backlog of the conformed crimes per source and region: crimes whose
    status, trimmed and upper-cased, is set and not 'CLOSED', and their share."""
    word = F.upper(F.trim(F.col("crime_status")))
    is_open = F.col("crime_status").isNotNull() & (word != F.lit("CLOSED"))
    out = conformed.groupBy("source_system", "region_name").agg(
        F.count(F.lit(1)).alias("crimes"), F.count_if(is_open).alias("open_crimes"))
    return out.withColumn("open_share", F.col("open_crimes") / F.col("crimes"))


def dashboard_selection(view: DataFrame, crime_types: list[str] | None = None, regions: list[str] | None = None,
                        years: tuple[int, int] | None = None) -> DataFrame:
    """The four dashboard sheets for the types, regions and years a user picked.

    Each sheet applies the filters it offers: resolution by region the types and years,
    trend by type the types, yearly trend the regions, station performance the types and
    regions. None means no filter; a NULL is never picked. Every view row is sent to its
    sheets at once, so the view is read and shuffled once, and columns that a sheet does
    not group by are NULL.
    """
    def picked(column: str, members: list[str] | None):
        return F.lit(True) if members is None else F.col(column).isin(members)

    in_types, in_regions = picked("crime_type_name", crime_types), picked("region_name", regions)
    in_years = F.lit(True) if years is None else F.col("year").between(*years)
    sheets = {
        "resolution_by_region": (["region_name"], in_types & in_years),
        "trend_by_type": (["crime_type_name", "year", "month"], in_types),
        "yearly_trend": (["year"], in_regions),
        "station_performance": (["station_name"], in_types & in_regions),
    }
    groups = ["region_name", "crime_type_name", "station_name", "year", "month"]

    def group(sheet: str, grouped: list[str], keep):
        members = [(F.col(c) if c in grouped else F.lit(None).cast(view.schema[c].dataType)).alias(c) for c in groups]
        return F.when(keep, F.struct(F.lit(sheet).alias("sheet"), *members))

    chosen = F.array_compact(F.array(*[group(sheet, *spec) for sheet, spec in sheets.items()]))
    rows = view.select(F.explode(chosen).alias("group"), "total_crime", "resolved_crime", "unresolved_crime")
    summed_rate, resolution_rate, _, _ = _rate_columns(rows)
    totals = rows.groupBy("group").agg(
        F.sum("total_crime").cast("long").alias("total"), F.sum("resolved_crime").cast("long").alias("resolved"),
        F.sum("unresolved_crime").cast("long").alias("unresolved"), summed_rate, resolution_rate)
    rated = F.col("group.sheet").isin("resolution_by_region", "station_performance")
    return totals.select("group.*", "total", "resolved", "unresolved",
                         *[F.when(rated, F.col(c)).alias(c) for c in ("summed_rate", "resolution_rate")])


def time_to_resolution_curve(classified: DataFrame, extract_at: str) -> DataFrame:
    """Share of crimes still open after each number of days, per source and region.

    Crimes open when the extract was taken count as at risk up to their age then, so
    they neither count as solved nor vanish (the Kaplan-Meier estimate). Crimes whose
    dates contradict each other or their status are left out. The running product goes
    over one row per day of age, so a region with many crimes is no larger than others.
    """
    taken = F.lit(extract_at).cast("timestamp_ntz")
    crimes = classified.filter((F.col("report_date") < taken) & ~F.col("closed_no_date") & ~F.col("inverted_dates"))
    resolved = F.coalesce(closed_like("crime_status") & (F.col("close_date") <= taken), F.lit(False))
    # Subtracting zoneless times counts full 24-hour days in any session time zone.
    open_for = F.when(resolved, F.col("close_date")).otherwise(taken) - F.col("report_date")
    ages = crimes.select("source_system", "region_name", F.extract(F.lit("DAY"), open_for).cast("int").alias("age_days"),
                         resolved.cast("long").alias("resolved"))
    group = ["source_system", "region_name"]
    counts = ages.groupBy(*group, "age_days").agg(F.count("*").alias("crimes"), F.sum("resolved").alias("resolved"))
    older = Window.partitionBy(*group).orderBy(F.col("age_days").desc())
    younger = Window.partitionBy(*group).orderBy("age_days")
    at_risk = counts.withColumn("at_risk", F.sum("crimes").over(older))
    curve = at_risk.withColumn("share_open", F.product(1 - F.col("resolved") / F.col("at_risk")).over(younger))
    return curve.filter("resolved > 0").select(*group, "age_days", "at_risk", "resolved", "share_open")
