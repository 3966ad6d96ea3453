"""Runnable jobs: each takes a session and the folder of a source extract and
returns its result as a DataFrame.

Jobs over the star schema share one mart per session and extract: the first
job that needs it runs the full load (and, for jobs that read the change
feed, the refresh) into the shared work area, and later jobs read the
published tables. Intermediate and output tables are written under the folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.layout import rebuild, split_columns, write_partitioned
from martwright.operators.merge import action_counts
from martwright.operators.quality import GOOD
from martwright.plans import audits, caseload, cleaning, emerging, history, hotspots, incidents, reports, staging, star
from martwright.plans.lasting import LastingMart, lasting_mart_for
from martwright.plans.mart import FACT_KEY_DIMENSIONS, base_snapshot, mart_for, refreshed_snapshot
from martwright.session import run_folder, work_root
from martwright.sources.extract import read_extract, write_extract
from martwright.sources.storage import TableStore
from martwright.sources.tables import Sources
from martwright.streaming import feeds

# ---------------------------------------------------------------- staging


def stage_prcs(spark: SparkSession, root: str) -> DataFrame:
    """One staging row per PRCS crime whose lookups resolve, tagged PRCS."""
    return staging.stage_prcs(Sources(spark, root))


def stage_wales(spark: SparkSession, root: str) -> DataFrame:
    """One staging row per registered Wales crime, offences collapsed to the highest severity."""
    return staging.stage_wales(Sources(spark, root))


def stage_prcs_window(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append the crimes reported in 2024 to the stored table ``package_staging`` and return it.

    Without ``store`` the table is a new one. Each run appends: two runs onto one store
    hold every row twice.
    """
    store = store or TableStore(spark, run_folder(spark, "package"))
    rows = staging.stage_prcs_window(Sources(spark, root))
    store.write("package_staging", rows)
    return store.read_parts("package_staging", rows.schema)


def stage_wales_window(spark: SparkSession, root: str) -> DataFrame:
    """Rows the package loader takes from the Wales package extract: crimes reported in 2024."""
    return staging.stage_wales_window(Sources(spark, root))


def load_package_staging(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append the 2024 crimes of both systems to the package's stored staging table and return it.

    Without ``store`` the table is a new one. Each run adds the rows again under new ids.
    """
    store = store or TableStore(spark, run_folder(spark, "package"))
    return staging.append_package_staging(store, Sources(spark, root))


def load_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging table after upserting both systems."""
    return base_snapshot(spark, root).table("staging")


def apply_crime_updates(spark: SparkSession, root: str) -> DataFrame:
    """PRCS staging after applying the latest change-feed version of each crime, stored as a snapshot."""
    src = Sources(spark, root)
    store = TableStore(spark, run_folder(spark, "updated"))
    return store.write("prcs_staging", staging.apply_crime_updates(staging.stage_prcs(src), staging.stage_feed(src)))


def officer_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    """PRCS crimes whose staged officer name is not the name of the staged officer id."""
    src = Sources(spark, root)
    return audits.officer_mismatches(staging.stage_prcs(src), src["pl_police_employee"])


# ---------------------------------------------------------------- cleaning


def split_good_bad(spark: SparkSession, root: str) -> DataFrame:
    """Every staging row with its four quality-rule flags and its class (good, bad, unclassified)."""
    return base_snapshot(spark, root).classified().select(
        *staging.STAGING_COLUMNS, *cleaning.RULES, cleaning.QUALITY_CLASS)


def quality_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each quality rule and rows in each class, all metrics present."""
    return cleaning.quality_rule_counts(base_snapshot(spark, root).classified())


def repair_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows after the four ordered repairs, with a flag on imputed crime types."""
    return base_snapshot(spark, root).table("repaired")


def format_names(spark: SparkSession, root: str) -> DataFrame:
    """Good and repaired rows with type, station, region and officer names title-cased."""
    snap = base_snapshot(spark, root)
    return cleaning.format_names(snap.quality_class(GOOD), snap.table("repaired"))


def audit_closed_with_date(spark: SparkSession, root: str) -> DataFrame:
    """Spot check: staging rows whose status is exactly 'Closed' and that have a close date."""
    return cleaning.closed_with_date(base_snapshot(spark, root).table("staging"))


def audit_closed_without_date(spark: SparkSession, root: str) -> DataFrame:
    """Spot check: good rows that are closed but have no close date (must be empty)."""
    return cleaning.closed_without_date(base_snapshot(spark, root).quality_class(GOOD))


# ---------------------------------------------------------------- conformed table and star schema


def conform_crimes(spark: SparkSession, root: str) -> DataFrame:
    """The conformed crimes after the base load and the change-feed merge."""
    return refreshed_snapshot(spark, root).table("conformed")


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows the change-feed merge inserted and matched, and their sum."""
    return action_counts(refreshed_snapshot(spark, root).conform_actions(), star.MERGE_ACTION)


def assign_crime_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense PRCS crime keys: base ids first, ids new in the change feed after them."""
    return history.assign_crime_keys(Sources(spark, root))


def transform_location(spark: SparkSession, root: str) -> DataFrame:
    """Location transform: distinct region, postcode area and station city per source."""
    return refreshed_snapshot(spark, root).table("transform_location")


def transform_time(spark: SparkSession, root: str) -> DataFrame:
    """Time transform: a Reported and a Closed date row per conformed crime."""
    return refreshed_snapshot(spark, root).table("transform_time")


def transform_crime_type(spark: SparkSession, root: str) -> DataFrame:
    """Crime-type transform: type, region and severity per conformed crime."""
    return refreshed_snapshot(spark, root).table("transform_crime_type")


def transform_station(spark: SparkSession, root: str) -> DataFrame:
    """Station transform: distinct station id, name and region per source."""
    return refreshed_snapshot(spark, root).table("transform_station")


def transform_status(spark: SparkSession, root: str) -> DataFrame:
    """Status transform: the status of each conformed crime."""
    return refreshed_snapshot(spark, root).table("transform_status")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension of the refreshed mart."""
    return refreshed_snapshot(spark, root).table("dim_location")


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: one member per calendar day that occurs in either date role."""
    return refreshed_snapshot(spark, root).table("dim_time")


def dim_crime_type(spark: SparkSession, root: str) -> DataFrame:
    """Crime-type dimension at type grain: type, category, severity and source."""
    return refreshed_snapshot(spark, root).table("dim_crime_type")


def dim_crime_type_per_crime(spark: SparkSession, root: str) -> DataFrame:
    """Crime-type dimension at crime grain."""
    return refreshed_snapshot(spark, root).table("dim_crime_type_per_crime")


def dim_police_station(spark: SparkSession, root: str) -> DataFrame:
    """Police-station dimension: station id, name and source."""
    return refreshed_snapshot(spark, root).table("dim_police_station")


def dim_crime_status(spark: SparkSession, root: str) -> DataFrame:
    """Crime-status dimension: status text as spelled, per source."""
    return refreshed_snapshot(spark, root).table("dim_crime_status")


def fact_crime(spark: SparkSession, root: str) -> DataFrame:
    """The crime fact of the refreshed mart, one row per combination of the five keys."""
    return refreshed_snapshot(spark, root).fact()


def _keyed_crimes(spark: SparkSession, root: str) -> DataFrame:
    snap = refreshed_snapshot(spark, root)
    return star.resolve_keys(snap.table("conformed"), snap.dims())


def fact_crime_merge(spark: SparkSession, root: str) -> DataFrame:
    """The alternative fact, upserted on the five keys into the mart's own table."""
    snap = refreshed_snapshot(spark, root)
    return mart_for(spark, root).merge_fact(snap)


def fact_crime_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Fact variant per time, type, station and status, flagging groups above 100 crimes."""
    return star.fact_crime_threshold(_keyed_crimes(spark, root))


def reporting_view(spark: SparkSession, root: str) -> DataFrame:
    """The flat view of the refreshed mart, also published as the temp view ``reporting_view``."""
    return refreshed_snapshot(spark, root).publish_view("reporting_view")


def build_crime_mart(spark: SparkSession, root: str) -> DataFrame:
    """Full load of both systems; the reporting view of the new mart."""
    return base_snapshot(spark, root).complete().view()


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Second load from the change feed; the reporting view after the refresh."""
    return refreshed_snapshot(spark, root).complete().view()


def refresh_mart_by_batch(spark: SparkSession, root: str, mart: LastingMart | None = None) -> DataFrame:
    """Apply every change-feed batch that ``mart`` lacks, one at a time, and return its log.

    Pass a mart of your own to choose its folder. Without one, the job keeps one mart for
    this extract folder, which later sessions go on with as new batches arrive.
    """
    mart = mart or lasting_mart_for(spark, root)
    if mart.state() is None:
        mart.start(base_snapshot(spark, root))
    return mart.apply_batches(Sources(spark, root))


# ---------------------------------------------------------------- audits


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary-key values of the source tables."""
    return audits.check_primary_keys(Sources(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of every source table, with row counts."""
    return audits.check_not_null(Sources(spark, root))


def source_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Source foreign-key values that reference no row."""
    return audits.source_orphans(Sources(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact key values that are NULL or have no dimension member (empty when correct)."""
    snap = refreshed_snapshot(spark, root)
    return audits.check_foreign_keys(snap.fact(), snap.dims(), FACT_KEY_DIMENSIONS)


def check_widths(spark: SparkSession, root: str) -> DataFrame:
    """Dimension values longer than their declared widths in bytes, never truncated."""
    snap = refreshed_snapshot(spark, root)
    return audits.check_widths({name: snap.table(name) for name in audits.DIMENSION_WIDTHS})


def trace_lost_crimes(spark: SparkSession, root: str) -> DataFrame:
    """Source crimes that never reach the mart, and why; fails if any crime is unaccounted for."""
    src, snap = Sources(spark, root), base_snapshot(spark, root)
    lost = TableStore(spark, run_folder(spark, "lost")).write(
        "lost_crimes", audits.lost_crimes(src, snap.classified()))
    audits.check_all_crimes_accounted(src, lost, snap.table("conformed"))
    return lost


# ---------------------------------------------------------------- reports


def _star_rows(spark: SparkSession, root: str) -> DataFrame:
    snap = refreshed_snapshot(spark, root)
    return reports.star_rows(snap.fact(), snap.dims())


def _view(spark: SparkSession, root: str) -> DataFrame:
    return refreshed_snapshot(spark, root).view()


def report_station_region(spark: SparkSession, root: str) -> DataFrame:
    """Crimes by region and station."""
    return reports.station_region(_star_rows(spark, root))


def report_top_stations(spark: SparkSession, root: str) -> DataFrame:
    """The flagship hotspot report: the ten stations with most crime."""
    return reports.top_stations(_star_rows(spark, root))


def report_severity(spark: SparkSession, root: str) -> DataFrame:
    """Crimes per severity score, highest first."""
    return reports.severity(refreshed_snapshot(spark, root).fact())


def report_type_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Crimes by postcode area and crime type."""
    return reports.type_by_area(_star_rows(spark, root))


def report_station_month(spark: SparkSession, root: str) -> DataFrame:
    """Crimes by station and year-month label."""
    return reports.station_month(_star_rows(spark, root))


def densify_series(spark: SparkSession, root: str) -> DataFrame:
    """Station by year-month counts with every missing pair filled with zero."""
    # The stations, the months and the counts all come from the report, so it is written first.
    report = TableStore(spark, run_folder(spark, "station_month")).write(
        "station_month", reports.station_month(_star_rows(spark, root)))
    return reports.densified_station_month(report)


def report_resolution_by_region(spark: SparkSession, root: str, crime_types: list[str] | None = None,
                                years: tuple[int, int] | None = reports.RESOLUTION_YEARS) -> DataFrame:
    """Summed and true resolution rates per region, for 2012 to 2019 unless told otherwise."""
    return reports.resolution_by_region(_view(spark, root), years, crime_types)


def report_trend_by_type(spark: SparkSession, root: str, crime_types: list[str] | None = None) -> DataFrame:
    """Monthly crime per crime type."""
    return reports.trend_by_type(_view(spark, root), crime_types)


def report_yearly_trend(spark: SparkSession, root: str, regions: list[str] | None = None) -> DataFrame:
    """Resolved, total and unresolved crimes per year."""
    return reports.yearly_trend(_view(spark, root), regions)


def report_station_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Crime totals by crime type and station."""
    return reports.station_by_type(_view(spark, root))


def report_station_performance(spark: SparkSession, root: str, crime_types: list[str] | None = None,
                               regions: list[str] | None = None) -> DataFrame:
    """Summed and true resolution rates per station."""
    return reports.station_performance(_view(spark, root), crime_types, regions)


def dashboard_selection(spark: SparkSession, root: str, crime_types: list[str] | None = reports.DASHBOARD_TYPES,
                        regions: list[str] | None = reports.DASHBOARD_REGIONS,
                        years: tuple[int, int] | None = reports.DASHBOARD_YEARS) -> DataFrame:
    """The dashboard's four sheets for the crime types, regions and years a user picked."""
    return reports.dashboard_selection(_view(spark, root), crime_types, regions, years)


def time_to_resolution_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of crimes still open after each number of days, per source system and region."""
    return reports.time_to_resolution_curve(base_snapshot(spark, root).classified(), history.SNAPSHOT_AT)


def resolved_histogram(spark: SparkSession, root: str) -> DataFrame:
    """View rows per fixed-width bin of resolved crimes."""
    return reports.resolved_histogram(_view(spark, root))


def crime_change(spark: SparkSession, root: str) -> DataFrame:
    """Total crime per year and the change from the previous year."""
    return reports.crime_change(_view(spark, root))


def pivot_resolved_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Resolved crimes per station."""
    return reports.resolved_by_station(_view(spark, root))


def pivot_type_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Region by crime-type totals in long form."""
    return reports.type_by_region(_view(spark, root))


def pivot_busiest_month(spark: SparkSession, root: str) -> DataFrame:
    """Total crime per calendar month with its rank, busiest first."""
    return reports.busiest_month(_view(spark, root))


def pivot_total_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Total crime per city."""
    return reports.total_by_city(_view(spark, root))


def pivot_repeat_offences(spark: SparkSession, root: str) -> DataFrame:
    """Crime types recorded more than once at a station."""
    return reports.repeat_offences(_view(spark, root))


def station_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month change of crime per station, to spot stations whose load is rising."""
    return reports.station_month_change(_star_rows(spark, root))


def open_crimes_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Open backlog per source system and region of the refreshed conformed crimes."""
    return reports.open_crimes_by_region(refreshed_snapshot(spark, root).table("conformed"))


def feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per change-feed batch, how many rows arrived in a later batch than they belong to."""
    return incidents.feed_latency(Sources(spark, root).raw("pl_crime_updates"))


def repeat_location_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes with crimes of the same type on several days of one week."""
    return incidents.repeat_location_incidents(Sources(spark, root))


def station_escalation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station's crimes of 2012 to 2019 that were escalated."""
    return incidents.station_escalation_rate(refreshed_snapshot(spark, root).table("conformed"), Sources(spark, root))


def postcode_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Top five normalised postcodes by crimes within each source and region."""
    return reports.postcode_hotspots(refreshed_snapshot(spark, root).table("conformed"))


# ---------------------------------------------------------------- layouts and extracts


def partition_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write the conformed crimes partitioned by report year; rows per partition."""
    conformed = refreshed_snapshot(spark, root).table("conformed")
    path = run_folder(spark, "partition_by_year")
    write_partitioned(conformed.withColumn("report_year", F.year("report_date")), path, "report_year")
    schema = T.StructType([*conformed.schema.fields, T.StructField("report_year", T.IntegerType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy("report_year").agg(F.count(F.lit(1)).alias("crime_count"))


HOT_COLUMNS = ["crime_id", "source_system", "report_date", "close_date", "crime_type", "station_name",
               "region_name", "crime_status"]


def split_vertical(spark: SparkSession, root: str) -> DataFrame:
    """Write frequently used and archival column sets, then rebuild the table from them."""
    conformed = refreshed_snapshot(spark, root).table("conformed")
    store = TableStore(spark, run_folder(spark, "split_vertical"))
    hot, cold = split_columns(conformed, star.CONFORM_KEY, HOT_COLUMNS)
    hot = store.write("crime_hot", hot)
    cold = store.write("crime_cold", cold)
    return rebuild(hot, cold, star.CONFORM_KEY, star.CONFORMED_COLUMNS)


def report_extract_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the reporting view as CSV with a header row and read it back with its schema."""
    view = refreshed_snapshot(spark, root).view()
    path = run_folder(spark, "report_extract")
    write_extract(view, path)
    return read_extract(spark, path, view.schema)


# ---------------------------------------------------------------- history, hotspots, streaming


def crime_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of PRCS crimes, written as a table and read back."""
    store = TableStore(spark, run_folder(spark, "crime_status_history"))
    return store.write("crime_status_history", history.crime_status_history(Sources(spark, root)))


def crime_history_as_known(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Type-2 history of PRCS crimes as it was known at each batch, kept in ``store`` (default: a new one)."""
    store = store or TableStore(spark, run_folder(spark, "crime_history_as_known"))
    return history.crime_history_as_known(store, Sources(spark, root))


def officer_caseload(spark: SparkSession, root: str) -> DataFrame:
    """How many crimes each lead officer had open at worst and at the time of the extract."""
    return caseload.officer_caseload(Sources(spark, root), history.SNAPSHOT_AT)


def emerging_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Postcode zones where crime rose beyond chance in the weeks before the extract."""
    store = TableStore(spark, run_folder(spark, "emerging_hotspots"))
    return emerging.emerging_hotspots(store, Sources(spark, root), history.SNAPSHOT_AT)


def approx_distinct_postcodes_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct postcodes per PRCS station (HyperLogLog++)."""
    return hotspots.approx_distinct_postcodes(Sources(spark, root))


def approx_days_to_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days to close per crime type."""
    return hotspots.days_to_close_quantiles(Sources(spark, root))


def heavy_hitter_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes holding at least 1% of the crimes of both systems."""
    return hotspots.heavy_hitter_postcodes(Sources(spark, root))


def link_cross_system_crimes(spark: SparkSession, root: str) -> DataFrame:
    """PRCS and Wales crimes grouped as probably the same incident."""
    return hotspots.link_cross_system_crimes(Sources(spark, root))


def forecast_station_month(spark: SparkSession, root: str) -> DataFrame:
    """Next month's crime per station from its monthly series."""
    return hotspots.forecast_station_month(Sources(spark, root))


def stream_latest_crime_state(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: latest version of each crime from the change feed.

    Checkpoint and state belong to the extract folder, so a later call, also in another
    session, goes on where the last one stopped.
    """
    name = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return feeds.stream_latest_crime_state(spark, root, f"{work_root(spark)}/martwright/streams/latest_crime_state/{name}")


def stream_station_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: crimes per station and report day, late rows included."""
    return feeds.stream_station_day_counts(spark, root, run_folder(spark, "stream_station_day_counts"))


def stream_open_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: open crimes per station as versions arrive."""
    return feeds.stream_open_backlog(spark, root, run_folder(spark, "stream_open_backlog"))


def stream_quarantine_feed(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: change-feed versions that break a quality rule."""
    return feeds.stream_quarantine_feed(spark, root, run_folder(spark, "stream_quarantine_feed"))

