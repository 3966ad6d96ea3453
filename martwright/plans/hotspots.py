"""Hotspot analytics straight from the sources: distinct postcodes, days to close,
heavy-hitter postcodes, cross-system incident links and a monthly forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import days_between
from martwright.functions.text import normalise_postcode
from martwright.plans.staging import PRCS, PS_WALES
from martwright.sources.tables import Sources

# Relative standard deviation of the distinct-postcode estimate.
DISTINCT_RSD = 0.01
# Accuracy of the approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# A heavy-hitter postcode holds at least this share of all crimes.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_postcodes(src: Sources, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per PRCS station: crimes with a postcode, and an HyperLogLog++ estimate of distinct postcodes.

    The sketch is merged map-side, so a station holding a large share of the
    crimes costs one small sketch per partition, never a list of its postcodes.
    """
    rows = (src.raw("pl_reported_crime")
            .select(F.col("fk2_station_id").alias("station_id"),
                    normalise_postcode("crime_postcode").alias("postcode"))
            .filter(F.col("postcode").isNotNull()))
    out = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("crimes"),
                                         F.approx_count_distinct("postcode", rsd).alias("_est"))
    return out.select("station_id", "crimes", F.least("_est", "crimes").cast("long").alias("approx_postcodes"))


def days_to_close_quantiles(src: Sources, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of fractional days to close, per type description.

    Crimes need both dates with the close not before the report; an
    unmatched or NULL type id falls in the NULL group.
    """
    crimes = src.raw("pl_reported_crime").filter(
        F.col("date_reported").isNotNull() & F.col("date_closed").isNotNull()
        & (F.col("date_closed") >= F.col("date_reported")))
    types = src.raw("pl_crime_type").select("crime_type_id", "crime_type_desc")
    rows = crimes.join(types, crimes["fk1_crime_type_id"] == types["crime_type_id"], "left").select(
        "crime_type_desc", days_between("date_reported", "date_closed").alias("days"))
    out = rows.groupBy("crime_type_desc").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("crime_type_desc", "crimes", F.col("_q")[0].alias("p50_days"),
                      F.col("_q")[1].alias("p90_days"))


def _wales_crimes(src: Sources) -> DataFrame:
    return src.raw("crime_register").dropDuplicates(["crime_id"])


def crime_postcodes(src: Sources) -> DataFrame:
    """Normalised postcode of every crime of both systems that has one."""
    prcs = src.raw("pl_reported_crime").select(normalise_postcode("crime_postcode").alias("postcode"))
    loc = src.raw("wales_location").select("location_id", "post_code")
    wales = (_wales_crimes(src).select("location_id")
             .join(loc, "location_id", "inner")
             .select(normalise_postcode("post_code").alias("postcode")))
    return prcs.unionByName(wales).filter(F.col("postcode").isNotNull())


def heavy_hitter_postcodes(src: Sources, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Postcodes holding at least ``share`` of all crimes with a postcode.

    Counting per postcode with partial aggregation is exact and costs one
    small shuffle of per-partition counts; the hot postcode is merged map-side.
    """
    counts = crime_postcodes(src).groupBy("postcode").agg(F.count(F.lit(1)).alias("approx_count"))
    n = counts.agg(F.sum("approx_count").cast("double")).scalar()
    return (counts.filter(F.col("approx_count") >= F.lit(share) * n)
            .select("postcode", F.col("approx_count").cast("long"), (F.col("approx_count") / n).alias("share")))


def _link_keys(df: DataFrame, ts: str, postcode: str, type_text: str) -> DataFrame:
    return df.select(
        "source_system", "crime_id",
        normalise_postcode(postcode).alias("_pc"),
        F.to_date(F.col(ts)).alias("_day"),
        F.lower(F.trim(F.col(type_text))).alias("_type"),
    ).filter(F.col("_pc").isNotNull() & F.col("_day").isNotNull() & F.col("_type").isNotNull())


def link_cross_system_crimes(src: Sources) -> DataFrame:
    """Group PRCS and Wales crimes that are probably one incident.

    Two crimes link when their normalised postcodes, report days and trimmed
    lower-cased type texts agree. Equality is transitive, so the connected
    components of the links are exactly the (postcode, day, type) groups that
    hold crimes of both systems: one aggregation finds them, with no
    iterative graph search and no pairwise comparison.
    """
    crimes = src.raw("pl_reported_crime")
    types = src.raw("pl_crime_type").select("crime_type_id", "crime_type_desc")
    prcs = (crimes.join(types, crimes["fk1_crime_type_id"] == types["crime_type_id"], "inner")
            .select(F.lit(PRCS).alias("source_system"), F.col("reported_crime_id").alias("crime_id"),
                    "date_reported", "crime_postcode", "crime_type_desc"))
    loc = src.raw("wales_location").select("location_id", "post_code")
    wales = (_wales_crimes(src).join(loc, "location_id", "inner")
             .select(F.lit(PS_WALES).alias("source_system"), "crime_id", "reported_date", "post_code",
                     "crime_name"))
    members = (_link_keys(prcs, "date_reported", "crime_postcode", "crime_type_desc")
               .unionByName(_link_keys(wales, "reported_date", "post_code", "crime_name")))
    key = ["_pc", "_day", "_type"]
    is_prcs = F.col("source_system") == F.lit(PRCS)
    groups = (members.groupBy(*key).agg(
        F.count_if(is_prcs).alias("_n_prcs"),
        F.count_if(~is_prcs).alias("_n_wales"),
        F.min(F.when(is_prcs, F.col("crime_id"))).alias("group_id"),
        F.count(F.lit(1)).alias("group_size"))
        .filter((F.col("_n_prcs") > 0) & (F.col("_n_wales") > 0)))
    return members.join(groups, key, "inner").select("source_system", "crime_id", "group_id", "group_size")


def forecast_station_month(src: Sources) -> DataFrame:
    """Next month's crime per station from its monthly series.

    The forecast month follows the latest month in the data. For each
    station: the mean of the last three months, the mean of the three before,
    their difference per month as a trend, the count of the same month one
    year earlier, and ``forecast_crimes`` = max(0, recent mean + trend).
    Months without crime count as zero. One grouped aggregation of
    conditional sums per station: no densified grid and no window.
    """
    stations = src.raw("pl_station").select("station_id", "station_name")
    prcs = (src.raw("pl_reported_crime").filter(F.col("date_reported").isNotNull())
            .join(stations, F.col("fk2_station_id") == stations["station_id"], "left")
            .select(F.lit(PRCS).alias("source_system"), F.col("fk2_station_id").alias("station_id"),
                    "station_name", F.col("date_reported").alias("ts")))
    loc = src.raw("wales_location").select(F.col("location_id"), F.col("city_name"))
    wales = (_wales_crimes(src).filter(F.col("reported_date").isNotNull())
             .join(loc, "location_id", "left")
             .select(F.lit(PS_WALES).alias("source_system"), F.col("location_id").alias("station_id"),
                     F.col("city_name").alias("station_name"), F.col("reported_date").alias("ts")))
    rows = prcs.unionByName(wales).withColumn(
        "_m", (F.year("ts") * 12 + F.month("ts") - 1).cast("int"))
    last = rows.agg(F.max("_m")).scalar()
    age = last - F.col("_m")

    def months(lo: int, hi: int):
        return F.count_if((age >= lo) & (age <= hi)).cast("double")

    per_station = rows.groupBy("source_system", "station_id").agg(
        F.max("station_name").alias("station_name"),
        (months(0, 2) / 3).alias("recent_mean"),
        (months(3, 5) / 3).alias("prior_mean"),
        months(11, 11).alias("same_month_last_year"))
    trend = (F.col("recent_mean") - F.col("prior_mean")) / 3
    target = last + 1
    return per_station.select(
        "source_system", "station_id", "station_name",
        F.make_date((F.floor(target / 12)).cast("int"), (target % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        "recent_mean", "prior_mean", "same_month_last_year",
        F.greatest(F.lit(0.0), F.col("recent_mean") + trend).alias("forecast_crimes"))
