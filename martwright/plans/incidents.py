"""Questions an analyst asks beside the fixed reports: repeat incidents, escalation, late feeds."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import get_year
from martwright.functions.text import normalise_postcode, title_case
from martwright.sources.tables import Sources

#: Midnight on which the week of batch 1 of the change feed begins.
FIRST_BATCH = datetime.date(2025, 1, 6)


def feed_latency(feed: DataFrame, first_batch: datetime.date = FIRST_BATCH) -> DataFrame:
    """Per batch, how many rows were extracted in the week of an earlier batch, and the longest delay.

    Exact repeats count once; rows extracted after their batch's week are not late.
    """
    week = F.floor(F.date_diff(F.to_date("extracted_at"), F.lit(first_batch)) / 7) + 1
    late = F.greatest(F.col("batch_no") - week, F.lit(0))
    rows = feed.distinct().select("batch_no", late.alias("late"))
    counted = rows.groupBy("batch_no").agg(
        F.count("*").alias("feed_rows"), F.count_if(F.col("late") > 0).alias("late_rows"),
        F.max("late").cast("int").alias("max_batches_late"))
    return counted.select("batch_no", "feed_rows", "late_rows",
                          (F.col("late_rows") / F.col("feed_rows")).alias("late_share"), "max_batches_late")


def repeat_location_incidents(src: Sources) -> DataFrame:
    """Postcodes with crimes of one type reported on at least two days of one week, Monday to Sunday."""
    prcs = src["pl_reported_crime"].join(
        src["pl_crime_type"], F.col("fk1_crime_type_id") == F.col("crime_type_id")).select(
        F.col("crime_postcode").alias("postcode"), F.col("crime_type_desc").alias("crime_type"),
        F.col("date_reported").alias("reported"))
    wales = src["crime_register"].dropDuplicates(["crime_id"]).join(src["wales_location"], "location_id").select(
        F.col("post_code").alias("postcode"), F.col("crime_name").alias("crime_type"),
        F.col("reported_date").alias("reported"))
    crimes = prcs.unionByName(wales).select(
        normalise_postcode("postcode").alias("postcode"), F.lower(F.trim("crime_type")).alias("crime_type"), "reported")
    crimes = crimes.filter(F.col("postcode").isNotNull() & (F.col("crime_type") != "") & F.col("reported").isNotNull())
    week = F.to_date(F.date_trunc("week", "reported")).alias("week_start")
    # Counting per day first keeps the distinct days of a hot postcode out of any one task.
    days = crimes.groupBy("postcode", "crime_type", week, F.to_date("reported").alias("day")).agg(
        F.count("*").alias("crimes"), F.min("reported").alias("first_reported"), F.max("reported").alias("last_reported"))
    weeks = days.groupBy("postcode", "crime_type", "week_start").agg(
        F.sum("crimes").alias("crimes"), F.count("*").cast("int").alias("report_days"),
        F.min("first_reported").alias("first_reported"), F.max("last_reported").alias("last_reported"))
    return weeks.filter("report_days >= 2")


def station_escalation_rate(conformed: DataFrame, src: Sources, first_year: int = 2012, last_year: int = 2019) -> DataFrame:
    """Share of each station's crimes reported in the years given that were escalated.

    Stations are told apart by source system and id, so namesakes stay separate.
    """
    rates = conformed.filter(get_year("report_date").between(first_year, last_year)).groupBy("source_system", "station_id").agg(
        F.count("*").alias("crimes"), F.count_if(F.col("escalated_flag") == "Y").alias("escalated_crimes"))
    names = src["pl_station"].select(F.lit("PRCS").alias("source_system"), "station_id", "station_name").unionByName(
        src["wales_location"].select(F.lit("PS_WALES").alias("source_system"), F.col("location_id").alias("station_id"),
                                     F.col("city_name").alias("station_name")))
    return rates.join(names, ["source_system", "station_id"], "left").select(
        "source_system", "station_id", title_case("station_name").alias("station_name"), "crimes", "escalated_crimes",
        (F.col("escalated_crimes") / F.col("crimes")).alias("escalation_rate"))
