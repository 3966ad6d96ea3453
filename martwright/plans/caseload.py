"""How many crimes each lead officer has open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.text import closed_like
from martwright.plans.staging import PRCS, PS_WALES
from martwright.sources.tables import Sources

_OFFICER = ["source_system", "officer_id"]


def officer_crimes(src: Sources) -> DataFrame:
    """One row per officer and crime they lead; repeated allocations and re-sent crimes count once."""
    staff = src["pl_police_employee"].select(F.col("emp_id").alias("officer_id"))
    allocated = src["pl_work_allocation"].select(
        F.col("s_reported_crime_id").alias("reported_crime_id"), F.col("lead_police_officer").alias("officer_id")).distinct()
    prcs = src["pl_reported_crime"].join(allocated, "reported_crime_id").join(staff, "officer_id").select(
        F.lit(PRCS).alias("source_system"), "officer_id", "date_reported", "date_closed", "crime_status")
    wales = src["crime_register"].dropDuplicates(["crime_id"]).withColumnRenamed("police_id", "officer_id").join(
        src["officer"].select("officer_id"), "officer_id").select(
        F.lit(PS_WALES), "officer_id", "reported_date", "closed_date", "crime_status")
    return prcs.union(wales)


def officer_caseload(src: Sources, at: str) -> DataFrame:
    """Per officer: crimes up to ``at``, most open at one moment, since when, and open at ``at``.

    A closed crime is open from its report until its close date, any other from its report
    on. Left out are crimes without a report date and closed ones without a usable close
    date. Running sums are taken month by month on top of the months before, so a desk that
    leads a large share of all crimes is spread over many tasks.
    """
    now, closed = F.lit(at).cast("timestamp_ntz"), F.coalesce(closed_like("crime_status"), F.lit(False))
    usable = (F.col("date_reported") <= now) & (~closed | F.coalesce(F.col("date_closed") >= F.col("date_reported"), F.lit(False)))
    crimes = officer_crimes(src).filter(usable)
    opened = F.struct(F.col("date_reported").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("crimes"))
    ended = F.struct(F.when(closed, F.col("date_closed")).alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("crimes"))
    changes = crimes.select(*_OFFICER, F.explode(F.array(opened, ended)).alias("c")).filter(F.col("c.moment") <= now).groupBy(
        *_OFFICER, "c.moment").agg(F.sum("c.change").alias("change"), F.sum("c.crimes").alias("crimes"))
    by_month = changes.withColumn("month", F.trunc("moment", "month"))
    earlier = Window.partitionBy(*_OFFICER).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = by_month.groupBy(*_OFFICER, "month").agg(F.sum("change").alias("change")).select(
        *_OFFICER, "month", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("held"))
    inside = Window.partitionBy(*_OFFICER, "month").orderBy("moment")
    running = by_month.withColumn("so_far", F.sum("change").over(inside)).join(months, [*_OFFICER, "month"]).withColumn(
        "open", F.col("held") + F.col("so_far"))
    # Of moments with equally many open crimes the first counts.
    top = F.min_by(F.struct("open", "moment"), F.struct(-F.col("open"), F.col("moment")))
    return running.groupBy(*_OFFICER).agg(
        F.sum("crimes").alias("crimes"), top.alias("top"), F.sum("change").alias("open_now")).select(
        *_OFFICER, "crimes", F.col("top.open").alias("peak_open"),
        F.when(F.col("top.open") > 0, F.col("top.moment")).alias("peak_from"), "open_now")
