"""Places where crime has recently risen beyond chance: a scan over postcode zones and weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import normalise_postcode
from martwright.sources.storage import TableStore
from martwright.sources.tables import Sources

#: The longest window that is looked at; crimes before it count as older.
WEEKS = 12
#: Shuffles of the report times; the error of a p-value is then about 0.01.
SHUFFLES = 1999
_POSTCODE = r"^([A-Z]{1,2})([0-9][0-9A-Z]?)([0-9])[A-Z]{2}$"


def crimes_by_sector(src: Sources, before: str) -> DataFrame:
    """Crimes per postcode sector and age in started weeks, those older than all windows in one row."""
    wales = src["crime_register"].dropDuplicates(["crime_id"]).join(src["wales_location"], "location_id")
    rows = src["pl_reported_crime"].select("crime_postcode", "date_reported").union(wales.select("post_code", "reported_date"))
    end, reported = F.lit(before).cast("timestamp_ntz"), F.col("date_reported")
    inside = sum((reported >= end - F.expr(f"INTERVAL {7 * k} DAYS")).cast("int") for k in range(1, WEEKS + 1))
    code = normalise_postcode("crime_postcode")
    return rows.filter((reported < end) & code.rlike(_POSTCODE)).select(
        *[F.regexp_extract(code, _POSTCODE, i).alias(c) for i, c in ((1, "area"), (2, "district"), (3, "sector"))],
        (WEEKS + 1 - inside).alias("week")).groupBy("area", "district", "sector", "week").agg(F.count("*").alias("crimes"))


def _scores(counts: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Log-likelihood ratio of each count against its expectation; 0 where it is not above it."""
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(counts < total, (total - counts) * np.log((total - counts) / (total - expected)), 0)
        return np.where(counts > expected, counts * np.log(counts / expected) + rest, 0)


def _shuffled_maxima(sectors: np.ndarray, zones: list[np.ndarray], weeks: np.ndarray):
    """For each shuffle of the report times among the crimes, the highest score of any zone and window.

    Which crimes fall into a week is a draw without replacement, so the counts per sector are
    drawn directly. ``zones`` gives the zone of each sector on each level.
    """
    total, windows = int(sectors.sum()), np.cumsum(weeks)
    sizes = [np.bincount(zone, sectors) for zone in zones]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = []
            for seed in frame["id"]:
                draw, left = np.random.default_rng(int(seed)), sectors.copy()
                held, highest = np.zeros(len(sectors)), 0.0
                for week, window in zip(weeks, windows, strict=True):
                    drawn = draw.multivariate_hypergeometric(left, int(week), method="marginals")
                    left, held = left - drawn, held + drawn
                    for zone, size in zip(zones, sizes, strict=True):
                        highest = max(highest, _scores(np.bincount(zone, held), size * window / total, total).max())
                best.append(highest)
            yield pd.DataFrame({"score": best})

    return run


def emerging_hotspots(store: TableStore, src: Sources, before: str, shuffles: int = SHUFFLES) -> DataFrame:
    """Per zone its most unusual recent window: crimes, expected crimes, score and p-value.

    Zones are postcode areas, districts and sectors; windows are the last 1 to 12 weeks
    ``before`` a moment. A zone's expected share is that of all time. ``p_value`` is the
    probability that shuffled report times give any zone such a score, so it holds for all
    zones at once. The driver holds one number per postcode sector and per shuffle, which
    do not grow with the crimes.
    """
    by_sector = store.write("crimes_by_sector", crimes_by_sector(src, before))
    district = F.concat("area", "district")
    zone = F.explode(F.array("area", district, F.concat(district, F.lit(" "), "sector")))
    weeks = [F.sum(F.when(F.col("week") <= k, F.col("crimes")).otherwise(0)).alias(f"w{k}") for k in range(1, WEEKS + 1)]
    totals = by_sector.agg(F.sum("crimes").alias("n"), *weeks).first()
    if not totals.n:
        return store.spark.createDataFrame([], "zone string, weeks int, crimes long, expected double, score double, p_value double")
    by_zone = by_sector.withColumn("zone", zone).groupBy("zone").agg(F.sum("crimes").alias("ever"), *weeks)
    windows = F.explode(F.array(*[F.struct(
        F.lit(k).alias("weeks"), F.col(f"w{k}").alias("crimes"),
        (F.col("ever") * F.lit(totals[f"w{k}"]) / F.lit(totals.n)).alias("expected")) for k in range(1, WEEKS + 1)]))
    c, e, n = F.col("crimes"), F.col("expected"), F.lit(totals.n)
    score = c * F.log(c / e) + F.when(c < n, (n - c) * F.log((n - c) / (n - e))).otherwise(0)
    scored = by_zone.select("zone", windows.alias("w")).select("zone", "w.*").filter(c > e).withColumn("score", score)
    best = scored.groupBy("zone").agg(F.max_by(F.struct("weeks", "crimes", "expected", "score"),
                                               F.struct("score", -F.col("weeks"))).alias("b")).select("zone", "b.*")

    sectors = by_sector.groupBy("area", "district", "sector").agg(F.sum("crimes").alias("n")).toPandas()
    names = [sectors["area"], sectors["area"] + sectors["district"], sectors["area"] + sectors["district"] + sectors["sector"]]
    ends = np.array([totals[f"w{k}"] for k in range(1, WEEKS + 1)], np.int64)
    shuffle = _shuffled_maxima(sectors["n"].to_numpy(np.int64), [pd.factorize(x)[0] for x in names], np.diff(ends, prepend=0))
    tasks = store.spark.sparkContext.defaultParallelism
    maxima = [r[0] for r in store.spark.range(0, shuffles, 1, tasks).mapInPandas(shuffle, "score double").collect()]
    reached = F.size(F.filter(F.lit(maxima), lambda m: m >= F.col("score") - 1e-9))
    return best.withColumn("p_value", (reached + 1) / (shuffles + 1))
