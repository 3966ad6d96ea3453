"""Cleaning: quarantine rows by four quality rules, repair the quarantined rows,
and title-case names. All of it is row-local projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import add_days
from martwright.functions.hashing import hashed_uniform, weighted_choice, whole_number_between
from martwright.functions.text import closed_like, strip_char, title_case
from martwright.operators.quality import BAD, GOOD, UNCLASSIFIED, classify, definitely, rule_counts
from martwright.plans.staging import STAGING_COLUMNS, STAGING_KEY

RULES = ["type_null", "closed_no_date", "inverted_dates", "region_comma"]
QUALITY_CLASS = "quality_class"

# Seed of the reproducible draws used by the repairs.
DEFAULT_SEED = "crime-mart"
# Whole days added to a missing close date: 1 to 29.
CLOSE_DAYS = (1, 29)
# Types drawn for a missing crime type, with the probabilities of the source system's
# sequence of independent draws (0.2, then 0.4 of the rest, and so on).
IMPUTED_TYPES = [
    ("DRUNK AND DRIVE", 0.2),
    ("Armed robbery", 0.32),
    ("Blackmail", 0.288),
    ("Forgery", 0.1536),
    ("Kidnapping", 0.0384),
]

NAME_COLUMNS = ["crime_type", "station_name", "region_name", "officer_name"]


def quality_rules() -> dict:
    c = F.col
    return {
        "type_null": c("crime_type").isNull(),
        "closed_no_date": closed_like("crime_status") & c("close_date").isNull(),
        "inverted_dates": c("close_date") < c("report_date"),
        "region_comma": c("region_name").contains(","),
    }


def good_predicate():
    c = F.col
    dates_ok = c("close_date").isNull() | (
        c("report_date").isNotNull() & definitely(c("close_date") >= c("report_date")))
    return (c("crime_type").isNotNull() & c("crime_status").isNotNull() & c("region_name").isNotNull()
            & ~c("region_name").contains(",") & dates_ok)


def split_good_bad(staging: DataFrame) -> DataFrame:
    """Every staging row with the four rule flags and its class.

    ``bad`` if any rule holds; ``good`` if the separately written good
    predicate holds; otherwise ``unclassified`` (a NULL status or region, or a
    close date without a report date), which never enters the mart.
    """
    return classify(staging.select(*STAGING_COLUMNS), quality_rules(), good_predicate(), QUALITY_CLASS)


def quality_rule_counts(classified: DataFrame) -> DataFrame:
    return rule_counts(classified, RULES, total_metric="staged", class_col=QUALITY_CLASS,
                       classes=(GOOD, BAD, UNCLASSIFIED))


def repair_bad_rows(bad: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Repair quarantined rows in four ordered steps; repaired rows are not revalidated.

    1. swap report and close dates when the close date is earlier;
    2. a closed-like crime with no close date gets report date plus 1 to 29 whole
       days (same time of day; NULL when there is no report date);
    3. a NULL crime type gets one of five types, and ``type_imputed`` says so;
       severity is not recomputed;
    4. commas are deleted from the region name.

    The drawn values hash the business key with ``seed``, so they are the same
    on every run and on every partitioning.
    """
    c = F.col
    inverted = definitely(c("close_date") < c("report_date"))
    step1 = bad.withColumns({
        "report_date": F.when(inverted, c("close_date")).otherwise(c("report_date")),
        "close_date": F.when(inverted, c("report_date")).otherwise(c("close_date")),
    })
    days = whole_number_between(hashed_uniform(["source_system", "crime_id"], seed, "close_date"), *CLOSE_DAYS)
    needs_close = definitely(closed_like("crime_status")) & c("close_date").isNull()
    step2 = step1.withColumn(
        "close_date", F.when(needs_close, add_days(c("report_date"), days)).otherwise(c("close_date")))
    drawn_type = weighted_choice(hashed_uniform(["source_system", "crime_id"], seed, "crime_type"), IMPUTED_TYPES)
    step3 = step2.withColumns({
        "type_imputed": c("crime_type").isNull(),
        "crime_type": F.coalesce(c("crime_type"), drawn_type),
    })
    step4 = step3.withColumn("region_name", strip_char("region_name", ","))
    return step4.select(*STAGING_COLUMNS, "type_imputed")


def format_names(good: DataFrame, repaired: DataFrame) -> DataFrame:
    """Title-case type, station, region and officer names of good and repaired rows.

    Status, severity and the other columns are unchanged; ``quality_class``
    says which set each row came from.
    """
    rows = (good.select(*STAGING_COLUMNS).withColumn(QUALITY_CLASS, F.lit(GOOD))
            .unionByName(repaired.select(*STAGING_COLUMNS).withColumn(QUALITY_CLASS, F.lit(BAD))))
    return rows.withColumns({name: title_case(name) for name in NAME_COLUMNS})


def closed_with_date(staging: DataFrame) -> DataFrame:
    """Spot check: status exactly 'Closed' (case and spaces count) with a close date."""
    return staging.select(*STAGING_COLUMNS).filter(
        (F.col("crime_status") == F.lit("Closed")) & F.col("close_date").isNotNull())


def closed_without_date(good: DataFrame) -> DataFrame:
    """Spot check on good rows: closed-like with no close date. Any row is a defect."""
    return good.select(*STAGING_COLUMNS).filter(
        definitely(closed_like("crime_status")) & F.col("close_date").isNull())


__all__ = ["RULES", "QUALITY_CLASS", "DEFAULT_SEED", "IMPUTED_TYPES", "STAGING_KEY",
           "split_good_bad", "quality_rule_counts", "repair_bad_rows", "format_names",
           "closed_with_date", "closed_without_date"]
