"""Calendar expressions on ``timestamp_ntz`` values.

Source dates carry a time of day and no zone, so everything stays
``timestamp_ntz`` and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def get_year(d: Column | str) -> Column:
    return F.year(_col(d))


def get_month(d: Column | str) -> Column:
    return F.month(_col(d))


def get_day(d: Column | str) -> Column:
    return F.dayofmonth(_col(d))


def get_quarter(d: Column | str) -> Column:
    """Quarter 1 to 4 by month; a NULL date falls into quarter 4."""
    return F.coalesce(F.quarter(_col(d)), F.lit(4))


def add_days(ts: Column | str, days: Column) -> Column:
    """Add whole days and keep the time of day (``date_add`` would drop it)."""
    return _col(ts) + F.make_dt_interval(days.cast("int"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / MICROS_PER_DAY


def in_window(ts: Column | str, lo: str, hi: str) -> Column:
    """Inclusive window on a timestamp; bounds are ``yyyy-MM-dd HH:mm:ss`` text."""
    return _col(ts).between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """``2019-3``: no zero padding; a NULL part reads as empty text."""
    return F.concat_ws("", _col(year).cast("string"), F.lit("-"), _col(month).cast("string"))
