"""Calendar helpers that give the same answer whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_time_on(day: Column, hour: int, minute: int) -> Column:
    """The instant ``hour:minute`` UTC on ``day``."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(minute),
                            F.lit(0), F.lit("UTC"))
