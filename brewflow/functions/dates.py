"""Calendar fields of order times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ts: Column, with_hour: bool = True) -> list[Column]:
    """Year, month, day (and hour) of a UTC wall time as unpadded text."""
    parts = [F.year(ts).cast("string").alias("r_year"),
             F.month(ts).cast("string").alias("r_month"),
             F.dayofmonth(ts).cast("string").alias("r_day")]
    if with_hour:
        parts.append(F.hour(ts).cast("string").alias("r_hour"))
    return parts


def days_before(ts: Column, days: Column) -> Column:
    """The same time of day ``days`` calendar days earlier."""
    return F.timestamp_add("DAY", -days, ts)


def to_wall_time(ts: Column) -> Column:
    """A session timestamp as a zoneless timestamp (the session is UTC)."""
    return ts.cast("timestamp_ntz")
