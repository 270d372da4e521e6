"""Calendar units in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(time: str) -> Column:
    """The first day of the UTC month of a timestamp column."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
