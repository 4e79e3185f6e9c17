"""UTC calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def month_start_utc(ts: Column) -> Column:
    """First day of the timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")
