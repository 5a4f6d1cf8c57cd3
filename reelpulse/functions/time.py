"""Time conversions that give the same answer in any session time zone.

Spark renders a ``TIMESTAMP`` (an instant) through the session time zone, so
``cast(ts as date)`` or ``convert_timezone`` on an instant would change with
the session. These helpers first turn the instant into its UTC wall clock as
a ``TIMESTAMP_NTZ``, then convert zone-explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bangkok local time (UTC+7, no daylight saving) is the reporting zone.
LOCAL_ZONE = "Asia/Bangkok"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """Instant -> its UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def to_local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Instant -> wall-clock time in ``zone`` as ``TIMESTAMP_NTZ``; null stays null."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))
