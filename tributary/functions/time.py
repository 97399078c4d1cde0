"""Calendar parts of event times, computed in UTC whatever the session time zone.

The parts come from the instant's epoch microseconds, which carry no zone, so a
session set to another zone still files each row under its UTC hour.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_COLUMNS = ["year", "month", "day", "hour"]

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_parts(ts: Column | str) -> dict[str, Column]:
    """Int year, month, day of month and hour of a timestamp, in UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col.cast("timestamp"))
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
        "hour": F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int"),
    }


def with_time_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add year, month, day and hour of ``ts`` (event time)."""
    return df.withColumns(utc_parts(ts))


def run_time_parts(run_time: datetime) -> dict[str, Column]:
    """Year, month, day and hour of the run time, as int literals (load time)."""
    t = run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    return {
        "year": F.lit(t.year).cast("int"),
        "month": F.lit(t.month).cast("int"),
        "day": F.lit(t.day).cast("int"),
        "hour": F.lit(t.hour).cast("int"),
    }


def with_load_time_parts(df: DataFrame, run_time: datetime) -> DataFrame:
    """Stamp every row with the parts of the run time instead of its own time."""
    return df.withColumns(run_time_parts(run_time))


def utc_literal(t: datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive datetime."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    micros = int(t.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
