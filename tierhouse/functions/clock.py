"""The warehouse's run schedule and helpers for UTC and local time.

All timestamps are ``timestamp_ntz``, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, date_add, expr, lit, when

from tierhouse.schemas import LOADED_AT

LOCAL_TIMEZONE = "America/Chicago"
STAGING_HOUR_UTC = 13
SILVER_HOUR_UTC = 15
# Hour of the silver run in local standard time; used to timestamp rebuilt dimension histories.
SILVER_HOUR_LOCAL = 9
RETENTION_DAYS = 7
OPEN_END = datetime(9999, 12, 31)


def staging_time(run_date: date) -> datetime:
    """Return the UTC time of the staging run on ``run_date``."""
    return datetime.combine(run_date, time(STAGING_HOUR_UTC))


def silver_time(run_date: date) -> datetime:
    """Return the UTC time of the silver merge on ``run_date``."""
    return datetime.combine(run_date, time(SILVER_HOUR_UTC))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_array(days: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")


def at_hour(day: Column, hour: int) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + expr(f"INTERVAL {hour} HOURS")


def to_local_time(utc_timestamp: Column) -> Column:
    """Convert a UTC timestamp to local time, using the DST offset in effect at that instant."""
    return convert_timezone(lit("UTC"), lit(LOCAL_TIMEZONE), utc_timestamp)


def next_day_at(timestamp: Column, hour: int) -> Column:
    """Return the first date on which ``hour`` starts at or after ``timestamp``."""
    same_day = timestamp.cast("date")
    return when(timestamp <= at_hour(same_day, hour), same_day).otherwise(
        date_add(same_day, 1)
    )


def due_date(uploaded_at: Column) -> Column:
    """Return the date of the first staging run at or after ``uploaded_at`` (UTC)."""
    return next_day_at(uploaded_at, STAGING_HOUR_UTC)


def due_time(uploaded_at: Column) -> Column:
    """Return the UTC time of the first staging run at or after ``uploaded_at``."""
    return at_hour(due_date(uploaded_at), STAGING_HOUR_UTC)


def load_day() -> Column:
    """Return the date on which a row was loaded."""
    return expr(f"date({LOADED_AT})")


def is_loaded_on(day: date | None) -> Column:
    """Check whether a row was loaded on ``day``; always false if ``day`` is None."""
    return expr(f"date({LOADED_AT}) = DATE '{day}'" if day else "false")
