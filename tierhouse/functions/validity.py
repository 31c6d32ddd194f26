"""Validity interval and current flag expressions for SCD Type 2 history rows.

Intervals are start-inclusive and end-exclusive. An open-ended interval ends at ``OPEN_END``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tierhouse.functions.clock import OPEN_END, timestamp_ntz_literal
from tierhouse.schemas import CLOSED, CURRENT, FLAG


def is_current() -> Column:
    """Check whether the row is flagged as current."""
    return expr(f"{FLAG} = '{CURRENT}'")


def is_closed() -> Column:
    """Check whether the row is flagged as closed. An invalid flag is neither current nor closed."""
    return expr(f"{FLAG} = '{CLOSED}'")


def is_open_ended() -> Column:
    """Check whether the row's validity interval is open-ended, regardless of its flag."""
    return col("end_time") == timestamp_ntz_literal(OPEN_END)


def is_valid_at(timestamp: Column) -> Column:
    """Check whether the row's validity interval contains ``timestamp``."""
    return (col("start_time") <= timestamp) & (col("end_time") > timestamp)


def current_validity_columns(start: Column) -> dict[str, Column]:
    """Build the three validity columns for a current version."""
    return {
        "start_time": start,
        "end_time": timestamp_ntz_literal(OPEN_END),
        FLAG: lit(CURRENT),
    }


def validity_columns(start: Column, end: Column) -> dict[str, Column]:
    """Build the three validity columns for a version. A null ``end`` makes it open-ended and current."""
    return {
        "start_time": start,
        "end_time": coalesce(end, timestamp_ntz_literal(OPEN_END)),
        FLAG: when(end.isNull(), CURRENT).otherwise(CLOSED),
    }


def update_validity_columns(
    now: Column, should_close: Column, should_reopen: Column | None = None
) -> dict[str, Column]:
    """Build validity columns that close or reopen existing rows at ``now``. Closing takes precedence."""
    columns = {name: col(name) for name in ("start_time", "end_time", FLAG)}
    if should_reopen is not None:
        for name, value in current_validity_columns(now).items():
            columns[name] = when(should_reopen & ~should_close, value).otherwise(
                columns[name]
            )
    for name, value in {"end_time": now, FLAG: CLOSED}.items():
        columns[name] = when(should_close, value).otherwise(columns[name])
    return columns
