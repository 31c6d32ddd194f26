"""Read a staging table as a series of daily full extracts."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, struct

from tierhouse.functions.clock import (
    RETENTION_DAYS,
    date_array,
    timestamp_ntz_literal,
    load_day,
    is_loaded_on,
)
from tierhouse.schemas import LOADED_AT, Feed


@dataclass(frozen=True)
class Loads:
    """The staged ``rows`` of a feed and their distinct load ``days`` in ascending order.

    Collecting the few load days up front lets the latest load be selected with a literal filter.
    If the files for each day are known, ``read_day`` reads only those. If data may be appended,
    ``last_load`` is the load time high-water mark, used to detect another load on the same day.
    """

    feed: Feed
    rows: DataFrame
    days: Sequence[date]
    read_day: Callable[[date], DataFrame] | None = None
    last_load: str | None = None

    @classmethod
    def of(cls, feed: Feed, df: DataFrame) -> Loads:
        """Create an instance from ``df``, scanning only the load time column to find its days."""
        days = df.select(load_day()).distinct().collect()
        return cls(feed, df, sorted(day for (day,) in days if day is not None))

    @classmethod
    def of_files(cls, feed: Feed, scan: DataFrame) -> Loads:
        """Like :meth:`of`, but for a direct file scan, with file pruning by load day.

        Spark can't push a ``timestamp_ntz`` filter down to Parquet, but it can prune files by
        modification time. Loads are appended sequentially, so each day's files fall within a narrow
        range of modification times.
        """
        mtime = expr("unix_micros(_metadata.file_modification_time)")
        max_loaded_at = F.max(LOADED_AT).cast("string")
        day_stats = (
            scan.groupBy(load_day())
            .agg(max_loaded_at, F.min(mtime), F.max(mtime))
            .collect()
        )
        mtime_ranges = {day: bounds for day, _, *bounds in day_stats if day is not None}

        def read_day(day: date) -> DataFrame:
            return scan.filter(is_loaded_on(day) & mtime.between(*mtime_ranges[day]))

        last_load = max(
            (loaded_at for day, loaded_at, *_ in day_stats if day is not None),
            default=None,
        )
        return cls(feed, scan, sorted(mtime_ranges), read_day, last_load)

    @property
    def newest_day(self) -> date | None:
        return self.days[-1] if self.days else None

    @property
    def previous_day(self) -> date | None:
        return self.days[-2] if len(self.days) > 1 else None

    def on(self, day: date | None) -> DataFrame:
        """Return all rows loaded on ``day``, including duplicates; empty if ``day`` is ``None``."""
        if self.read_day and day in self.days:
            return self.read_day(day)
        return self.rows.filter(is_loaded_on(day))

    def newest(self) -> DataFrame:
        """Return all rows from the latest load day."""
        return self.on(self.newest_day)

    def previous(self) -> DataFrame:
        """Return all rows from the load day before the latest."""
        return self.on(self.previous_day)

    def snapshot(self) -> DataFrame:
        """Return the distinct business rows of the latest load day, treating nulls as equal."""
        return self.newest().select(*self.feed.columns).distinct()

    def before(self, day: date | None) -> Loads:
        """Return the state of the table before any load on ``day``."""
        if day is None:
            return self
        rows = self.rows.filter(
            col(LOADED_AT) < timestamp_ntz_literal(datetime.combine(day, time.min))
        )
        days = [d for d in self.days if d < day]
        return replace(self, rows=rows, days=days, last_load=None)

    def up_to_first_load(self) -> Loads:
        """Return the state of the table after the first load of its latest day."""
        if not self.days:
            return self
        first_load = self.newest().agg(F.min(LOADED_AT).cast("string")).first()[0]
        cutoff_filter = col(LOADED_AT) <= timestamp_ntz_literal(
            datetime.fromisoformat(first_load)
        )

        def read_day(day: date) -> DataFrame:
            return self.on(day).filter(cutoff_filter)

        return replace(
            self,
            rows=self.rows.filter(cutoff_filter),
            read_day=read_day,
            last_load=first_load,
        )

    def number_in_force(self, day: date) -> int:
        """Return the index of the latest load day on or before ``day``, or -1 if there is none."""
        return bisect_right(self.days, day) - 1

    def day_number(self) -> Column:
        """Return the zero-based index of a staged row's load day in ``days``."""
        return (array_position(date_array(self.days), load_day()) - 1).cast("int")

    def day_at(self, index: Column) -> Column:
        """Return the load day at ``index``, or null if it is out of range."""
        return get(date_array(self.days), index)


def deduplicate_by_latest_load(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the latest load time."""
    return df.groupBy(*columns).agg(F.max(LOADED_AT).alias(LOADED_AT))


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_by`` tuple per key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so each task shuffles only one candidate per key.
    """
    max_struct = F.max(struct(*order_by)).alias("best")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "best.*")


def first_retained_day(run_date: date, retention_days: int = RETENTION_DAYS) -> date:
    """Return the oldest load day retained in staging on ``run_date``."""
    return run_date - timedelta(days=retention_days)


def apply_retention(df: DataFrame, first_day: date) -> DataFrame:
    """Drop rows loaded before ``first_day``. Rows with a null (unknown) load time are retained."""
    cutoff = timestamp_ntz_literal(datetime.combine(first_day, time.min))
    return df.filter((col(LOADED_AT) >= cutoff) | col(LOADED_AT).isNull())
