"""Validity interval operators for history tables: point-in-time lookups and overlap handling.

None of these self-joins the versions of an id or sorts them all in one task, since a faulty merge
can leave a table heavily skewed towards a single id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from tierhouse.functions.clock import (
    OPEN_END,
    at_hour,
    date_array,
    timestamp_ntz_literal,
    next_day_at,
    to_local_time,
)
from tierhouse.functions.logic import all_not_null, alias_columns
from tierhouse.functions.validity import is_current, is_open_ended, is_valid_at
from tierhouse.operators.frames import get_shuffle_partitions, union_all
from tierhouse.operators.keys import SLICE, partition_by_range
from tierhouse.operators.merge import KEPT, OUTCOME, REOPENED
from tierhouse.operators.skew import estimate_salt_buckets, join_lookup
from tierhouse.schemas import CLOSED, CURRENT, FLAG, SURROGATE_KEY, VALIDITY
from tierhouse.session import materialize

REMOVED, VOIDED = "removed", "voided"


def current_rows(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current, without their validity columns."""
    return history.filter(is_current()).drop(*VALIDITY.names)


def to_wall_clock(history: DataFrame) -> DataFrame:
    """Convert validity times from UTC to local time, leaving the open-end sentinel unchanged."""
    start = col("start_time")
    end = col("end_time")
    local_end = when(is_open_ended(), end).otherwise(to_local_time(end))
    return history.withColumns(
        {"start_time": to_local_time(start), "end_time": local_end}
    )


def get_versions_as_of(
    history: DataFrame, key: str, days: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Return the version valid at midnight and the ``valid_rows`` count per id and ``as_of`` day.

    If versions overlap, the latest start time takes precedence, then the highest surrogate key.
    """
    return (
        history.filter(col(key).isNotNull())
        .withColumn("as_of", explode(date_array(sorted(set(days)))))
        .filter(is_valid_at(at_hour(col("as_of"), 0)))
        .groupBy("as_of", key)
        .agg(
            F.max(_ranked_version(columns)).alias("version"),
            count("*").alias("valid_rows"),
        )
        .select("as_of", key, "version.*", "valid_rows")
        .drop("start_time")
    )


def lookup_versions_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    hour: int,
    columns: Sequence[str],
) -> DataFrame:
    """Look up the version valid at ``hour`` for each distinct ``key`` and ``date_col`` in ``df``.

    Ties are broken as in :func:`get_versions_as_of`; days without a valid version are omitted.

    To avoid a range join, the date range is bisected recursively, so each version is split at some
    ``level``. It is valid from its first day up to the split point, and from there to its last day.
    In either half, the matching version is therefore a running maximum towards the split point.
    Versions and lookup dates are first reduced to one row per id, level and day, so the size of
    every window is bounded by the number of days.
    """
    first, end = (
        _day_number(next_day_at(col(c), hour)) for c in ("start_time", "end_time")
    )
    endpoints = (
        history.withColumns({"first": first, "last": end - 1})
        .filter(all_not_null([key]) & expr("first <= last"))
        .withColumn("level", expr("length(bin(first ^ last)) - 1"))
        .withColumn("number", explode(array("first", "last")))
        .groupBy(key, "level", "number")
        .agg(F.max(_ranked_version(columns)).alias("version"))
    )
    levels = endpoints.groupBy(key, "level").agg(
        *alias_columns(earliest="min(number)", latest="max(number)")
    )
    lookup_dates = (
        df.select(key, date_col)
        .distinct()
        .withColumn("number", _day_number(col(date_col)))
        .join(levels, key)
        .filter("number BETWEEN earliest AND latest")
    )
    split_window = Window.partitionBy(key, "level", expr("number >> level")).orderBy(
        expr("if(getbit(number, level) = 0, number, -number)")
    )
    return (
        union_all([endpoints, lookup_dates])
        .withColumn("version", F.max("version").over(split_window))
        .filter(all_not_null([date_col, "version"]))
        .groupBy(key, date_col)
        .agg(F.max("version").alias("version"))
        .select(key, date_col, "version.*")
        .drop("start_time")
    )


def find_overlapping_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that overlap another row with the same non-null ``keys``, once each.

    Ordered by start time, a row overlaps another if an earlier row ends after it starts or the next
    row starts before it ends.
    """
    intervals = history.filter(all_not_null(keys) & expr("start_time < end_time"))
    with_bounds = with_neighbour_bounds(
        intervals.select(*keys, SURROGATE_KEY, "start_time", "end_time"), keys
    )
    return with_bounds.filter("reach > start_time OR next_start < end_time").drop(
        "reach", "next_start"
    )


def repair_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fix overlaps, inverted intervals and incorrect flags, and add a ``repaired`` indicator.

    An overlapping version is truncated at the start of the id's next version, which inherits any
    remaining validity, so the id's overall coverage is unchanged. An inverted interval becomes
    empty, and the flag is derived from the end time. All rows and keys are preserved, so fact
    tables need no update.
    """
    can_overlap = all_not_null(keys) & expr("start_time < end_time")
    adjusted = with_neighbour_bounds(history.filter(can_overlap), keys).select(
        *history.columns,
        least("next_start", greatest("end_time", "reach")).alias("new_end"),
    )
    standalone = history.filter(~can_overlap).withColumn(
        "new_end", greatest("start_time", "end_time")
    )
    flag = when(is_open_ended(), CURRENT).otherwise(CLOSED)
    return (
        adjusted.union(standalone)
        .withColumns(
            {"repaired": expr("new_end != end_time"), "end_time": col("new_end")}
        )
        .withColumns({"repaired": col("repaired") | (flag != col(FLAG)), FLAG: flag})
        .drop("new_end")
    )


def compact_versions(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group overlapping or adjacent versions that are equal in ``columns`` (gaps and islands).

    Returns each grouped row's surrogate key with its group's smallest key (``survivor``), size
    (``merged_rows``) and merged validity (``folded``). The flag comes from the row that ends last,
    preferring a current row on ties. Comparison is null-safe, but rows with a null id (the first
    column) or an empty interval are never grouped.
    """
    intervals = history.filter(
        all_not_null(columns[:1]) & expr("start_time < end_time")
    ).select(struct(*columns).alias("member"), SURROGATE_KEY, *VALIDITY.names)
    # Store each group's start in end_time, so the running maximum (reach) forward-fills it.
    group_start = expr("if(reach >= start_time, NULL, start_time)")
    marked = with_neighbour_bounds(intervals, ["member"]).withColumns(
        {"until": col("end_time"), "end_time": group_start}
    )
    marked = materialize(
        marked.filter("reach >= start_time OR next_start <= until"), "touching"
    )
    grouped = with_neighbour_bounds(marked.drop("reach", "next_start"), ["member"])
    grouped = grouped.withColumn("since", coalesce("end_time", "reach"))
    last_version = F.max(struct("until", is_current(), SURROGATE_KEY, FLAG))
    merged_validity = struct("since", last_version["until"], last_version[FLAG]).cast(
        VALIDITY
    )
    groups = grouped.groupBy("member", "since").agg(
        merged_validity.alias("folded"),
        *alias_columns(survivor=f"min({SURROGATE_KEY})", merged_rows="count(*)"),
    )
    members = grouped.select("member", "since", SURROGATE_KEY)
    return join_lookup(members, groups, ["member", "since"], "inner").drop(
        "member", "since"
    )


def rolled_back(
    history: DataFrame, point: Column, needed: DataFrame | None = None
) -> DataFrame:
    """Roll each row back to its state at ``point``, adding its ``outcome`` and a ``changed`` flag.

    A row that started after ``point`` is marked as removed, or voided (given an empty interval) if
    its key is in ``needed``. A row that was closed after ``point`` is reopened.
    """
    start = col("start_time")
    end = col("end_time")
    flag = col(FLAG)
    df, newer_row_outcome = history, lit(REMOVED)
    if needed is not None:
        df = history.join(
            needed.withColumn("spared", lit(VOIDED)), SURROGATE_KEY, "left"
        )
        newer_row_outcome = coalesce("spared", newer_row_outcome)
    has_ended = (end > point) & ~is_open_ended()
    outcome = (
        when(start > point, newer_row_outcome).when(has_ended, REOPENED).otherwise(KEPT)
    )
    voided = outcome == VOIDED
    reopened = outcome == REOPENED
    new_end = (
        when(voided, start)
        .when(reopened, timestamp_ntz_literal(OPEN_END))
        .otherwise(end)
    )
    new_flag = when(voided, CLOSED).when(reopened, CURRENT).otherwise(flag)
    changed = (outcome == REMOVED) | (new_end != end) | (new_flag != flag)
    columns = {
        "end_time": new_end,
        FLAG: new_flag,
        OUTCOME: outcome,
        "changed": changed,
    }
    return df.withColumns(columns).drop("spared")


def with_neighbour_bounds(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reach`` (the maximum end time of the id's preceding versions) and ``next_start``.

    Versions are ordered by start time, then by surrogate key. A non-skewed id uses a single window
    partition; the versions of a skewed id are distributed across multiple tasks.
    """
    [salt_buckets] = estimate_salt_buckets(history, [keys])
    if salt_buckets is None:
        return history.withColumns(_neighbour_bound_columns(keys))
    non_skewed = history.filter(f"{salt_buckets} = 1").withColumns(
        _neighbour_bound_columns(keys)
    )
    return non_skewed.union(
        _with_neighbour_bounds_by_range(history.filter(f"{salt_buckets} > 1"), keys)
    )


def _neighbour_bound_columns(
    keys: Sequence[str], order_by: Sequence[str] = ("start_time", SURROGATE_KEY)
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        "reach": F.max("end_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next_start": lead("start_time").over(window),
    }


def _with_neighbour_bounds_by_range(
    history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute neighbour bounds within evenly sized range partitions, which may split an id.

    Only a partition's first and last id can span partitions. For those, the maximum end time of
    earlier partitions and the first start time of the next are broadcast: at most two rows per
    partition.
    """
    start = col("start_time")
    end = col("end_time")
    partitioned = partition_by_range(history, [*keys, "start_time", SURROGATE_KEY])
    null_timestamp = lit(None).cast("timestamp_ntz")
    lower_bound = F.min(struct(*keys, start, null_timestamp.alias("end_time")))
    upper_bound = F.max(struct(*keys, null_timestamp.alias("start_time"), end))
    cross_partition_bounds = (
        partitioned.groupBy(SLICE)
        .agg(array(lower_bound, upper_bound).alias("edges"))
        .select(SLICE, inline("edges"))
        .repartition(*keys)
        .groupBy(SLICE, *keys)
        .agg(F.min(start).alias("start_time"), F.max(end).alias("end_time"))
        .withColumns(
            {
                f"outer_{name}": c
                for name, c in _neighbour_bound_columns(keys, [SLICE]).items()
            }
        )
        .drop("start_time", "end_time")
    )
    local_bounds = _neighbour_bound_columns([SLICE, *keys])
    # Hash partitioning could assign several ranges to the same task, reintroducing skew.
    repartitioned = partitioned.repartitionById(get_shuffle_partitions(history), SLICE)
    return repartitioned.join(
        broadcast(cross_partition_bounds), [SLICE, *keys], "left"
    ).select(
        *history.columns,
        greatest(local_bounds["reach"], "outer_reach").alias("reach"),
        coalesce(local_bounds["next_start"], "outer_next_start").alias("next_start"),
    )


def _day_number(day: Column) -> Column:
    """Convert a date to days since the epoch, offset so that the result is never negative."""
    return unix_date(day).cast("bigint") + (1 << 31)


def _ranked_version(columns: Sequence[str]) -> Column:
    return struct("start_time", SURROGATE_KEY, *columns)
