"""Micro-batch jobs for full extracts whose load days arrive in ascending order.

A batch may contain any number of days, all processed in one pass. A missing row implies a delete,
so the output for the last processed day is revised if a later batch has more rows for that day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_contains, col, expr, lead, lit

from tierhouse.functions.clock import SILVER_HOUR_LOCAL, at_hour, date_array, load_day
from tierhouse.operators.changes import cancel_offsetting_changes, diff_snapshots
from tierhouse.operators.frames import union_all
from tierhouse.operators.loads import Loads, max_per_key, deduplicate_by_latest_load
from tierhouse.operators.series import build_change_log, rebuild_versions
from tierhouse.operators.versions import stitch_versions
from tierhouse.schemas import (
    DATE,
    INT,
    LOADED_AT,
    TEXT,
    VALIDITY,
    Feed,
    Table,
    build_schema,
)
from tierhouse.session import in_parallel
from tierhouse.sources.warehouse import Part, Update, Warehouse, exclude_parts
from tierhouse.streaming.replay import parquet_source, replay_parts
from tierhouse.streaming.sink import MAX_BATCH_BYTES, BatchJob

_LATEST, _SUPERSEDED = "latest", "superseded"


class OutOfOrderError(RuntimeError):
    """A batch contains rows for a load day earlier than the last processed day."""


def change_log_table(feed: Feed) -> Table:
    """Return the append-only table that logs a feed's daily inserts and deletes."""
    return Table(
        f"{feed.name}_log",
        build_schema(build_schema(load_day=DATE, change_action=TEXT), feed.schema),
    )


def versions_table(feed: Feed) -> Table:
    """Return a feed's version history table, with versions numbered per ID."""
    schema = build_schema(
        feed.schema[:1], build_schema(version_no=INT), feed.schema[1:], VALIDITY
    )
    return Table(f"{feed.name}_versions", schema)


def log_changes(feed: Feed, warehouse: Warehouse, rows: DataFrame) -> list[Update]:
    """Append each new day's inserts and deletes to the log, saving the last day's rows as state."""
    log_table = change_log_table(feed)
    incoming = Loads.of(feed, rows)
    if not incoming.days:
        return []
    last_day, state_df = _read_last_day(warehouse, log_table, incoming)
    combined = _union_with_last_day(incoming, last_day, state_df)
    revised_parts = []
    changes_df = build_change_log(combined)
    if last_day:
        changes_df = changes_df.filter(col("load_day") > combined.day_at(lit(0)))
    if last_day == incoming.days[0]:
        revised_parts = [
            part for part in warehouse.parts(log_table) if part.label == str(last_day)
        ]
        inserts_df = diff_snapshots(state_df, combined.on(last_day), feed.columns)
        net_changes_df = cancel_offsetting_changes(
            union_all([warehouse.read(log_table, revised_parts), inserts_df]),
            feed.columns,
        )
        changes_df = changes_df.unionByName(
            net_changes_df.withColumn("load_day", combined.day_at(lit(0)))
        )
    label = expr(
        f"if(load_day = '{incoming.newest_day}', string(load_day), '{_SUPERSEDED}')"
    )
    return _write_with_state(
        warehouse, log_table, combined, changes_df, label, revised_parts
    )


def extend_versions(feed: Feed, warehouse: Warehouse, rows: DataFrame) -> list[Update]:
    """Extend the version history with the latest row per ID for each new day.

    Rows are ranked by load time, with ties broken by the greatest attribute values, compared from
    the last column to the first. Only the latest version of each ID is rewritten; superseded
    versions are append-only. Versions superseded on the last day get their own partition in case
    that day has to be revised.
    """
    table = versions_table(feed)
    incoming = Loads.of(feed, rows)
    if not incoming.days:
        return []
    last_day, state_df = _read_last_day(warehouse, table, incoming)
    if last_day == incoming.days[0]:
        incoming = _union_with_last_day(incoming, last_day, state_df)
    key, *attributes = feed.columns
    dated_df = incoming.rows.filter(col(key).isNotNull()).withColumn(
        "load_day", load_day()
    )
    deduplicated_df = max_per_key(
        dated_df, [key, "load_day"], [LOADED_AT, *reversed(attributes)]
    )
    labels = (_LATEST, str(incoming.days[0]))
    affected_parts = [part for part in warehouse.parts(table) if part.label in labels]
    cutover = at_hour(incoming.day_at(lit(0)), SILVER_HOUR_LOCAL)
    versions_df = stitch_versions(
        warehouse.read(table, affected_parts).filter(col("start_time") < cutover),
        rebuild_versions(replace(incoming, rows=deduplicated_df), SILVER_HOUR_LOCAL),
        feed.columns,
        cutover,
    )
    next_start_time = lead("start_time").over(
        Window.partitionBy(key).orderBy("version_no")
    )
    versions_df = versions_df.withColumn(
        "followed", next_start_time.cast("date").cast("string")
    )
    superseded_label = (
        f"if(followed = '{incoming.newest_day}', followed, '{_SUPERSEDED}')"
    )
    label = expr(f"if(is_latest, '{_LATEST}', {superseded_label})")
    return _write_with_state(
        warehouse, table, incoming, versions_df, label, affected_parts
    )


def replay_extracts(
    warehouse: Warehouse,
    stream_name: str,
    parts: Sequence[Part],
    extracts: Loads,
    job: BatchJob,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Warehouse:
    """Stream the ``extracts`` stored in ``parts`` so that ``job`` receives complete days in order.

    A file may contain several days, and a day may span several files. Incomplete days in a batch
    are filled in from the other files, and a day is reprocessed only if it has gained rows.
    """
    day_counts = _count_rows_by_day(extracts.rows)
    marker_key = f"day_sizes/{stream_name}"

    def process_pending_days(
        target: Warehouse, rows: DataFrame, batch_counts: dict[date, int]
    ) -> list[Update]:
        processed_days = {
            day
            for day, count in day_counts.items()
            if target.mark(marker_key, {}).get(str(day)) == count
        }
        pending_days = {
            day for day in day_counts if day <= max(batch_counts, default=date.max)
        } - processed_days
        if not pending_days:
            return []
        complete_days = {
            day for day in pending_days if batch_counts.get(day) == day_counts[day]
        }
        complete_df = rows.filter(array_contains(date_array(complete_days), load_day()))
        progress = Update(
            marks={
                marker_key: {
                    str(day): day_counts[day] for day in processed_days | pending_days
                }
            }
        )
        return [
            *job(
                target,
                union_all(
                    [complete_df, *map(extracts.on, pending_days - complete_days)]
                ),
            ),
            progress,
        ]

    def process_batch(target: Warehouse, rows: DataFrame) -> list[Update]:
        return (
            process_pending_days(target, rows, batch_counts)
            if (batch_counts := _count_rows_by_day(rows))
            else []
        )

    source = parquet_source(extracts.feed.staging)
    warehouse = replay_parts(
        warehouse, stream_name, parts, source, process_batch, batch_bytes
    )
    # Catch up on files that arrived during an earlier call and were streamed before being counted.
    if catchup_updates := process_pending_days(warehouse, extracts.on(None), {}):
        warehouse.commit(*catchup_updates)
    return warehouse


def _count_rows_by_day(rows: DataFrame) -> dict[date, int]:
    return {
        day: count for day, count in rows.groupBy(load_day()).count().collect() if day
    }


def _state(table: Table, feed: Feed) -> Table:
    return Table(f"{table.name}_last_day", feed.staging.schema)


def _read_last_day(
    warehouse: Warehouse, table: Table, incoming: Loads
) -> tuple[date | None, DataFrame]:
    """Return the table's last processed day and its rows. Raise if an incoming day precedes it."""
    marker = warehouse.mark(f"last_day/{table.name}")
    last_day = marker and date.fromisoformat(marker)
    if last_day and incoming.days[0] < last_day:
        raise OutOfOrderError(
            f"{table.name} has reached {last_day}, got {incoming.days[0]}"
        )
    return last_day, warehouse.read(_state(table, incoming.feed))


def _union_with_last_day(
    incoming: Loads, last_day: date | None, state_df: DataFrame
) -> Loads:
    if last_day is None:
        return incoming
    return Loads(
        incoming.feed,
        state_df.unionByName(incoming.rows),
        sorted({last_day, *incoming.days}),
    )


def _write_with_state(
    warehouse: Warehouse,
    table: Table,
    loads: Loads,
    rows: DataFrame,
    label: Column,
    replaced_parts: Sequence[Part],
) -> list[Update]:
    """Write ``rows`` in place of ``replaced_parts`` and save the latest day's rows as state."""
    state_table = _state(table, loads.feed)
    output_batch, state_batch = in_parallel(
        warehouse.spark,
        [
            lambda: warehouse.write(table, rows, label),
            lambda: warehouse.write(
                state_table,
                deduplicate_by_latest_load(loads.newest(), loads.feed.columns),
            ),
        ],
    )
    parts_by_table = {
        table: exclude_parts(warehouse.parts(table), replaced_parts)
        + output_batch.parts,
        state_table: state_batch.parts,
    }
    return [Update(parts_by_table, marks={f"last_day/{table.name}": loads.newest_day})]
