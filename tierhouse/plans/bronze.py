"""The bronze layer: each feed's latest load, and a change queue of its inserts and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tierhouse.operators.changes import diff_snapshots
from tierhouse.operators.loads import Loads
from tierhouse.operators.refresh import (
    HELD,
    STAYS,
    OrphanPolicy,
    append_newest,
    drop_orphans,
    insert_unseen,
    replace_snapshot,
)
from tierhouse.plans.bookmark import Bookmark, get_latest_parts
from tierhouse.plans.rules import NET_CHANGES, Rules
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import (
    ACTION,
    CUSTOMERS,
    DELETE,
    DIMDATES,
    FEEDS,
    INSERT,
    SALES,
    Feed,
    Table,
)
from tierhouse.session import in_parallel
from tierhouse.sources.warehouse import Batch, LogEntry, Update, Warehouse

COUNTS = ("rows_before", "inserted", "deleted", "rows_after")
# Sales from the last extract that are excluded from bronze because their customer is missing.
ORPHANED_SALES = Table("sales_orphaned", SALES.staging.schema)
UNCHANGED = "UNCHANGED"
_TURNED_AWAY = "TURNED_AWAY"
_EVICTED = "EVICTED"
_OFFERED = "offered"


class TruncatedExtractError(RuntimeError):
    """The latest extract is so much smaller than the previous one that it is probably truncated."""


def run_bronze(
    warehouse: Warehouse,
    run_date: date,
    rules: Rules = NET_CHANGES,
    feeds: Sequence[Feed] = FEEDS,
    staged: Mapping[Feed, Loads] | None = None,
) -> None:
    """Refresh the bronze tables of ``feeds``, creating those that are missing.

    Tables refresh in parallel, except that sales wait for the customers they are validated against.
    """
    warehouse.create(feed.bronze for feed in feeds)
    sequential_feeds = [
        f
        for f in (CUSTOMERS, SALES)
        if f in feeds and rules.orphans is not OrphanPolicy.KEEP
    ]
    chains = [
        sequential_feeds,
        *([feed] for feed in feeds if feed not in sequential_feeds),
    ]

    def refresh_in_order(chain: Sequence[Feed]) -> None:
        for feed in chain:
            refresh_table(warehouse, feed, run_date, rules, (staged or {}).get(feed))

    in_parallel(
        warehouse.spark, [partial(refresh_in_order, chain) for chain in chains if chain]
    )


def refresh_table(
    warehouse: Warehouse,
    feed: Feed,
    run_date: date,
    rules: Rules,
    loads: Loads | None = None,
) -> DataFrame:
    """Refresh a bronze table to its latest load day, queue changes for silver and return the table.

    The commit records its source folders. If they are unchanged, a rerun is a no-op, and so is a
    later day's run, unless row-level rules require a refresh. Pass ``loads`` to use an earlier
    snapshot of staging.
    """
    loads = loads or staged_loads(warehouse, feed)
    marker_key = progress_marker_key(feed)
    source_parts = get_latest_parts(warehouse, loads)
    orphan_policy = rules.orphans if feed == SALES else OrphanPolicy.KEEP
    if orphan_policy is not OrphanPolicy.KEEP:
        source_parts += warehouse.parts(CUSTOMERS.bronze)
    inputs = [
        rules.row_level,
        orphan_policy.value,
        loads.last_load,
        *(part.path for part in source_parts),
    ]

    last_progress = warehouse.mark(marker_key, {})
    inputs_unchanged = last_progress.get("inputs") == inputs
    if inputs_unchanged and last_progress["run_date"] >= str(run_date):
        return warehouse.read(feed.bronze)
    if inputs_unchanged and not rules.row_level:
        row_count = last_progress["rows"]
        update = Update()
        counts = dict(zip(COUNTS, (row_count, 0, 0, row_count)), entered=0, left=0)
    else:
        was_delivered = loads.days or last_progress.get("day")
        if orphan_policy is OrphanPolicy.NOT_IN or (
            orphan_policy is OrphanPolicy.DROP and was_delivered
        ):
            refreshed_df = _refresh_sales(warehouse, loads, rules)
        else:
            refreshed_df = _refresh(warehouse.read(feed.bronze), loads, rules)
        update, batch = write_refresh(warehouse, feed, refreshed_df)
        counts = batch.metrics
    rows_before = counts["rows_before"]
    rows_after = counts["rows_after"]
    if rows_after < rows_before * (1 - rules.max_shrink):
        raise TruncatedExtractError(
            f"{feed.bronze.name} would shrink from {rows_before} to {rows_after} rows"
        )
    load_day = loads.newest_day or last_progress.get("day")
    progress = {
        "inputs": inputs,
        "run_date": run_date,
        "rows": rows_after,
        "day": load_day,
    }
    log_entries = [LogEntry(run_date, "bronze", feed.name, counts)]
    warehouse.commit(update, Update(marks={marker_key: progress}, log=log_entries))
    return warehouse.read(feed.bronze)


def progress_marker_key(feed: Feed) -> str:
    """Return the key of the marker that records the bronze table's inputs and load ``day``."""
    return f"bronze/{feed.name}"


def seed_table(warehouse: Warehouse, loads: Loads, rules: Rules) -> None:
    """Seed a missing bronze table from ``loads`` already in silver, without queuing changes."""
    bronze_table = loads.feed.bronze
    if not warehouse.has(bronze_table):
        warehouse.save(
            bronze_table,
            _refresh(warehouse.read(bronze_table), loads, rules).drop(HELD, STAYS),
        )


def queue_snapshot_changes(warehouse: Warehouse, feed: Feed) -> None:
    """Queue the changes up to the latest load day for a feed that has no bronze table.

    The baseline is the last queued extract, or the previous load day on the first run. That
    extract's folders are bookmarked, not copied. A rerun therefore queues nothing, and no change
    is lost after a skipped run or another load on the same day.
    """
    loads = staged_loads(warehouse, feed)
    bookmark = Bookmark(warehouse, loads, f"{feed.name}_queued")
    if not loads.days or bookmark.is_current():
        return
    bookmarked_df = bookmark.extract()
    baseline_df = loads.previous() if bookmarked_df is None else bookmarked_df
    batch = warehouse.write(
        feed.changes, diff_snapshots(baseline_df, loads.newest(), feed.columns)
    )
    warehouse.commit(bookmark.moved(), Update(append={feed.changes: batch.parts}))


def write_refresh(
    warehouse: Warehouse, feed: Feed, refreshed_df: DataFrame
) -> tuple[Update, Batch]:
    """Write a refresh once; the table and its change set share the folder of inserted rows.

    Returns the update to commit and the written batch. Its ``inserted`` and ``deleted`` metrics
    include rows the refresh both added and removed; ``entered`` and ``left`` count queued changes.
    """
    is_inserted = f"{STAYS} AND NOT {HELD}"
    is_deleted = f"{HELD} AND NOT {STAYS}"
    action = expr(
        f"CASE WHEN {is_inserted} THEN '{INSERT}' WHEN {is_deleted} THEN '{DELETE}' END"
    )
    metric_conditions = {
        "rows_before": HELD,
        "inserted": f"NOT {HELD}",
        "deleted": f"NOT {STAYS}",
        "rows_after": STAYS,
        "entered": is_inserted,
        "left": is_deleted,
    }
    label_expr = f"coalesce({ACTION}, if({STAYS}, '{UNCHANGED}', '{_TURNED_AWAY}'))"
    if _OFFERED in refreshed_df.columns:
        label_expr = f"if({_OFFERED} AND {is_deleted}, '{_EVICTED}', {label_expr})"
    batch = warehouse.write(
        feed.bronze,
        refreshed_df.withColumn(ACTION, action),
        label=expr(label_expr),
        **{
            name: expr(f"count_if({condition})")
            for name, condition in metric_conditions.items()
        },
    )
    table_parts = {feed.bronze: batch.labelled(UNCHANGED, INSERT)}
    if feed == SALES:
        table_parts[ORPHANED_SALES] = batch.labelled(_TURNED_AWAY, _EVICTED)
    change_parts = {feed.changes: batch.labelled(INSERT, DELETE, _EVICTED)}
    # No silver table consumes the date dimension's queue, so only its last change set is kept.
    update = (
        Update(table_parts | change_parts)
        if feed == DIMDATES
        else Update(table_parts, append=change_parts)
    )
    return update, batch


def _refresh(bronze_df: DataFrame, loads: Loads, rules: Rules) -> DataFrame:
    if not rules.row_level:
        return replace_snapshot(bronze_df, loads)
    if loads.feed == DIMDATES:
        return append_newest(bronze_df, loads)
    return insert_unseen(
        bronze_df, loads, loads.feed != SALES, rules.null_safe, rules.dedupe_first
    )


def _refresh_sales(warehouse: Warehouse, loads: Loads, rules: Rules) -> DataFrame:
    bronze_df = warehouse.read(SALES.bronze)
    customers_df = warehouse.read(CUSTOMERS.bronze)
    refreshed_df = _refresh(bronze_df, loads, rules)
    source_df = bronze_df.union(loads.newest())
    if not rules.row_level:
        if not loads.days:
            # The last extract has expired from staging, so rebuild it from bronze and its orphans.
            flags = {HELD: lit(False), STAYS: lit(True)}
            refreshed_df = source_df = refreshed_df.union(
                warehouse.read(ORPHANED_SALES).withColumns(flags)
            )
        candidates_df = refreshed_df.withColumn(_OFFERED, col(STAYS))
        return drop_orphans(
            candidates_df, CUSTOMERS.id, customers_df, rules.orphans, source_df
        )
    # All of the previous day's rows expire here. They come directly from the scan and skip the join.
    validated_df = drop_orphans(
        refreshed_df.filter(STAYS), CUSTOMERS.id, customers_df, rules.orphans, source_df
    )
    return validated_df.union(refreshed_df.filter(f"NOT {STAYS}"))
