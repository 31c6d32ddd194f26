"""Write-audit-publish gate for bronze that stops truncated extracts from closing silver rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.functions.logic import alias_columns
from tierhouse.operators.backlog import BacklogStats
from tierhouse.operators.loads import Loads, apply_retention
from tierhouse.operators.refresh import HELD, STAYS, replace_snapshot
from tierhouse.plans.bookmark import Bookmark
from tierhouse.plans.bronze import UNCHANGED, progress_marker_key, write_refresh
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import INSERT, Feed, Table
from tierhouse.sources.warehouse import Batch, LogEntry, Update, Warehouse

_LAYER = "gate"


def held_extracts_table(feed: Feed) -> Table:
    """The distinct rows of the feed's extracts that were held back, with their load times."""
    return Table(f"{feed.name}_held", feed.staging.schema)


def run_gate(warehouse: Warehouse, feed: Feed, max_lost_percent: float = 10) -> None:
    """Audit each unprocessed load day in order, and either publish it to bronze or hold it.

    A day is held if it is missing more than ``max_lost_percent`` of the IDs in bronze, so the
    baseline is always the last published day. The latest day is re-audited if another load arrives.
    """
    loads = staged_loads(warehouse, feed)
    bookmark_name = f"{feed.name}_judged"
    published_day = warehouse.mark(progress_marker_key(feed), {}).get("day")
    start_day = max(warehouse.mark(bookmark_name, ""), published_day or "")
    days = [day for day in loads.days if str(day) >= start_day]
    backlog = _profile_backlog(warehouse, loads, days)
    baseline_day = None
    for day in days:
        loads_to_date = (
            loads if day == loads.newest_day else loads.before(day + timedelta(days=1))
        )
        bookmark = Bookmark(warehouse, loads_to_date, bookmark_name)
        if not bookmark.is_current():
            id_loss = backlog.id_losses.get((baseline_day, day))
            is_held, updates = _evaluate_load_day(
                warehouse, backlog.pruned(loads_to_date), day, max_lost_percent, id_loss
            )
            warehouse.commit(bookmark.moved(), *updates)
            baseline_day = baseline_day if is_held else day


def gate_decisions(warehouse: Warehouse) -> DataFrame:
    """Return the latest decision and total inserts and deletes per table and load day."""

    def latest_value_sql(metric: str) -> str:
        return f"max_by(counts.{metric}, counts.decision_no)"

    aggregations = alias_columns(
        snapshot_rows=latest_value_sql("snapshot_rows"),
        known_ids=latest_value_sql("known_ids"),
        lost_ids=latest_value_sql("lost_ids"),
        status=f"if({latest_value_sql('held')} = 1, 'held', 'published')",
        inserts="sum(counts.inserts)",
        deletes="sum(counts.deletes)",
        bronze_rows=latest_value_sql("bronze_rows"),
    )
    log_df = warehouse.run_log().filter(col("layer") == _LAYER)
    return log_df.groupBy("table_name", col("run_date").alias("load_day")).agg(
        *aggregations
    )


def _profile_backlog(
    warehouse: Warehouse, loads: Loads, days: list[date]
) -> BacklogStats:
    """Profile staging in a single scan if several ``days`` are pending and make up most of it.

    The scan uses a published day's staged IDs as a proxy for the IDs in bronze. That is invalid if
    bronze has rows that would not expire on the first pending day, so profiling is then skipped.
    """
    if len(days) <= max(2, len(loads.days) // 2):
        return BacklogStats()
    unexpired_df = apply_retention(warehouse.read(loads.feed.bronze), days[0])
    return BacklogStats.of(loads) if unexpired_df.isEmpty() else BacklogStats()


def _evaluate_load_day(
    warehouse: Warehouse,
    loads: Loads,
    day: date,
    max_lost_percent: float,
    id_loss: tuple[int, int] | None,
) -> tuple[bool, list[Update]]:
    """Return whether ``day`` is held, along with the updates that apply the decision.

    The refresh is written first, and its folders are then assigned to bronze or to quarantine.
    They are read back only if the known and lost ID counts were not precomputed.
    """
    feed = loads.feed
    refreshed_df = replace_snapshot(warehouse.read(feed.bronze), loads)
    refresh_update, batch = write_refresh(warehouse, feed, refreshed_df)
    known_count, lost_count = id_loss or _count_lost_ids(batch, feed)
    is_held = 100 * lost_count > max_lost_percent * known_count
    metrics = batch.metrics
    counter_key = f"{_LAYER}/{feed.name}"
    counts = {
        "decision_no": warehouse.mark(counter_key, 0) + 1,
        "snapshot_rows": metrics["rows_after"],
        "known_ids": known_count,
        "lost_ids": lost_count,
        "held": int(is_held),
        "inserts": 0 if is_held else metrics["entered"],
        "deletes": 0 if is_held else metrics["left"],
        "bronze_rows": metrics["rows_before" if is_held else "rows_after"],
    }
    log = [LogEntry(day, _LAYER, feed.name, counts)]
    decision_update = Update(marks={counter_key: counts["decision_no"]}, log=log)
    if is_held:
        quarantine_update = Update(
            append={held_extracts_table(feed): batch.labelled(UNCHANGED, INSERT)}
        )
        return is_held, [decision_update, quarantine_update]
    return is_held, [
        decision_update,
        refresh_update,
        Update(marks={progress_marker_key(feed): {"day": day}}),
    ]


def _count_lost_ids(refresh_batch: Batch, feed: Feed) -> tuple[int, int]:
    """Count the distinct non-null IDs in bronze before a refresh, and how many it drops."""
    if not refresh_batch.metrics["rows_before"]:
        return 0, 0
    return (
        refresh_batch.read()
        .filter(col(feed.id).isNotNull())
        .groupBy(feed.id)
        .agg(*alias_columns(known=f"max({HELD})", sent=f"max({STAYS})"))
        .selectExpr("count_if(known)", "count_if(NOT sent)")
        .first()
    )
