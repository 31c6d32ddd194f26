"""Shared helpers for silver jobs: time zones, surrogate key sequences and storage layout.

Tables are partitioned by current status and by surrogate key range, with keys assigned in arrival
order. Jobs scan a few columns to find the affected partitions and rewrite only those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, concat_ws, count, expr, lit, when

from tierhouse.functions.clock import timestamp_ntz_literal, to_local_time
from tierhouse.functions.validity import is_current
from tierhouse.operators.facts import Dimensions
from tierhouse.operators.frames import is_broadcastable, union_all
from tierhouse.operators.intervals import to_wall_clock
from tierhouse.operators.keys import get_max_surrogate_key
from tierhouse.operators.merge import (
    CLOSED,
    INSERTED,
    KEPT,
    OUTCOME,
    build_current_versions,
)
from tierhouse.operators.versions import close_versions
from tierhouse.plans.rules import NET_CHANGES, Rules
from tierhouse.schemas import (
    DIMENSIONS,
    PRODUCTS,
    SALES,
    SALES_HISTORY,
    SALES_WITH_IDS,
    SURROGATE_KEY,
    History,
    MergeCondition,
    Table,
)
from tierhouse.session import in_parallel
from tierhouse.sources.warehouse import (
    FOLDER_COLUMN,
    Batch,
    LogEntry,
    Part,
    Update,
    Warehouse,
    find_parts_containing,
    filter_parts_by_folder,
    exclude_parts,
)

KEYS_PER_PARTITION = 1 << 26
WALL_CLOCK_MARKER = "wall_clock/sales"

_LIVE, _SETTLED = "live", "settled"

# Maps the rows of the partitions being rewritten to their replacement rows.
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HistoryRun:
    """A single job run against one silver table at ``run_time`` (UTC)."""

    warehouse: Warehouse
    history: History
    run_time: datetime
    rules: Rules

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        history: History,
        run_time: datetime,
        rules: Rules = NET_CHANGES,
    ) -> HistoryRun:
        """Start a run, first migrating stored sales to local time if the rules require it."""
        if history.feed == SALES and not rules.facts_in_utc and not rules.versioned:
            migrate_sales_to_wall_clock(warehouse)
        return cls(warehouse, history, run_time, rules)

    @property
    def is_sales(self) -> bool:
        return self.history.feed == SALES

    @property
    def table(self) -> Table:
        return get_storage_table(self.history, self.rules)

    @property
    def match(self) -> MergeCondition:
        """The merge condition for this table under the configured rules."""
        condition = self.history.match
        if self.rules.match_price and self.history.feed == PRODUCTS:
            condition = MergeCondition((PRODUCTS.id, "price"))
        return (
            replace(condition, required=(), null_safe=True)
            if self.rules.null_safe
            else condition
        )

    @property
    def in_utc(self) -> bool:
        """Whether the table uses UTC. Sales already in local time stay local under any rules."""
        return (
            self.is_sales
            and self.rules.facts_in_utc
            and not self.warehouse.mark(WALL_CLOCK_MARKER)
        )

    @property
    def now(self) -> Column:
        """The run time in this table's time zone."""
        return (
            timestamp_ntz_literal(self.run_time)
            if self.in_utc
            else to_local_time(timestamp_ntz_literal(self.run_time))
        )

    def untouched(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the table, or the given ``parts``, with every row's outcome set to ``KEPT``."""
        return self.warehouse.read(self.table, parts).withColumn(OUTCOME, lit(KEPT))

    def live_rows(self) -> DataFrame:
        """Read only active partitions, with each row's folder. May include non-current rows."""
        return self.warehouse.located(
            self.table, _active_parts(self.warehouse, self.table)
        )

    def rewrite(
        self, folders: Sequence[str], transform: Transform, lookup_df: DataFrame
    ) -> tuple[list[Part], list[Batch]]:
        """Rewrite ``folders`` with ``transform``; return the unaffected parts and new batches.

        Stored rows are not shuffled if ``lookup_df``, which the transform joins, can be broadcast.
        """
        parts = self.warehouse.parts(self.table)
        if not (affected_parts := filter_parts_by_folder(parts, folders)):
            return parts, []
        stored_df = self.warehouse.read(self.table, affected_parts)
        preserves_partitioning = is_broadcastable(stored_df) or (
            is_broadcastable(lookup_df) and all(part.label for part in affected_parts)
        )
        updated_df = transform(stored_df).select(*self.table.columns, OUTCOME)
        batch = self.warehouse.write(
            self.table,
            updated_df,
            partition_label(),
            scattered=not preserves_partitioning,
        )
        return exclude_parts(parts, affected_parts), [batch]

    def insert(self, rows: DataFrame, key_offset: int) -> Batch:
        """Write ``rows`` as current versions with surrogate keys above ``key_offset``."""
        versions_df = build_current_versions(rows, self.now, key_offset)
        metrics = merge_metrics(key_offset, INSERTED)
        return write_history(self.warehouse, self.table, versions_df, **metrics)

    def commit_versions(
        self, closing: DataFrame, inserts_df: DataFrame, *extra_updates: Update
    ) -> DataFrame:
        """Close ``closing`` (a subset of :meth:`live_rows`) and add ``inserts_df`` as new versions."""

        def close_existing() -> tuple[list[Part], list[Batch], int]:
            metrics = {"folders": collect_set(FOLDER_COLUMN), CLOSED: count("*")}
            keys_df = closing.select(SURROGATE_KEY, FOLDER_COLUMN)
            keys_batch = self.warehouse.write(self.table, keys_df, **metrics)
            transform = partial(close_versions, closing=keys_batch.read(), now=self.now)
            return (
                *self.rewrite(
                    keys_batch.metrics["folders"], transform, keys_batch.read()
                ),
                keys_batch.metrics[CLOSED],
            )

        def insert_new() -> Batch:
            return self.insert(inserts_df, last_key(self.warehouse, self.table))

        (unchanged_parts, rewritten_batches, closed_count), insert_batch = in_parallel(
            self.warehouse.spark, [close_existing, insert_new]
        )
        return self.commit(
            unchanged_parts,
            [*rewritten_batches, insert_batch],
            {CLOSED: closed_count, **insert_batch.metrics},
            *extra_updates,
        )

    def commit(
        self,
        unchanged_parts: list[Part],
        batches: Sequence[Batch],
        counts: Mapping[str, int],
        *extra_updates: Update,
    ) -> DataFrame:
        """Commit the new table contents, log ``counts`` and return all rows with their outcome."""
        parts = unchanged_parts + [part for batch in batches for part in batch.parts]
        log = [LogEntry(self.run_time.date(), "silver", self.history.name, counts)]
        timezone_marker = {WALL_CLOCK_MARKER: not self.in_utc} if self.is_sales else {}
        table_update = build_keyed_update(self.table, parts, counts["last_key"])
        self.warehouse.commit(
            table_update, Update(marks=timezone_marker, log=log), *extra_updates
        )
        return union_all(
            [self.untouched(unchanged_parts), *(batch.read() for batch in batches)]
        )


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read all three dimension tables."""
    return {dim: warehouse.read(dim.table) for dim in DIMENSIONS}


def read_active_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read each dimension's active partitions, so that joins are planned for the pruned size.

    The result may include non-current rows.
    """
    return {
        dim: warehouse.read(dim.table, _active_parts(warehouse, dim.table))
        for dim in DIMENSIONS
    }


def get_storage_table(history: History, rules: Rules) -> Table:
    """Return the table that stores ``history``.

    Versioned sales retain their natural keys because their foreign keys may be null.
    """
    return (
        SALES_WITH_IDS if rules.versioned and history.feed == SALES else history.table
    )


def get_sales_table(warehouse: Warehouse) -> Table:
    """Return the silver sales table definition that this warehouse uses."""
    return (
        SALES_HISTORY.table
        if warehouse.accepts(SALES_HISTORY.table)
        else SALES_WITH_IDS
    )


def to_sales_timezone(warehouse: Warehouse, utc_time: Column) -> Column:
    """Convert a UTC timestamp to the time zone of the stored sales."""
    return to_local_time(utc_time) if warehouse.mark(WALL_CLOCK_MARKER) else utc_time


def migrate_sales_to_wall_clock(warehouse: Warehouse) -> None:
    """Migrate sales validity timestamps from UTC to local time, once. Later jobs use local time."""
    table = SALES_HISTORY.table
    if not warehouse.mark(WALL_CLOCK_MARKER):
        batch = write_history(warehouse, table, to_wall_clock(warehouse.read(table)))
        warehouse.commit(Update({table: batch.parts}, marks={WALL_CLOCK_MARKER: True}))


def partition_label(kind: str | None = None) -> Column:
    """Build a row's partition label from ``kind`` (default: its current status) and key range."""
    prefix = lit(kind) if kind else when(is_current(), _LIVE).otherwise(_SETTLED)
    return concat_ws("-", prefix, expr(f"{SURROGATE_KEY} DIV {KEYS_PER_PARTITION}"))


def write_history(
    warehouse: Warehouse, table: Table, rows: DataFrame, **metrics: Column
) -> Batch:
    """Write silver rows to their partitions, regardless of how the input is partitioned."""
    return warehouse.write(table, rows, partition_label(), scattered=True, **metrics)


def rewrite_partitions(
    warehouse: Warehouse, table: Table, affected_df: DataFrame, transform: Transform
) -> Update:
    """Apply ``transform`` to partitions containing ``affected_df``. Deleted keys are not reused."""
    parts = warehouse.parts(table)
    if not (affected_parts := find_parts_containing(parts, affected_df)):
        return Update()
    updated_df = transform(warehouse.read(table, affected_parts)).select(*table.columns)
    batch = write_history(warehouse, table, updated_df)
    return build_keyed_update(
        table,
        exclude_parts(parts, affected_parts) + batch.parts,
        last_key(warehouse, table),
    )


def merge_metrics(key_offset: int, *outcomes: str) -> dict[str, Column]:
    """Build write metrics: row counts per outcome and a ``last_key`` of at least ``key_offset``."""
    counts = {name: expr(f"count_if({OUTCOME} = '{name}')") for name in outcomes}
    return {
        **counts,
        "last_key": expr(f"greatest(max({SURROGATE_KEY}), {key_offset}L)"),
    }


def last_key(warehouse: Warehouse, table: Table) -> int:
    """Return the last assigned surrogate key, scanning only parts the sequence does not track."""
    sequence_state = warehouse.mark(f"sequence/{table.name}", {"key": 0, "folders": []})
    untracked_parts = [
        part
        for part in warehouse.parts(table)
        if part.folder not in sequence_state["folders"]
    ]
    if not untracked_parts:
        return sequence_state["key"]
    return max(
        sequence_state["key"],
        get_max_surrogate_key(warehouse.read(table, untracked_parts)),
    )


def build_keyed_update(table: Table, parts: Sequence[Part], max_key: int) -> Update:
    """Build an update that sets ``table`` to ``parts`` and its key high-water mark to ``max_key``."""
    sequence_state = {
        "key": max_key,
        "folders": sorted({part.folder for part in parts}),
    }
    return Update({table: parts}, marks={f"sequence/{table.name}": sequence_state})


def _active_parts(warehouse: Warehouse, table: Table) -> list[Part]:
    return [
        part
        for part in warehouse.parts(table)
        if not (part.label or "").startswith(_SETTLED)
    ]
