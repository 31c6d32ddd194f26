"""Silver layer: merge queued changes into history tables with surrogate keys.

Each merge atomically commits the updated table, the advanced key sequence and the cleared queue,
so every change is consumed exactly once. It returns the full table with each row's ``outcome``.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tierhouse.functions.clock import timestamp_ntz_literal
from tierhouse.operators.changes import (
    cancel_offsetting_changes,
    compare_rows,
    is_insert,
    filter_effective_changes,
)
from tierhouse.operators.facts import resolve_keys, resolve_latest_keys
from tierhouse.operators.merge import (
    CLOSED,
    REOPENED,
    is_conflict,
    match_changes,
    find_unmatched_inserts,
    update_matched,
)
from tierhouse.operators.versions import find_superseded_rows
from tierhouse.plans.history import (
    HistoryRun,
    last_key,
    read_active_dimensions,
    read_dimensions,
)
from tierhouse.plans.rules import NET_CHANGES, Rules
from tierhouse.schemas import (
    ACTION,
    BIGINT,
    DIMENSIONS,
    FLAG,
    SALES,
    SALES_HISTORY,
    SURROGATE_KEY,
    TEXT,
    TIMESTAMP,
    History,
    Table,
    build_schema,
)
from tierhouse.session import in_parallel, materialize
from tierhouse.sources.warehouse import FOLDER_COLUMN, Batch, Update, Warehouse

# Silver rows matched by multiple changes in a single merge.
MERGE_CONFLICTS = Table(
    "merge_conflicts",
    build_schema(
        run_time=TIMESTAMP,
        table_name=TEXT,
        surrogate_key=BIGINT,
        business_id=TEXT,
        deletes=BIGINT,
        inserts=BIGINT,
    ),
)
# Sales changes with no matching current row in at least one dimension.
UNRESOLVED_SALES = Table(
    "sales_unresolved", build_schema(SALES.schema, change_action=TEXT)
)
_CONFLICT = "conflict"


class MergeConflictError(RuntimeError):
    """Raised when multiple changes would update the same silver row."""


def run_silver(
    warehouse: Warehouse, run_time: datetime, rules: Rules = NET_CHANGES
) -> dict[History, DataFrame]:
    """Merge all queued changes at ``run_time`` (UTC): dimensions first, then sales."""
    merged_dims = merge_dimensions(warehouse, run_time, rules)
    return {
        **merged_dims,
        SALES_HISTORY: merge_queued(warehouse, SALES_HISTORY, run_time, rules),
    }


def merge_dimensions(
    warehouse: Warehouse, run_time: datetime, rules: Rules = NET_CHANGES
) -> dict[History, DataFrame]:
    """Merge the queued customer, product and store changes in parallel."""
    merge_tasks = [
        partial(merge_queued, warehouse, dim, run_time, rules) for dim in DIMENSIONS
    ]
    return dict(zip(DIMENSIONS, in_parallel(warehouse.spark, merge_tasks)))


def merge_queued(
    warehouse: Warehouse,
    history: History,
    run_time: datetime,
    rules: Rules = NET_CHANGES,
) -> DataFrame:
    """Merge one table's queued changes, first reducing multiple change sets to net changes."""
    run = HistoryRun.begin(warehouse, history, run_time, rules)
    feed = history.feed
    queued_parts = warehouse.parts(feed.changes)
    if not queued_parts:
        return run.untouched()
    changes = warehouse.read(feed.changes)
    if len({part.folder for part in queued_parts}) > 1:
        compare_columns = feed.bronze.columns if rules.row_level else feed.columns
        changes = materialize(
            cancel_offsetting_changes(changes, compare_columns), "net-changes"
        )
    merge_fn = _merge_as_versions if rules.versioned else _merge_by_key
    return merge_fn(run, changes, consumed=Update({feed.changes: []}))


def retry_unresolved(
    warehouse: Warehouse, run_time: datetime, rules: Rules = NET_CHANGES
) -> DataFrame:
    """Retry merging unresolved sales changes, skipping any since reverted in bronze."""
    run = HistoryRun.begin(warehouse, SALES_HISTORY, run_time, rules)
    if rules.versioned or not warehouse.parts(UNRESOLVED_SALES):
        return run.untouched()
    if not warehouse.has(SALES.bronze):
        raise LookupError(
            f"a retry needs {SALES.bronze.name} to tell which sales still stand"
        )
    unresolved = warehouse.read(UNRESOLVED_SALES)
    bronze = warehouse.read(SALES.bronze)
    changes = materialize(
        filter_effective_changes(unresolved, bronze, SALES.columns), "retried-changes"
    )
    return _merge_by_key(run, changes, consumed=Update({UNRESOLVED_SALES: []}))


def _merge_as_versions(
    run: HistoryRun, changes: DataFrame, consumed: Update
) -> DataFrame:
    columns = run.history.feed.columns
    changes = changes.filter(col(run.history.id).isNotNull())
    inserts = changes.filter(is_insert()).select(*columns)
    if run.is_sales:
        inserts = resolve_latest_keys(inserts, read_dimensions(run.warehouse))
    return run.commit_versions(
        find_superseded_rows(run.live_rows(), changes, columns), inserts, consumed
    )


def _merge_by_key(run: HistoryRun, changes: DataFrame, consumed: Update) -> DataFrame:
    warehouse = run.warehouse
    table = run.table
    null_safe = run.rules.null_safe
    keyed = changes = (
        changes.filter(col(run.history.id).isNotNull()) if null_safe else changes
    )
    if run.is_sales:
        resolved = resolve_keys(
            changes, read_active_dimensions(warehouse), null_safe=null_safe
        )
        keyed = materialize(resolved, "keyed-changes")
    lookup_tasks = [
        partial(_write_matches, run, keyed),
        partial(last_key, warehouse, table),
    ]
    matches, last_surrogate_key = in_parallel(warehouse.spark, lookup_tasks)
    metrics = dict(matches.metrics)
    conflict_count = matches.metrics["conflicts"]
    if conflict_count and run.rules.fail_on_conflict:
        raise MergeConflictError(
            f"{conflict_count} rows of {table.name} match several changes"
        )

    unmatched = find_unmatched_inserts(keyed, matches.read(), run.match)
    update_fn = partial(update_matched, changes=keyed, match=run.match, now=run.now)
    write_tasks = [
        partial(run.rewrite, metrics.pop("folders"), update_fn, keyed),
        partial(
            run.insert, unmatched.select(*run.history.attributes), last_surrogate_key
        ),
    ]
    if run.is_sales:
        write_tasks.append(partial(_write_unresolved, warehouse, changes, keyed))
    (retained, rewritten), inserted, *unresolved = in_parallel(
        warehouse.spark, write_tasks
    )

    reports = {MERGE_CONFLICTS: matches.labelled(_CONFLICT)} if conflict_count else {}
    reports |= {UNRESOLVED_SALES: batch.parts for batch in unresolved}
    metrics |= {
        name: n
        for batch in (inserted, *unresolved)
        for name, n in batch.metrics.items()
    }
    return run.commit(
        retained, [*rewritten, inserted], metrics, consumed, Update(append=reports)
    )


def _write_matches(run: HistoryRun, changes: DataFrame) -> Batch:
    """Write the keys of matched target rows; conflicting rows double as the conflict report.

    Closed rows may be closed again or reopened, so all rows are scanned, with column pruning.
    """
    columns = [SURROGATE_KEY, FLAG, FOLDER_COLUMN, *run.match.keys, *run.match.required]
    target = run.warehouse.located(run.table).select(*columns)
    report_columns = {
        "run_time": timestamp_ntz_literal(run.run_time),
        "table_name": lit(run.history.name),
        "business_id": col(run.history.id).cast("string"),
    }
    metrics = {
        CLOSED: expr("count_if(deletes > 0)"),
        REOPENED: expr("count_if(deletes = 0 AND inserts > 0)"),
        "conflicts": count_if(is_conflict()),
        "folders": expr(
            f"collect_set(if(deletes + inserts > 0, {FOLDER_COLUMN}, NULL))"
        ),
    }
    matched = match_changes(target, changes, run.match).filter("deletes IS NOT NULL")
    label = when(is_conflict(), _CONFLICT).otherwise("matched")
    return run.warehouse.write(
        run.table, matched.withColumns(report_columns), label, **metrics
    )


def _write_unresolved(
    warehouse: Warehouse, changes: DataFrame, keyed: DataFrame
) -> Batch:
    columns = UNRESOLVED_SALES.columns
    unresolved = (
        compare_rows(changes, keyed, columns).filter("NOT in_after").select(*columns)
    )
    return warehouse.write(UNRESOLVED_SALES, unresolved, unresolved=count(ACTION))
