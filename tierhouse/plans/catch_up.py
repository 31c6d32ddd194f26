"""Batch backfill jobs. Each job scans staging once, regardless of the number of loads."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from tierhouse.functions.clock import SILVER_HOUR_LOCAL, at_hour
from tierhouse.functions.logic import alias_columns
from tierhouse.functions.validity import is_current, update_validity_columns
from tierhouse.operators.loads import Loads
from tierhouse.operators.refresh import replay_inserts_per_load
from tierhouse.operators.series import (
    compute_daily_churn,
    find_early_arriving_rows,
    replay_merges,
    replay_refreshes,
)
from tierhouse.operators.skew import join_lookup
from tierhouse.plans.bookmark import Bookmark
from tierhouse.plans.bronze import progress_marker_key, refresh_table
from tierhouse.plans.history import (
    build_keyed_update,
    last_key,
    merge_metrics,
    write_history,
)
from tierhouse.plans.repairs import repoint_sales
from tierhouse.plans.rules import LEGACY
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import (
    ACTION,
    CUSTOMERS,
    DATE,
    DELETE,
    DIMENSIONS,
    INSERT,
    LOADED_AT,
    SALES,
    SALES_HISTORY,
    SURROGATE_KEY,
    Dimension,
    Feed,
    Table,
    build_schema,
)
from tierhouse.session import in_parallel, materialize
from tierhouse.sources.warehouse import Update, Warehouse

# Staged sales whose customer, product and store have not yet all been present on the same day.
PENDING_SALES = Table("sales_parked", build_schema(SALES.schema, first_day=DATE))


def refresh_after_every_load(
    warehouse: Warehouse, feed: Feed, run_date: date
) -> DataFrame:
    """Refresh a bronze table using the legacy rules. Call this after each load is staged.

    If the table does not exist, it is first backfilled by replaying all earlier loads.
    """
    if not warehouse.has(feed.bronze):
        staged_df = warehouse.read(feed.staging)
        earlier_df = staged_df.filter(
            col(LOADED_AT) < staged_df.select(F.max(LOADED_AT)).scalar()
        )
        warehouse.save(feed.bronze, replay_inserts_per_load(Loads.of(feed, earlier_df)))
    return refresh_table(warehouse, feed, run_date, LEGACY)


def rebuild_sales_bronze(warehouse: Warehouse) -> DataFrame:
    """Rebuild bronze sales from scratch by replaying one legacy refresh per load day.

    The diff against the old table is queued for silver in the same commit. Returns the number of
    inserted, deleted and remaining rows for each replayed refresh.
    """
    sales_loads, customer_loads = _read_staged_loads(warehouse, SALES, CUSTOMERS)
    status = when(col("present").endswith("1"), "present").otherwise("gone")
    inserts_df = replay_refreshes(sales_loads, customer_loads).withColumn(
        ACTION, lit(INSERT)
    )
    replay_batch = warehouse.write(SALES.bronze, inserts_df, label=status)
    change_parts = present_parts = replay_batch.labelled("present")
    if warehouse.parts(SALES.bronze):
        if not sales_loads.days:
            raise LookupError(
                f"{SALES.staging.name} holds no load to rebuild bronze from"
            )
        deletes_df = warehouse.read(SALES.bronze).withColumn(ACTION, lit(DELETE))
        diff_df = (
            deletes_df.union(warehouse.read(SALES.changes, present_parts))
            .groupBy(*SALES.columns)
            .agg(
                *alias_columns(
                    loaded_at=f"max({LOADED_AT})", actions=f"collect_set({ACTION})"
                )
            )
            .filter("size(actions) = 1")
            .selectExpr(*SALES.bronze.columns, f"actions[0] AS {ACTION}")
        )
        change_parts = warehouse.write(SALES.changes, diff_df).parts
    progress = {progress_marker_key(SALES): {"day": sales_loads.newest_day}}
    warehouse.commit(
        Update({SALES.bronze: present_parts}, {SALES.changes: change_parts}, progress)
    )
    return compute_daily_churn(replay_batch.read(), sales_loads)


def rebuild_dimension(warehouse: Warehouse, dim: Dimension) -> DataFrame:
    """Rebuild a dimension by replaying one merge per load day, and return the rebuilt rows.

    New surrogate keys continue the existing sequence. In the same commit, sales are repointed to
    the new row with the same attributes. Referenced rows with no replacement are retained and
    closed. Queued changes are marked as consumed, since the rebuilt table reflects the latest load.
    """
    feed = dim.feed
    table = dim.table
    loads = staged_loads(warehouse, dim.feed)
    if warehouse.parts(table) and not loads.days:
        raise LookupError(
            f"{feed.staging.name} holds no load to rebuild {table.name} from"
        )
    key_offset = last_key(warehouse, table)
    replayed_df = replay_merges(loads, dim.match.keys, SILVER_HOUR_LOCAL, key_offset)
    batch = write_history(warehouse, table, replayed_df, **merge_metrics(key_offset))
    parts, sales_update = batch.parts, Update()
    if warehouse.parts(table) and warehouse.parts(SALES_HISTORY.table):
        new_keys_df = (
            batch.read()
            .groupBy(*feed.columns)
            .agg(F.max(SURROGATE_KEY).alias("new_key"))
        )
        mapped_df = join_lookup(
            warehouse.read(table), new_keys_df, feed.columns, null_safe=True
        )
        old_df = materialize(mapped_df, "old")
        sales_update = repoint_sales(
            warehouse, {dim: old_df.select(SURROGATE_KEY, "new_key").dropna()}
        )
        used_keys_df = (
            warehouse.read(SALES_HISTORY.table).select(dim.foreign_key).distinct()
        )
        end_time = greatest(
            "start_time", at_hour(loads.day_at(lit(0)), SILVER_HOUR_LOCAL)
        )
        retained_df = old_df.filter("new_key IS NULL").join(
            used_keys_df.toDF(SURROGATE_KEY), SURROGATE_KEY, "semi"
        )
        closed_df = retained_df.withColumns(
            update_validity_columns(end_time, is_current())
        )
        parts = parts + write_history(warehouse, table, closed_df).parts
    queue_updates = (
        Update({feed.changes: []}),
        Bookmark(warehouse, loads, f"{feed.name}_queued").moved(),
    )
    warehouse.commit(
        build_keyed_update(table, parts, batch.metrics["last_key"]),
        sales_update,
        *queue_updates,
    )
    return batch.read()


def defer_early_arriving_sales(warehouse: Warehouse) -> DataFrame:
    """Populate ``PENDING_SALES`` and return all early-arriving sales, pending or released."""
    sales_loads, *dimension_loads = _read_staged_loads(
        warehouse, SALES, *(dim.feed for dim in DIMENSIONS)
    )
    status = when(isnull("released_day"), "parked").otherwise("released")
    batch = warehouse.write(
        PENDING_SALES,
        find_early_arriving_rows(sales_loads, dimension_loads),
        label=status,
    )
    warehouse.commit(Update({PENDING_SALES: batch.labelled("parked")}))
    return batch.read()


def _read_staged_loads(warehouse: Warehouse, *feeds: Feed) -> list[Loads]:
    return in_parallel(
        warehouse.spark, [partial(staged_loads, warehouse, feed) for feed in feeds]
    )
