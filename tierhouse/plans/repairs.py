"""Idempotent repair jobs for silver tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tierhouse.functions.clock import timestamp_ntz_literal, to_local_time
from tierhouse.operators.facts import (
    Dimensions,
    fill_missing_keys,
    follow_moves,
    rekey_stale_facts,
)
from tierhouse.operators.intervals import (
    REMOVED,
    compact_versions,
    repair_intervals,
    rolled_back,
)
from tierhouse.operators.merge import OUTCOME
from tierhouse.plans.history import (
    to_sales_timezone,
    read_dimensions,
    rewrite_partitions,
    get_sales_table,
    partition_label,
)
from tierhouse.schemas import (
    DIMENSIONS,
    HISTORIES,
    SALES_WITH_IDS,
    SURROGATE_KEY,
    VALIDITY,
    Dimension,
    History,
)
from tierhouse.session import in_parallel, materialize
from tierhouse.sources.warehouse import FOLDER_COLUMN, Update, Warehouse


def rekey_sales(warehouse: Warehouse) -> DataFrame:
    """Repoint current sales to current dimension versions; return all sales with ``keys_replaced``.

    Also backfills missing keys of versioned sales that arrived before their dimension rows.
    """
    table = get_sales_table(warehouse)
    stored_df = warehouse.read(table)
    dimensions = read_dimensions(warehouse)
    facts_df = (
        fill_missing_keys(stored_df, dimensions)
        if table is SALES_WITH_IDS
        else stored_df
    )
    return warehouse.save(
        table,
        rekey_stale_facts(facts_df, dimensions, like=stored_df),
        partition_label(),
    )


def repair_dimensions(warehouse: Warehouse) -> Dimensions:
    """Repair validity intervals and return the dimensions with a ``repaired`` flag per row."""

    def repair(dim: Dimension) -> DataFrame:
        repaired_df = repair_intervals(warehouse.read(dim.table), [dim.id])
        return warehouse.save(dim.table, repaired_df, partition_label())

    repaired_dfs = in_parallel(
        warehouse.spark, [partial(repair, dim) for dim in DIMENSIONS]
    )
    return dict(zip(DIMENSIONS, repaired_dfs))


def repoint_sales(warehouse: Warehouse, moves: Dimensions) -> Update:
    """Build an update that remaps all sales, current or not, using ``moves`` (old key, new key)."""
    table = get_sales_table(warehouse)
    keys_df = warehouse.located(table).select(
        FOLDER_COLUMN, SURROGATE_KEY, *(d.foreign_key for d in moves)
    )
    affected_df = follow_moves(keys_df, moves).filter("moved")
    return rewrite_partitions(
        warehouse, table, affected_df, partial(follow_moves, moves=moves)
    )


def compact_dimensions(warehouse: Warehouse) -> Dimensions:
    """Merge identical overlapping or adjacent versions and repoint sales to the surviving keys.

    All four tables change in one commit. Returns the dimensions with each row's ``merged_rows``.
    """

    def plan_compaction(dim: Dimension) -> DataFrame:
        return materialize(
            compact_versions(warehouse.read(dim.table), dim.feed.columns), "folds"
        )

    def apply_compaction(dim: Dimension, df: DataFrame) -> DataFrame:
        merged_validity = {
            name: coalesce(f"folded.{name}", name) for name in VALIDITY.names
        }
        return (
            df.join(compaction_plans[dim], SURROGATE_KEY, "left")
            .filter(f"survivor IS NULL OR survivor = {SURROGATE_KEY}")
            .withColumns(merged_validity)
            .selectExpr(*dim.table.columns, "coalesce(merged_rows, 1) AS merged_rows")
        )

    def rewrite_dimension(dim: Dimension) -> Update:
        affected_df = warehouse.located(dim.table).join(
            compaction_plans[dim], SURROGATE_KEY, "semi"
        )
        return rewrite_partitions(
            warehouse, dim.table, affected_df, partial(apply_compaction, dim)
        )

    spark = warehouse.spark
    compaction_plans = dict(
        zip(
            DIMENSIONS,
            in_parallel(spark, [partial(plan_compaction, d) for d in DIMENSIONS]),
        )
    )
    key_mappings = {
        dim: df.select(SURROGATE_KEY, "survivor").filter(f"survivor != {SURROGATE_KEY}")
        for dim, df in compaction_plans.items()
    }
    rewrite_jobs = [
        partial(repoint_sales, warehouse, key_mappings),
        *(partial(rewrite_dimension, d) for d in DIMENSIONS),
    ]
    warehouse.commit(*in_parallel(spark, rewrite_jobs))
    return {
        dim: apply_compaction(dim, df) for dim, df in read_dimensions(warehouse).items()
    }


def roll_back(warehouse: Warehouse, point: datetime) -> dict[History, DataFrame]:
    """Roll back the four silver tables to ``point`` (UTC) in one commit, using validity timestamps.

    Later dimension rows still referenced by a sale are voided instead of deleted. Returns every
    original row with its ``outcome``. Staging, bronze and the change queues are not modified.
    """
    sales_table = get_sales_table(warehouse)
    sales_cutoff = to_sales_timezone(warehouse, timestamp_ntz_literal(point))
    retained_sales_df = warehouse.read(sales_table).filter(
        col("start_time") <= sales_cutoff
    )

    def roll_back_table(history: History) -> tuple[Update, DataFrame]:
        table, apply_rollback = sales_table, partial(rolled_back, point=sales_cutoff)
        if isinstance(history, Dimension):
            table = history.table
            local_cutoff = to_local_time(timestamp_ntz_literal(point))
            later_df = warehouse.read(table).filter(col("start_time") > local_cutoff)
            used_keys_df = (
                retained_sales_df.select(history.foreign_key)
                .toDF(SURROGATE_KEY)
                .distinct()
            )
            required_keys_df = materialize(
                used_keys_df.join(later_df, SURROGATE_KEY, "semi"), "needed-keys"
            )
            apply_rollback = partial(
                rolled_back, point=local_cutoff, needed=required_keys_df
            )
        affected_df = apply_rollback(warehouse.located(table)).filter("changed")
        is_retained = col(OUTCOME) != REMOVED
        update = rewrite_partitions(
            warehouse,
            table,
            affected_df,
            lambda df: apply_rollback(df).filter(is_retained),
        )
        return update, apply_rollback(warehouse.read(table))

    results = in_parallel(
        warehouse.spark, [partial(roll_back_table, history) for history in HISTORIES]
    )
    warehouse.commit(*(update for update, _ in results))
    return {history: df for history, (_, df) in zip(HISTORIES, results)}
