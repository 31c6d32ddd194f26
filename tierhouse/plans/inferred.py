"""Load new sales immediately, using inferred members (placeholders) for late-arriving dimensions."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tierhouse.operators.facts import resolve_best_keys
from tierhouse.operators.frames import union_all
from tierhouse.operators.skew import join_lookup
from tierhouse.plans.history import (
    HistoryRun,
    build_keyed_update,
    last_key,
    get_sales_table,
)
from tierhouse.plans.rules import NET_CHANGES, VERSIONED
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import (
    DIMENSIONS,
    SALES,
    SALES_HISTORY,
    SALES_WITH_IDS,
    Dimension,
    History,
)
from tierhouse.session import in_parallel, materialize
from tierhouse.sources.warehouse import Batch, Update, Warehouse, empty_table


def load_with_placeholders(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Insert sales from the latest extract whose transaction ID is not in silver, in one commit.

    Each natural key missing from a dimension, including null, gets a current placeholder row with
    no other attributes. Existing rows are never modified. Returns the inserted sales with a
    ``<role>_inferred`` flag per foreign key, true if it references a placeholder from this run.
    """
    rules = VERSIONED if get_sales_table(warehouse) is SALES_WITH_IDS else NET_CHANGES
    loads = staged_loads(warehouse, SALES)
    existing_ids_df = warehouse.read(SALES_HISTORY.table).select(SALES.id).distinct()
    valid_df = loads.snapshot().filter(col(SALES.id).isNotNull())
    unmatched_df = join_lookup(
        valid_df, existing_ids_df, [SALES.id], "anti", like=loads.newest()
    )
    new_sales_df = materialize(unmatched_df, "new-sales")
    key_offsets: dict[History, int] = {}
    updates: list[Update] = []

    def insert_rows(history: History, df: DataFrame) -> Batch:
        run = HistoryRun.begin(warehouse, history, run_time, rules)
        key_offsets[history] = last_key(warehouse, run.table)
        batch = run.insert(df, key_offsets[history])
        parts = warehouse.parts(run.table) + batch.parts
        updates.append(build_keyed_update(run.table, parts, batch.metrics["last_key"]))
        return batch

    def add_placeholders(dim: Dimension) -> DataFrame:
        resolved_df = resolve_best_keys(
            new_sales_df.select(dim.id).distinct(), {dim: warehouse.read(dim.table)}
        )
        missing_ids_df = resolved_df.filter(isnull(dim.foreign_key)).select(dim.id)
        placeholder_batch = insert_rows(
            dim,
            union_all([empty_table(warehouse.spark, dim.feed.schema), missing_ids_df]),
        )
        return warehouse.read(
            dim.table, warehouse.parts(dim.table) + placeholder_batch.parts
        )

    dimension_dfs = in_parallel(
        warehouse.spark, [partial(add_placeholders, dim) for dim in DIMENSIONS]
    )
    sales_batch = insert_rows(
        SALES_HISTORY,
        resolve_best_keys(new_sales_df, dict(zip(DIMENSIONS, dimension_dfs))),
    )
    warehouse.commit(*updates)
    inferred_flags = {
        f"{d.role}_inferred": col(d.foreign_key) > key_offsets[d] for d in DIMENSIONS
    }
    return warehouse.read(SALES_HISTORY.table, sales_batch.parts).withColumns(
        inferred_flags
    )
