"""Reconcile a silver table with the latest full extract.

These jobs compare snapshots instead of applying changes, so they recover missed changes and are
idempotent. Each returns the whole table with each row's ``outcome``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tierhouse.functions.logic import all_not_null
from tierhouse.operators.changes import is_insert
from tierhouse.operators.facts import resolve_latest_keys, with_dimension_attributes
from tierhouse.operators.loads import max_per_key
from tierhouse.operators.versions import find_superseded_rows, compute_version_changes
from tierhouse.plans.history import HistoryRun, read_dimensions
from tierhouse.plans.rules import NET_CHANGES, Rules
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import DIMENSIONS, LOADED_AT, SALES, SALES_HISTORY, Dimension
from tierhouse.session import materialize
from tierhouse.sources.warehouse import Warehouse


def align_dimension(
    warehouse: Warehouse, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Keep exactly one current version per id in the latest extract, and close all others.

    The extract is deduplicated by id on latest load time, then on greatest attribute values.
    """
    run = HistoryRun.begin(warehouse, dimension, run_time)
    loads = staged_loads(warehouse, dimension.feed)
    if not loads.days:
        return run.untouched()
    id_col, *attributes = columns = dimension.feed.columns
    live_df = run.live_rows()
    valid_df = loads.newest().filter(all_not_null([id_col]))
    extract_df = max_per_key(valid_df, [id_col], [LOADED_AT, *attributes])
    changes_df = materialize(
        compute_version_changes(live_df, extract_df, columns, close_copies=True),
        "versions",
    )
    inserts_df = changes_df.filter(is_insert()).select(*columns)
    return run.commit_versions(
        find_superseded_rows(live_df, changes_df, columns), inserts_df
    )


def align_sales(
    warehouse: Warehouse, run_time: datetime, rules: Rules = NET_CHANGES
) -> DataFrame:
    """Close current sales that are absent from the latest extract, and insert its new sales.

    Stored sales are matched using the ids of the dimension rows they reference, current or not.
    A new sale requires a current row in each dimension.
    """
    if rules.versioned:
        raise ValueError("versioned sales follow every extract already")
    run = HistoryRun.begin(warehouse, SALES_HISTORY, run_time, rules)
    loads = staged_loads(warehouse, SALES)
    if not loads.days:
        return run.untouched()
    dimensions = read_dimensions(warehouse)
    dim_id_cols = [dim.id for dim in DIMENSIONS]
    live_df = materialize(
        with_dimension_attributes(run.live_rows(), dimensions, dim_id_cols),
        "live-sales",
    )
    extract_df = loads.newest().filter(all_not_null([SALES.id, *dim_id_cols]))
    changes_df = materialize(
        compute_version_changes(live_df, extract_df, SALES.columns), "versions"
    )
    superseded_df = find_superseded_rows(live_df, changes_df, SALES.columns)
    inserts_df = resolve_latest_keys(
        changes_df.filter(is_insert()), dimensions, "inner"
    )
    return run.commit_versions(
        superseded_df, inserts_df.select(*SALES_HISTORY.attributes)
    )
