"""Incrementally maintain a summary table from sales changes, including corrections and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierhouse.operators.changes import (
    aggregate_sales_totals,
    diff_snapshots,
    update_totals,
)
from tierhouse.plans.bookmark import Bookmark
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import BIGINT, DATE, SALES, TEXT, Table, build_schema
from tierhouse.sources.warehouse import Update, Warehouse

STORE_DAY_TOTALS = Table(
    "store_day_totals",
    build_schema(store_id=TEXT, t_date=DATE, sale_rows=BIGINT, total_quantity=BIGINT),
)
_KEYS = ["store_id", "t_date"]


def update_store_totals(warehouse: Warehouse) -> DataFrame:
    """Update the totals from the bookmarked extract to the latest and return them with deltas.

    New totals are initialized from the previous extract. If staging is empty, they are unchanged.
    """
    loads = staged_loads(warehouse, SALES)
    bookmark = Bookmark(warehouse, loads, "sales_totalled")
    bookmarked_extract = bookmark.extract()
    baseline = loads.previous() if bookmarked_extract is None else bookmarked_extract
    # Attached files may have been overwritten, so recompute any totals derived from them.
    if bookmarked_extract is None or loads.last_load:
        snapshot = baseline.select(*SALES.columns).distinct()
        totals = warehouse.write(
            STORE_DAY_TOTALS, aggregate_sales_totals(snapshot, _KEYS)
        ).read()
    else:
        totals = warehouse.read(STORE_DAY_TOTALS)
    changes = diff_snapshots(
        baseline, loads.newest() if loads.days else baseline, SALES.columns
    )
    batch = warehouse.write(STORE_DAY_TOTALS, update_totals(totals, changes, _KEYS))
    bookmark_update = bookmark.moved() if loads.days else Update()
    warehouse.commit(Update({STORE_DAY_TOTALS: batch.parts}), bookmark_update)
    return batch.read()
