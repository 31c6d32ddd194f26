"""Validate a migration by replaying daily runs on a legacy warehouse and comparing checksums."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lit

from tierhouse.functions.validity import is_current
from tierhouse.operators.checks import sum_checksums, row_checksum
from tierhouse.operators.facts import with_dimension_attributes
from tierhouse.operators.frames import union_with_source
from tierhouse.plans.bronze import seed_table
from tierhouse.plans.daily import delivery_dates, run_days
from tierhouse.plans.history import read_dimensions
from tierhouse.plans.rules import LEGACY
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import (
    BRONZE_TABLES,
    DIMENSIONS,
    FEEDS,
    HISTORIES,
    SALES_HISTORY,
    STAGING_TABLES,
    VALIDITY,
    Feed,
)
from tierhouse.session import in_parallel
from tierhouse.sources.drop import LandingZone
from tierhouse.sources.warehouse import Warehouse


def replay_legacy(
    warehouse: Warehouse, landing_zone: LandingZone, start_date: date
) -> None:
    """Run the pipeline for ``start_date`` and every later delivery date under the legacy rules.

    The warehouse starts from the legacy system's tables. Any missing bronze table is restored
    from the last staged day before ``start_date``, which matches its contents at that time.
    """

    def restore_bronze(feed: Feed) -> None:
        seed_table(warehouse, staged_loads(warehouse, feed).before(start_date), LEGACY)

    missing_feeds = [feed for feed in FEEDS if not warehouse.has(feed.bronze)]
    restore_jobs = [partial(restore_bronze, feed) for feed in missing_feeds]
    due_dates, *_ = in_parallel(
        warehouse.spark, [partial(delivery_dates, landing_zone), *restore_jobs]
    )
    later_dates = (day for day in due_dates if day > start_date)
    run_days(warehouse, landing_zone, [start_date, *later_dates], LEGACY)


def compute_table_fingerprints(warehouse: Warehouse) -> DataFrame:
    """Compute ``row_count``, ``current_rows`` and ``checksum`` for each of the 14 tables.

    Surrogate keys differ between systems, so they are excluded, and sales foreign keys are
    resolved to the dimensions' natural keys.
    """
    fingerprints = {
        table.name: _compute_fingerprint(
            warehouse.read(table), table.columns, lit(False)
        )
        for table in (*STAGING_TABLES, *BRONZE_TABLES)
    }
    for history in HISTORIES:
        df = warehouse.read(history.table)
        if history == SALES_HISTORY:
            df = with_dimension_attributes(
                df, read_dimensions(warehouse), [dim.id for dim in DIMENSIONS]
            )
        columns = [*history.feed.columns, *VALIDITY.names]
        fingerprints[history.table.name] = _compute_fingerprint(
            df, columns, is_current()
        )
    return union_with_source("table_name", fingerprints)


def _compute_fingerprint(
    df: DataFrame, columns: Sequence[str], current_flag: Column
) -> DataFrame:
    return df.select(
        row_checksum(columns).alias("summand"), current_flag.alias("current")
    ).agg(
        count("*").alias("row_count"),
        count_if("current").alias("current_rows"),
        sum_checksums("summand").cast("string").alias("checksum"),
    )
