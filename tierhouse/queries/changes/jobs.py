"""Capture the changes between two full extracts and report their downstream impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.operators.changes import (
    diff_multisets,
    diff_columns,
    compute_net_changes,
    diff_snapshots,
)
from tierhouse.operators.frames import union_with_source
from tierhouse.operators.merge import is_conflict, match_changes
from tierhouse.plans.totals import update_store_totals
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import (
    ACTION,
    CUSTOMERS,
    DELETE,
    DIMDATES,
    DIMENSIONS,
    INSERT,
    LOADED_AT,
    SALES,
    SURROGATE_KEY,
)


def customers_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes between the previous and latest customer extracts."""
    loads = Dataset(spark, data_dir).loads(CUSTOMERS)
    return diff_snapshots(loads.previous(), loads.newest(), CUSTOMERS.columns)


def sales_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact changes from bronze sales to the latest staged day, counting duplicates."""
    data = Dataset(spark, data_dir)
    return diff_multisets(
        data.read(SALES.bronze), data.loads(SALES).newest(), SALES.columns
    )


def dimdates_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and columns that differ between the last two calendar extracts."""
    loads = Dataset(spark, data_dir).loads(DIMDATES)
    return diff_columns(loads.previous(), loads.newest(), DIMDATES.columns, "cal_date")


def sales_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one insert, update or delete per transaction changed between the last two extracts."""
    loads = Dataset(spark, data_dir).loads(SALES)
    return compute_net_changes(
        loads.previous(), loads.newest(), SALES.columns, SALES.id, "quantity"
    )


def merge_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension rows that would match multiple changes in a row-level reload.

    A row-level reload deletes the entire previous extract and inserts the entire latest one. Run
    this first to check whether a strict merge would fail.
    """
    data = Dataset(spark, data_dir)
    conflicts = {}
    for dim, loads in zip(
        DIMENSIONS, data.all_loads(*(dim.feed for dim in DIMENSIONS))
    ):
        changes = union_with_source(
            ACTION, {DELETE: loads.previous(), INSERT: loads.newest()}
        )
        matched = match_changes(
            data.read(dim.table), changes.drop(LOADED_AT).distinct(), dim.match
        )
        conflicts[dim.name] = matched.filter(is_conflict()).select(
            SURROGATE_KEY, col(dim.id).alias("business_id"), "deletes", "inserts"
        )
    return union_with_source("table_name", conflicts)


def sales_totals_delta(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Incrementally update the persisted daily store totals from the previous extract to the latest.

    Returns the affected store days with their deltas and new totals.
    """
    warehouse = Dataset(spark, data_dir).warehouse(into, SALES.staging)
    return update_store_totals(warehouse).filter("rows_added + rows_removed > 0")
