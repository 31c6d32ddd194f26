"""Repair issues found by the audits and rebuild tables from the extracts retained in staging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.clock import SILVER_HOUR_UTC
from tierhouse.operators.calendar import build_calendar_rows, find_missing_dates
from tierhouse.operators.frames import union_with_source
from tierhouse.operators.series import rebuild_versions
from tierhouse.plans.catch_up import defer_early_arriving_sales, rebuild_dimension
from tierhouse.plans.history import migrate_sales_to_wall_clock
from tierhouse.plans.repairs import (
    compact_dimensions,
    rekey_sales,
    repair_dimensions,
    roll_back,
)
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    DIMDATES,
    DIMENSIONS,
    SALES,
    SALES_HISTORY,
    SILVER_TABLES,
    SURROGATE_KEY,
    VALIDITY,
    Table,
    build_schema,
)

REBUILT_SALES = Table("sales_history", build_schema(SALES.schema, VALIDITY))
# The default restore point, in UTC.
RESTORE_POINT = datetime(2024, 3, 2, 18)


def silver_clock_alignment(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Convert the sales history to the dimensions' wall-clock time so intervals are comparable."""
    warehouse = Dataset(spark, data_dir).warehouse(into, SALES_HISTORY.table)
    migrate_sales_to_wall_clock(warehouse)
    return warehouse.read(SALES_HISTORY.table)


def stale_fact_rekey(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Rewrite the sales history so that current sales reference current dimension versions."""
    return rekey_sales(Dataset(spark, data_dir).warehouse(into, *SILVER_TABLES))


def dimension_interval_repair(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Repair the validity intervals of each dimension member and return the modified rows."""
    warehouse = Dataset(spark, data_dir).warehouse(
        into, *(dim.table for dim in DIMENSIONS)
    )
    repaired_dfs = {
        dim.name: df.filter("repaired").select(
            SURROGATE_KEY, col(dim.id).alias("business_id"), *VALIDITY.names
        )
        for dim, df in repair_dimensions(warehouse).items()
    }
    return union_with_source("table_name", repaired_dfs)


def dimension_version_compaction(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Compact duplicate dimension versions created by merges and remap the sales foreign keys.

    Returns each remaining row with its counts of merged versions and referencing sales rows.
    """
    warehouse = Dataset(spark, data_dir).warehouse(into, *SILVER_TABLES)
    compacted_dfs = {}
    for dim, df in compact_dimensions(warehouse).items():
        counts_df = warehouse.read(SALES_HISTORY.table).groupBy(dim.foreign_key).count()
        joined_df = df.join(
            counts_df.toDF(SURROGATE_KEY, "sale_rows"), SURROGATE_KEY, "left"
        )
        compacted_dfs[dim.name] = joined_df.fillna(0, "sale_rows").selectExpr(
            SURROGATE_KEY,
            f"{dim.id} AS business_id",
            *VALIDITY.names,
            "merged_rows",
            "sale_rows",
        )
    return union_with_source("table_name", compacted_dfs)


def silver_rollback(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    point: datetime = RESTORE_POINT,
) -> DataFrame:
    """Roll silver back to ``point`` (UTC) to undo a bad delivery and return each row's outcome."""
    warehouse = Dataset(spark, data_dir).warehouse(into, *SILVER_TABLES)
    outcome_dfs = {
        history.name: df.selectExpr(
            SURROGATE_KEY,
            f"string({history.id}) AS business_id",
            *VALIDITY.names,
            "outcome",
        )
        for history, df in roll_back(warehouse, point).items()
    }
    return union_with_source("table_name", outcome_dfs)


def sales_history_backfill(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Backfill the version history of every sale with a non-null ID from all retained extracts."""
    data = Dataset(spark, data_dir)
    versions_df = rebuild_versions(data.loads(SALES), SILVER_HOUR_UTC)
    return data.warehouse(into).save(
        REBUILT_SALES, versions_df.filter(col(SALES.id).isNotNull())
    )


def silver_customers_catch_up(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Rebuild the customer history after an outage, as if merging each retained load day."""
    warehouse = Dataset(spark, data_dir).warehouse(into, CUSTOMERS.staging)
    return rebuild_dimension(warehouse, CUSTOMER_HISTORY)


def late_dimension_retry(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Return sales that arrived before their customer, product or store, with their release times.

    Sales that are still unresolved are saved as the deferred sales table.
    """
    dim_tables = [dim.feed.staging for dim in DIMENSIONS]
    return defer_early_arriving_sales(
        Dataset(spark, data_dir).warehouse(into, SALES.staging, *dim_tables)
    )


def calendar_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full calendar rows for sale dates missing from the delivered calendar.

    Without these rows, the affected sales have no fiscal period in any report.
    """
    data = Dataset(spark, data_dir)
    sale_dates_df = data.read(SALES.staging).select("t_date")
    return build_calendar_rows(
        find_missing_dates(sale_dates_df, data.loads(DIMDATES).newest())
    )
