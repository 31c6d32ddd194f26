"""Purge expired staging data and audit the remaining files to verify that it was deleted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tierhouse.functions.logic import alias_columns
from tierhouse.operators.frames import union_with_source, union_all
from tierhouse.plans.staging import expire_loads
from tierhouse.schemas import FEEDS, LOADED_AT
from tierhouse.session import materialize, temporary_scratch
from tierhouse.sources.warehouse import Warehouse


def purge_expired_loads(warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
    """Partition attached staging tables by day, then permanently delete expired loads per date.

    Only folders written by this ``warehouse`` instance are removed. Returns ``expired_rows`` and
    the post-purge result of :func:`audit_staging_storage` for each ``run_date`` and table.
    """
    expire_loads(warehouse, min(run_dates), retention_days=None)
    audit_df = audit_staging_storage(warehouse)
    reports = []
    for run_date in sorted(run_dates):
        with temporary_scratch(warehouse.spark):
            expire_loads(warehouse, run_date)
        warehouse.reclaim()
        previous_df = audit_df.selectExpr("table_name", "kept_rows AS had")
        audit_df = audit_staging_storage(warehouse)
        reports.append(
            audit_df.join(previous_df, "table_name").selectExpr(
                f"DATE '{run_date}' AS run_date",
                "table_name",
                "had - kept_rows AS expired_rows",
                *audit_df.columns[1:],
            )
        )
    return union_all(reports)


def audit_staging_storage(warehouse: Warehouse) -> DataFrame:
    """Return each staging table's row count (``kept_rows``), plus ``stored_rows`` and
    ``oldest_load`` across all files in its folder, including unreferenced files.
    """
    spark = warehouse.spark
    reader = spark.read.schema(f"{LOADED_AT} timestamp_ntz").option(
        "recursiveFileLookup", "true"
    )
    sources = {
        "kept": {
            feed.name: warehouse.read(feed.staging).select(LOADED_AT) for feed in FEEDS
        },
        "stored": {
            f.name: reader.parquet(f"{warehouse.root}/{f.staging.name}") for f in FEEDS
        },
        "named": {feed.name: spark.range(1) for feed in FEEDS},
    }
    aggregations = alias_columns(
        kept_rows="count_if(seen = 'kept')",
        stored_rows="count_if(seen = 'stored')",
        oldest_load=f"min(if(seen = 'stored', {LOADED_AT}, NULL))",
    )
    combined_df = union_with_source(
        "seen",
        {
            source: union_with_source("table_name", tables)
            for source, tables in sources.items()
        },
    )
    return materialize(combined_df.groupBy("table_name").agg(*aggregations), "stock")
