"""Process deliveries through the staging, bronze and silver layers."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.clock import silver_time
from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.functions.logic import total
from tierhouse.operators.facts import with_dimension_attributes
from tierhouse.operators.frames import union_with_source
from tierhouse.operators.loads import Loads
from tierhouse.plans.bronze import progress_marker_key, seed_table
from tierhouse.plans.daily import (
    Step,
    delivery_dates,
    initial_load,
    run_day,
    run_days,
    run_deliveries,
)
from tierhouse.plans.history import read_dimensions
from tierhouse.plans.intraday import read_intraday_runs, run_intraday
from tierhouse.plans.parity import compute_table_fingerprints, replay_legacy
from tierhouse.plans.rules import NET_CHANGES, REPEATABLE, VERSIONED, Rules
from tierhouse.plans.staging import staged_loads
from tierhouse.queries.dataset import MERGE_DATE, Dataset
from tierhouse.schemas import (
    CUSTOMERS,
    HISTORIES,
    SALES,
    SALES_HISTORY,
    SILVER_TABLES,
    STAGING_TABLES,
    SURROGATE_KEY,
    VALIDITY,
    Feed,
)
from tierhouse.session import in_parallel
from tierhouse.sources.warehouse import Warehouse


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    rules: Rules = NET_CHANGES,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Build a warehouse from scratch with one run per delivery date and return all silver rows."""
    return _run_deliveries(Dataset(spark, data_dir), into, rules, file_format)


def daily_versioned_run(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Like :func:`daily_warehouse_run`, but version every change and use a single time zone."""
    return _run_deliveries(Dataset(spark, data_dir), into, VERSIONED, file_format)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Simulate restarts by stopping the last daily run after staging and before the sales merge.

    Each restart resumes using only the state in the warehouse directory. Returns counts from the
    persisted run log, which would reveal any lost or duplicated files or changes.
    """
    data = Dataset(spark, data_dir)
    root = data.warehouse(into).root
    drop = data.drop(file_format)
    run_dates = delivery_dates(drop)
    run_days(Warehouse(spark, root), drop, run_dates[:-1], NET_CHANGES)
    for step in (Step.STAGING, Step.DIMENSIONS, Step.SALES) if run_dates else ():
        run_day(Warehouse(spark, root), drop, run_dates[-1], stop_after=step)
    run_log_df = Warehouse(spark, root).run_log()
    return (
        run_log_df.filter(
            col("table_name").isin([history.name for history in HISTORIES])
        )
        .groupBy("run_date", "table_name")
        .agg(
            total("counts.staged").alias("staged_rows"),
            total("counts.rows_after").alias("bronze_rows"),
            total("counts.entered").alias("inserts"),
            total("counts.left").alias("deletes"),
        )
    )


def twice_daily_run(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = REPEATABLE,
) -> DataFrame:
    """Merge the latest day's first load, then the full day an hour later, without duplicates.

    Returns each run's closed, reopened and inserted counts, and the bronze and silver row counts.
    """
    feeds = [history.feed for history in HISTORIES]
    tables = [*SILVER_TABLES, *(feed.staging for feed in feeds)]
    warehouse = Dataset(spark, data_dir).warehouse(into, *tables)

    def prepare_loads(feed: Feed) -> Loads:
        loads = staged_loads(warehouse, feed)
        if warehouse.mark(progress_marker_key(feed), {}).get("day") == str(
            loads.newest_day
        ):
            return loads
        seed_table(warehouse, loads.before(loads.newest_day), rules)
        return loads.up_to_first_load()

    first_loads = dict(
        zip(feeds, in_parallel(spark, [partial(prepare_loads, f) for f in feeds]))
    )
    run_intraday(warehouse, silver_time(run_date), rules, first_loads)
    run_intraday(warehouse, silver_time(run_date) + timedelta(hours=1), rules)
    return read_intraday_runs(warehouse)


def warehouse_initial_load(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Initialize bronze and silver from staging and return the sales joined to their dimensions."""
    warehouse = Dataset(spark, data_dir).warehouse(into, *STAGING_TABLES)
    initial_load(warehouse, run_date)
    dim_cols = ["customer_id", "customer_name", "product_id", "price", "store_id"]
    sales_df = with_dimension_attributes(
        warehouse.read(SALES_HISTORY.table), read_dimensions(warehouse), dim_cols
    )
    return sales_df.select(
        SURROGATE_KEY, SALES.id, "t_date", "quantity", *dim_cols, *VALIDITY.names
    )


def warehouse_parity_replay(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    first_run: date = MERGE_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Replay all deliveries on top of the exported warehouse using the legacy rules.

    Returns a row count and a portable checksum per table for comparison with the legacy system.
    """
    data = Dataset(spark, data_dir)
    exported_tables = [*STAGING_TABLES, CUSTOMERS.bronze, SALES.bronze, *SILVER_TABLES]
    warehouse = data.warehouse(into, *exported_tables)
    replay_legacy(warehouse, data.drop(file_format), first_run)
    return compute_table_fingerprints(warehouse)


def _run_deliveries(
    data: Dataset, into: str | None, rules: Rules, file_format: FileFormat
) -> DataFrame:
    warehouse = data.warehouse(into)
    run_deliveries(warehouse, data.drop(file_format), rules)
    silver_dfs = {
        history.name: warehouse.read(history.table).select(
            col(history.id).cast("string").alias("business_id"), *VALIDITY.names
        )
        for history in HISTORIES
    }
    return union_with_source("table_name", silver_dfs)
