"""Refresh bronze from staging. Jobs follow the legacy rules unless noted otherwise."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.operators.refresh import OrphanPolicy
from tierhouse.plans.bronze import COUNTS, refresh_table, run_bronze, seed_table
from tierhouse.plans.catch_up import rebuild_sales_bronze, refresh_after_every_load
from tierhouse.plans.gate import gate_decisions, run_gate
from tierhouse.plans.rules import LEGACY, Rules
from tierhouse.queries.dataset import MERGE_DATE, Dataset
from tierhouse.schemas import (
    BRONZE_TABLES,
    CUSTOMERS,
    DIMDATES,
    FEEDS,
    PRODUCTS,
    SALES,
    STAGING_TABLES,
    STORES,
    Feed,
)
from tierhouse.session import in_parallel


def bronze_refresh_run(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Refresh all five bronze tables, queue their changes and return row counts per table."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into, *STAGING_TABLES, CUSTOMERS.bronze, SALES.bronze)
    run_bronze(warehouse, run_date, rules)
    log = warehouse.run_log().filter(
        (col("layer") == "bronze") & (col("run_date") == run_date)
    )
    return log.select("table_name", *[f"counts.{name}" for name in COUNTS])


def bronze_customers_refresh(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Refresh bronze customers: insert missing rows from the latest load and delete other days."""
    warehouse = Dataset(spark, data_dir).warehouse(
        into, CUSTOMERS.staging, CUSTOMERS.bronze
    )
    return refresh_table(warehouse, CUSTOMERS, run_date, rules)


def bronze_products_refresh(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Product bronze, rolled from the previous load day to the newest: its distinct rows."""
    return _refresh_to_latest_load(Dataset(spark, data_dir), into, PRODUCTS, run_date)


def bronze_dimdates_refresh(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Refresh the bronze calendar from the previous load day to the latest, keeping duplicates."""
    return _refresh_to_latest_load(Dataset(spark, data_dir), into, DIMDATES, run_date)


def bronze_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Refresh bronze sales: insert new sales, and delete other days and sales of unknown customers.

    Load times are not compared, so a sale that bronze held only from an earlier day is dropped.
    """
    return _refresh_sales(Dataset(spark, data_dir), into, run_date, rules)


def bronze_sales_idempotent_refresh(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Refresh bronze sales idempotently, keeping each sale from the latest day exactly once.

    Unlike the legacy rules, this drops sales of unknown customers even if a customer has a null id.
    """
    return _refresh_sales(
        Dataset(spark, data_dir), into, run_date, Rules(orphans=OrphanPolicy.DROP)
    )


def bronze_stores_refresh(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Refresh bronze stores after every load, showing how duplicates accumulate."""
    warehouse = Dataset(spark, data_dir).warehouse(into, STORES.staging)
    return refresh_after_every_load(warehouse, STORES, run_date)


def bronze_sales_catch_up(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Rebuild bronze sales as if refreshed once per retained day and return the daily row churn."""
    data = Dataset(spark, data_dir)
    return rebuild_sales_bronze(data.warehouse(into, SALES.staging, CUSTOMERS.staging))


def gated_bronze_run(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    max_lost_percent: float = 10,
) -> DataFrame:
    """Publish each load day to bronze unless too many known ids are missing.

    Returns the quality gate's decisions.
    """
    warehouse = Dataset(spark, data_dir).warehouse(into, *STAGING_TABLES)
    warehouse.create(BRONZE_TABLES)
    in_parallel(
        spark, [partial(run_gate, warehouse, feed, max_lost_percent) for feed in FEEDS]
    )
    return gate_decisions(warehouse)


def _refresh_to_latest_load(
    data: Dataset, into: str | None, feed: Feed, run_date: date
) -> DataFrame:
    warehouse = data.warehouse(into, feed.staging)
    loads = data.loads(feed)
    seed_table(warehouse, loads.before(loads.newest_day), LEGACY)
    return refresh_table(warehouse, feed, run_date, LEGACY)


def _refresh_sales(
    data: Dataset, into: str | None, run_date: date, rules: Rules
) -> DataFrame:
    warehouse = data.warehouse(into, SALES.staging, SALES.bronze, CUSTOMERS.bronze)
    return refresh_table(warehouse, SALES, run_date, rules)
