"""Merge changes into silver. A merge returns the full table with each row's ``outcome``."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierhouse.functions.clock import silver_time
from tierhouse.operators.facts import (
    resolve_keys,
    find_unresolved_sales,
    with_dimension_attributes,
)
from tierhouse.operators.frames import union_with_source
from tierhouse.operators.keys import assign_keys_to_new_ids
from tierhouse.operators.merge import INSERTED, KEPT, OUTCOME
from tierhouse.plans.alignment import align_dimension, align_sales
from tierhouse.plans.bronze import queue_snapshot_changes, refresh_table
from tierhouse.plans.history import read_dimensions
from tierhouse.plans.inferred import load_with_placeholders
from tierhouse.plans.rules import LEGACY, NET_CHANGES, Rules
from tierhouse.plans.set_aside import append_missing_rows
from tierhouse.plans.silver import UNRESOLVED_SALES, merge_queued, run_silver
from tierhouse.queries.dataset import MERGE_DATE, Dataset
from tierhouse.schemas import (
    ACTION,
    CUSTOMER_HISTORY,
    CUSTOMERS,
    HISTORIES,
    INSERT,
    PRODUCT_HISTORY,
    SALES,
    SALES_HISTORY,
    SILVER_TABLES,
    STORE_HISTORY,
    SURROGATE_KEY,
    History,
)
from tierhouse.session import in_parallel


def silver_merge_run(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = NET_CHANGES,
) -> DataFrame:
    """Merge daily changes into all four silver tables and return the affected rows."""
    feeds = [history.feed for history in HISTORIES]
    tables = [*SILVER_TABLES, *(feed.staging for feed in feeds)]
    warehouse = Dataset(spark, data_dir).warehouse(into, *tables)
    in_parallel(
        spark, [partial(queue_snapshot_changes, warehouse, feed) for feed in feeds]
    )
    affected_dfs = {
        history.name: df.filter(col(OUTCOME) != KEPT).selectExpr(
            f"string({history.id}) AS business_id",
            f"if({OUTCOME} = '{INSERTED}', NULL, {SURROGATE_KEY}) AS old_key",
            OUTCOME,
            "start_time",
            "end_time",
        )
        for history, df in run_silver(warehouse, silver_time(run_date), rules).items()
    }
    return union_with_source("table_name", affected_dfs)


def silver_customers_merge(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = NET_CHANGES,
) -> DataFrame:
    """Merge daily customer changes on ID and birth date; a name change only closes the row."""
    return _merge_day(Dataset(spark, data_dir), into, CUSTOMER_HISTORY, run_date, rules)


def silver_products_merge(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = NET_CHANGES,
) -> DataFrame:
    """Merge daily product changes on ID alone; a price change only closes the row."""
    return _merge_day(Dataset(spark, data_dir), into, PRODUCT_HISTORY, run_date, rules)


def products_price_merge(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = NET_CHANGES,
) -> DataFrame:
    """Merge daily product changes on ID and price, so that each price has its own row."""
    price_rules = replace(rules, match_price=True)
    return _merge_day(
        Dataset(spark, data_dir), into, PRODUCT_HISTORY, run_date, price_rules
    )


def silver_stores_merge(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = NET_CHANGES,
) -> DataFrame:
    """Merge daily store changes on ID; reinserting a store reopens its closed rows."""
    return _merge_day(Dataset(spark, data_dir), into, STORE_HISTORY, run_date, rules)


def silver_sales_merge(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
    rules: Rules = NET_CHANGES,
) -> DataFrame:
    """Merge daily sales changes using current dimension keys, without updating the dimensions."""
    return _merge_day(Dataset(spark, data_dir), into, SALES_HISTORY, run_date, rules)


def customers_reload_parity(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Refresh bronze customers and merge the row-level change log into silver using legacy rules.

    Each reloaded row is logged as a delete and an insert, so even unchanged customers are closed.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(
        into, CUSTOMERS.staging, CUSTOMERS.bronze, CUSTOMER_HISTORY.table
    )
    refresh_table(warehouse, CUSTOMERS, run_date, LEGACY)
    return merge_queued(warehouse, CUSTOMER_HISTORY, silver_time(run_date), LEGACY)


def customers_versioned_merge(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Ensure each customer in the latest extract has one current version with matching values."""
    warehouse = Dataset(spark, data_dir).warehouse(
        into, CUSTOMERS.staging, CUSTOMER_HISTORY.table
    )
    return align_dimension(warehouse, CUSTOMER_HISTORY, silver_time(run_date))


def sales_correction_merge(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Version corrected sales and close deleted ones, even if their dimension rows are closed."""
    warehouse = Dataset(spark, data_dir).warehouse(into, SALES.staging, *SILVER_TABLES)
    return align_sales(warehouse, silver_time(run_date))


def sales_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sales extract with business IDs resolved to current surrogate keys."""
    data = Dataset(spark, data_dir)
    loads = data.loads(SALES)
    resolved_df = resolve_keys(loads.snapshot(), data.dimensions(), like=loads.newest())
    return resolved_df.select(*SALES_HISTORY.attributes)


def sales_unresolved(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Queue the latest sales that fail key resolution for retry, with the failure reasons.

    Changes that are already queued are preserved and not added again.
    """
    data = Dataset(spark, data_dir)
    loads = data.loads(SALES)
    unresolved_df = find_unresolved_sales(
        loads.snapshot(), data.dimensions(), like=loads.newest()
    )
    inserts_df = unresolved_df.withColumn(ACTION, lit(INSERT))
    added_df = append_missing_rows(
        data.warehouse(into), UNRESOLVED_SALES, inserts_df, UNRESOLVED_SALES.columns
    )
    return added_df.drop(ACTION)


def inferred_member_load(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Load all new sales, creating inferred members for unknown customers, products and stores.

    Returns the added sales with business IDs joined from the dimensions, plus the surrogate keys
    of pre-existing members (null for inferred members).
    """
    warehouse = Dataset(spark, data_dir).warehouse(into, SALES.staging, *SILVER_TABLES)
    added_df = load_with_placeholders(warehouse, silver_time(run_date))
    dimensions = (PRODUCT_HISTORY, CUSTOMER_HISTORY, STORE_HISTORY)
    old_key_exprs = (
        f"if({d.role}_inferred, NULL, {d.foreign_key}) AS {d.role}_old_key"
        for d in dimensions
    )
    sales_df = with_dimension_attributes(
        added_df, read_dimensions(warehouse), [dim.id for dim in dimensions]
    )
    return sales_df.selectExpr(*SALES.columns, *old_key_exprs)


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next consecutive surrogate keys to staged transactions missing from silver."""
    data = Dataset(spark, data_dir)
    return assign_keys_to_new_ids(data.read(SALES.staging), data.facts(), SALES.id)


def _merge_day(
    data: Dataset, into: str | None, history: History, run_date: date, rules: Rules
) -> DataFrame:
    tables = SILVER_TABLES if history.feed == SALES else [history.table]
    warehouse = data.warehouse(into, history.feed.staging, *tables)
    queue_snapshot_changes(warehouse, history.feed)
    return merge_queued(warehouse, history, silver_time(run_date), rules)
