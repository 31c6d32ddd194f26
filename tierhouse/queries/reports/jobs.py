"""Query the silver star schema: exports, aggregates, rankings and point-in-time reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.clock import silver_time
from tierhouse.operators.intervals import get_versions_as_of
from tierhouse.operators.reports import (
    fiscal_rollup,
    flatten_star,
    price_as_of_sale,
    find_restatements,
    top_products,
)
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    DIMDATES,
    PRODUCT_HISTORY,
    SALES,
    STORE_HISTORY,
)
from tierhouse.session import new_scratch_path

MONTH_STARTS = (
    *(date(2023, month, 1) for month in (10, 11, 12)),
    *(date(2024, month, 1) for month in (1, 2, 3)),
)


def star_sales_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export denormalized current sales to the new directory ``target``, partitioned by month.

    The rebalance hint avoids small files while still splitting oversized partitions.
    """
    data = Dataset(spark, data_dir)
    wide_df = flatten_star(data.facts(), data.dimensions())
    target = target or new_scratch_path(spark, "star-export")
    wide_df.hint("rebalance", "sale_month").write.partitionBy("sale_month").parquet(
        target
    )
    return spark.read.schema(wide_df.schema).parquet(target).select(*wide_df.columns)


def fiscal_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by store and fiscal month, with monthly, yearly and grand totals."""
    data = Dataset(spark, data_dir)
    dimensions = data.dimensions(PRODUCT_HISTORY, STORE_HISTORY)
    return fiscal_rollup(data.facts(), dimensions, data.loads(DIMDATES).newest())


def top_products_per_store(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each store's top products by revenue, across all product and store versions."""
    data = Dataset(spark, data_dir)
    return top_products(
        data.facts(), data.dimensions(PRODUCT_HISTORY, STORE_HISTORY), count
    )


def sales_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sales extract with the product price in effect on each sale date."""
    data = Dataset(spark, data_dir)
    return price_as_of_sale(
        data.loads(SALES).newest(), data.read(PRODUCT_HISTORY.table)
    )


def customers_point_in_time(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Return a snapshot of the customer dimension as of the start of each date in ``days``."""
    history_df = Dataset(spark, data_dir).read(CUSTOMER_HISTORY.table)
    return get_versions_as_of(history_df, CUSTOMERS.id, days, CUSTOMERS.columns[1:])


def sales_restatement(
    spark: SparkSession, data_dir: str, close_date: date = MONTH_STARTS[-1]
) -> DataFrame:
    """Report daily store totals restated by late, corrected or deleted sales since period close."""
    data = Dataset(spark, data_dir)
    return find_restatements(
        data.facts(), data.dimensions(STORE_HISTORY), silver_time(close_date)
    )
