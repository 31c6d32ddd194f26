"""Replay a table's files through a streaming job. Reuse ``into`` to process only new data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import (
    CUSTOMERS,
    LANDING_LINES,
    PRODUCTS,
    SALES,
    SALES_HISTORY,
    SILVER_TABLES,
    Feed,
    Table,
)
from tierhouse.sources.drop import FileDrop, is_feed_file, number_lines, scan_lines
from tierhouse.sources.warehouse import Part, Update, Warehouse
from tierhouse.streaming.arrivals import (
    add_new_sales,
    ingest_lines,
    keep_newest_day,
    get_streamed_parts,
    filter_new_lines,
)
from tierhouse.streaming.extracts import (
    change_log_table,
    extend_versions,
    log_changes,
    replay_extracts,
    versions_table,
)
from tierhouse.streaming.replay import may_redeliver_rows, parquet_source, replay_parts
from tierhouse.streaming.sink import BatchJob


def stream_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Stream raw sales lines into staging and return the valid records with their lineage."""
    data = Dataset(spark, data_dir)
    name = "sales_ingest"
    drop = data.drop()

    def ingest_batch(warehouse: Warehouse, batch_df: DataFrame) -> list[Update]:
        lines_df = batch_df.filter(is_feed_file(SALES))
        if isinstance(drop, FileDrop):
            lines_df = number_lines(lines_df)
        if may_redeliver_rows(warehouse, name):
            lines_df = filter_new_lines(SALES, warehouse, lines_df)
        return ingest_lines(SALES, warehouse, lines_df, file_format)

    if isinstance(drop, FileDrop):
        parts, source = [Part(drop.path)], scan_lines
    else:
        parts = data.parts(LANDING_LINES)
        source = parquet_source(LANDING_LINES)
    return replay_parts(data.warehouse(into), name, parts, source, ingest_batch).read(
        SALES.traced
    )


def stream_bronze_sales(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Stream staged sales into bronze, retaining only the latest load day seen so far."""
    data = Dataset(spark, data_dir)
    job = partial(keep_newest_day, SALES)
    return _replay_sales(data, data.warehouse(into), "sales_bronze", job).read(
        SALES.bronze
    )


def stream_customer_changes(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Append daily inserts and deletes to the change log from a stream of customer extracts."""
    table = change_log_table(CUSTOMERS)
    return _replay_extracts(
        Dataset(spark, data_dir), into, CUSTOMERS, log_changes, table
    )


def stream_products_history(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Maintain numbered versions of each product from a stream of extracts."""
    table = versions_table(PRODUCTS)
    return _replay_extracts(
        Dataset(spark, data_dir), into, PRODUCTS, extend_versions, table
    )


def stream_sales_merge(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Stream new transactions into the silver sales table and return the inserted rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into, *SILVER_TABLES)
    warehouse = _replay_sales(data, warehouse, "new_sales", add_new_sales)
    return warehouse.read(SALES_HISTORY.table, get_streamed_parts(warehouse))


def _replay_sales(
    data: Dataset, warehouse: Warehouse, name: str, job: BatchJob
) -> Warehouse:
    return replay_parts(
        warehouse, name, data.parts(SALES.staging), parquet_source(SALES.staging), job
    )


def _replay_extracts(
    data: Dataset,
    into: str | None,
    feed: Feed,
    job: Callable[..., list[Update]],
    table: Table,
) -> DataFrame:
    warehouse = data.warehouse(into)
    parts = data.parts(feed.staging)
    loads = data.loads(feed)
    return replay_extracts(
        warehouse, table.name, parts, loads, partial(job, feed)
    ).read(table)
