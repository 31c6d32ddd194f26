"""Load files from the drop directory into the staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from tierhouse.functions.clock import staging_time
from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.operators.frames import union_with_source, union_all
from tierhouse.operators.records import bad_records
from tierhouse.plans.archive import UPLOAD_LEDGER, archive_new_content
from tierhouse.plans.retention import purge_expired_loads
from tierhouse.plans.rules import BadRecords
from tierhouse.plans.set_aside import append_missing_rows
from tierhouse.plans.staging import LOAD_LEDGER, run_staging
from tierhouse.queries.dataset import LOAD_DATE, Dataset
from tierhouse.schemas import (
    CUSTOMERS,
    DIMDATES,
    FEEDS,
    FILE_VERSION,
    LOADED_AT,
    LINEAGE,
    PRODUCTS,
    QUARANTINE,
    SALES,
    STAGING_TABLES,
    STORES,
    Feed,
)
from tierhouse.sources.warehouse import Warehouse


def staging_load_run(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = LOAD_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Load all five feeds, quarantine bad records and drop loads older than a week.

    Returns the row, null ID and distinct ID counts for each staging table and load.
    """
    warehouse = _load_feeds(
        Dataset(spark, data_dir), into, FEEDS, run_date, file_format
    )
    id_dfs = {
        feed.name: warehouse.read(feed.staging).select(
            LOADED_AT, col(feed.id).cast("string").alias("id")
        )
        for feed in FEEDS
    }
    return (
        union_with_source("table_name", id_dfs)
        .groupBy("table_name", LOADED_AT)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("id")).alias("null_id_rows"),
            count_distinct("id").alias("distinct_ids"),
        )
    )


def load_customers_feed(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = LOAD_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Load and return customer staging; records with an invalid birth date are quarantined."""
    warehouse = _load_feeds(
        Dataset(spark, data_dir), into, [CUSTOMERS], run_date, file_format
    )
    return warehouse.read(CUSTOMERS.staging)


def load_products_feed(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = LOAD_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Load and return product staging; prices are rounded to cents and must be below 100."""
    warehouse = _load_feeds(
        Dataset(spark, data_dir), into, [PRODUCTS], run_date, file_format
    )
    return warehouse.read(PRODUCTS.staging)


def load_sales_feed(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = LOAD_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Load and return sales staging; referential integrity is not checked at this stage."""
    warehouse = _load_feeds(
        Dataset(spark, data_dir), into, [SALES], run_date, file_format
    )
    return warehouse.read(SALES.staging)


def load_stores_feed(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = LOAD_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Load and return store staging; all columns are strings, so only bad quoting is rejected."""
    warehouse = _load_feeds(
        Dataset(spark, data_dir), into, [STORES], run_date, file_format
    )
    return warehouse.read(STORES.staging)


def load_dimdates_feed(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = LOAD_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Load and return calendar staging; a record is rejected if any of its 46 fields is invalid."""
    warehouse = _load_feeds(
        Dataset(spark, data_dir), into, [DIMDATES], run_date, file_format
    )
    return warehouse.read(DIMDATES.staging)


def feed_quarantine(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Report every record a load would reject, with its lineage and reason, for the data provider.

    Records not yet in the quarantine table are appended to it; later loads do not duplicate them.
    """
    data = Dataset(spark, data_dir)
    rejected_df = bad_records(data.lines(), file_format=file_format)
    return append_missing_rows(
        data.warehouse(into), QUARANTINE, rejected_df, LINEAGE.names
    )


def strict_file_load(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    run_date: date = LOAD_DATE,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Load into empty staging tables, rejecting any file that contains a bad record.

    Returns each file version's load status, with ``rows_loaded`` counted from the staging tables.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)
    run_staging(
        warehouse,
        data.drop(file_format),
        staging_time(run_date),
        bad_records=BadRecords.REFUSE_FILE,
        retention_days=None,
        drain=True,
    )
    lineage_df = union_all(
        warehouse.read(feed.traced).select(*FILE_VERSION) for feed in FEEDS
    )
    counts_df = lineage_df.groupBy(*FILE_VERSION).agg(count("*").alias("rows_loaded"))
    ledger_df = warehouse.read(LOAD_LEDGER).drop(LOADED_AT)
    return ledger_df.join(counts_df, FILE_VERSION, "left").fillna(0, "rows_loaded")


def load_once_ledger(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Archive uploads, deduplicated by content, and return the ledger with each upload's status."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)
    archive_new_content(warehouse, data.drop(), run_time=None)
    return warehouse.read(UPLOAD_LEDGER).drop("digest")


def staging_storage_reclaim(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE, runs: int = 3
) -> DataFrame:
    """Store staging in a new warehouse and purge expired loads daily through ``run_date``.

    Returns the expired and remaining row counts for each run and table.
    """
    run_dates = [run_date - timedelta(days=offset) for offset in reversed(range(runs))]
    return purge_expired_loads(
        Dataset(spark, data_dir).warehouse(None, *STAGING_TABLES), run_dates
    )


def _load_feeds(
    data: Dataset,
    into: str | None,
    feeds: Sequence[Feed],
    run_date: date,
    file_format: FileFormat,
) -> Warehouse:
    warehouse = data.warehouse(
        into, *(feed.staging for feed in feeds if data.has(feed.staging))
    )
    run_staging(
        warehouse, data.drop(file_format), staging_time(run_date), feeds, drain=True
    )
    return warehouse
