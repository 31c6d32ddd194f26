"""Input tables and default run dates for the built-in jobs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.operators.facts import Dimensions
from tierhouse.operators.loads import Loads
from tierhouse.plans.history import WALL_CLOCK_MARKER
from tierhouse.plans.staging import staged_loads
from tierhouse.schemas import (
    BRONZE_TABLES,
    DIMENSIONS,
    LANDING_LINES,
    SALES_HISTORY,
    SILVER_TABLES,
    STAGING_TABLES,
    Dimension,
    Feed,
    Table,
)
from tierhouse.session import in_parallel, new_scratch_path
from tierhouse.sources.drop import LandingZone, FileDrop, LineDrop
from tierhouse.sources.folder import Folder
from tierhouse.sources.warehouse import Part, Update, Warehouse

# Default run dates: the next day to process in bronze and silver, and the last files' due date.
MERGE_DATE = date(2024, 3, 8)
LOAD_DATE = date(2024, 3, 11)


class Dataset:
    """Reader for a warehouse, export or landing zone at ``path``, using the declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._source = Warehouse(spark, path)

    def has(self, table: Table) -> bool:
        return self._source.has(table) or self._folder.has(f"{table.name}.parquet")

    def parts(self, table: Table) -> list[Part]:
        """Return the files or folders that hold the table's rows."""
        if self._source.has(table):
            return self._source.parts(table)
        if not self.has(table):
            raise LookupError(f"there is no table {table.name} in {self._source.root}")
        return [Part(f"{self._source.root}/{table.name}.parquet")]

    def read(self, table: Table) -> DataFrame:
        return self._source.read(table, self.parts(table))

    def drop(self, file_format: FileFormat = CSV) -> LandingZone:
        """Return the landing zone, backed by the lines table or, if no tables exist, raw files."""
        if any(
            map(
                self.has,
                (LANDING_LINES, *STAGING_TABLES, *BRONZE_TABLES, *SILVER_TABLES),
            )
        ):
            return LineDrop(self.read(LANDING_LINES), file_format)
        return FileDrop(self.spark, self._source.root, file_format)

    def lines(self) -> DataFrame:
        return self.drop().lines(lit(True))

    def loads(self, feed: Feed) -> Loads:
        return staged_loads(self._source, feed, self.parts(feed.staging))

    def all_loads(self, *feeds: Feed) -> list[Loads]:
        return in_parallel(self.spark, [partial(self.loads, feed) for feed in feeds])

    def facts(self) -> DataFrame:
        return self.read(SALES_HISTORY.table)

    def dimensions(self, *dims: Dimension) -> Dimensions:
        """Return the dimension tables for ``dims``, or all three if none are given."""
        return {dim: self.read(dim.table) for dim in dims or DIMENSIONS}

    def warehouse(self, root: str | None, *tables: Table) -> Warehouse:
        """Return the warehouse at ``root``, or a new one, attaching any missing ``tables``."""
        warehouse = Warehouse(
            self.spark, root or new_scratch_path(self.spark, "warehouse")
        )
        parts_by_table = {table: self.parts(table) for table in tables}
        sales = SALES_HISTORY.table
        if (
            sales in tables
            and not warehouse.has(sales)
            and self._source.mark(WALL_CLOCK_MARKER)
        ):
            warehouse.commit(Update(marks={WALL_CLOCK_MARKER: True}))
        warehouse.attach(parts_by_table)
        return warehouse
