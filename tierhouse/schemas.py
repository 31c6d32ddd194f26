"""Feed definitions and table schemas for the retail warehouse.

A feed is one type of source file. Its rows pass through a staging table (one week of loads),
a bronze table (the latest load) and, except for the calendar, a silver table (full history).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(4, 2)
QUANTITY = DecimalType(2)
DATE_ID = DecimalType(6)

LOADED_AT = "loaded_at"
SURROGATE_KEY = "surrogate_key"
FLAG = "current_flag_status"
CURRENT = "True"
CLOSED = "False"
ACTION = "change_action"
INSERT = "INSERT"
DELETE = "DELETE"

FILE_VERSION = ["file_path", "modified_at"]
# Columns whose cardinality grows with data volume.
HIGH_CARDINALITY_COLUMNS = (
    SURROGATE_KEY,
    "transaction_id",
    "customer_id",
    "customer_name",
    "customer_surrogate_key",
    "product_id",
    "product_name",
    "product_surrogate_key",
    "business_id",
    "line_no",
)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [column for part in parts for column in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A named table with a declared schema."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class Feed:
    """One type of source file; ``schema`` lists its business columns in field order."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def staging(self) -> Table:
        return Table(f"stg_{self.name}", build_schema(self.schema, loaded_at=TIMESTAMP))

    @property
    def traced(self) -> Table:
        """The staging table with lineage columns: source file version and line number."""
        return Table(self.staging.name, build_schema(LINEAGE, self.staging.schema))

    @property
    def bronze(self) -> Table:
        return Table(f"{self.name}_bronze", self.staging.schema)

    @property
    def changes(self) -> Table:
        """The table of bronze inserts and deletes not yet merged into silver."""
        return Table(
            f"{self.name}_changes",
            build_schema(self.staging.schema, change_action=TEXT),
        )


@dataclass(frozen=True)
class MergeCondition:
    """The condition for matching change records to history rows.

    ``keys`` must be equal; nulls match only if ``null_safe`` is set. A target row with a null in
    any ``required`` column is never matched.
    """

    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    null_safe: bool = False


@dataclass(frozen=True)
class History:
    """A silver history table with its source feed and merge condition."""

    feed: Feed
    table: Table
    match: MergeCondition

    @property
    def name(self) -> str:
        return self.feed.name

    @property
    def id(self) -> str:
        return self.feed.id

    @property
    def attributes(self) -> list[str]:
        """The table's columns, excluding the surrogate key and validity columns."""
        return [
            name
            for name in self.table.columns
            if name not in (SURROGATE_KEY, *VALIDITY.names)
        ]


@dataclass(frozen=True)
class Dimension(History):
    """A history table referenced by facts; ``role`` prefixes its columns on the fact side."""

    role: str

    @property
    def foreign_key(self) -> str:
        return f"{self.role}_{SURROGATE_KEY}"


def history_table(name: str, attributes: StructType) -> Table:
    """Define an SCD Type 2 table: surrogate key, ``attributes``, validity interval and flag."""
    key_schema = build_schema(surrogate_key=BIGINT)
    return Table(name, build_schema(key_schema, attributes, VALIDITY))


def _period_columns(
    prefix: str, day: DataType, week: DataType, week_bound: DataType
) -> StructType:
    """Build the schema for the date dimension's day, week, month, quarter and year columns."""
    columns = {
        "day": day,
        "week": week,
        "week_start_date_id": week_bound,
        "week_end_date_id": week_bound,
        "day_in_week": DecimalType(1),
        "month": DecimalType(2),
        "month_start_date_id": DATE_ID,
        "month_end_date_id": DATE_ID,
        "number_of_days_in_month": DecimalType(2),
        "day_in_month": DecimalType(2),
        "quarter": DecimalType(1),
        "quarter_start_date_id": DATE_ID,
        "quarter_end_date_id": DATE_ID,
        "number_of_days_in_quarter": DecimalType(2),
        "day_in_quarter": DecimalType(2),
        "year": DecimalType(4),
        "year_start_date_id": DATE_ID,
        "year_end_date_id": DATE_ID,
        "number_of_days_in_year": DecimalType(3),
    }
    return build_schema(
        **{f"{prefix}_{name}": dtype for name, dtype in columns.items()}
    )


VALIDITY = build_schema(
    start_time=TIMESTAMP, end_time=TIMESTAMP, current_flag_status=TEXT
)

CUSTOMERS = Feed(
    "customers", build_schema(customer_id=TEXT, customer_name=TEXT, date_of_birth=DATE)
)
PRODUCTS = Feed(
    "products", build_schema(product_id=TEXT, product_name=TEXT, price=PRICE)
)
SALES = Feed(
    "sales",
    build_schema(
        transaction_id=BIGINT,
        product_id=TEXT,
        customer_id=TEXT,
        store_id=TEXT,
        t_date=DATE,
        quantity=QUANTITY,
    ),
)
STORES = Feed("stores", build_schema(store_id=TEXT, store_name=TEXT))
DIMDATES = Feed(
    "dimdates",
    build_schema(
        build_schema(
            date_id=DATE_ID,
            cal_date=DATE,
            date_long_description=TEXT,
            date_short_description=TEXT,
            day_long_name=TEXT,
            day_short_name=TEXT,
            month_long_name=TEXT,
            month_short_name=TEXT,
        ),
        _period_columns("calendar", DecimalType(3), DecimalType(2), week_bound=TEXT),
        _period_columns(
            "fiscal", DecimalType(1), DecimalType(1), week_bound=DecimalType(1)
        ),
    ),
)
FEEDS = (CUSTOMERS, PRODUCTS, SALES, STORES, DIMDATES)

CUSTOMER_HISTORY = Dimension(
    CUSTOMERS,
    history_table("customers_scd", CUSTOMERS.schema),
    MergeCondition(("customer_id", "date_of_birth")),
    role="customer",
)
PRODUCT_HISTORY = Dimension(
    PRODUCTS,
    history_table("products_scd", PRODUCTS.schema),
    MergeCondition(("product_id",), required=("price",)),
    role="product",
)
STORE_HISTORY = Dimension(
    STORES,
    history_table("stores_scd", STORES.schema),
    MergeCondition(("store_id",)),
    role="store",
)
SALES_FACT = build_schema(
    transaction_id=BIGINT,
    product_surrogate_key=BIGINT,
    customer_surrogate_key=BIGINT,
    store_surrogate_key=BIGINT,
    t_date=DATE,
    quantity=QUANTITY,
)
SALES_HISTORY = History(
    SALES, history_table("sales_scd", SALES_FACT), MergeCondition(("transaction_id",))
)
DIMENSIONS = (CUSTOMER_HISTORY, PRODUCT_HISTORY, STORE_HISTORY)
HISTORIES = (*DIMENSIONS, SALES_HISTORY)

# The silver sales table plus business IDs, for jobs that must match sales without surrogate keys.
SALES_WITH_IDS = Table(
    SALES_HISTORY.table.name,
    build_schema(
        SALES_HISTORY.table.schema, product_id=TEXT, customer_id=TEXT, store_id=TEXT
    ),
)

STAGING_TABLES = tuple(feed.staging for feed in FEEDS)
BRONZE_TABLES = tuple(feed.bronze for feed in FEEDS)
SILVER_TABLES = tuple(history.table for history in HISTORIES)

LINEAGE = build_schema(file_path=TEXT, modified_at=TIMESTAMP, line_no=BIGINT)
LANDING_LINES = Table("landing_lines", build_schema(LINEAGE, line_text=TEXT))
QUARANTINE = Table(
    "quarantine",
    build_schema(LINEAGE, feed=TEXT, reason=TEXT, field_no=INT, line_text=TEXT),
)
