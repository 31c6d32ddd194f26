"""Reports on the silver star schema. Facts are pre-aggregated before joins where possible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    datediff,
    grouping_id,
    isnull,
    lit,
    row_number,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tierhouse.functions.clock import timestamp_ntz_literal
from tierhouse.functions.logic import all_not_null, total
from tierhouse.functions.validity import is_current, is_valid_at
from tierhouse.operators.facts import Dimensions, with_dimension_attributes
from tierhouse.operators.frames import union_all
from tierhouse.operators.intervals import current_rows, lookup_versions_as_of
from tierhouse.operators.skew import join_lookup
from tierhouse.schemas import PRODUCT_HISTORY, SALES, STORE_HISTORY, SURROGATE_KEY

MONEY = "decimal(18,2)"
PRICING_HOUR = 12
_STORE_AND_PRODUCT_KEYS = (STORE_HISTORY.foreign_key, PRODUCT_HISTORY.foreign_key)


def revenue(quantity_col: str = "quantity") -> Column:
    """Compute quantity times price as an exact decimal; negative for returns."""
    return (col(quantity_col) * col("price")).cast(MONEY)


def flatten_star(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize current sales with customer, product and store attributes, month and revenue."""
    attributes = [
        "customer_id",
        "customer_name",
        "product_id",
        "product_name",
        "store_id",
        "store_name",
    ]
    return with_dimension_attributes(
        current_rows(facts), dimensions, [*attributes, "price"]
    ).select(
        SURROGATE_KEY,
        "transaction_id",
        "t_date",
        trunc("t_date", "month").alias("sale_month"),
        *attributes,
        "quantity",
        "price",
        revenue().alias("revenue"),
    )


def fiscal_rollup(
    facts: DataFrame, dimensions: Dimensions, calendar: DataFrame
) -> DataFrame:
    """Aggregate current sales by store and fiscal month, with monthly, yearly and grand totals.

    If a date has conflicting calendar rows, the earliest fiscal period is used, with nulls last.
    """
    period_columns = ["fiscal_year", "fiscal_month"]
    sort_keys = [
        c
        for name in period_columns
        for c in (isnull(name), col(name).cast("int").alias(name))
    ]
    periods = (
        calendar.groupBy(col("cal_date").alias("t_date"))
        .agg(F.min(struct(*sort_keys)).alias("period"))
        .select("t_date", *[f"period.{name}" for name in period_columns])
    )
    sales = current_rows(facts).select(
        SURROGATE_KEY, *_STORE_AND_PRODUCT_KEYS, "t_date", "quantity"
    )
    priced = with_dimension_attributes(sales, dimensions, ["price", "store_id"])
    daily = priced.groupBy("store_id", "t_date").agg(
        count("*").alias("sale_rows"),
        total("quantity").alias("total_quantity"),
        F.sum(revenue()).alias("revenue"),
    )
    # A rollup over empty input has no grand total, so always add a zero-count placeholder row.
    placeholder = facts.sparkSession.sql("SELECT 0L AS sale_rows")
    level = lit(["store", "month", "year", "all"])[bit_count(grouping_id())]
    return (
        union_all([daily.join(periods, "t_date", "left"), placeholder])
        .rollup(*period_columns, "store_id")
        .agg(
            level.alias("total_level"),
            total("sale_rows").alias("sale_rows"),
            total("total_quantity").alias("total_quantity"),
            zeroifnull(F.sum("revenue")).cast(MONEY).alias("revenue"),
        )
        .filter("sale_rows > 0 OR total_level = 'all'")
        .select(
            "total_level",
            *period_columns,
            "store_id",
            "sale_rows",
            "total_quantity",
            "revenue",
        )
    )


def top_products(facts: DataFrame, dimensions: Dimensions, top_n: int) -> DataFrame:
    """Return each store's ``top_n`` products by revenue, pricing each sale by its product version.

    Spark also applies the rank limit before the last shuffle, so a skewed store is no bottleneck.
    """
    units_sold = (
        facts.filter(is_current() & col("quantity").isNotNull())
        .groupBy(*_STORE_AND_PRODUCT_KEYS)
        .agg(total("quantity").alias("units"))
    )
    attributes = ["store_id", "product_id", "price"]
    rank_window = Window.partitionBy("store_id").orderBy(
        col("revenue").desc(), "product_id"
    )
    return (
        with_dimension_attributes(units_sold, dimensions, attributes, like=facts)
        .filter(all_not_null(attributes))
        .groupBy("store_id", "product_id")
        .agg(
            total("units").alias("total_quantity"),
            F.sum(revenue("units")).cast(MONEY).alias("revenue"),
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .select("store_id", "product_rank", "product_id", "total_quantity", "revenue")
    )


def price_as_of_sale(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each distinct sale to the product version valid at noon on the sale date."""
    versions = lookup_versions_as_of(
        sales, products, "product_id", "t_date", PRICING_HOUR, ["price"]
    )
    prices = versions.withColumnRenamed(SURROGATE_KEY, PRODUCT_HISTORY.foreign_key)
    distinct_sales = sales.select(*SALES.columns).distinct()
    priced = join_lookup(distinct_sales, prices, ["product_id", "t_date"], like=sales)
    return priced.withColumn("revenue", revenue())


def find_restatements(
    facts: DataFrame, dimensions: Dimensions, close_time: datetime
) -> DataFrame:
    """Find daily store totals before ``close_time`` that differ from those reported at that time."""
    views = {
        "reported": is_valid_at(timestamp_ntz_literal(close_time)),
        "current": is_current(),
    }
    measures = {f"{view}_rows": count_if(view) for view in views}
    measures |= {
        f"{view}_quantity": total(f"if(`{view}`, quantity, 0)") for view in views
    }
    daily_totals = (
        facts.filter(col("t_date") < timestamp_ntz_literal(close_time).cast("date"))
        .withColumns(views)
        .groupBy(STORE_HISTORY.foreign_key, "t_date")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return (
        with_dimension_attributes(daily_totals, dimensions, ["store_id"], like=facts)
        .groupBy("store_id", "t_date")
        .agg(*[total(name).alias(name) for name in measures])
        .filter(
            "reported_rows != current_rows OR reported_quantity != current_quantity"
        )
    )


def compute_arrival_lag_percentiles(
    facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute each store's p50, p90 and p99 lag in days between a sale and its arrival in silver.

    Lags are whole days, so their histogram is smaller than a quantile sketch, and it is exact.
    """
    lag = datediff(col("start_time").cast("date"), "t_date").alias("lag")
    lag_counts = (
        facts.filter("t_date IS NOT NULL")
        .groupBy(STORE_HISTORY.foreign_key, lag)
        .count()
    )
    histogram = (
        with_dimension_attributes(lag_counts, dimensions, ["store_id"], like=facts)
        .groupBy("store_id", "lag")
        .agg(total("count").alias("count"))
    )
    store_window = Window.partitionBy("store_id")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(store_window.orderBy("lag")),
            "sales": F.sum("count").over(store_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("up_to") * 100 >= col("sales") * percent
        return F.min(when(meets_threshold, col("lag"))).alias(f"lag_p{percent}")

    return cumulative.groupBy("store_id").agg(
        total("count").alias("sale_rows"), *map(percentile, (50, 90, 99))
    )
