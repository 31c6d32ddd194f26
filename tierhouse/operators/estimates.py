"""Approximate profiling of staging data, run before the expensive layers.

These operators are cheap because they shuffle only sketches, never the input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tierhouse.functions.clock import load_day
from tierhouse.functions.logic import alias_columns, row_hash
from tierhouse.functions.sql import comma_separated, literal, quoted
from tierhouse.operators.loads import Loads

# Sketches of 2^14 entries have a standard error below 1 percent.
_SKETCH_BITS = 14
_SKETCH_GROUPS = 1024


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find the values estimated to occur in at least ``min_fraction`` of rows, in a single pass.

    ``columns`` must all have the same type. Returns ``column_name``, ``key_value``,
    ``row_estimate`` and the exact ``total_rows``; nulls aren't reported. The estimation error is
    below ``min_fraction / 3`` of the total row count, regardless of the data distribution.
    """
    max_items_tracked = math.ceil(16 / min_fraction)
    sketches = comma_separated(
        f"{literal(name)}, approx_top_k({quoted(name)}, {max_items_tracked}, {max_items_tracked})"
        for name in columns
    )
    sums = alias_columns(
        row_estimate="sum(found.count)",
        group_rows="sum(if(zeroifnull(place) = 0, group_rows, 0))",
    )
    candidates = (
        df.select(_sketch_group(), *columns)
        .groupBy("sketch_group")
        .agg(*alias_columns(group_rows="count(*)", sketches=f"map({sketches})"))
        .selectExpr("group_rows", "explode(sketches) AS (column_name, top)")
        .selectExpr(
            "group_rows", "column_name", "posexplode_outer(top) AS (place, found)"
        )
        .repartition("column_name")
        .groupBy("column_name", col("found.item").alias("key_value"))
        .agg(*sums)
        .withColumn(
            "total_rows", F.sum("group_rows").over(Window.partitionBy("column_name"))
        )
    )
    is_frequent = (
        f"key_value IS NOT NULL AND row_estimate >= total_rows * {min_fraction}"
    )
    return candidates.filter(is_frequent).drop("group_rows")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per load day and column."""
    hashes = [
        when(col(name).isNotNull(), xxhash64(name)).alias(name) for name in columns
    ]

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            hll_sketch_agg(name, _SKETCH_BITS).alias("sketch"),
        )

    return (
        df.select(load_day().alias("load_day"), _sketch_group(), *hashes)
        .groupBy("load_day", "sketch_group")
        .agg(
            count("*").alias("rows"),
            array(*map(summarize_column, columns)).alias("summaries"),
        )
        .select("load_day", "rows", inline("summaries"))
        .groupBy("load_day", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("filled")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_snapshot_overlaps(loads: Loads) -> DataFrame:
    """Per load day, estimates of its distinct rows, the previous day's, and those they share.

    Theta sketches can be intersected directly, so the error stays small when the overlap is.
    """
    day, sketch = col("day"), col("sketch")
    hash_column = row_hash(loads.feed.columns).alias("hash")
    sketches = (
        loads.rows.select(loads.day_number().alias("day"), _sketch_group(), hash_column)
        .groupBy("day", "sketch_group")
        .agg(theta_sketch_agg("hash", _SKETCH_BITS).alias("sketch"))
        .groupBy("day")
        .agg(theta_union_agg(sketch, _SKETCH_BITS).alias("sketch"))
        .withColumn("pair", explode(array(day, day + 1)))
    )
    pair = col("pair")
    cardinality = theta_sketch_estimate(sketch)
    previous = F.max(when(day < pair, cardinality))
    current = F.max(when(day == pair, cardinality))
    overlap = least(
        theta_sketch_estimate(theta_intersection_agg(sketch)), previous, current
    )
    return (
        sketches.filter(pair.between(1, len(loads.days) - 1))
        .groupBy(
            loads.day_at(pair).alias("load_day"),
            loads.day_at(pair - 1).alias("previous_day"),
        )
        .agg(
            previous.alias("previous_estimate"),
            current.alias("current_estimate"),
            overlap.alias("shared_estimate"),
        )
    )


def _sketch_group() -> Column:
    """Return a pre-aggregation key, so that no task has to merge a sketch from every partition."""
    return (spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group")
