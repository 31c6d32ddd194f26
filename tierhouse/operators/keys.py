"""Surrogate key generation without a database sequence or a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    zeroifnull,
)

from tierhouse.functions.logic import row_hash
from tierhouse.functions.sql import comma_separated, quoted
from tierhouse.operators.changes import compare_rows
from tierhouse.schemas import SURROGATE_KEY
from tierhouse.session import materialize

SLICE, PLACE = "_slice", "_place"
_NUM_KEY_BUCKETS = 1 << 16


def get_max_surrogate_key(history: DataFrame) -> int:
    """Return the highest surrogate key in use, or 0 if the table is empty."""
    return history.agg(zeroifnull(F.max(SURROGATE_KEY))).first()[0]


def with_surrogate_keys(df: DataFrame, after: int) -> DataFrame:
    """Assign unique surrogate keys above ``after`` to already distinct rows, in one shuffle.

    Each row is hashed to a bucket, and bucket ``b`` uses the offsets ``b``, ``b + num_buckets`` and
    so on. Like a database sequence, this leaves gaps. The keys are deterministic for a given input,
    so a retried task or a rerun on another cluster assigns the same ones.
    """
    columns = [quoted(name) for name in df.columns]
    row_index = f"row_number() OVER (PARTITION BY _lane ORDER BY {comma_separated(columns)}) - 1L"
    key = f"{after}L + ({row_index}) * {_NUM_KEY_BUCKETS} + _lane + 1"
    bucketed = df.withColumn("_lane", pmod(row_hash(df.columns), lit(_NUM_KEY_BUCKETS)))
    return bucketed.selectExpr(f"{key} AS {SURROGATE_KEY}", *columns)


def with_dense_keys(df: DataFrame, order_by: Sequence[str], after: int) -> DataFrame:
    """Assign consecutive surrogate keys from ``after + 1`` in the given order, in one shuffle.

    Each range partition is numbered independently and offset by the row counts of the preceding
    partitions. Only those counts, one per shuffle partition, are collected to the driver.
    """
    partitioned = partition_by_range(df, order_by)
    sizes = dict(partitioned.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=after
    )
    key = expr(
        f"array({comma_separated(f'{offset}L' for offset in offsets)})[{SLICE}] + {PLACE} + 1"
    )
    return partitioned.select(key.alias(SURROGATE_KEY), *df.columns)


def assign_keys_to_new_ids(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Assign the next surrogate keys, in id order, to non-null ids missing from ``history``."""
    new_ids = compare_rows(history, df, [key]).filter(
        col(key).isNotNull() & ~col("in_before")
    )
    numbered = with_dense_keys(
        new_ids.select(key), [key], get_max_surrogate_key(history)
    )
    return numbered.select(key, SURROGATE_KEY)


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition id (``SLICE``) and row index (``PLACE``).

    Both are zero-based. Range boundaries are sampled, so the result is materialized to ensure that
    every reader sees the same partitions.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    numbered = ordered.withColumns({SLICE: spark_partition_id(), PLACE: row_index})
    return materialize(numbered, "ordered-slices")
