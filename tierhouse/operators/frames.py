"""DataFrame helpers for unions, size estimates and join hints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tierhouse.functions.sql import literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``source_column`` with the name of each row's DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(source_column)}", "*")
        for name, df in dfs.items()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to avoid sorting either side. Expects one row per key.

    A hash table can't spill, so the join falls back to sort-merge if the estimated size per shuffle
    partition exceeds the broadcast threshold. Tables small enough to broadcast also get no hint.
    """
    threshold = _broadcast_threshold(df)
    use_hash_join = (
        threshold < _estimated_bytes(df) <= threshold * get_shuffle_partitions(df)
    )
    return df.hint("shuffle_hash") if use_hash_join else df


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
