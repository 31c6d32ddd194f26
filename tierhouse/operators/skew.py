"""Skew-aware joins and row expansion for data in which one key has a large share of the rows.

Retail data always has such hot keys: the walk-in customer, the carrier bag, the web shop, null.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tierhouse.functions.logic import all_not_null
from tierhouse.functions.sql import Sql, comma_separated, quoted
from tierhouse.operators.frames import is_broadcastable, get_shuffle_partitions

# A key is hot if it alone would fill a quarter of a shuffle partition. It is split into salt
# buckets of at most that size. Very wide shuffles only salt keys with at least 1 in 10,000 rows.
_SALT_BUCKETS_PER_PARTITION = 4
_MAX_HOT_KEYS = 10_000
# Each task samples all of its first rows and later ones at a decreasing rate, so no row count is
# needed. A key must reach both a minimum sample count and a minimum estimated row count.
_FULL_SAMPLE_THRESHOLD = 2_000
_LEAST_SIGHTINGS, _LEAST_ROWS = 20, 100
_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True, eq=False)
class Lookup:
    """The lookup side of a join: a table with one row per value of the join key ``on``.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys match only if ``null_safe``.
    With ``fans_out`` (inner joins only), the table may have any number of rows per key.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    null_safe: bool = False
    fans_out: bool = False

    def __post_init__(self) -> None:
        if self.how not in (
            ("inner",) if self.fans_out else ("left", "inner", "semi", "anti")
        ):
            raise ValueError(f"this lookup cannot be a {self.how} join")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a single lookup table; see :func:`join_lookups`."""
    return join_lookups(df, [Lookup(lookup_df, on, how, null_safe)], like)


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], like: DataFrame | None = None
) -> DataFrame:
    """Join ``df`` to each of ``lookups``, salting hot keys where needed.

    A table within Spark's broadcast threshold is not salted: Spark broadcasts it, so ``df`` is not
    shuffled and skew has no effect. A single sample detects the hot keys for all larger tables.
    Only those keys are salted, and their rows on the other side are replicated to every bucket.
    The sample only affects partitioning; the result always equals that of an unsalted join.

    If ``df`` is expensive to compute, pass its source table as ``like`` to sample that instead. The
    salt hashes the whole row, so pass only the required columns and one that distinguishes rows.
    """
    large_lookups = [lookup for lookup in lookups if not is_broadcastable(lookup.table)]
    bucket_exprs = estimate_salt_buckets(
        df if like is None else like, [lookup.on for lookup in large_lookups]
    )
    buckets_by_lookup = dict(zip(large_lookups, bucket_exprs))
    for lookup in lookups:
        lookup_df = (
            lookup.table
            if lookup.null_safe
            else lookup.table.filter(all_not_null(lookup.on))
        )
        salt_cols = []
        if num_buckets := buckets_by_lookup.get(lookup):
            salt_cols.append("_row_salt")
            df, lookup_df = _add_salt(df, lookup_df, num_buckets, salt_cols[-1])
        if lookup.fans_out and (
            num_buckets := estimate_salt_buckets(lookup_df, [lookup.on])[0]
        ):
            salt_cols.append("_table_salt")
            lookup_df, df = _add_salt(lookup_df, df, num_buckets, salt_cols[-1])
        df = _join(
            df,
            lookup_df,
            [*lookup.on, *salt_cols],
            lookup.how,
            lookup.null_safe,
            drop=salt_cols,
        )
    return df


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return at least the rows of ``lookup_df`` whose join key, including null, occurs in ``df``.

    If only ``df`` is small enough to broadcast, its keys filter the lookup table during the scan.
    This lets a micro-batch join against a huge table without shuffling that table.
    """
    if is_broadcastable(lookup_df) or not is_broadcastable(keys_df := df.select(*on)):
        return lookup_df
    return _join(lookup_df, keys_df.distinct(), on, "semi", null_safe=True)


def estimate_salt_buckets(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[Sql | None]:
    """Return a SQL expression for a row's number of salt buckets, for each of ``join_keys``.

    The expression evaluates to 1 unless the row's key is hot. A key without hot values yields None.
    ``df`` is scanned once, and the number of keys collected is bounded regardless of its size.
    """
    if not join_keys or is_broadcastable(df):
        return [None] * len(join_keys)
    total_buckets = get_shuffle_partitions(df) * _SALT_BUCKETS_PER_PARTITION
    hot_key_limit = min(total_buckets, _MAX_HOT_KEYS)
    hash_exprs = [_key_hash(df, key_cols) for key_cols in join_keys]
    # The lower 33 bits of this id are the row number within the partition.
    weight = f"1 + (monotonically_increasing_id() & {(1 << 33) - 1}L) DIV {_FULL_SAMPLE_THRESHOLD}"
    # Add a constant key to estimate the total row count.
    top_keys = (
        df.selectExpr(
            f"array({comma_separated(hash_exprs)}, 0L) AS hashes", f"{weight} AS weight"
        )
        .filter("rand(0) * weight < 1")
        .selectExpr("posexplode(hashes) AS (key_no, hash)", "weight")
        .groupBy("key_no", "hash")
        .agg(F.sum("weight").alias("size"), count("*").alias("seen"))
        .filter(f"seen >= {_LEAST_SIGHTINGS} AND size >= {_LEAST_ROWS}")
        .orderBy(desc("size"))
        .take(len(join_keys) * hot_key_limit + 1)
    )
    bucket_tiers = [defaultdict(list) for _ in join_keys]
    for key_idx, hash_value, size, _ in sorted(top_keys):
        share = size / top_keys[0].size
        if key_idx < len(join_keys) and share * hot_key_limit >= 1:
            num_buckets = 4 ** math.ceil(math.log(1 + total_buckets * share, 4))
            bucket_tiers[key_idx][num_buckets].append(f"{hash_value}L")
    when_clauses = [
        " ".join(
            f"WHEN {hash_expr} IN ({comma_separated(values)}) THEN {n}"
            for n, values in tier.items()
        )
        for hash_expr, tier in zip(hash_exprs, bucket_tiers)
    ]
    return [
        f"CASE {clauses} ELSE 1 END" if clauses else None for clauses in when_clauses
    ]


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, spreading large expansions across tasks in chunks."""
    chunks_df = (
        df.withColumn("_copies", num_copies.cast("bigint"))
        .filter("_copies > 0")
        .withColumn(
            "_start", expr(f"explode(sequence(0, _copies - 1, {_COPIES_PER_CHUNK}))")
        )
        .repartition(get_shuffle_partitions(df), *df.columns, "_start")
    )
    copy_idx = expr(
        f"explode(sequence(1, least(_copies - _start, {_COPIES_PER_CHUNK})))"
    )
    return chunks_df.withColumn("_copy", copy_idx).drop("_copies", "_start", "_copy")


def _key_hash(df: DataFrame, key_cols: Sequence[str]) -> Sql:
    """Build a key hash expression, with casts so that equal keys of wider types hash the same."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({comma_separated(f'try_cast({quoted(name)} AS {dtypes[name]})' for name in key_cols)})"


def _add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, num_buckets: Sql, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # The partition id spreads duplicate rows across buckets. Like the row's content, it is
    # stable across task retries, so the salt is deterministic.
    row_hash = f"xxhash64({comma_separated(map(quoted, skewed_df.columns))}, spark_partition_id())"
    return (
        skewed_df.withColumn(
            salt_col, expr(f"pmod({row_hash}, {num_buckets})").cast("int")
        ),
        replicated_df.withColumn(
            salt_col, expr(f"explode(sequence(0, {num_buckets} - 1))")
        ),
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
    drop: Sequence[str] = (),
) -> DataFrame:
    right_aliases = {name: f"_lookup_{name}" for name in on}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(a)} {equality_op} {quoted(b)}" for a, b in right_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(condition), how
    )
    return joined_df.drop(*right_aliases.values(), *drop)
