"""Strategies for refreshing a bronze table from the latest load day of its staging table.

A refresh returns the existing and inserted rows with two flags: ``HELD`` (present before the
refresh) and ``STAYS`` (present after it). One pass over the data therefore yields the new table,
its change set and the counts for the run log. If staging is empty, all existing rows are retained.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead, lit, rank

from tierhouse.functions.clock import load_day, is_loaded_on
from tierhouse.functions.logic import all_not_null, is_true, alias_columns
from tierhouse.functions.sql import quoted
from tierhouse.operators.frames import with_hash_join_hint, union_all
from tierhouse.operators.loads import Loads, deduplicate_by_latest_load
from tierhouse.operators.skew import join_lookup, repeat_rows
from tierhouse.schemas import LOADED_AT

HELD, STAYS = "held", "stays"


class OrphanPolicy(Enum):
    """How to handle rows whose foreign key has no matching parent."""

    KEEP = "keep"
    # Drop rows that reference a nonexistent parent.
    DROP = "drop"
    # SQL NOT IN semantics: any null parent key keeps all rows; an empty parent table drops them all.
    NOT_IN = "not in"


def replace_snapshot(bronze: DataFrame, loads: Loads) -> DataFrame:
    """Replace bronze with the latest day's distinct business rows, each with its latest load time.

    A redelivered row is neither inserted nor deleted, and the refresh is idempotent. Requires a
    single aggregation, which combines duplicates map-side before the shuffle.
    """
    df = append_newest(bronze, loads)
    if not loads.days:
        return df
    aggregations = alias_columns(
        loaded_at=f"coalesce(max(if({STAYS}, {LOADED_AT}, NULL)), max({LOADED_AT}))",
        held=f"max({HELD})",
        stays=f"max({STAYS})",
    )
    return df.groupBy(*loads.feed.columns).agg(*aggregations)


def append_newest(bronze: DataFrame, loads: Loads) -> DataFrame:
    """Append the latest load day's rows, including duplicates, and delete rows from other days."""
    return _insert_and_expire(bronze, loads.newest(), loads)


def insert_unseen(
    bronze: DataFrame,
    loads: Loads,
    compare_load_time: bool = True,
    null_safe: bool = False,
    dedupe_first: bool = False,
) -> DataFrame:
    """Insert the latest day's distinct rows missing from bronze, and delete rows from other days.

    The defaults match ``INSERT ... WHERE NOT EXISTS ... GROUP BY``, including its pitfalls:

    * Without ``null_safe``, a row containing a null never matches and is inserted by every refresh.
    * Without ``dedupe_first``, a row delivered twice in a day is reinserted by a second refresh,
      with its earlier load time.
    * Without ``compare_load_time``, yesterday's copy prevents the insert and is then deleted, so an
      unchanged row is present only every other day.

    The anti-join is computed as an aggregation, so duplicates are combined before the shuffle. When
    load times are compared, it is needed only if bronze already contains rows from the latest day.
    """
    business_columns = loads.feed.columns
    match_columns = (
        [*business_columns, LOADED_AT] if compare_load_time else business_columns
    )
    staged = (
        deduplicate_by_latest_load(loads.newest(), business_columns)
        if dedupe_first
        else loads.newest()
    )
    existing = (
        bronze.filter(is_loaded_on(loads.newest_day)) if compare_load_time else bronze
    )
    if not null_safe:
        existing = existing.filter(all_not_null(match_columns))
    existing = existing.filter(col(LOADED_AT).isNotNull()).withColumn(
        "blocks", lit(True)
    )
    if compare_load_time and existing.isEmpty():
        return _insert_and_expire(
            bronze, deduplicate_by_latest_load(loads.newest(), business_columns), loads
        )
    unmatched = (
        union_all([staged, existing])
        .groupBy(*match_columns)
        .agg(F.max("blocks").alias("blocked"), F.max(LOADED_AT).alias("latest"))
        .filter(col("blocked").isNull())
        .select(*business_columns, col("latest").alias(LOADED_AT))
    )
    inserts = (
        deduplicate_by_latest_load(unmatched, business_columns)
        if compare_load_time
        else unmatched
    )
    return _insert_and_expire(bronze, inserts, loads)


def replay_inserts_per_load(loads: Loads) -> DataFrame:
    """Compute the result of running :func:`insert_unseen` after every load, from an empty table.

    Only the latest day's refreshes affect the result, and each inserts its own load's rows. A row
    containing a null never matches, so each later refresh reinserts it until it is redelivered.
    Counting those refreshes gives the result in one pass, regardless of the number of loads.
    """
    business_columns = loads.feed.columns
    staged = loads.newest()
    deduplicated = staged.select(*business_columns, LOADED_AT).distinct()
    load_window = Window.partitionBy(load_day()).orderBy(desc(LOADED_AT))
    load_ranks = (
        staged.select(LOADED_AT).distinct().withColumn("left", rank().over(load_window))
    )
    redelivery_rank = lead("left", 1, 0).over(
        Window.partitionBy(*business_columns).orderBy(LOADED_AT)
    )
    with_nulls = join_lookup(
        deduplicated.filter(~all_not_null(business_columns)),
        load_ranks,
        [LOADED_AT],
        like=staged,
    )
    repeated = repeat_rows(with_nulls, col("left") - redelivery_rank).drop("left")
    return deduplicated.filter(all_not_null(business_columns)).unionByName(repeated)


def drop_orphans(
    refreshed: DataFrame,
    key: str,
    parents: DataFrame,
    policy: OrphanPolicy,
    like: DataFrame | None = None,
) -> DataFrame:
    """Set ``STAYS`` to false on rows whose ``key`` has no match in ``parents``, per ``policy``.

    Spark runs ``NOT IN`` by broadcasting all parents, or as a nested loop join. Here its two edge
    cases (no parents, null parent keys) are detected by counting, which leaves a regular equi-join.
    Key skew is estimated from ``like``, if given.
    """
    if policy is OrphanPolicy.KEEP:
        return refreshed
    if policy is OrphanPolicy.NOT_IN:
        parent_count, non_null_key_count = parents.agg(count("*"), count(key)).first()
        if parent_count == 0:
            return refreshed.withColumn(STAYS, lit(False))
        if non_null_key_count < parent_count:
            return refreshed
    parent_keys = with_hash_join_hint(
        parents.select(key).distinct().withColumn("known", lit(True))
    )
    is_retained = expr(f"{STAYS} AND ({quoted(key)} IS NULL OR known IS NOT NULL)")
    return (
        join_lookup(refreshed, parent_keys, [key], like=like)
        .withColumn(STAYS, is_retained)
        .drop("known")
    )


def _insert_and_expire(
    bronze: DataFrame, inserts: DataFrame, loads: Loads
) -> DataFrame:
    columns = [quoted(name) for name in loads.feed.bronze.columns]
    is_expired = is_true(~is_loaded_on(loads.newest_day)) if loads.days else lit(False)
    existing = bronze.selectExpr(*columns, f"true AS {HELD}").withColumn(
        STAYS, ~is_expired
    )
    return existing.union(
        inserts.selectExpr(*columns, f"false AS {HELD}", f"true AS {STAYS}")
    )
