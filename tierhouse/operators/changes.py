"""Change data capture (CDC): compute the differences between two snapshots of a table.

Both snapshots are tagged, unioned and aggregated once. This makes the comparison null-safe, finds
inserts and deletes in a single shuffle, and combines duplicate rows map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode_outer,
    when,
)

from tierhouse.functions.logic import alias_columns, total
from tierhouse.functions.sql import comma_separated, literal, quoted
from tierhouse.operators.frames import union_all
from tierhouse.operators.skew import join_lookup, repeat_rows
from tierhouse.schemas import ACTION, DELETE, INSERT

UPDATE = "UPDATE"


def is_insert() -> Column:
    """Return a predicate that matches insert records."""
    return expr(f"{ACTION} = '{INSERT}'")


def is_delete() -> Column:
    """Return a predicate that matches delete records."""
    return expr(f"{ACTION} = '{DELETE}'")


def compare_rows(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of both snapshots with ``in_before`` and ``in_after`` flags."""
    quoted_columns = [quoted(name) for name in columns]
    tagged = before.selectExpr(*quoted_columns, "false AS is_after").union(
        after.selectExpr(*quoted_columns, "true")
    )
    flags = alias_columns(in_before="NOT min(is_after)", in_after="max(is_after)")
    return tagged.groupBy(*columns).agg(*flags)


def diff_snapshots(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the inserts and deletes that turn ``before`` into ``after``, ignoring duplicates."""
    action = when(col("in_after"), INSERT).otherwise(DELETE)
    compared = compare_rows(before, after, columns)
    return compared.filter("in_before != in_after").select(
        action.alias(ACTION), *columns
    )


def diff_multisets(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the inserts and deletes that turn ``before`` into ``after``, counting duplicates."""
    deletes = before.select(lit(DELETE).alias(ACTION), *columns)
    return cancel_offsetting_changes(
        deletes.union(after.select(lit(INSERT), *columns)), columns
    )


def cancel_offsetting_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove insert/delete pairs that match on ``columns`` and return the remaining changes."""
    net_count = F.sum(when(is_insert(), 1).otherwise(-1)).alias("surplus")
    net_changes = changes.groupBy(*columns).agg(net_count)
    action = when(col("surplus") > 0, INSERT).otherwise(DELETE)
    return repeat_rows(net_changes, F.abs("surplus")).select(
        action.alias(ACTION), *columns
    )


def filter_effective_changes(
    changes: DataFrame, table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate earlier ``changes`` and keep those still reflected in ``table``.

    An insert is kept if its row is present, and a delete if its row is absent.
    """
    flags = alias_columns(
        present=f"max({ACTION} IS NULL)",
        inserted=f"max({ACTION} = '{INSERT}')",
        deleted=f"max({ACTION} = '{DELETE}')",
    )
    return (
        union_all([changes, table.select(*columns)])
        .groupBy(*columns)
        .agg(*flags)
        .filter("if(present, inserted, deleted)")
        .select(when(col("present"), INSERT).otherwise(DELETE).alias(ACTION), *columns)
    )


def summarize_changed_keys(
    compared: DataFrame, key: str, *measures: Column
) -> DataFrame:
    """Aggregate :func:`compare_rows` output to one row per non-null ``key`` whose rows changed.

    Returns the counts ``old_rows``, ``new_rows``, ``rows_removed`` and ``rows_added``, plus any
    additional aggregates in ``measures``.
    """
    counts = alias_columns(
        old_rows="count_if(in_before)",
        new_rows="count_if(in_after)",
        rows_removed="count_if(NOT in_after)",
        rows_added="count_if(NOT in_before)",
    )
    per_key = compared.filter(col(key).isNotNull()).groupBy(key).agg(*counts, *measures)
    return per_key.filter("rows_removed + rows_added > 0")


def classify_change(added_label: str, removed_label: str, changed_label: str) -> Column:
    """Label each key from :func:`summarize_changed_keys` as added, removed or changed."""
    return (
        when(col("old_rows") == 0, added_label)
        .when(col("new_rows") == 0, removed_label)
        .otherwise(changed_label)
    )


def compute_net_changes(
    before: DataFrame, after: DataFrame, columns: Sequence[str], key: str, measure: str
) -> DataFrame:
    """Return one insert, update or delete per changed ``key`` with old and new ``measure`` sums."""
    amount = col(measure).cast("bigint")
    old_column = f"old_{measure}"
    new_column = f"new_{measure}"
    changed_keys = summarize_changed_keys(
        compare_rows(before, after, columns),
        key,
        F.sum(when(col("in_before"), amount)).alias(old_column),
        F.sum(when(col("in_after"), amount)).alias(new_column),
    )
    action = classify_change(INSERT, DELETE, UPDATE).alias("net_action")
    return changed_keys.select(
        key, action, "rows_removed", "rows_added", old_column, new_column
    )


def diff_columns(
    before: DataFrame, after: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return one row per added, removed or changed ``key``, with a column-level diff if changed.

    A column is listed in ``changed_columns`` if its set of values for the key differs between the
    snapshots. Only the rows of changed keys are unpivoted.
    """
    cells = expr(
        f"array({comma_separated(f'string({quoted(name)})' for name in columns)}) AS cells"
    )
    old_rows, new_rows = (
        df.filter(col(key).isNotNull()).select(key, cells) for df in (before, after)
    )
    compared = compare_rows(old_rows, new_rows, [key, "cells"])
    changed_keys = summarize_changed_keys(compared, key).withColumn(
        "change_kind", classify_change("added", "removed", "changed")
    )
    is_update = col("change_kind") == "changed"
    changed_positions = (
        join_lookup(
            compared,
            changed_keys.filter(is_update).select(key),
            [key],
            "semi",
            like=after,
        )
        .select("*", posexplode_outer("cells").alias("position", "value"))
        .groupBy(key, "position", "value")
        .agg((F.max("in_before") != F.max("in_after")).alias("one_sided"))
        .filter("one_sided")
        .groupBy(key)
        .agg(collect_set("position").alias("positions"))
    )
    all_names = f"array({comma_separated(map(literal, columns))})"
    changed_names = expr(
        f"filter({all_names}, (name, n) -> array_contains(positions, n))"
    )
    return changed_keys.join(changed_positions, key, "left").select(
        key,
        "change_kind",
        "old_rows",
        "new_rows",
        when(is_update, array_join(changed_names, ",")).alias("changed_columns"),
    )


def aggregate_sales_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``sale_rows`` and ``total_quantity``, grouped by ``keys``."""
    return sales.groupBy(*keys).agg(
        count("*").alias("sale_rows"), total("quantity").alias("total_quantity")
    )


def update_totals(
    totals: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Incrementally update :func:`aggregate_sales_totals` output without reading unchanged sales.

    Each group also reports ``rows_added``, ``rows_removed`` and ``quantity_delta``. A group whose
    rows were all deleted is returned with totals of 0.
    """
    sign = when(is_insert(), 1).otherwise(-1)
    deltas = changes.select(
        *keys, sign.alias("sign"), (sign * col("quantity")).alias("delta")
    )
    return (
        union_all([totals, deltas])
        .groupBy(*keys)
        .agg(
            count_if(col("sign") > 0).alias("rows_added"),
            count_if(col("sign") < 0).alias("rows_removed"),
            total("delta").alias("quantity_delta"),
            (total("sale_rows") + total("sign")).alias("sale_rows"),
            (total("total_quantity") + total("delta")).alias("total_quantity"),
        )
    )
