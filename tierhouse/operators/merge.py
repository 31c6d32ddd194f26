"""Merge a change set into a history table by closing, reopening and inserting versions.

Changes are aggregated per key before the join, so history rows never fan out. Only
:func:`match_changes` scans the full history, and only its key columns. :func:`update_matched` then
needs just the affected ranges, and :func:`find_unmatched_inserts` just the matched rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from tierhouse.functions.logic import all_not_null
from tierhouse.functions.validity import (
    is_closed,
    current_validity_columns,
    update_validity_columns,
)
from tierhouse.operators.changes import is_delete, is_insert
from tierhouse.operators.frames import with_hash_join_hint
from tierhouse.operators.keys import with_surrogate_keys
from tierhouse.operators.skew import join_lookup
from tierhouse.schemas import MergeCondition

OUTCOME = "outcome"
KEPT = "kept"
CLOSED = "closed"
REOPENED = "reopened"
INSERTED = "inserted"


def match_changes(
    history: DataFrame, changes: DataFrame, match: MergeCondition
) -> DataFrame:
    """Add the counts of ``deletes`` and ``inserts`` that would update each history row.

    Every matching delete updates a row; a matching insert does so only if the row is closed. Both
    counts are null if no change matches the row.
    """
    change_counts = changes.groupBy(*match.keys).agg(
        count_if(is_delete()).alias("deletes"), count_if(is_insert()).alias("inserts")
    )
    matchable = all_not_null(match.required)
    count_columns = {
        "deletes": when(matchable, col("deletes")),
        "inserts": when(matchable, col("inserts") * is_closed().cast("int")),
    }
    matched = join_lookup(
        history,
        with_hash_join_hint(change_counts),
        match.keys,
        null_safe=match.null_safe,
    )
    return matched.withColumns(count_columns)


def is_conflict() -> Column:
    """Check whether multiple changes would update the same row, which fails a SQL ``MERGE``."""
    return expr("deletes + inserts > 1")


def update_matched(
    history: DataFrame, changes: DataFrame, match: MergeCondition, now: Column
) -> DataFrame:
    """Return all existing rows after the merge, with ``outcome`` and :func:`match_changes` counts.

    A row matched by any delete is closed at ``now``, even if it was already closed. Otherwise, a
    closed row matched by an insert is reopened. Stored attributes never change.
    """
    should_close = expr("deletes > 0")
    should_reopen = expr("inserts > 0")
    outcome = when(should_close, CLOSED).when(should_reopen, REOPENED).otherwise(KEPT)
    matched = match_changes(history, changes, match)
    return matched.withColumns(
        {**update_validity_columns(now, should_close, should_reopen), OUTCOME: outcome}
    )


def find_unmatched_inserts(
    changes: DataFrame, updated: DataFrame, match: MergeCondition
) -> DataFrame:
    """Return the inserts that match no existing row, given the result of :func:`match_changes`."""
    matched_keys = with_hash_join_hint(
        updated.filter("deletes IS NOT NULL").select(*match.keys).distinct()
    )
    return join_lookup(
        changes.filter(is_insert()), matched_keys, match.keys, "anti", match.null_safe
    )


def build_current_versions(df: DataFrame, start: Column, last_key: int) -> DataFrame:
    """Build newly inserted current versions from ``df``, with surrogate keys above ``last_key``."""
    return with_surrogate_keys(df, last_key).withColumns(
        {**current_validity_columns(start), OUTCOME: lit(INSERTED)}
    )
