"""SCD Type 2 history: any change to a row closes its version and opens a new one.

Closed versions are immutable, so a job only has to read and rewrite the current ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    least,
    lit,
    nullif,
    struct,
    when,
)

from tierhouse.functions.clock import OPEN_END, timestamp_ntz_literal
from tierhouse.functions.logic import is_true
from tierhouse.functions.validity import (
    is_current,
    update_validity_columns,
    validity_columns,
)
from tierhouse.operators.changes import is_delete
from tierhouse.operators.frames import union_all
from tierhouse.operators.merge import CLOSED, KEPT, OUTCOME
from tierhouse.operators.skew import join_lookup
from tierhouse.schemas import ACTION, DELETE, INSERT, SURROGATE_KEY

RETAINED_KEY = "spared_key"


def compute_version_changes(
    history: DataFrame,
    extract_df: DataFrame,
    columns: Sequence[str],
    close_copies: bool = False,
) -> DataFrame:
    """Compute the inserts and deletes that sync the current ``history`` rows with a full extract.

    Rows are compared on ``columns`` with null-safe equality. With ``close_copies``, duplicate
    current rows also get a delete, whose ``spared_key`` retains the highest surrogate key.
    """
    current_df = history.filter(is_current()).select(*columns, SURROGATE_KEY)
    comparison_df = (
        union_all([current_df, extract_df.select(*columns)])
        .groupBy(*columns)
        .agg(
            count(SURROGATE_KEY).alias("stored"),
            F.max(SURROGATE_KEY).alias("greatest_key"),
            F.max(isnull(SURROGATE_KEY)).alias("wanted"),
        )
    )
    stored_count = col("stored")
    in_extract = col("wanted")
    needs_dedup = (stored_count > 1) & lit(close_copies)
    return comparison_df.filter((stored_count == 0) | ~in_extract | needs_dedup).select(
        when(stored_count == 0, INSERT).otherwise(DELETE).alias(ACTION),
        *columns,
        when(in_extract, col("greatest_key")).alias(RETAINED_KEY),
    )


def find_superseded_rows(
    history: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the current rows that match a delete on ``columns``, excluding any retained key."""
    retained_key = (
        F.max(RETAINED_KEY)
        if RETAINED_KEY in changes.columns
        else lit(None).cast("bigint")
    )
    deletes_df = (
        changes.filter(is_delete())
        .groupBy(*columns)
        .agg(retained_key.alias(RETAINED_KEY))
    )
    matched_df = join_lookup(
        history.filter(is_current()), deletes_df, columns, "inner", null_safe=True
    )
    return matched_df.filter(~col(SURROGATE_KEY).eqNullSafe(col(RETAINED_KEY))).drop(
        RETAINED_KEY
    )


def close_versions(history: DataFrame, closing: DataFrame, now: Column) -> DataFrame:
    """Close rows whose surrogate key is in ``closing``; return all rows with their ``outcome``."""
    keys_df = closing.select(SURROGATE_KEY, lit(CLOSED).alias(OUTCOME)).distinct()
    should_close = col(OUTCOME).isNotNull()
    updated_df = history.join(keys_df, SURROGATE_KEY, "left").withColumns(
        update_validity_columns(now, should_close)
    )
    return updated_df.fillna({OUTCOME: KEPT})


def stitch_versions(
    latest_df: DataFrame,
    next_period_df: DataFrame,
    columns: Sequence[str],
    cutover: Column,
) -> DataFrame:
    """Merge the versions of the period starting at ``cutover`` with the preceding versions.

    ``columns`` lists an id followed by its attributes. ``latest_df`` holds each id's latest version
    and its ``version_no``. An open version is extended if the next period starts with the same
    attributes, and otherwise ends at ``cutover``. Returns these and the new versions, numbered
    consecutively, with an ``is_latest`` flag. An id has at most one version per load day, so window
    partitions stay small.
    """
    id_col = columns[0]
    window = Window.partitionBy(id_col).orderBy("start_time")
    values = struct(*columns)
    extends_previous = is_true(
        (lag("end_time").over(window) == col("start_time"))
        & (lag(values).over(window) == values)
    )
    version_increment = coalesce("version_no", when(extends_previous, 0).otherwise(1))
    versions_df = (
        union_all(
            [
                latest_df.withColumn("end_time", least("end_time", cutover)),
                next_period_df,
            ]
        )
        .withColumn("step", version_increment)
        .withColumn("version_no", F.sum("step").over(window).cast("int"))
        .groupBy(id_col, "version_no", *columns[1:])
        .agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
        )
    )
    is_latest = col("version_no") == F.max("version_no").over(
        Window.partitionBy(id_col)
    )
    validity_cols = validity_columns(
        col("start_time"), nullif(col("end_time"), timestamp_ntz_literal(OPEN_END))
    )
    return versions_df.withColumns({**validity_cols, "is_latest": is_latest})
