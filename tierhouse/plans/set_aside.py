"""Idempotent appends of flagged rows to a table shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tierhouse.functions.logic import all_of
from tierhouse.schemas import Table
from tierhouse.sources.warehouse import Update, Warehouse

ADDED = "added"


def append_missing_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append rows whose key is not already in ``table``, and return all input rows.

    ``df`` must be unique on ``key_columns``.
    """
    existing_df = (
        warehouse.read(table)
        .select(*key_columns, lit("known").alias("standing"))
        .distinct()
    )
    join_condition = all_of(
        df[name].eqNullSafe(existing_df[name]) for name in key_columns
    )
    joined_df = df.join(existing_df, join_condition, "left").select(df["*"], "standing")
    batch = warehouse.write(table, joined_df, label=coalesce("standing", lit(ADDED)))
    warehouse.commit(Update(append={table: batch.labelled(ADDED)}))
    return batch.read().drop("standing")
