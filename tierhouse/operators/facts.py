"""Map between the business ids of sales and the surrogate keys of their dimensions.

Dimensions grow with the business, so none is assumed to fit in memory. All joins go through
:func:`~tierhouse.operators.skew.join_lookups`, which handles skewed keys and documents ``like``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from tierhouse.functions.logic import all_of
from tierhouse.functions.sql import quoted
from tierhouse.functions.validity import is_current
from tierhouse.operators.frames import is_broadcastable
from tierhouse.operators.skew import Lookup, join_lookups, join_lookup
from tierhouse.schemas import SURROGATE_KEY, Dimension

Dimensions = Mapping[Dimension, DataFrame]


def resolve_keys(
    sales: DataFrame,
    dimensions: Dimensions,
    like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Add surrogate keys by inner-joining sales to the current dimension rows on business id.

    A sale is dropped if one of its ids has no current row, and fans out if one has several.
    Broadcastable dimensions are joined first, so the sales they filter out are never shuffled.
    """
    lookups = []
    for dim, dim_df in dimensions.items():
        current_rows = _select_dimension_columns(
            dim, dim_df.filter(is_current()), [dim.id]
        )
        lookups.append(
            Lookup(current_rows, [dim.id], "inner", null_safe, fans_out=True)
        )
    lookups.sort(key=lambda lookup: not is_broadcastable(lookup.table))
    foreign_keys = [dim.foreign_key for dim in dimensions]
    return join_lookups(sales, lookups, like).select(
        *map(quoted, sales.columns), *foreign_keys
    )


def resolve_best_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add one surrogate key per dimension, preferring current rows and then the highest key.

    Each sale is returned once. A null id matches only rows whose business columns are all null.
    The key is null if there is no match.
    """
    best_key = F.max(struct(is_current(), SURROGATE_KEY))[SURROGATE_KEY]
    lookups = []
    for dim, dim_df in dimensions.items():
        is_candidate = col(dim.id).isNotNull() | all_of(map(isnull, dim.feed.columns))
        keys = (
            dim_df.filter(is_candidate)
            .groupBy(dim.id)
            .agg(best_key.alias(dim.foreign_key))
        )
        lookups.append(Lookup(keys, [dim.id], null_safe=True))
    return join_lookups(sales, lookups)


def resolve_latest_keys(
    sales: DataFrame,
    dimensions: Dimensions,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the highest current surrogate key for each id, returning each sale at most once.

    With the default left join, the key is null if the id has no current row.
    """
    lookups = [
        Lookup(_latest_keys(dim, dim_df), [dim.id], how)
        for dim, dim_df in dimensions.items()
    ]
    return join_lookups(sales, lookups, like)


def find_unresolved_sales(
    sales: DataFrame, dimensions: Dimensions, like: DataFrame | None = None
) -> DataFrame:
    """Return the sales that :func:`resolve_keys` drops, with a ``<role>_status`` per dimension.

    A status is ``current``, ``closed`` (the id has only non-current rows), ``unknown`` or ``null``.
    """
    id_status = when(F.max(is_current()), "current").otherwise("closed")
    lookups, statuses = [], {}
    for dim, dim_df in dimensions.items():
        name = f"{dim.role}_status"
        lookups.append(
            Lookup(dim_df.groupBy(dim.id).agg(id_status.alias(name)), [dim.id])
        )
        statuses[name] = expr(
            f"coalesce({name}, if({dim.id} IS NULL, 'null', 'unknown'))"
        )
    sales_with_status = join_lookups(sales, lookups, like).withColumns(statuses)
    return sales_with_status.filter(
        " OR ".join(f"{name} != 'current'" for name in statuses)
    )


def with_dimension_attributes(
    facts: DataFrame,
    dimensions: Dimensions,
    columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Enrich facts with ``columns`` from the referenced dimension rows, or nulls if unmatched.

    Only the dimensions that contain a requested column are joined.
    """
    lookups = [
        Lookup(_select_dimension_columns(dim, dim_df, attributes), [dim.foreign_key])
        for dim, dim_df in dimensions.items()
        if (attributes := [name for name in columns if name in dim.feed.columns])
    ]
    return join_lookups(facts, lookups, like)


def fill_missing_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Backfill null foreign keys from late-arriving dimension rows.

    ``facts`` must still contain the business ids.
    """
    stored_key_names = {
        dim.foreign_key: f"stored_{dim.foreign_key}" for dim in dimensions
    }
    resolved = resolve_latest_keys(
        facts.withColumnsRenamed(stored_key_names), dimensions
    )
    backfilled = resolved.withColumns(
        {key: coalesce(old, key) for key, old in stored_key_names.items()}
    )
    return backfilled.select(*facts.columns)


def rekey_stale_facts(
    facts: DataFrame, dimensions: Dimensions, like: DataFrame | None = None
) -> DataFrame:
    """Rekey current facts from superseded dimension rows to the latest current row of the same id.

    ``keys_replaced`` counts the keys that changed in each fact.
    """
    new_key_names = {dim.foreign_key: f"new_{dim.foreign_key}" for dim in dimensions}
    lookups = []
    for dim, dim_df in dimensions.items():
        superseded = _select_dimension_columns(
            dim, dim_df.filter(~is_current()), [dim.id]
        )
        latest = _latest_keys(dim, dim_df).withColumnsRenamed(new_key_names)
        key_mapping = join_lookup(superseded, latest, [dim.id], "inner").drop(dim.id)
        lookups.append(Lookup(key_mapping, [dim.foreign_key]))
    new_keys = {old: when(is_current(), col(new)) for old, new in new_key_names.items()}
    updated_keys = {old: coalesce(new, old) for old, new in new_keys.items()}
    replaced_count = sum(new.isNotNull().cast("int") for new in new_keys.values())
    rekeyed = join_lookups(facts, lookups, like).withColumns(
        {**updated_keys, "keys_replaced": replaced_count}
    )
    return rekeyed.drop(*new_key_names.values())


def follow_moves(facts: DataFrame, moves: Dimensions) -> DataFrame:
    """Remap foreign keys using the (old key, new key) pairs in ``moves``.

    Adds a ``moved`` flag that is true if any of the fact's keys was remapped.
    """
    new_key_names = {dim.foreign_key: f"new_{dim.foreign_key}" for dim in moves}
    lookups = [
        Lookup(
            key_mapping.toDF(dim.foreign_key, new_key_names[dim.foreign_key]),
            [dim.foreign_key],
        )
        for dim, key_mapping in moves.items()
    ]
    updated_keys = {old: coalesce(new, old) for old, new in new_key_names.items()}
    moved_flag = {"moved": coalesce(*new_key_names.values()).isNotNull()}
    return (
        join_lookups(facts, lookups)
        .withColumns(updated_keys | moved_flag)
        .drop(*new_key_names.values())
    )


def _select_dimension_columns(
    dim: Dimension, dim_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return dim_df.selectExpr(f"{SURROGATE_KEY} AS {dim.foreign_key}", *columns)


def _latest_keys(dim: Dimension, dim_df: DataFrame) -> DataFrame:
    latest_key = F.max(SURROGATE_KEY).alias(dim.foreign_key)
    return dim_df.filter(is_current()).groupBy(dim.id).agg(latest_key)
