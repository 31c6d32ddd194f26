"""Process many load days in a single pass.

Replaying a daily job reads and rewrites its table once per day. However, a row's outcome depends
only on the days on which it, and its parents, were delivered. Staging is therefore shuffled once
into a bitset of days per row, and the daily rules are applied to each row's bitset. As a string, a
bitset has one digit per load day: ``0110`` means the row was delivered on the second and third.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    position,
)

from tierhouse.functions.clock import at_hour, date_array
from tierhouse.functions.day_sets import DayBitsets
from tierhouse.functions.logic import all_not_null, alias_columns, total
from tierhouse.functions.sql import comma_separated, literal
from tierhouse.functions.validity import validity_columns
from tierhouse.operators.frames import union_with_source, union_all
from tierhouse.operators.keys import with_dense_keys
from tierhouse.operators.loads import Loads
from tierhouse.operators.skew import Lookup, join_lookups, join_lookup
from tierhouse.schemas import ACTION, DELETE, INSERT, LOADED_AT, VALIDITY
from tierhouse.session import materialize


def collect_load_days(loads: Loads) -> DataFrame:
    """Return each distinct business row with a bitset of its load ``days`` and last load time."""
    bitsets = DayBitsets(len(loads.days))
    return (
        loads.rows.withColumn("day", loads.day_number())
        .groupBy(*loads.feed.columns)
        .agg(
            *alias_columns(
                days=bitsets.collect(bitsets.only("day")), loaded_at=f"max({LOADED_AT})"
            )
        )
    )


def find_delivery_intervals(loads: Loads) -> DataFrame:
    """Return one row per business row and interval of consecutive load days that delivered it.

    ``first`` is the index of the interval's first day and ``gone`` is its exclusive end index.
    """
    bitsets = DayBitsets(len(loads.days))
    return (
        collect_load_days(loads)
        .withColumn("days", expr(f"'0' || {bitsets.as_text('days')} || '0'"))
        .withColumn("first", expr(bitsets.each_day()))
        .filter("substr(days, first + 1, 2) = '01'")
        .select(
            *loads.feed.columns,
            "first",
            *alias_columns(gone="locate('0', days, first + 2) - 2"),
        )
    )


def known_ids(
    loads: Loads, days: Sequence[date], output_col: str = "known"
) -> DataFrame:
    """Return each id, including null, with a bitset of the ``days`` whose latest load has it."""
    bitsets = DayBitsets(len(days))
    effective_loads = [loads.number_in_force(day) for day in days]
    day_masks = [
        bitsets.of(
            i
            for i, effective_idx in enumerate(effective_loads)
            if effective_idx == load_idx
        )
        for load_idx in range(len(loads.days) or 1)
    ]
    return (
        loads.rows.withColumn(
            "term", expr(f"array({comma_separated(day_masks)})")[loads.day_number()]
        )
        .groupBy(loads.feed.id)
        .agg(expr(bitsets.collect("term")).alias(output_col))
    )


def build_change_log(loads: Loads) -> DataFrame:
    """Return the inserts and deletes for each ``load_day``, relative to the previous load day."""
    events_expr = f"stack(2, first, '{INSERT}', gone, '{DELETE}') AS (day, {ACTION})"
    return (
        find_delivery_intervals(loads)
        .selectExpr("*", events_expr)
        .filter(f"day < {len(loads.days)}")
        .select(loads.day_at(col("day")).alias("load_day"), ACTION, *loads.feed.columns)
    )


def rebuild_versions(loads: Loads, hour: int) -> DataFrame:
    """Build one version per delivery interval, with validity starting and ending at ``hour``."""
    start, end = (
        at_hour(loads.day_at(col(day_col)), hour) for day_col in ("first", "gone")
    )
    return (
        find_delivery_intervals(loads)
        .withColumns(validity_columns(start, end))
        .drop("first", "gone")
    )


def replay_merges(
    loads: Loads, merge_keys: Sequence[str], hour: int, key_offset: int = 0
) -> DataFrame:
    """Replay one close/reopen/insert merge per load day, starting from an empty table.

    Rows are inserted only on a merge key's first day, since all later changes match them; they are
    closed and reopened together. A row with a null merge key never matches, so each of its delivery
    intervals inserts a row that stays open. Surrogate keys start after ``key_offset`` and are
    assigned without gaps, in insertion order.
    """
    columns = loads.feed.columns
    bitsets = DayBitsets(len(loads.days))
    intervals_df = materialize(find_delivery_intervals(loads), "delivery-spells")
    change_aggs = alias_columns(
        added="min(first)",
        inserts=bitsets.as_text(bitsets.collect(bitsets.only("first"))),
        deletes=bitsets.as_text(bitsets.collect(bitsets.only("gone"))),
    )
    state_expr = f"""
        aggregate(
            sequence(added, {bitsets.count}),
            named_struct('opened', added, 'closed', int(NULL)),
            (state, day) -> CASE
                WHEN substr(deletes, day + 1, 1) = '1'
                    THEN named_struct('opened', state.opened, 'closed', day)
                WHEN substr(inserts, day + 1, 1) = '1' AND state.closed IS NOT NULL
                    THEN named_struct('opened', day, 'closed', int(NULL))
                ELSE state
            END)"""
    state_df = (
        intervals_df.groupBy(*merge_keys)
        .agg(*change_aggs)
        .select(*merge_keys, "added", *alias_columns(state=state_expr))
    )
    start = at_hour(loads.day_at(coalesce("state.opened", "first")), hour)
    merged_df = (
        join_lookup(intervals_df, state_df, merge_keys)
        .filter("first = coalesce(added, first)")
        .withColumns(
            validity_columns(start, at_hour(loads.day_at(col("state.closed")), hour))
        )
        .select("first", *columns, *VALIDITY.names)
    )
    return with_dense_keys(merged_df, ["first", *columns], key_offset).drop("first")


def replay_refreshes(loads: Loads, parent_loads: Loads) -> DataFrame:
    """Trace each business row through one legacy bronze refresh per load day, from an empty table.

    Each refresh inserts the day's rows that are not already in bronze (ignoring load time), deletes
    all earlier rows, and deletes orphans that are ``NOT IN`` the latest load of ``parent_loads``.
    Returns each row with its last load time, a ``complete`` flag (no nulls), and bit strings of the
    days on which it was ``delivered`` and the days after which it was ``present``.
    """
    columns = loads.feed.columns
    join_key = parent_loads.feed.id
    bitsets = DayBitsets(len(loads.days))
    null_id_days = Loads.of(
        parent_loads.feed, parent_loads.rows.filter(isnull(join_key))
    ).days
    null_id_loads = {parent_loads.days.index(day) for day in null_id_days}
    effective_loads = list(enumerate(map(parent_loads.number_in_force, loads.days)))
    has_parents_mask = bitsets.of(i for i, load_idx in effective_loads if load_idx >= 0)
    skip_check_mask = bitsets.of(
        i for i, load_idx in effective_loads if load_idx in null_id_loads
    )
    non_orphan_mask = bitsets.union(
        f"if({join_key} IS NULL, {has_parents_mask}, known)", skip_check_mask
    )
    eligible_days = bitsets.as_text(bitsets.intersection("days", non_orphan_mask))
    trace_cols = alias_columns(
        delivered=bitsets.as_text("days"),
        # For a row without nulls, the previous day's copy prevents the insert and is then deleted.
        present=f"if(complete, replace({eligible_days}, '11', '10'), {eligible_days})",
    )
    return (
        join_lookup(
            collect_load_days(loads),
            known_ids(parent_loads, loads.days),
            [join_key],
            like=loads.rows,
        )
        .withColumn("complete", all_not_null(columns))
        .select(*columns, LOADED_AT, "complete", *trace_cols)
    )


def compute_daily_churn(traces_df: DataFrame, loads: Loads) -> DataFrame:
    """Count inserted, deleted and remaining rows per load day from :func:`replay_refreshes`."""
    daily_flags = alias_columns(
        arrives="substr(delivered, day + 1, 1) = '1'",
        was_there="substr('0' || present, day + 1, 1) = '1'",
        stays="substr(present, day + 1, 1) = '1'",
    )
    inserted = total("if(arrives AND NOT (complete AND was_there), count, 0)")
    rows_before = total("if(was_there, count, 0)")
    rows_after = total("if(stays, count, 0)")
    return (
        traces_df.groupBy("complete", "delivered", "present")
        .count()
        .withColumn("day", expr(DayBitsets(len(loads.days)).each_day()))
        .select("*", *daily_flags)
        .groupBy(loads.day_at(col("day")).alias("load_day"))
        .agg(
            inserted.alias("inserted"),
            (rows_before + inserted - rows_after).alias("deleted"),
            rows_after.alias("rows_after"),
        )
    )


def count_delivery_gaps(loads: Loads) -> DataFrame:
    """Per load day, its distinct rows and those it lacks although earlier and later days have them.

    Rows rarely leave and come back, so many ``dropped_rows`` mark an extract that was cut short.
    """
    bitsets = DayBitsets(len(loads.days))
    day_bit = "substr(days, day + 1, 1)"
    return (
        collect_load_days(loads)
        .groupBy(*alias_columns(days=bitsets.as_text("days")))
        .count()
        .withColumn("day", expr(bitsets.each_day()))
        .filter(
            "day + 1 BETWEEN locate('1', days) AND length(trim(TRAILING '0' FROM days))"
        )
        .groupBy(loads.day_at(col("day")).alias("load_day"))
        .agg(
            total(f"if({day_bit} = '1', count, 0)").alias("delivered_rows"),
            total(f"if({day_bit} = '0', count, 0)").alias("dropped_rows"),
        )
    )


def count_orphans_by_day(loads: Loads, parent_loads: Sequence[Loads]) -> DataFrame:
    """Per load day and parent feed, the distinct rows whose parent id was null or not delivered.

    Rows are counted per id before they meet the parents, so a hot id is a single row by then. That
    row has a counter for each day, and is taken apart into days only after its last shuffle.
    """
    bitsets = DayBitsets(len(loads.days))
    stack_args = comma_separated(
        f"{literal(parent.feed.name)}, {parent.feed.id}" for parent in parent_loads
    )
    foreign_keys_df = collect_load_days(loads).selectExpr(
        f"stack({len(parent_loads)}, {stack_args}) AS (dim_name, id)", "days"
    )
    ids_by_parent = {
        p.feed.name: known_ids(p, loads.days).toDF("id", "known_on")
        for p in parent_loads
    }
    daily_counts = comma_separated(
        f"count_if({bitsets.has('days', day)})" for day in range(bitsets.count)
    )
    daily_aggs = alias_columns(
        counters=f"CAST(array({daily_counts}) AS ARRAY<BIGINT>)",
        known_on=bitsets.as_text(bitsets.collect("known_on")),
    )
    id_counts_df = (
        union_all([foreign_keys_df, union_with_source("dim_name", ids_by_parent)])
        .groupBy("dim_name", "id")
        .agg(*daily_aggs)
        .selectExpr("*", "posexplode(counters) AS (day, rows)")
        .withColumn("known", expr("substr(known_on, day + 1, 1) <=> '1'"))
        .filter("rows > 0 OR known")
    )
    return id_counts_df.groupBy(
        loads.day_at(col("day")).alias("load_day"), "dim_name"
    ).agg(
        *alias_columns(
            sale_rows="sum(rows)",
            null_rows="sum(if(id IS NULL, rows, 0))",
            orphan_rows="sum(if(id IS NULL OR known, 0, rows))",
            orphan_ids="count_if(id IS NOT NULL AND NOT known)",
            null_id_known="max(id IS NULL AND known)",
        )
    )


def find_early_arriving_rows(loads: Loads, parent_loads: Sequence[Loads]) -> DataFrame:
    """Return rows that arrived while a parent was missing, with their earliest release day.

    Rows are retried on every load day of any of the tables. ``released_day`` is the first retry,
    from ``first_day`` on, when all parents exist at once; it is null while the row is pending.
    """
    columns = loads.feed.columns
    run_days = sorted(
        {day for feed_loads in (loads, *parent_loads) for day in feed_loads.days}
    )
    bitsets = DayBitsets(len(run_days))
    calendar = date_array(run_days)
    parents_by_col = {f"{parent.feed.name}_known": parent for parent in parent_loads}
    lookups = [
        Lookup(known_ids(p, run_days, name), [p.feed.id])
        for name, p in parents_by_col.items()
    ]
    arrivals_df = loads.rows.groupBy(*columns).agg(
        F.min(LOADED_AT).cast("date").alias("first_day")
    )
    ready_days = expr(bitsets.as_text(bitsets.intersection(*parents_by_col)))
    first_day_pos = array_position(calendar, col("first_day")).cast("int")
    released_day = get(calendar, position(lit("1"), ready_days, first_day_pos) - 1)
    return (
        join_lookups(arrivals_df, lookups, like=loads.rows)
        .select(*columns, "first_day", released_day.alias("released_day"))
        .filter("released_day IS DISTINCT FROM first_day")
    )
