"""Data quality checks. Parquet enforces no constraints, so each check returns the violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    struct,
    translate,
    when,
)

from tierhouse.functions.clock import load_day
from tierhouse.functions.logic import (
    all_of,
    all_not_null,
    alias_columns,
    names_where,
    total,
)
from tierhouse.functions.sql import comma_separated, literal, quoted
from tierhouse.functions.validity import is_closed, is_current, is_open_ended
from tierhouse.operators.changes import (
    summarize_changed_keys,
    compare_rows,
    classify_change,
)
from tierhouse.operators.facts import Dimensions
from tierhouse.operators.frames import union_with_source, union_all
from tierhouse.operators.intervals import find_overlapping_versions
from tierhouse.operators.skew import Lookup, join_lookups, join_lookup
from tierhouse.schemas import LOADED_AT, SALES, SURROGATE_KEY, Feed
from tierhouse.session import materialize


def find_primary_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the primary key values that are duplicated or contain a null.

    ``row_count`` and ``distinct_rows`` count each key's total and distinct rows. A duplicated key
    with one distinct row has only exact duplicates.
    """
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter((col("row_count") > 1) | ~all_not_null(key_columns))
    )


def find_foreign_key_violations(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per fact and non-null foreign key that has no matching dimension row."""
    lookups, violations = [], []
    for dim, dim_df in dimensions.items():
        foreign_key = col(dim.foreign_key)
        found_column = f"{dim.role}_found"
        parent_keys = dim_df.select(
            col(SURROGATE_KEY).alias(dim.foreign_key), lit(True).alias(found_column)
        )
        lookups.append(Lookup(parent_keys, [dim.foreign_key]))
        missing_key = when(isnull(found_column), foreign_key)
        violations.append(
            struct(lit(dim.name).alias("dim_name"), missing_key.alias("missing_key"))
        )
    checked = join_lookups(facts, lookups).select(
        *facts.columns, inline(array(*violations))
    )
    return checked.filter(col("missing_key").isNotNull())


def find_temporal_violations(
    facts: DataFrame, dimensions: Dimensions, date_column: str
) -> DataFrame:
    """Find references to dimension versions that were not valid at any time on the fact's date.

    Returns one row per fact and violating foreign key, adding ``dim_name``, ``version_key`` and
    ``problem`` (``not_yet_valid`` or ``no_longer_valid``).
    """
    lookups, stack_args = [], []
    for dim, dim_df in dimensions.items():
        interval_column = f"{dim.role}_valid"
        day_start = f"CAST({quoted(date_column)} AS TIMESTAMP_NTZ)"
        intervals = dim_df.select(SURROGATE_KEY, struct("start_time", "end_time"))
        lookups.append(
            Lookup(intervals.toDF(dim.foreign_key, interval_column), [dim.foreign_key])
        )
        problem = f"""
            CASE
                WHEN date({interval_column}.start_time) > {quoted(date_column)} THEN 'not_yet_valid'
                WHEN {interval_column}.end_time <= {day_start} THEN 'no_longer_valid'
            END"""
        stack_args += [literal(dim.name), dim.foreign_key, problem]
    stack_expr = f"stack({len(lookups)}, {comma_separated(stack_args)}) AS (dim_name, version_key, problem)"
    checked = join_lookups(facts, lookups).selectExpr(
        *map(quoted, facts.columns), stack_expr
    )
    return checked.filter("problem IS NOT NULL")


def find_near_match_ids(df: DataFrame, parents: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find orphan ids in ``df`` that match a parent id when case and whitespace are ignored.

    Returns ``dim_name``, ``orphan_id``, its ``sale_rows``, the lowest match as ``suggested_id`` and
    the number of ``candidates``. Joining on the normalized id avoids pairwise comparisons.
    """
    stack_args = comma_separated(f"{literal(feed.name)}, {feed.id}" for feed in parents)
    referenced_ids = df.selectExpr(
        f"stack({len(parents)}, {stack_args}) AS (dim_name, id)", "true AS is_use"
    )
    known_ids = {
        feed.name: parent_df.select(feed.id).toDF("id")
        for feed, parent_df in parents.items()
    }
    ids = materialize(
        union_all([referenced_ids, union_with_source("dim_name", known_ids)])
        .groupBy("dim_name", "id")
        .agg(*alias_columns(sale_rows="count(is_use)", known="max(is_use IS NULL)"))
        .withColumn("folded", lower(translate("id", " \t\r", ""))),
        "distinct-ids",
    )
    join_keys = ["dim_name", "folded"]
    candidate_aggs = alias_columns(suggested_id="min(id)", candidates="count(*)")
    suggestions = ids.filter("known").groupBy(*join_keys).agg(*candidate_aggs)
    orphans = ids.filter("NOT known").withColumnRenamed("id", "orphan_id")
    return join_lookup(orphans, suggestions, join_keys, "inner").drop("known", "folded")


def find_duplicate_current_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null ``keys`` with multiple current rows, and their surrogate key range."""
    return (
        history.filter(is_current() & all_not_null(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("current_rows"),
            F.min(SURROGATE_KEY).alias("first_key"),
            F.max(SURROGATE_KEY).alias("last_key"),
        )
        .filter(col("current_rows") > 1)
    )


def validate_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per history row and ``problem``: ``backward``, ``flag`` or ``overlap``."""
    problems = names_where(
        {
            "backward": col("end_time") < col("start_time"),
            "flag": ~when(is_open_ended(), is_current()).otherwise(is_closed()),
        }
    )
    row_violations = history.select(
        *keys, SURROGATE_KEY, explode(problems).alias("problem")
    )
    return row_violations.union(
        find_overlapping_versions(history, keys).select(
            *keys, SURROGATE_KEY, lit("overlap")
        )
    )


def audit_loads(staging: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report each table's volume and freshness for every day on which any table was loaded."""
    day = load_day().alias("load_day")
    volumes, load_times = {}, {}
    for feed, df in staging.items():
        row_counts = df.groupBy(day, *feed.columns).agg(count("*").alias("row_count"))
        null_id_count = f"if({quoted(feed.id)} IS NULL, row_count, 0)"
        partial_counts = alias_columns(distinct_rows="1", null_id_rows=null_id_count)
        volumes[feed.name] = row_counts.select("load_day", "row_count", *partial_counts)
        load_times[feed.name] = df.select(LOADED_AT)
    # Count each load for its own table, and emit a zero-count row that day for every other table.
    loads = (
        union_with_source("loaded", load_times)
        .distinct()
        .withColumn("table_name", explode(lit(list(load_times))))
        .select("table_name", day, *alias_columns(loads="int(table_name = loaded)"))
    )
    count_columns = ("loads", "row_count", "distinct_rows", "null_id_rows")
    last_load_day = F.max(when(col("loads") > 0, col("load_day"))).over(
        Window.partitionBy("table_name").orderBy("load_day")
    )
    return (
        union_all([union_with_source("table_name", volumes), loads])
        .groupBy("table_name", "load_day")
        .agg(*[total(name).alias(name) for name in count_columns])
        .withColumn("days_stale", datediff("load_day", last_load_day))
    )


def reconcile_sales(
    staging: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return the transactions whose row count or total quantity differs across the three layers.

    Staging and bronze count distinct business rows; silver counts its current rows.
    """
    layers = ("staging", "bronze", "silver")
    upstream = compare_rows(bronze, staging, SALES.columns).select(
        SALES.id,
        "quantity",
        col("in_after").alias("staging"),
        col("in_before").alias("bronze"),
    )
    current = silver.filter(is_current()).select(
        SALES.id, "quantity", lit(True).alias("silver")
    )

    def layers_match(measure: str) -> Column:
        first, *others = (col(f"{layer}_{measure}") for layer in layers)
        return all_of(first == other for other in others)

    return (
        union_all([upstream, current])
        .filter(col(SALES.id).isNotNull())
        .groupBy(SALES.id)
        .agg(
            *[count_if(layer).alias(f"{layer}_rows") for layer in layers],
            *[
                total(f"if({layer}, quantity, 0)").alias(f"{layer}_quantity")
                for layer in layers
            ],
        )
        .filter(~(layers_match("rows") & layers_match("quantity")))
    )


def detect_attribute_drift(
    extract: DataFrame, history: DataFrame, feed: Feed
) -> DataFrame:
    """Return the ids whose current history rows differ from their rows in a full ``extract``."""
    compared = compare_rows(history.filter(is_current()), extract, feed.columns)
    return summarize_changed_keys(compared, feed.id).select(
        col(feed.id).cast("string").alias("business_id"),
        classify_change("missing", "leftover", "different").alias("drift"),
        col("rows_added").alias("extract_only"),
        col("rows_removed").alias("silver_only"),
    )


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a row checksum that can be summed to reconcile a table across systems.

    The checksum is the first 15 hex digits of the MD5 of the row as text, with ``|`` between values
    and ``~`` for nulls, so any SQL database can reproduce it. The sum is independent of row order.
    """
    string_exprs = comma_separated(
        f"coalesce(string({quoted(name)}), '~')" for name in columns
    )
    return expr(f"bigint(conv(left(md5(concat_ws('|', {string_exprs})), 15), 16, 10))")


def sum_checksums(column: str) -> Column:
    """Return the exact sum of a :func:`row_checksum` column, or 0 for empty input.

    Summing wide decimals costs as much as computing the checksums. Instead, each 60-bit value is
    split into three 20-bit integers that are summed separately, which is safe from overflow for up
    to 2^43 rows. Only the three partial sums are cast to decimal.
    """
    partial_sums = (
        f"CAST(sum(shiftright({quoted(column)}, {shift}) & {(1 << 20) - 1}) AS DECIMAL(19, 0))"
        f" * {1 << shift}BD"
        for shift in (0, 20, 40)
    )
    return expr(f"coalesce({' + '.join(partial_sums)}, 0)")
