"""Micro-batch jobs for rows that may arrive in any order, in batches of any size.

Each job uses its target table as state, so late data is always accepted and no watermark is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.clock import SILVER_HOUR_UTC, at_hour, load_day, to_local_time
from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.functions.logic import all_not_null, alias_columns
from tierhouse.operators.facts import resolve_latest_keys
from tierhouse.operators.frames import union_all
from tierhouse.operators.loads import Loads
from tierhouse.operators.merge import build_current_versions
from tierhouse.operators.skew import join_lookup, prefilter_by_keys
from tierhouse.plans.history import (
    build_keyed_update,
    last_key,
    merge_metrics,
    to_sales_timezone,
    partition_label,
)
from tierhouse.plans.staging import stage_records
from tierhouse.schemas import (
    DIMENSIONS,
    LOADED_AT,
    LINEAGE,
    QUARANTINE,
    SALES,
    SALES_HISTORY,
    SALES_WITH_IDS,
    SURROGATE_KEY,
    TIMESTAMP,
    Feed,
    Table,
    build_schema,
)
from tierhouse.sources.drop import FileDrop, is_feed_file, number_lines, scan_lines
from tierhouse.sources.warehouse import (
    FOLDER_COLUMN,
    Batch,
    Part,
    Update,
    Warehouse,
    find_parts_containing,
    exclude_parts,
)
from tierhouse.streaming.sink import file_reader, start_stream

# Streamed sales that have no matching current row yet in at least one dimension.
PENDING_SALES = Table("sales_waiting", build_schema(SALES.schema, start_time=TIMESTAMP))
_NEW = "new"
_BACKDATED = "backdated"
_WAITING = "waiting"
_STREAMED = "streamed"


def ingest_lines(
    feed: Feed, warehouse: Warehouse, lines: DataFrame, file_format: FileFormat = CSV
) -> list[Update]:
    """Stage valid records with their upload time as load time, and quarantine invalid ones."""
    timestamped_df = lines.withColumn(LOADED_AT, to_local_time(col("modified_at")))
    staged = stage_records(warehouse, timestamped_df, file_format, feed)
    return [Update(append={feed.staging: staged.good, QUARANTINE: staged.bad})]


def filter_new_lines(feed: Feed, warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the ``lines`` not yet staged or quarantined, by file version and line number."""
    lineage_dfs = (
        warehouse.read(table).select(*LINEAGE.names)
        for table in (feed.traced, QUARANTINE)
    )
    return lines.join(union_all(lineage_dfs), LINEAGE.names, "anti")


def start_ingest_stream(
    warehouse: Warehouse,
    landing_zone: FileDrop,
    feed: Feed,
    interval: str | None = None,
) -> StreamingQuery:
    """Run :func:`ingest_lines` on the feed's files as they arrive, instead of the daily load.

    Spark reads each path only once, so upstream systems must use a new folder for every upload.
    """

    def ingest_batch(target: Warehouse, batch_df: DataFrame) -> list[Update]:
        return ingest_lines(
            feed, target, number_lines(batch_df), landing_zone.file_format
        )

    source_df = scan_lines(file_reader(warehouse.spark), landing_zone.path).filter(
        is_feed_file(feed)
    )
    return start_stream(
        warehouse, f"{feed.name}_files", source_df, ingest_batch, interval
    )


def keep_newest_day(feed: Feed, warehouse: Warehouse, rows: DataFrame) -> list[Update]:
    """Keep bronze at the distinct rows of the newest load day seen so far.

    A newer day replaces the table without reading it, and a batch of older days writes nothing.
    Further rows of the same day are appended. If a batch holds a stored row with a later load time,
    the folder of that row is rewritten without it, and no other.
    """
    loads = Loads.of(feed, rows)
    marker_key = f"newest_day/{feed.name}"
    stored_day = date.fromisoformat(warehouse.mark(marker_key, str(date.min)))
    if not loads.days or loads.newest_day < stored_day:
        return []
    stored_parts = (
        warehouse.parts(feed.bronze) if loads.newest_day == stored_day else []
    )
    stored_df = warehouse.read(feed.bronze, stored_parts)
    candidates_df = prefilter_by_keys(stored_df, rows, [feed.id]).withColumn(
        "stored_at", col(LOADED_AT)
    )
    upserts_df = (
        union_all([loads.newest(), candidates_df])
        .groupBy(*feed.columns)
        .agg(*alias_columns(loaded_at=f"max({LOADED_AT})", stored_at="max(stored_at)"))
        .filter(f"{LOADED_AT} IS DISTINCT FROM stored_at")
    )
    batch = warehouse.write(
        feed.bronze, upserts_df, lit(_NEW), reloaded=count("stored_at")
    )
    if batch.metrics["reloaded"]:
        reloaded_df = batch.read().filter("stored_at IS NOT NULL").select(*feed.columns)

        def join_reloaded(parts: list[Part], how: str) -> DataFrame:
            with_folder_df = warehouse.located(feed.bronze, parts)
            return join_lookup(
                with_folder_df, reloaded_df, feed.columns, how, null_safe=True
            )

        affected_parts = find_parts_containing(
            stored_parts, join_reloaded(stored_parts, "semi")
        )
        # Partition by source folder so that repeated rewrites don't merge all parts into one.
        rewritten = warehouse.write(
            feed.bronze,
            join_reloaded(affected_parts, "anti"),
            label=crc32(FOLDER_COLUMN),
        )
        stored_parts = exclude_parts(stored_parts, affected_parts) + rewritten.parts
    return [
        Update(
            {feed.bronze: stored_parts + batch.parts},
            marks={marker_key: loads.newest_day},
        )
    ]


def add_new_sales(warehouse: Warehouse, rows: DataFrame) -> list[Update]:
    """Insert deduplicated sales for transactions that weren't in silver before the stream began.

    A sale's start time comes from its earliest load day. Sales with an unresolved dimension ID are
    held in ``PENDING_SALES`` and retried with every batch. New rows are appended. Rows that predate
    the stream are never rewritten, and streamed parts are rewritten only to backdate a sale.
    """
    table = SALES_HISTORY.table
    streamed_parts = get_streamed_parts(warehouse)
    base_parts = exclude_parts(warehouse.parts(table), streamed_parts)
    streamed_df = warehouse.read(SALES_WITH_IDS, streamed_parts)
    classified = _write_classified_sales(
        warehouse, rows, warehouse.read(table, base_parts), streamed_df
    )

    max_key = last_key(warehouse, table)
    affected_parts = []
    output_df = build_current_versions(
        classified.read(_NEW).drop(SURROGATE_KEY), col("start_time"), max_key
    )
    if classified.labelled(_BACKDATED):
        earlier_starts_df = classified.read(_BACKDATED).select(
            SURROGATE_KEY, col("start_time").alias("earlier")
        )
        with_folder_df = warehouse.located(table, streamed_parts)
        affected_parts = find_parts_containing(
            streamed_parts,
            with_folder_df.join(earlier_starts_df, SURROGATE_KEY, "semi"),
        )
        stored_df = warehouse.read(SALES_WITH_IDS, affected_parts).join(
            earlier_starts_df, SURROGATE_KEY, "left"
        )
        backdated_df = stored_df.withColumn(
            "start_time", least("start_time", "earlier")
        )
        output_df = union_all([output_df, backdated_df])
    output_df = output_df.select(*streamed_df.columns)
    label = partition_label(_STREAMED)
    batch = warehouse.write(
        table, output_df, label, scattered=True, **merge_metrics(max_key)
    )
    parts = base_parts + exclude_parts(streamed_parts, affected_parts) + batch.parts
    return [
        build_keyed_update(table, parts, batch.metrics["last_key"]),
        Update({PENDING_SALES: classified.labelled(_WAITING)}),
    ]


def get_streamed_parts(warehouse: Warehouse) -> list[Part]:
    """Return the parts of the silver sales table written by :func:`add_new_sales`."""
    parts = warehouse.parts(SALES_HISTORY.table)
    return [part for part in parts if (part.label or "").startswith(_STREAMED)]


def _write_classified_sales(
    warehouse: Warehouse, rows: DataFrame, base_df: DataFrame, streamed_df: DataFrame
) -> Batch:
    """Resolve keys for incoming and pending sales and write them partitioned by status.

    Sales that would not change silver are dropped.
    """
    start_time = to_sales_timezone(warehouse, at_hour(load_day(), SILVER_HOUR_UTC))
    incoming_df = rows.filter(col(SALES.id).isNotNull()).select(
        *SALES.columns, start_time
    )
    candidates_df = warehouse.read(PENDING_SALES).union(incoming_df)
    changes_df = _find_new_or_earlier_sales(
        candidates_df, prefilter_by_keys(streamed_df, candidates_df, [SALES.id])
    )
    base_ids_df = prefilter_by_keys(
        base_df.select(SALES.id), candidates_df, [SALES.id]
    ).distinct()
    upserts_df = join_lookup(
        changes_df, base_ids_df, [SALES.id], "anti", like=candidates_df
    )
    dimensions = {
        d: prefilter_by_keys(warehouse.read(d.table), candidates_df, [d.id])
        for d in DIMENSIONS
    }
    resolved_df = resolve_latest_keys(upserts_df, dimensions, like=candidates_df)
    status = (
        when(col(SURROGATE_KEY).isNotNull(), _BACKDATED)
        .when(all_not_null(dim.foreign_key for dim in DIMENSIONS), _NEW)
        .otherwise(_WAITING)
    )
    return warehouse.write(PENDING_SALES, resolved_df, label=status)


def _find_new_or_earlier_sales(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return distinct new sales, plus stored sales to backdate along with their surrogate key."""
    start_time = col("start_time")
    surrogate_key = col(SURROGATE_KEY)
    return (
        union_all(
            [incoming_df, stored_df.select(*SALES.columns, start_time, surrogate_key)]
        )
        .groupBy(*SALES.columns)
        .agg(
            F.min(start_time).alias("start_time"),
            F.max(surrogate_key).alias(SURROGATE_KEY),
            F.min(when(surrogate_key.isNotNull(), start_time)).alias("stored_start"),
        )
        .filter(surrogate_key.isNull() | (start_time < col("stored_start")))
        .drop("stored_start")
    )
