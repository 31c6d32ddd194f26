"""Staging layer: load each delivered file exactly once and retain a week of loads.

Staging tables are partitioned by load day. A load only adds a folder, retention only drops folders
from the metadata, and the latest day can be found and read without scanning other partitions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    lit,
    raise_error,
    when,
)

from tierhouse.functions.clock import (
    RETENTION_DAYS,
    STAGING_HOUR_UTC,
    due_time,
    timestamp_ntz_literal,
    load_day,
    staging_time,
    to_local_time,
)
from tierhouse.functions.delimited import FileFormat
from tierhouse.operators.loads import Loads, first_retained_day, apply_retention
from tierhouse.operators.records import count_records, parse_records
from tierhouse.operators.skew import join_lookup
from tierhouse.operators.uploads import LOADED, REFUSED
from tierhouse.plans.rules import BadRecords
from tierhouse.plans.set_aside import ADDED
from tierhouse.schemas import (
    BIGINT,
    FEEDS,
    FILE_VERSION,
    LANDING_LINES,
    LOADED_AT,
    LINEAGE,
    QUARANTINE,
    TEXT,
    TIMESTAMP,
    Feed,
    Table,
    build_schema,
)
from tierhouse.session import in_parallel
from tierhouse.sources.drop import LandingZone, feed_name, is_feed_file
from tierhouse.sources.warehouse import (
    Batch,
    LogEntry,
    Part,
    Update,
    Warehouse,
    empty_table,
    exclude_parts,
)

# Every file version processed by staging. Records are counted only when files can be rejected.
LOAD_LEDGER = Table(
    "load_ledger",
    build_schema(
        file_path=TEXT,
        modified_at=TIMESTAMP,
        feed=TEXT,
        status=TEXT,
        records=BIGINT,
        bad_records=BIGINT,
        first_bad_line=BIGINT,
        loaded_at=TIMESTAMP,
    ),
)
_REJECTED = "rejected-"


class BadRecordError(ValueError):
    """Raised when records fail schema validation under ``BadRecords.ABORT_RUN``."""


@dataclass(frozen=True)
class PendingUploads:
    """File versions not yet recorded in a ledger, and the feeds they belong to.

    ``scanned`` holds their lines and may include already processed files from the same time range.
    """

    versions: Batch
    scanned: DataFrame
    feeds: Sequence[Feed]

    def lines(self, feed: Feed) -> DataFrame:
        """Return the lines of the feed's accepted file versions, with their load time."""
        accepted = (
            self.versions.read()
            .filter(is_feed_file(feed))
            .filter(f"status = '{LOADED}'")
        )
        load_times = accepted.select(*FILE_VERSION, LOADED_AT)
        return join_lookup(
            self.scanned.filter(is_feed_file(feed)), load_times, FILE_VERSION, "inner"
        )


@dataclass(frozen=True)
class StagedRecords:
    """The valid and rejected records written for one feed, partitioned by load day."""

    feed: Feed
    good: Sequence[Part] = ()
    bad: Sequence[Part] = ()
    staged: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class Delivery:
    """File versions whose ``ledger`` entries and records are written but not yet committed."""

    ledger: Sequence[Part]
    records: Mapping[Feed, StagedRecords]


def run_staging(
    warehouse: Warehouse,
    drop: LandingZone | Delivery,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    bad_records: BadRecords = BadRecords.QUARANTINE,
    retention_days: int | None = RETENTION_DAYS,
    drain: bool = False,
) -> None:
    """Load the file versions that are due by ``run_time`` (UTC), then delete expired loads.

    A version's load time is the local time of its scheduled daily run, so a single catch-up run
    after an outage stages the same daily partitions as the missed runs would have. ``drain`` also
    loads versions that are not yet due. Staged rows, the quarantine and the ledger are committed
    atomically, so a rerun neither duplicates nor loses a file. ``drop`` is either a landing zone
    or this run's delivery from :func:`prepare_deliveries`.
    """
    spark, run_date = warehouse.spark, run_time.date()
    first_day = (
        date.min
        if retention_days is None
        else first_retained_day(run_date, retention_days)
    )

    def load_delivery() -> Delivery:
        if not isinstance(drop, Delivery):
            return write_delivery(
                warehouse, drop, None if drain else run_time, feeds, bad_records
            )
        return (
            drop
            if exclude_parts(drop.ledger, warehouse.parts(LOAD_LEDGER))
            else Delivery([], {})
        )

    partition_tasks = [
        partial(_parts_by_day, warehouse, feed, first_day) for feed in feeds
    ]
    delivery, *parts_per_feed = in_parallel(spark, [load_delivery, *partition_tasks])

    updates = [Update(append={LOAD_LEDGER: delivery.ledger})]
    for feed, existing in zip(feeds, parts_per_feed):
        incoming = delivery.records.get(feed, StagedRecords(feed))
        if incoming.rejected and bad_records is BadRecords.ABORT_RUN:
            raise BadRecordError(
                f"{incoming.rejected} bad {feed.name} records, see {incoming.bad[0].path}"
            )
        retained = [
            part
            for part in (*existing, *incoming.good)
            if _parse_part_date(part) >= first_day
        ]
        counts = {"staged": incoming.staged, "rejected": incoming.rejected}
        log = [LogEntry(run_date, "staging", feed.name, counts)]
        updates.append(
            Update({feed.staging: retained}, {QUARANTINE: incoming.bad}, log=log)
        )
    warehouse.commit(*updates)


def expire_loads(
    warehouse: Warehouse, run_date: date, retention_days: int | None = RETENTION_DAYS
) -> None:
    """Partition attached rows by load day and delete expired loads, without loading any files."""
    run_staging(
        warehouse,
        Delivery([], {}),
        staging_time(run_date),
        retention_days=retention_days,
    )


def write_delivery(
    warehouse: Warehouse,
    drop: LandingZone,
    due_by: datetime | None,
    feeds: Sequence[Feed],
    bad_records: BadRecords,
) -> Delivery:
    """Parse and write the new file versions that are due, in one pass per feed."""
    uploads = find_uploads(warehouse, drop, LOAD_LEDGER, feeds, due_by)
    if uploads.feeds and bad_records is BadRecords.REFUSE_FILE:
        uploads = _reject_invalid_files(warehouse, uploads, drop.file_format)

    def stage_feed(feed: Feed) -> StagedRecords:
        return stage_records(warehouse, uploads.lines(feed), drop.file_format, feed)

    staged = in_parallel(
        warehouse.spark, [partial(stage_feed, feed) for feed in uploads.feeds]
    )
    return Delivery(uploads.versions.parts, dict(zip(uploads.feeds, staged)))


def prepare_deliveries(
    warehouse: Warehouse,
    drop: LandingZone,
    run_dates: Sequence[date],
    bad_records: BadRecords,
) -> list[Delivery]:
    """Write the data for all ``run_dates`` (ascending) at once and return one delivery per date.

    This takes no more landing zone scans than a single run, regardless of the number of dates.
    """
    combined = write_delivery(
        warehouse, drop, staging_time(run_dates[-1]), FEEDS, bad_records
    )
    written_parts = [
        part
        for staged in combined.records.values()
        for part in (*staged.good, *staged.bad)
    ]
    row_counts = warehouse.row_counts(written_parts)

    def build_delivery(run_index: int) -> Delivery:
        def filter_due(parts: Sequence[Part]) -> list[Part]:
            return [
                part
                for part in parts
                if bisect_left(run_dates, _parse_part_date(part)) == run_index
            ]

        def count_due_rows(parts: Sequence[Part]) -> int:
            return sum(row_counts[part] for part in filter_due(parts))

        records = {
            feed: StagedRecords(
                feed,
                filter_due(staged.good),
                filter_due(staged.bad),
                count_due_rows(staged.good),
                count_due_rows(staged.bad),
            )
            for feed, staged in combined.records.items()
        }
        return Delivery(filter_due(combined.ledger), records)

    return [build_delivery(run_index) for run_index in range(len(run_dates))]


def staged_loads(
    warehouse: Warehouse, feed: Feed, parts: Sequence[Part] | None = None
) -> Loads:
    """Return a feed's staged loads. Only attached data needs a scan to find its load days."""
    parts = warehouse.parts(feed.staging) if parts is None else parts
    df = warehouse.read(feed.staging, parts)
    if any(part.label is None for part in parts):
        return Loads.of_files(feed, df)

    def read_day(day: date) -> DataFrame:
        return warehouse.read(
            feed.staging, [part for part in parts if _parse_part_date(part) == day]
        )

    return Loads(feed, df, sorted(set(map(_parse_part_date, parts))), read_day)


def find_uploads(
    warehouse: Warehouse,
    drop: LandingZone,
    ledger: Table,
    feeds: Sequence[Feed],
    due_by: datetime | None,
) -> PendingUploads:
    """Find due file versions of ``feeds`` missing from ``ledger`` and write their pending entries.

    The landing zone scan is limited to their upload time range, so older files are never opened.
    """
    modified_at = col("modified_at")
    file_filter = is_feed_file(*feeds)
    if due_by is not None:
        cutoff_time = staging_time((due_by - timedelta(hours=STAGING_HOUR_UTC)).date())
        file_filter &= modified_at <= timestamp_ntz_literal(cutoff_time)
    unprocessed = (
        drop.versions()
        .filter(file_filter)
        .join(warehouse.read(ledger), FILE_VERSION, "anti")
    )
    load_time = to_local_time(due_time(modified_at))
    ledger_columns = {
        "feed": feed_name(feeds),
        "status": lit(LOADED),
        LOADED_AT: load_time,
    }
    versions = warehouse.write(
        ledger,
        unprocessed.withColumns(ledger_columns),
        label=load_day(),
        feeds=collect_set("feed"),
        span=array(F.min(modified_at), F.max(modified_at)).cast("array<string>"),
    )
    pending_feeds = [feed for feed in feeds if feed.name in versions.metrics["feeds"]]
    if not pending_feeds:
        return PendingUploads(
            versions, empty_table(warehouse.spark, LANDING_LINES.schema), []
        )
    start, end = (
        timestamp_ntz_literal(datetime.fromisoformat(text))
        for text in versions.metrics["span"]
    )
    return PendingUploads(
        versions,
        drop.lines(file_filter & modified_at.between(start, end)),
        pending_feeds,
    )


def stage_records(
    warehouse: Warehouse, lines: DataFrame, file_format: FileFormat, feed: Feed
) -> StagedRecords:
    """Write a feed's valid and rejected records, with lineage, in a single pass over ``lines``.

    ``lines`` must already include the load time.
    """
    is_rejected = expr("reason IS NOT NULL")
    records = parse_records(lines, feed, file_format).drop("tokens")
    label = concat(when(is_rejected, _REJECTED).otherwise(""), load_day())
    batch = warehouse.write(
        feed.staging,
        records.withColumn("line_text", when(is_rejected, col("line_text"))),
        label,
        staged=count_if(~is_rejected),
        rejected=count_if(is_rejected),
    )
    valid_parts = [part for part in batch.parts if not part.label.startswith(_REJECTED)]
    rejected_parts = exclude_parts(batch.parts, valid_parts)
    quarantined_parts = [
        part for part in warehouse.parts(QUARANTINE) if part.label == ADDED
    ]
    if rejected_parts and quarantined_parts:
        rejects = batch.read(*(part.label for part in rejected_parts))
        new_rejects = rejects.join(
            warehouse.read(QUARANTINE, quarantined_parts), LINEAGE.names, "anti"
        )
        rejected_parts = warehouse.write(QUARANTINE, new_rejects, label).parts
    return StagedRecords(feed, valid_parts, rejected_parts, **batch.metrics)


def _reject_invalid_files(
    warehouse: Warehouse, uploads: PendingUploads, file_format: FileFormat
) -> PendingUploads:
    counts = count_records(uploads.scanned, uploads.feeds, file_format)
    ledger_entries = (
        uploads.versions.read()
        .join(counts, FILE_VERSION, "left")
        .fillna(0, ["records", "bad_records"])
        .withColumn("status", when(col("bad_records") > 0, REFUSED).otherwise(LOADED))
    )
    return replace(
        uploads, versions=warehouse.write(LOAD_LEDGER, ledger_entries, load_day())
    )


def _parts_by_day(warehouse: Warehouse, feed: Feed, first_day: date) -> list[Part]:
    """Return the staging parts, after a one-time partitioning of unexpired attached rows by day."""
    parts = warehouse.parts(feed.staging)
    attached = [part for part in parts if part.label is None]
    if not attached:
        return parts
    retained = apply_retention(warehouse.read(feed.staging, attached), first_day)
    day = coalesce(load_day(), raise_error("a staged row has no load time"))
    partitioned = warehouse.write(feed.staging, retained, label=day)
    return [part for part in parts if part not in attached] + partitioned.parts


def _parse_part_date(part: Part) -> date:
    return date.fromisoformat(part.label.removeprefix(_REJECTED))
