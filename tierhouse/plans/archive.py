"""Archive each change to a file's content once, even if senders overwrite or resend the file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql.functions import col

from tierhouse.operators.skew import join_lookup
from tierhouse.operators.uploads import LOADED, classify_uploads
from tierhouse.plans.staging import find_uploads
from tierhouse.schemas import (
    BIGINT,
    DATE,
    FEEDS,
    FILE_VERSION,
    LANDING_LINES,
    TEXT,
    TIMESTAMP,
    Feed,
    Table,
    build_schema,
)
from tierhouse.sources.drop import LandingZone, LineDrop
from tierhouse.sources.warehouse import Update, Warehouse

UPLOAD_LEDGER = Table(
    "upload_ledger",
    build_schema(
        file_path=TEXT,
        modified_at=TIMESTAMP,
        run_date=DATE,
        status=TEXT,
        lines_loaded=BIGINT,
        digest=TEXT,
    ),
)


def archive_new_content(
    warehouse: Warehouse,
    landing_zone: LandingZone,
    run_time: datetime | None,
    feeds: Sequence[Feed] = FEEDS,
) -> LineDrop:
    """Record file versions due by ``run_time`` (all if None) in the ledger and archive new content.

    Earlier content is tracked by digest, since the landing zone no longer has it. The ledger and
    lines are committed together, and a recorded version is never reprocessed. Returns the archive
    as a landing zone; staging from it skips overwritten and resent files.
    """
    uploads = find_uploads(warehouse, landing_zone, UPLOAD_LEDGER, feeds, run_time)
    if uploads.feeds:
        ledger_df = warehouse.read(UPLOAD_LEDGER)
        ledger_batch = warehouse.write(
            UPLOAD_LEDGER,
            classify_uploads(uploads.versions.read(), uploads.scanned, ledger_df),
        )
        new_versions_df = (
            ledger_batch.read().filter(col("status") == LOADED).select(*FILE_VERSION)
        )
        lines_batch = warehouse.write(
            LANDING_LINES,
            join_lookup(uploads.scanned, new_versions_df, FILE_VERSION, "semi"),
        )
        warehouse.commit(
            Update(
                append={
                    UPLOAD_LEDGER: ledger_batch.parts,
                    LANDING_LINES: lines_batch.parts,
                }
            )
        )
    return LineDrop(warehouse.read(LANDING_LINES), landing_zone.file_format)
