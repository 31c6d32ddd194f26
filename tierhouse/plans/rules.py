"""Options that control how the warehouse processes deliveries, and four presets."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from tierhouse.operators.refresh import OrphanPolicy


class BadRecords(Enum):
    """Policy for handling records that do not match their schema."""

    QUARANTINE = "quarantine"
    REFUSE_FILE = "refuse-file"
    ABORT_RUN = "abort-run"


@dataclass(frozen=True)
class Rules:
    """Processing options for the staging, bronze and silver layers.

    Attributes:
        row_level: Refresh bronze with plain inserts and deletes and capture each as a change, so
            a redelivered row produces both a delete and an insert. Otherwise, capture only net
            changes to the business rows in bronze.
        orphans: How to handle sales whose customer is not in bronze.
        versioned: Close or open a version for every change (SCD Type 2). Otherwise, match changes
            on a merge key and close, reopen or insert rows.
        facts_in_utc: Store sales timestamps in UTC; dimensions always use local time. Otherwise,
            existing sales are first migrated to local time, permanently.
        fail_on_conflict: Fail if multiple changes would update one silver row, as a SQL ``MERGE``
            does. Otherwise, the delete takes precedence and the row is reported.
        bad_records: Whether a bad record is quarantined, rejects its file or aborts the run.
        max_shrink: Fail if a bronze table would shrink by more than this fraction in one
            refresh. A truncated file would otherwise close every row missing from it.
        null_safe: Use null-safe equality for bronze row matching, silver merges and dimension
            lookups. Changes with a null ID are not merged.
        dedupe_first: In a row-level refresh, deduplicate before comparing with bronze, so that a
            row delivered twice in one day is not reinserted by a second refresh.
        match_price: Match products on ID and price, so that each price has its own row.
    """

    row_level: bool = False
    orphans: OrphanPolicy = OrphanPolicy.NOT_IN
    versioned: bool = False
    facts_in_utc: bool = True
    fail_on_conflict: bool = False
    bad_records: BadRecords = BadRecords.QUARANTINE
    max_shrink: float = 1.0
    null_safe: bool = False
    dedupe_first: bool = False
    match_price: bool = False


# Reproduces a hand-written SQL load, pitfalls included. Use it to validate a migration row by row.
LEGACY = Rules(row_level=True)
# Same merge logic as LEGACY, applied only to net changes.
NET_CHANGES = Rules()
# Full history in one time zone, with no delivered data lost. Recommended for new warehouses.
VERSIONED = Rules(orphans=OrphanPolicy.KEEP, versioned=True, facts_in_utc=False)
# Safe to run several times a day: redeliveries add no duplicates, and tables share one time zone.
REPEATABLE = Rules(
    orphans=OrphanPolicy.KEEP,
    facts_in_utc=False,
    null_safe=True,
    dedupe_first=True,
    match_price=True,
)
