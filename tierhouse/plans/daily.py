"""Scheduler-agnostic daily pipeline from the landing zone to the silver star schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql.functions import col

from tierhouse.functions.clock import due_date, silver_time, staging_time
from tierhouse.operators.checks import (
    find_primary_key_violations,
    find_foreign_key_violations,
)
from tierhouse.operators.frames import union_with_source
from tierhouse.operators.refresh import OrphanPolicy
from tierhouse.plans.bronze import run_bronze
from tierhouse.plans.history import read_dimensions, get_storage_table
from tierhouse.plans.rules import NET_CHANGES, Rules
from tierhouse.plans.silver import merge_dimensions, merge_queued, run_silver
from tierhouse.plans.staging import Delivery, prepare_deliveries, run_staging
from tierhouse.schemas import (
    BRONZE_TABLES,
    DIMENSIONS,
    FEEDS,
    HISTORIES,
    SALES,
    SALES_HISTORY,
    SILVER_TABLES,
    STAGING_TABLES,
    SURROGATE_KEY,
)
from tierhouse.session import in_parallel
from tierhouse.sources.drop import LandingZone, is_feed_file
from tierhouse.sources.warehouse import Update, Warehouse

_LATEST_RUN_KEY = "daily/latest_run"


class Step(Enum):
    """The steps of a daily run, in order."""

    STAGING = "staging"
    BRONZE = "bronze"
    DIMENSIONS = "dimensions"
    SALES = "sales"


class ConstraintError(RuntimeError):
    """Raised when a silver table violates a primary key or foreign key constraint."""


def create_tables(warehouse: Warehouse, rules: Rules = NET_CHANGES) -> None:
    """Create the five staging, five bronze and four silver tables if they do not exist."""
    silver_tables = [get_storage_table(history, rules) for history in HISTORIES]
    warehouse.create([*STAGING_TABLES, *BRONZE_TABLES, *silver_tables])


def run_day(
    warehouse: Warehouse,
    drop: LandingZone | Delivery,
    run_date: date,
    rules: Rules = NET_CHANGES,
    stop_after: Step = Step.SALES,
) -> None:
    """Stage the files due on ``run_date``, refresh bronze and merge silver.

    Each table commits independently along with its progress marker. After a failure or a planned
    stop, rerun the same date to resume the remaining work. Dates before the latest run are skipped.
    """
    if run_date < get_latest_run_date(warehouse):
        return
    create_tables(warehouse, rules)
    if run_date > get_latest_run_date(warehouse):
        warehouse.commit(Update(marks={_LATEST_RUN_KEY: run_date}))
    staged_at = staging_time(run_date)
    merged_at = silver_time(run_date)
    steps = {
        Step.STAGING: partial(
            run_staging, warehouse, drop, staged_at, FEEDS, rules.bad_records
        ),
        Step.BRONZE: partial(run_bronze, warehouse, run_date, rules),
        Step.DIMENSIONS: partial(merge_dimensions, warehouse, merged_at, rules),
        Step.SALES: partial(merge_queued, warehouse, SALES_HISTORY, merged_at, rules),
    }
    # Merge dimensions during the sales refresh, unless a truncated sales extract must block them.
    if stop_after is not Step.BRONZE and rules.max_shrink >= 1:
        refresh = steps[Step.BRONZE]
        other_feeds = [feed for feed in FEEDS if feed != SALES]
        parallel_jobs = [partial(refresh, [SALES]), steps[Step.DIMENSIONS]]
        steps[Step.BRONZE] = partial(refresh, other_feeds)
        steps[Step.DIMENSIONS] = partial(in_parallel, warehouse.spark, parallel_jobs)
    for step, job in steps.items():
        job()
        if step is stop_after:
            return


def run_deliveries(
    warehouse: Warehouse,
    drop: LandingZone,
    rules: Rules = NET_CHANGES,
    before: date = date.max,
) -> None:
    """Run the pipeline for each delivery date in the landing zone, resuming at the latest run."""
    run_days(
        warehouse, drop, (day for day in delivery_dates(drop) if day < before), rules
    )


def run_days(
    warehouse: Warehouse, drop: LandingZone, run_dates: Iterable[date], rules: Rules
) -> None:
    """Run ``run_dates`` in order from the latest run onward, parsing their files in one batch."""
    if pending_dates := sorted(
        day for day in set(run_dates) if day >= get_latest_run_date(warehouse)
    ):
        for run_date, delivery in zip(
            pending_dates,
            prepare_deliveries(warehouse, drop, pending_dates, rules.bad_records),
        ):
            run_day(warehouse, delivery, run_date, rules)


def delivery_dates(drop: LandingZone) -> list[date]:
    """Return the sorted dates on which at least one feed file is due."""
    due_dates_df = (
        drop.versions()
        .filter(is_feed_file(*FEEDS))
        .select(due_date(col("modified_at")))
    )
    return sorted(day for (day,) in due_dates_df.distinct().collect())


def get_latest_run_date(warehouse: Warehouse) -> date:
    """Return the date of the latest started daily run, or ``date.min`` for a new warehouse."""
    return date.fromisoformat(warehouse.mark(_LATEST_RUN_KEY, str(date.min)))


def initial_load(warehouse: Warehouse, run_date: date) -> None:
    """Build the initial bronze and silver tables from staging and validate key constraints."""
    rules = Rules(orphans=OrphanPolicy.DROP)
    create_tables(warehouse, rules)
    run_bronze(warehouse, run_date, rules)
    run_silver(warehouse, silver_time(run_date), rules)
    check_constraints(warehouse)


def check_constraints(warehouse: Warehouse) -> None:
    """Raise ``ConstraintError`` unless surrogate keys are unique and sales foreign keys resolve."""
    keys_df = union_with_source(
        "table",
        {t.name: warehouse.read(t).select(SURROGATE_KEY) for t in SILVER_TABLES},
    )
    foreign_keys = [dim.foreign_key for dim in DIMENSIONS]
    sales_keys_df = warehouse.read(SALES_HISTORY.table).select(
        SURROGATE_KEY, *foreign_keys
    )
    checks = find_primary_key_violations(
        keys_df, keys_df.columns
    ), find_foreign_key_violations(sales_keys_df, read_dimensions(warehouse))
    pk_violations, fk_violations = in_parallel(
        warehouse.spark, [check.count for check in checks]
    )
    if pk_violations or fk_violations:
        raise ConstraintError(
            f"{pk_violations} faulty primary keys, {fk_violations} dangling foreign keys"
        )
