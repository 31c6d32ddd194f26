"""Tests for the SCD close/reopen/insert rules and the warehouse state after a merge."""

from dataclasses import replace

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, march_datetime
from tierhouse import NET_CHANGES, VERSIONED
from tierhouse.functions.clock import OPEN_END, timestamp_ntz_literal
from tierhouse.operators.merge import (
    is_conflict,
    find_unmatched_inserts,
    update_matched,
)
from tierhouse.plans.bronze import queue_snapshot_changes
from tierhouse.plans.history import KEYS_PER_PARTITION, partition_label
from tierhouse.plans.silver import (
    MERGE_CONFLICTS,
    MergeConflictError,
    merge_queued,
)
from tierhouse.queries.silver.jobs import silver_sales_merge
from tierhouse.schemas import STORE_HISTORY, STORES, MergeCondition

pytestmark = pytest.mark.side_by_side
NOW = march_datetime(8, 9)
VALIDITY_BY_FLAG = {
    "True": (march_datetime(1), OPEN_END, "True"),
    "False": (march_datetime(1), march_datetime(2), "False"),
}
CLOSED_NOW = (march_datetime(1), NOW, "False")
OPENED_NOW = (NOW, OPEN_END, "True")
CHANGES_SCHEMA = "store_id string, change_action string"


@pytest.mark.parametrize(
    ("flag", "actions", "validity", "outcome", "conflict"),
    [
        ("True", [], VALIDITY_BY_FLAG["True"], "kept", None),
        ("True", ["DELETE"], CLOSED_NOW, "closed", False),
        ("True", ["INSERT", "INSERT"], VALIDITY_BY_FLAG["True"], "kept", False),
        ("True", ["DELETE", "INSERT"], CLOSED_NOW, "closed", False),
        ("True", ["DELETE", "DELETE"], CLOSED_NOW, "closed", True),
        ("False", ["INSERT"], OPENED_NOW, "reopened", False),
        ("False", ["DELETE"], CLOSED_NOW, "closed", False),
        ("False", ["DELETE", "INSERT"], CLOSED_NOW, "closed", True),
        ("False", ["INSERT", "INSERT"], OPENED_NOW, "reopened", True),
    ],
)
def test_applies_change_actions_to_matched_row(
    spark, flag, actions, validity, outcome, conflict
):
    history_df = create_df(
        spark, STORE_HISTORY.table.schema, [(1, "S1", "Main", *VALIDITY_BY_FLAG[flag])]
    )
    changes_df = create_df(
        spark, CHANGES_SCHEMA, [("S1", action) for action in actions]
    )
    updated_df = update_matched(
        history_df, changes_df, STORE_HISTORY.match, timestamp_ntz_literal(NOW)
    )
    actual_df = updated_df.select(*history_df.columns, "outcome", is_conflict())
    assert_same_rows(actual_df, [(1, "S1", "Main", *validity, outcome, conflict)])
    assert find_unmatched_inserts(changes_df, updated_df, STORE_HISTORY.match).isEmpty()


@pytest.mark.parametrize(
    ("match", "inserted"),
    [
        (MergeCondition(("store_id",)), [None, "S2", "S2"]),
        (MergeCondition(("store_id",), null_safe=True), ["S2", "S2"]),
        (
            MergeCondition(("store_id",), required=("store_name",)),
            [None, "S1", "S2", "S2"],
        ),
    ],
)
def test_finds_unmatched_inserts(spark, match, inserted):
    rows = [
        (1, None, "Main", *VALIDITY_BY_FLAG["True"]),
        (2, "S1", None, *VALIDITY_BY_FLAG["True"]),
    ]
    inserts = [(store_id, "INSERT") for store_id in (None, "S1", "S2", "S2")]
    changes_df = create_df(spark, CHANGES_SCHEMA, [*inserts, ("S3", "DELETE")])
    history_df = create_df(spark, STORE_HISTORY.table.schema, rows)
    updated_df = update_matched(
        history_df, changes_df, match, timestamp_ntz_literal(NOW)
    )
    assert_same_rows(
        find_unmatched_inserts(changes_df, updated_df, match).select("store_id"),
        zip(inserted),
    )


def stage_stores(warehouse, *rows):
    warehouse.save(
        STORES.staging, create_df(warehouse.spark, STORES.staging.schema, rows)
    )
    queue_snapshot_changes(warehouse, STORES)


def test_conflict_raises_in_strict_mode_and_is_logged_otherwise(spark, warehouse):
    table = STORE_HISTORY.table
    existing_rows = [(7, "S1", "Main", *VALIDITY_BY_FLAG["False"])]
    warehouse.save(table, create_df(spark, table.schema, existing_rows))
    stage_stores(
        warehouse,
        ("S1", "Main", march_datetime(7)),
        ("S1", "Renamed", march_datetime(8)),
    )

    strict_rules = replace(NET_CHANGES, fail_on_conflict=True)
    with pytest.raises(MergeConflictError, match="1 rows of stores_scd"):
        merge_queued(warehouse, STORE_HISTORY, march_datetime(8, 15), strict_rules)
    assert_same_rows(warehouse.read(table), existing_rows)

    merge_queued(warehouse, STORE_HISTORY, march_datetime(8, 15))
    assert_same_rows(
        warehouse.read(MERGE_CONFLICTS),
        [(march_datetime(8, 15), "stores", 7, "S1", 1, 1)],
    )


@pytest.mark.parametrize("rules", [NET_CHANGES, VERSIONED], ids=["by key", "versioned"])
def test_merge_rewrites_only_changed_partitions(spark, warehouse, rules):
    table = STORE_HISTORY.table
    existing_rows = [
        (n * KEYS_PER_PARTITION, f"S{n}", "Main", *VALIDITY_BY_FLAG["True"])
        for n in range(3)
    ]
    existing_rows.append(
        (KEYS_PER_PARTITION + 1, "S9", "Gone", *VALIDITY_BY_FLAG["False"])
    )
    warehouse.save(
        table, create_df(spark, table.schema, existing_rows), partition_label()
    )
    parts_before = set(warehouse.parts(table))
    recursive_reader = spark.read.schema(table.schema).option(
        "recursiveFileLookup", "true"
    )

    staged_rows = [
        (f"S{n}", "Main", march_datetime(day)) for n in range(3) for day in (6, 7)
    ]
    stage_stores(warehouse, *staged_rows)
    merge_queued(warehouse, STORE_HISTORY, march_datetime(7, 15), rules)
    assert set(warehouse.parts(table)) == parts_before
    assert recursive_reader.parquet(f"{warehouse.root}/{table.name}").count() == len(
        existing_rows
    )

    stage_stores(
        warehouse,
        *staged_rows,
        ("S0", "Main", march_datetime(8)),
        ("S2", "Main", march_datetime(8)),
    )
    merged_df = merge_queued(warehouse, STORE_HISTORY, march_datetime(8, 15), rules)
    assert [part.label for part in parts_before - set(warehouse.parts(table))] == [
        "live-1"
    ]
    expected = [("S0", "kept"), ("S1", "closed"), ("S2", "kept"), ("S9", "kept")]
    assert_same_rows(merged_df.select("store_id", "outcome"), expected)


def test_no_data_loss_with_skipped_days_or_change_backlog(warehouse):
    staged_rows = [
        ("S1", "Main", march_datetime(5)),
        ("S2", "Brief", march_datetime(5)),
    ]
    stage_stores(warehouse, *staged_rows)
    staged_rows += [
        (store_id, "Main", march_datetime(day))
        for store_id in ("S1", "S3")
        for day in (6, 7)
    ]
    stage_stores(warehouse, *staged_rows)
    merged_df = merge_queued(warehouse, STORE_HISTORY, march_datetime(7, 15))
    assert_same_rows(
        merged_df.select("store_id", "outcome"),
        [("S1", "inserted"), ("S3", "inserted")],
    )

    stage_stores(warehouse, ("S1", "Main", march_datetime(20)))
    merged_df = merge_queued(warehouse, STORE_HISTORY, march_datetime(20, 15))
    assert_same_rows(
        merged_df.select("store_id", "outcome"), [("S1", "kept"), ("S3", "closed")]
    )


def test_queues_additional_load_for_already_queued_day(warehouse):
    morning_row = ("S1", "Main", march_datetime(5, 7))
    evening_row = ("S2", "Late", march_datetime(5, 19))
    stage_stores(warehouse, morning_row)
    stage_stores(warehouse, morning_row, evening_row)
    queued_df = warehouse.read(STORES.changes).select("store_id", "change_action")
    assert_same_rows(queued_df, [("S1", "INSERT"), ("S2", "INSERT")])
