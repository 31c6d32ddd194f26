"""Tests comparing multi-day jobs with a reference model that processes one day at a time."""

import hashlib
import math
from collections import Counter
from datetime import date, datetime, time

import pytest

from tests.support import model
from tests.support.compare import assert_same_rows
from tests.support.exports import generate_edge_case_tables, read_export, write_export
from tierhouse.queries.bronze.jobs import (
    bronze_sales_catch_up,
    bronze_stores_refresh,
    gated_bronze_run,
)
from tierhouse.queries.repairs.jobs import silver_customers_catch_up
from tierhouse.queries.runs.jobs import (
    daily_warehouse_run,
    twice_daily_run,
    warehouse_parity_replay,
)
from tierhouse.schemas import (
    BRONZE_TABLES,
    FEEDS,
    SALES,
    SILVER_TABLES,
    STAGING_TABLES,
    STORES,
)
from tierhouse.sources.warehouse import Warehouse

pytestmark = pytest.mark.side_by_side


def test_daily_runs_match_reference_model(spark, export, tmp_path):
    landing_tables = {"landing_lines": read_export(export)["landing_lines"]}
    reference = model.ReferenceWarehouse(landing_tables, legacy=False)
    for day in sorted(reference.deliveries):
        reference.run(day)

    actual_df = daily_warehouse_run(spark, export, into=str(tmp_path))

    expected_silver = [
        (name, None if row[1] is None else str(row[1]), *row[-3:])
        for name in model.MATCH_KEY_INDICES
        for row in reference.tables[f"{name}_scd"]
    ]
    assert_same_rows(actual_df, expected_silver)
    for table in (*STAGING_TABLES, *BRONZE_TABLES):
        assert_same_rows(
            Warehouse(spark, str(tmp_path)).read(table), reference.tables[table.name]
        )


def test_parity_checksums_are_reproducible_outside_spark(spark, export):
    legacy_reference = model.ReferenceWarehouse(read_export(export), legacy=True)
    tables = legacy_reference.tables
    for name in ("products", "stores", "dimdates"):
        snapshot = model.newest(tables[f"stg_{name}"], up_to=date(2024, 3, 7))
        tables[f"{name}_bronze"] = (
            snapshot if name == "dimdates" else model.deduplicate_latest(snapshot)
        )
    for day in sorted({date(2024, 3, 8), *legacy_reference.deliveries}):
        legacy_reference.run(day)
    id_lookups = [
        {r[0]: r[1] for r in tables[f"{n}_scd"]}
        for n in ("products", "customers", "stores")
    ]
    tables["sales_scd"] = [
        (
            *row[:2],
            *(lookup.get(key) for lookup, key in zip(id_lookups, row[2:5])),
            *row[5:],
        )
        for row in tables["sales_scd"]
    ]

    expected = []
    for table in (*STAGING_TABLES, *BRONZE_TABLES, *SILVER_TABLES):
        rows = [
            row[1:] if table in SILVER_TABLES else row for row in tables[table.name]
        ]
        current_count = sum(row[-1] == "True" for row in rows)
        expected.append(
            (table.name, len(rows), current_count, str(sum(map(_checksum, rows))))
        )
    assert_same_rows(warehouse_parity_replay(spark, export), expected)


def test_stores_refreshed_after_every_load(spark, export):
    staged_rows = read_export(export)["stg_stores"]
    bronze_rows = []
    for loaded_at in sorted({row[-1] for row in staged_rows}):
        latest_rows = model.newest([row for row in staged_rows if row[-1] <= loaded_at])
        bronze_rows = model.newest(
            bronze_rows + model.legacy_inserts(STORES, bronze_rows, latest_rows)
        )
    assert_same_rows(bronze_stores_refresh(spark, export), bronze_rows)


def test_gate_compares_each_extract_with_last_published_snapshot(spark, export):
    tables, expected = read_export(export), []
    for feed in FEEDS:
        staged_rows, bronze_rows = tables[feed.staging.name], set()
        for day in model.load_days(staged_rows):
            snapshot = {row[:-1] for row in model.newest(staged_rows, day)}
            known_ids = {row[0] for row in bronze_rows} - {None}
            lost_ids = known_ids - {row[0] for row in snapshot}
            is_truncated = 10 * len(lost_ids) > len(known_ids)
            status, refreshed_rows = (
                ("held", bronze_rows) if is_truncated else ("published", snapshot)
            )
            row_counts = (
                len(refreshed_rows - bronze_rows),
                len(bronze_rows - refreshed_rows),
                len(refreshed_rows),
            )
            expected.append(
                (
                    feed.name,
                    day,
                    len(snapshot),
                    len(known_ids),
                    len(lost_ids),
                    status,
                    *row_counts,
                )
            )
            bronze_rows = refreshed_rows
    assert_same_rows(gated_bronze_run(spark, export), expected)


def test_twice_daily_run_uses_null_safe_matching(spark, export):
    tables, expected = read_export(export), []
    key_indices_by_feed = model.MATCH_KEY_INDICES | {"products": (0, 2)}
    silver = {
        name: [(row[1:], row[-1]) for row in tables[f"{name}_scd"]]
        for name in key_indices_by_feed
    }
    for run_no in (1, 2):
        for name, key_indices in key_indices_by_feed.items():
            before, after = _get_comparison_snapshots(tables[f"stg_{name}"])[
                run_no - 1 : run_no + 1
            ]
            changes = [
                (row, row in after) for row in before ^ after if row[0] is not None
            ]
            if name == "sales":
                dimensions = (
                    silver[dim] for dim in ("products", "customers", "stores")
                )
                id_counts = [
                    Counter(r[0] for r, flag in rows if flag == "True")
                    for rows in dimensions
                ]
                join_fanouts = (
                    math.prod(counts[key] for counts, key in zip(id_counts, row[1:]))
                    for row, _ in changes
                )
                changes = [
                    change for change, n in zip(changes, join_fanouts) for _ in range(n)
                ]
            silver[name], outcome_counts = _merge_null_safe(
                silver[name], changes, key_indices
            )
            current_count = sum(flag == "True" for _, flag in silver[name])
            expected.append((run_no, name, *outcome_counts, len(after), current_count))
    assert_same_rows(twice_daily_run(spark, export), expected)


def test_sales_catch_up_equals_daily_refreshes(spark, export, tmp_path):
    _check_sales_catch_up(spark, export, str(tmp_path))


def test_customer_catch_up_equals_daily_merges(spark, export):
    _check_customer_catch_up(spark, export)


def test_catch_up_handles_multi_month_backlog(spark, tmp_path):
    export = write_export(tmp_path, generate_edge_case_tables(seed=3, load_days=130))
    _check_sales_catch_up(spark, export, str(tmp_path / "warehouse"))
    _check_customer_catch_up(spark, export)


def _get_comparison_snapshots(staged_rows):
    """Return snapshots of the previous day, the latest day's first load, and the full latest day."""
    latest_rows = model.newest(staged_rows)
    first_load_time = min((row[-1] for row in latest_rows), default=None)
    previous_rows = model.newest(
        [row for row in staged_rows if row[-1] < first_load_time]
    )
    snapshots = (
        previous_rows,
        [row for row in latest_rows if row[-1] == first_load_time],
        latest_rows,
    )
    return [{row[:-1] for row in rows} for rows in snapshots]


def _merge_null_safe(existing_rows, changes, key_indices):
    def get_merge_key(row):
        return tuple(row[i] for i in key_indices)

    change_keys = {(get_merge_key(row), is_insert) for row, is_insert in changes}
    merged_rows = []
    closed_count = 0
    reopened_count = 0
    for row, flag in existing_rows:
        if (get_merge_key(row), False) in change_keys:
            flag, closed_count = "False", closed_count + 1
        elif (get_merge_key(row), True) in change_keys and flag == "False":
            flag, reopened_count = "True", reopened_count + 1
        merged_rows.append((row, flag))
    existing_keys = {get_merge_key(row) for row, _ in existing_rows}
    inserts = [
        (row, "True")
        for row, is_insert in changes
        if is_insert and get_merge_key(row) not in existing_keys
    ]
    return merged_rows + inserts, (closed_count, reopened_count, len(inserts))


def _check_sales_catch_up(spark, export, warehouse_root):
    tables = read_export(export)
    bronze_rows = []
    expected = []
    for day in model.load_days(tables["stg_sales"]):
        inserts = model.legacy_inserts(
            SALES, bronze_rows, model.newest(tables["stg_sales"], day)
        )
        retained_rows = model.drop_orphan_sales(
            inserts, model.newest(tables["stg_customers"], day)
        )
        expected.append(
            (
                day,
                len(inserts),
                len(bronze_rows) + len(inserts) - len(retained_rows),
                len(retained_rows),
            )
        )
        bronze_rows = retained_rows
    assert_same_rows(
        bronze_sales_catch_up(spark, export, into=warehouse_root), expected
    )
    assert_same_rows(Warehouse(spark, warehouse_root).read(SALES.bronze), bronze_rows)


def _check_customer_catch_up(spark, export):
    staged_rows, history, before, day_offsets = (
        read_export(export)["stg_customers"],
        [],
        set(),
        [0],
    )
    for day in model.load_days(staged_rows):
        after = {row[:-1] for row in model.newest(staged_rows, day)}
        merge_time = datetime.combine(day, time(9))
        history = model.merge_scd2(
            "customers", history, list(before - after), list(after - before), merge_time
        )
        before = after
        day_offsets.append(len(history))
    actual = silver_customers_catch_up(spark, export).orderBy("surrogate_key").collect()
    assert [row.surrogate_key for row in actual] == list(range(1, len(history) + 1))
    for day_slice in map(slice, day_offsets, day_offsets[1:]):
        assert_same_rows(
            [row[1:] for row in actual[day_slice]],
            [row[1:] for row in history[day_slice]],
        )


def _checksum(row):
    def format_value(value):
        if isinstance(value, datetime) and value.microsecond:
            return str(value).rstrip("0")
        return "~" if value is None else str(value)

    return int(
        hashlib.md5("|".join(map(format_value, row)).encode()).hexdigest()[:15], 16
    )
