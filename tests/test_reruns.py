"""Tests that jobs are idempotent when rerun in the same warehouse."""

import pytest

from tests.support.compare import to_multiset
from tierhouse import Warehouse
from tierhouse.queries.catalog import JOBS
from tierhouse.schemas import SILVER_TABLES

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    "name",
    [
        "staging_load_run",
        "strict_file_load",
        "load_once_ledger",
        "bronze_refresh_run",
        "bronze_dimdates_refresh",
        "bronze_stores_refresh",
        "bronze_sales_idempotent_refresh",
        "warehouse_initial_load",
        "daily_versioned_run",
        "silver_clock_alignment",
        "gated_bronze_run",
        "twice_daily_run",
        "feed_quarantine",
        "stream_sales_ingest",
        "stream_customer_changes",
    ],
)
def test_rerun_returns_same_result(spark, odd, tmp_path, name):
    first_result = to_multiset(JOBS[name](spark, odd, into=str(tmp_path)))
    assert (
        first_result
        and to_multiset(JOBS[name](spark, odd, into=str(tmp_path))) == first_result
    )


@pytest.mark.parametrize(
    ("name", "column", "untouched"),
    [
        ("silver_sales_merge", "outcome", "kept"),
        ("customers_reload_parity", "outcome", "kept"),
        ("customers_versioned_merge", "outcome", "kept"),
        ("sales_correction_merge", "outcome", "kept"),
        ("stale_fact_rekey", "keys_replaced", 0),
    ],
)
def test_rerun_leaves_rows_unchanged(spark, odd, tmp_path, name, column, untouched):
    first_df, second_df = (JOBS[name](spark, odd, into=str(tmp_path)) for _ in range(2))
    assert (
        set(to_multiset(first_df.select(column)))
        > {(untouched,)}
        == set(to_multiset(second_df.select(column)))
    )
    assert to_multiset(second_df.drop(column)) == to_multiset(first_df.drop(column))


@pytest.mark.parametrize(
    "name",
    [
        "silver_merge_run",
        "sales_totals_delta",
        "dimension_interval_repair",
        "inferred_member_load",
    ],
)
def test_rerun_reports_no_changes(spark, odd, tmp_path, name):
    first_df, second_df = (JOBS[name](spark, odd, into=str(tmp_path)) for _ in range(2))
    assert second_df.isEmpty() and not first_df.isEmpty()


@pytest.mark.parametrize("name", ["silver_rollback", "dimension_version_compaction"])
def test_rerun_does_not_rewrite_partitions(spark, sample, tmp_path, name):
    parts_by_run = []
    for _ in range(2):
        JOBS[name](spark, sample, into=str(tmp_path))
        warehouse = Warehouse(spark, str(tmp_path))
        parts_by_run.append(
            [part for table in SILVER_TABLES for part in warehouse.parts(table)]
        )
    assert parts_by_run[0] == parts_by_run[1] and any(
        part.label for part in parts_by_run[0]
    )
