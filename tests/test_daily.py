"""Multi-day tests of the daily pipeline, covering each rule set and failure recovery."""

from dataclasses import replace
from itertools import count

import pytest

from tests.support.compare import assert_same_rows, to_multiset
from tests.support.shop import SHOP_RECORDS, deliveries, with_read_counter
from tests.support.tables import march_datetime
from tierhouse import (
    LEGACY,
    NET_CHANGES,
    VERSIONED,
    LineDrop,
    Step,
    Warehouse,
    run_day,
    run_deliveries,
)
from tierhouse.functions.clock import OPEN_END
from tierhouse.plans.bronze import ORPHANED_SALES, TruncatedExtractError
from tierhouse.plans.daily import ConstraintError, check_constraints, create_tables
from tierhouse.plans.repairs import rekey_sales
from tierhouse.plans.silver import UNRESOLVED_SALES, retry_unresolved
from tierhouse.plans.totals import STORE_DAY_TOTALS, update_store_totals
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import (
    BRONZE_TABLES,
    CUSTOMER_HISTORY,
    CUSTOMERS,
    SALES,
    SALES_HISTORY,
    SILVER_TABLES,
    STAGING_TABLES,
    STORE_HISTORY,
)
from tierhouse.sources.warehouse import SchemaMismatchError

pytestmark = pytest.mark.side_by_side


def read_customer_versions(warehouse):
    return warehouse.read(CUSTOMER_HISTORY.table).select(
        "customer_name", "start_time", "end_time"
    )


@pytest.mark.parametrize(
    ("rules", "end", "sales_in_bronze"),
    [(LEGACY, march_datetime(3, 9), [1, 0, 1]), (NET_CHANGES, OPEN_END, [1, 1, 1])],
    ids=["legacy", "net changes"],
)
def test_identical_daily_extracts(spark, warehouse, rules, end, sales_in_bronze):
    run_deliveries(
        warehouse,
        deliveries(spark, {1: SHOP_RECORDS, 2: SHOP_RECORDS, 3: SHOP_RECORDS}),
        rules,
    )
    assert_same_rows(
        read_customer_versions(warehouse), [("Ann", march_datetime(1, 9), end)]
    )
    log_df = (
        warehouse.run_log()
        .filter("layer = 'bronze' AND table_name = 'sales'")
        .orderBy("run_date")
    )
    assert [entry.counts["rows_after"] for entry in log_df.collect()] == sales_in_bronze


def test_versioned_rules_record_each_change_in_local_time(spark, warehouse):
    renamed = {"customers": ["C1,Anne,1990-01-01"]}
    run_deliveries(
        warehouse,
        deliveries(spark, {9: SHOP_RECORDS, 10: renamed, 30: SHOP_RECORDS}),
        VERSIONED,
    )
    expected = [
        ("Ann", march_datetime(9, 9), march_datetime(10, 10)),
        ("Anne", march_datetime(10, 10), march_datetime(30, 10)),
        ("Ann", march_datetime(30, 10), OPEN_END),
    ]
    assert_same_rows(read_customer_versions(warehouse), expected)
    sales_df = warehouse.read(SALES_HISTORY.table).select("start_time", "end_time")
    assert_same_rows(sales_df, [(march_datetime(9, 9), OPEN_END)])
    check_constraints(warehouse)


def test_run_resumed_after_each_commit_matches_uninterrupted_run(spark, tmp_path):
    class CrashingWarehouse(Warehouse):
        """Simulate an application crash just before a run's second commit that sets marks."""

        def commit(self, *updates):
            if any(update.marks for update in updates) and next(commit_attempts):
                raise InterruptedError
            super().commit(*updates)

    changed = {
        **SHOP_RECORDS,
        "stores": ["S1,Main", "S2,New"],
        "sales": ["2,P1,C1,S2,2024-03-02,1"],
    }
    source = deliveries(spark, {1: SHOP_RECORDS, 2: changed})
    baseline = Warehouse(spark, str(tmp_path / "steady"))
    root = str(tmp_path / "dying")
    run_deliveries(baseline, source)
    run_day(Warehouse(spark, root), source, march_datetime(1).date())
    for crash_count in count():
        commit_attempts = count()
        try:
            run_day(CrashingWarehouse(spark, root), source, march_datetime(2).date())
            break
        except InterruptedError:
            assert crash_count < 20

    assert crash_count > 5
    for table in (*STAGING_TABLES, *BRONZE_TABLES, *SILVER_TABLES):
        assert to_multiset(Warehouse(spark, root).read(table)) == to_multiset(
            baseline.read(table)
        )


def test_source_scan_count_is_independent_of_day_count(spark, tmp_path):
    scan_counts = []
    for num_days in (3, 12):
        files = {"stores": SHOP_RECORDS["stores"]}
        lines_df = deliveries(spark, dict.fromkeys(range(1, num_days + 1), files)).table
        instrumented_df, rows_read = with_read_counter(lines_df.coalesce(1))
        warehouse = Warehouse(spark, str(tmp_path / str(num_days)))
        run_deliveries(warehouse, LineDrop(instrumented_df))
        assert warehouse.run_log().filter("counts.staged = 1").count() == num_days
        scan_counts.append(rows_read.value / lines_df.count())
    assert scan_counts == [3, 3]


def test_pending_changes_are_applied_after_skipped_merge(spark, warehouse):
    source = deliveries(
        spark, {1: SHOP_RECORDS, 2: {"customers": ["C1,Anne,1990-01-01"]}}
    )
    run_day(
        warehouse, source, march_datetime(1).date(), VERSIONED, stop_after=Step.BRONZE
    )
    assert read_customer_versions(warehouse).isEmpty()
    run_day(warehouse, source, march_datetime(2).date(), VERSIONED)
    assert_same_rows(
        read_customer_versions(warehouse), [("Anne", march_datetime(2, 9), OPEN_END)]
    )
    assert warehouse.read(CUSTOMERS.changes).isEmpty()


def test_retry_inserts_early_arriving_sale_and_skips_deleted_sale(spark, warehouse):
    early = "1,P1,C1,S1,,1"
    deleted = "2,P1,C1,S1,,1"
    unresolvable = "3,P1,C1,S7,,1"
    first = {
        **SHOP_RECORDS,
        "stores": ["S9,Other"],
        "sales": [early, deleted, unresolvable],
    }
    second = {**SHOP_RECORDS, "sales": [early, unresolvable]}
    run_deliveries(warehouse, deliveries(spark, {1: first, 2: second}))
    assert_same_rows(warehouse.read(UNRESOLVED_SALES).select(SALES.id), zip([1, 2, 3]))
    merged_df = retry_unresolved(warehouse, march_datetime(2, 16))
    assert_same_rows(merged_df.select(SALES.id, "outcome"), [(1, "inserted")])
    assert_same_rows(warehouse.read(UNRESOLVED_SALES).select(SALES.id), zip([3]))


def test_orphaned_sale_enters_bronze_once_customer_arrives(spark, warehouse):
    first = {"customers": ["C9,Other,"], "sales": SHOP_RECORDS["sales"]}
    source = deliveries(spark, {1: first, 2: {"customers": SHOP_RECORDS["customers"]}})
    row_counts = []
    for day in (1, 2):
        run_day(warehouse, source, march_datetime(day).date(), stop_after=Step.BRONZE)
        row_counts.append(
            [warehouse.read(table).count() for table in (ORPHANED_SALES, SALES.bronze)]
        )
    assert row_counts == [[1, 0], [0, 1]]


def test_rekey_backfills_versioned_sale_for_late_arriving_store(spark, warehouse):
    run_deliveries(
        warehouse,
        deliveries(spark, {1: {**SHOP_RECORDS, "stores": []}, 2: SHOP_RECORDS}),
        VERSIONED,
    )
    assert warehouse.read(SALES_HISTORY.table).first().store_surrogate_key is None
    stores_df = warehouse.read(STORE_HISTORY.table).select("store_id", "surrogate_key")
    assert_same_rows(
        rekey_sales(warehouse).select("store_id", "store_surrogate_key"), stores_df
    )


def test_truncated_extract_is_rejected_before_bronze_is_modified(spark, warehouse):
    customers = [f"C{n},Name,1990-01-01" for n in range(10)]
    source = deliveries(
        spark, {1: {"customers": customers}, 2: {"customers": customers[:7]}}
    )
    with pytest.raises(TruncatedExtractError, match="from 10 to 7"):
        run_deliveries(warehouse, source, replace(NET_CHANGES, max_shrink=0.2))
    assert warehouse.read(CUSTOMERS.bronze).count() == 10
    run_deliveries(warehouse, source, replace(NET_CHANGES, max_shrink=0.5))
    assert warehouse.read(CUSTOMERS.bronze).count() == 7


def test_store_totals_match_latest_extract_after_skipped_day(spark, warehouse):
    extracts = {
        1: ["1,,,S1,,2", "2,,,S2,,1"],
        2: ["1,,,S1,,5"],
        3: ["1,,,S1,,5", "3,,,S1,,1"],
    }
    source = deliveries(
        spark, {day: {SALES.name: sales} for day, sales in extracts.items()}
    )
    for day in (1, 3):
        run_day(warehouse, source, march_datetime(day).date(), stop_after=Step.STAGING)
        update_store_totals(warehouse)
    assert_same_rows(
        warehouse.read(STORE_DAY_TOTALS), [("S1", None, 2, 6), ("S2", None, 0, 0)]
    )


def test_versioned_and_key_matched_rules_cannot_be_mixed(warehouse):
    create_tables(warehouse, VERSIONED)
    assert len(warehouse.schemas()) == 14
    with pytest.raises(SchemaMismatchError, match="sales_scd"):
        create_tables(warehouse, NET_CHANGES)


def test_key_violations_raise_constraint_error(spark, odd):
    with pytest.raises(ConstraintError, match="^0 faulty primary keys, [1-9]"):
        check_constraints(Dataset(spark, odd).warehouse(None, *SILVER_TABLES))
