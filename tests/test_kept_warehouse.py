"""Tests for jobs run in an already populated warehouse that continues to receive loads."""

from dataclasses import replace

import pytest

from tests.support.compare import assert_same_rows, to_multiset
from tests.support.exports import write_export
from tests.support.shop import SHOP_RECORDS, deliveries
from tests.support.tables import create_df, march_datetime, write_landing_file
from tierhouse import (
    LEGACY,
    NET_CHANGES,
    VERSIONED,
    FileDrop,
    Step,
    Warehouse,
    run_day,
    run_deliveries,
)
from tierhouse.functions.clock import OPEN_END
from tierhouse.operators.facts import with_dimension_attributes
from tierhouse.plans.daily import check_constraints
from tierhouse.plans.gate import held_extracts_table
from tierhouse.plans.history import read_dimensions
from tierhouse.plans.silver import UNRESOLVED_SALES, retry_unresolved, run_silver
from tierhouse.plans.staging import run_staging
from tierhouse.plans.totals import STORE_DAY_TOTALS
from tierhouse.queries.catalog import JOBS
from tierhouse.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    QUARANTINE,
    SALES,
    SALES_HISTORY,
    STORE_HISTORY,
)

pytestmark = pytest.mark.side_by_side
ANN = "C1,Ann,1990-01-01"
BOB = "C2,Bob,1991-01-01"
CY = "C0,Cy,1992-01-01"
SECOND_SALE = {"sales": [*SHOP_RECORDS["sales"], "2,P1,C1,S1,2024-03-02,1"]}


def run_job_in_warehouse(job_name, warehouse, source=None, **options):
    """Run the job in ``warehouse`` and return the reopened warehouse."""
    JOBS[job_name](
        warehouse.spark, source or warehouse.root, into=warehouse.root, **options
    )
    return Warehouse(warehouse.spark, warehouse.root)


def read_sales_with_dimensions(warehouse, *columns):
    facts_df = warehouse.read(SALES_HISTORY.table)
    return with_dimension_attributes(
        facts_df, read_dimensions(warehouse), columns
    ).select(SALES.id, *columns)


def test_totals_reflect_second_intraday_load_and_deleted_sale(
    spark, warehouse, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("drop")
    retained_sale = "1,,,S1,,1"
    deleted_sale = "2,,,S1,,5"
    runs = [
        ("a", 1, retained_sale),
        ("b", 1, deleted_sale),
        ("b", 1, deleted_sale),
        ("a", 2, retained_sale),
    ]
    for (sender, day, sale), expected_totals in zip(
        runs, [(1, 1), (2, 6), (2, 6), (1, 1)]
    ):
        write_landing_file(
            landing_dir / sender / "sales.csv", march_datetime(day), sale
        )
        run_staging(
            warehouse, FileDrop(spark, str(landing_dir)), march_datetime(day, 13)
        )
        warehouse = run_job_in_warehouse("sales_totals_delta", warehouse)
        assert_same_rows(
            warehouse.read(STORE_DAY_TOTALS), [("S1", None, *expected_totals)]
        )


def test_totals_reflect_loads_appended_to_export(warehouse, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    staged_rows = []
    loads = [
        (1, 1, march_datetime(1, 7)),
        (2, 5, march_datetime(1, 9)),
        (1, 1, march_datetime(2, 7)),
    ]
    for (sale_id, quantity, loaded_at), expected_totals in zip(
        loads, [(1, 1), (2, 6), (1, 1)]
    ):
        staged_rows.append((sale_id, None, None, "S1", None, quantity, loaded_at))
        export = write_export(export_dir, {"stg_sales": staged_rows})
        warehouse = run_job_in_warehouse("sales_totals_delta", warehouse, export)
        assert_same_rows(
            warehouse.read(STORE_DAY_TOTALS), [("S1", None, *expected_totals)]
        )


@pytest.mark.parametrize(
    ("rules", "sizes"), [(NET_CHANGES, [0, 1, 0, 1]), (LEGACY, [0, 0, 0, 0])]
)
def test_orphan_handling_when_customers_change_without_new_sales_loads(
    spark, warehouse, rules, sizes
):
    without_customer = {"customers": [BOB]}
    with_customer = {"customers": [ANN]}
    records_by_day = {
        1: SHOP_RECORDS | without_customer,
        12: with_customer,
        13: without_customer,
        30: with_customer,
    }
    run_deliveries(warehouse, deliveries(spark, records_by_day), rules)
    log_df = (
        warehouse.run_log()
        .filter("layer = 'bronze' AND table_name = 'sales'")
        .orderBy("run_date")
    )
    assert [entry.counts["rows_after"] for entry in log_df.collect()] == sizes
    assert_same_rows(
        read_sales_with_dimensions(warehouse, "customer_id"), [(1, "C1")] * sizes[-1]
    )


def test_customer_rebuild_preserves_sales_references(spark, warehouse):
    sales_records = [f"{n},P1,C{n},S1,,1" for n in (1, 2, 0)]
    records_by_day = {
        1: SHOP_RECORDS | {"customers": [ANN, BOB], "sales": sales_records[:2]},
        20: {"customers": [BOB, CY]},
        21: {"sales": sales_records[1:]},
    }
    source = deliveries(spark, records_by_day)
    run_deliveries(warehouse, source, before=march_datetime(21).date())
    old_keys = to_multiset(
        warehouse.read(CUSTOMER_HISTORY.table).select("surrogate_key")
    )
    warehouse = run_job_in_warehouse("silver_customers_catch_up", warehouse)
    run_deliveries(warehouse, source)

    check_constraints(warehouse)
    assert_same_rows(
        read_sales_with_dimensions(warehouse, "customer_name"),
        [(1, "Ann"), (2, "Bob"), (0, "Cy")],
    )
    current_df = warehouse.read(CUSTOMER_HISTORY.table).filter(
        "current_flag_status = 'True'"
    )
    assert_same_rows(current_df.select("customer_name"), zip(["Bob", "Cy"]))
    assert min(to_multiset(current_df.select("surrogate_key"))) > max(old_keys)


def test_listing_unresolved_sales_preserves_pending_changes(spark, warehouse):
    unknown_store = {"stores": ["S9,Other"], "sales": ["2,P1,C1,S1,,1"]}
    source = deliveries(
        spark,
        {1: SHOP_RECORDS, 2: unknown_store, 3: {"stores": SHOP_RECORDS["stores"]}},
    )
    run_deliveries(warehouse, source, before=march_datetime(3).date())
    warehouse = run_job_in_warehouse("sales_unresolved", warehouse)
    pending_df = warehouse.read(UNRESOLVED_SALES).select(SALES.id, "change_action")
    assert_same_rows(pending_df, [(1, "DELETE"), (2, "INSERT")])
    run_deliveries(warehouse, source)
    retried_df = retry_unresolved(warehouse, march_datetime(3, 16)).select(
        SALES.id, "outcome"
    )
    assert_same_rows(retried_df, [(1, "closed"), (2, "inserted")])


@pytest.mark.parametrize("way", ["job", "rule", "versioned"])
def test_sales_timestamps_use_consistent_time_zone(spark, warehouse, way):
    source = deliveries(spark, {1: SHOP_RECORDS, 2: SECOND_SALE})
    rules = VERSIONED if way == "versioned" else NET_CHANGES
    run_day(warehouse, source, march_datetime(1).date(), rules)
    if way == "rule":
        rules = replace(rules, facts_in_utc=False)
    else:
        warehouse = run_job_in_warehouse("silver_clock_alignment", warehouse)
    run_day(warehouse, source, march_datetime(2).date(), rules)
    assert_same_rows(
        read_sales_with_dimensions(warehouse, "start_time"),
        [(1, march_datetime(1, 9)), (2, march_datetime(2, 9))],
    )


def test_rejected_records_are_quarantined_exactly_once(
    spark, warehouse, tmp_path_factory
):
    # The unclosed quotes are synthetic test data.
    landing_dir = tmp_path_factory.mktemp("drop")
    source = FileDrop(spark, str(landing_dir))
    write_landing_file(landing_dir / "stores.csv", march_datetime(1), '"first')
    run_staging(warehouse, source, march_datetime(1, 13))
    warehouse = run_job_in_warehouse("feed_quarantine", warehouse, str(landing_dir))
    write_landing_file(landing_dir / "stores.csv", march_datetime(2), '"second')
    warehouse = run_job_in_warehouse("feed_quarantine", warehouse, str(landing_dir))
    assert warehouse.read(QUARANTINE).count() == 2
    run_staging(warehouse, source, march_datetime(2, 13))
    assert_same_rows(
        warehouse.read(QUARANTINE).select("line_text"), zip(['"first', '"second'])
    )


def test_bronze_catch_up_changes_propagate_to_silver(spark, warehouse):
    source = deliveries(
        spark, {1: SHOP_RECORDS, 2: {"sales": SECOND_SALE["sales"][1:]}}
    )
    run_day(warehouse, source, march_datetime(1).date())
    run_day(warehouse, source, march_datetime(2).date(), stop_after=Step.STAGING)
    warehouse = run_job_in_warehouse("bronze_sales_catch_up", warehouse)
    run_day(warehouse, source, march_datetime(2).date())
    assert_same_rows(
        read_sales_with_dimensions(warehouse, "end_time"),
        [(1, march_datetime(2, 15)), (2, OPEN_END)],
    )


def test_held_extract_does_not_close_silver_rows(spark, warehouse):
    customer_records = [f"C{n},Name,1990-01-01" for n in range(10)]
    records_by_day = {
        day: {"customers": customer_records[:size]}
        for day, size in {1: 10, 2: 8, 3: 9}.items()
    }
    run_staging(warehouse, deliveries(spark, records_by_day), march_datetime(3, 13))
    warehouse = run_job_in_warehouse("gated_bronze_run", warehouse)
    assert warehouse.read(held_extracts_table(CUSTOMERS)).count() == 8
    merged_df = run_silver(warehouse, march_datetime(3, 15))[CUSTOMER_HISTORY]
    assert_same_rows(merged_df.select("outcome"), [("inserted",)] * 9)


def test_surrogate_keys_are_not_reused_after_rollback(spark, warehouse):
    source = deliveries(spark, {1: SHOP_RECORDS, 5: {"stores": ["S3,Later"]}})
    table = STORE_HISTORY.table
    run_day(warehouse, source, march_datetime(1).date())
    bad_df = create_df(
        spark, table.schema, [(10**9, "S2", "Bad", march_datetime(3), OPEN_END, "True")]
    )
    warehouse.save(table, warehouse.read(table).union(bad_df))
    warehouse = run_job_in_warehouse("silver_rollback", warehouse)
    run_day(warehouse, source, march_datetime(5).date())
    keys_by_store = dict(
        warehouse.read(table).select("store_id", "surrogate_key").collect()
    )
    assert keys_by_store.keys() == {"S1", "S3"} and keys_by_store["S3"] > 10**9


def test_inferred_members_preserve_referential_integrity(spark, warehouse):
    source = deliveries(
        spark, {1: SHOP_RECORDS, 2: {"sales": ["2,P7,,S1,,1", "3,P7,C1,,,1"]}}
    )
    run_day(warehouse, source, march_datetime(1).date())
    run_day(warehouse, source, march_datetime(2).date(), stop_after=Step.STAGING)
    warehouse = run_job_in_warehouse(
        "inferred_member_load", warehouse, run_date=march_datetime(2).date()
    )
    check_constraints(warehouse)
    expected = [(1, "P1", "Tea", "C1"), (2, "P7", None, None), (3, "P7", None, "C1")]
    assert_same_rows(
        read_sales_with_dimensions(
            warehouse, "product_id", "product_name", "customer_id"
        ),
        expected,
    )
    stores_df = warehouse.read(STORE_HISTORY.table).select("store_id", "start_time")
    assert_same_rows(
        stores_df, [("S1", march_datetime(1, 9)), (None, march_datetime(2, 9))]
    )
