"""Tests that the steps of a long replay avoid needless per-row work. All test data is synthetic."""

import re

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, march_datetime
from tierhouse.functions.clock import OPEN_END
from tierhouse.operators.checks import sum_checksums
from tierhouse.operators.facts import resolve_keys
from tierhouse.operators.loads import Loads
from tierhouse.operators.merge import match_changes
from tierhouse.operators.refresh import STAYS, insert_unseen
from tierhouse.plans.history import read_active_dimensions, partition_label
from tierhouse.plans.parity import compute_table_fingerprints
from tierhouse.schemas import CUSTOMER_HISTORY, STORE_HISTORY, STORES
from tierhouse.session import materialize

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def materialize_range(spark, num_rows, *exprs):
    return materialize(
        spark.range(num_rows, numPartitions=1).selectExpr(*exprs), "test"
    )


def explain_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "values", [[], [0, 1, 1 << 20, 1 << 40], [(1 << 60) - 1] * 1000]
)
def test_checksum_sum_is_exact_beyond_64_bits(spark, values):
    total_df = create_df(spark, "value long", zip(values)).agg(
        sum_checksums("value").cast("string")
    )
    assert total_df.first()[0] == str(sum(values))


def test_fingerprints_use_integer_sums_without_grouping_keys(spark, warehouse, capsys):
    warehouse.save(
        STORES.staging,
        create_df(spark, STORES.staging.schema, [("S1", "Main", march_datetime(1))]),
    )
    plan = explain_plan(compute_table_fingerprints(warehouse), capsys)
    assert set(re.findall(r"keys=\[(.*?)\]", plan)) == {""}
    assert not re.search("conv.*decimal", plan)


def test_first_refresh_of_day_shuffles_once(spark, capsys):
    staged_rows = [("S1", "Main", march_datetime(8, hour)) for hour in (7, 9)]
    loads = Loads.of(STORES, create_df(spark, STORES.staging.schema, staged_rows))
    bronze_df = create_df(
        spark, STORES.bronze.schema, [("S1", "Main", march_datetime(7))]
    )
    refreshed_df = insert_unseen(bronze_df, loads)
    assert explain_plan(refreshed_df, capsys).count("Exchange hashpartitioning") == 1
    assert_same_rows(
        refreshed_df.filter(STAYS).select(*bronze_df.columns), staged_rows[1:]
    )


@pytest.mark.parametrize(
    ("threshold", "join"),
    [
        ("10m", "BroadcastHashJoin"),
        ("100k", "ShuffledHashJoin"),
        ("1k", "SortMergeJoin"),
    ],
)
def test_uses_sort_merge_join_only_if_changes_may_exceed_memory(
    spark, configure, capsys, threshold, join
):
    history_df = materialize_range(
        spark, 10_000, "md5(string(id)) AS store_id", "'True' AS current_flag_status"
    )
    changes_df = materialize_range(
        spark, 10_000, "md5(string(id)) AS store_id", "'DELETE' AS change_action"
    )
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    matched_df = match_changes(history_df, changes_df, STORE_HISTORY.match)
    assert join in explain_plan(matched_df, capsys)
    assert matched_df.filter("deletes = 1").count() == 10_000


def test_small_dimensions_are_broadcast_joined_before_shuffle(spark, configure, capsys):
    sales_df = materialize_range(
        spark, 10_000, "md5(string(id)) AS customer_id", "string(id) AS store_id"
    )
    scd_exprs = "id AS surrogate_key", "'True' AS current_flag_status"
    dimensions = {
        CUSTOMER_HISTORY: materialize_range(
            spark, 10_000, "md5(string(id)) AS customer_id", *scd_exprs
        ),
        STORE_HISTORY: materialize_range(spark, 1, "'7' AS store_id", *scd_exprs),
    }
    configure({BROADCAST_THRESHOLD_KEY: "20k"})
    resolved_df = resolve_keys(sales_df, dimensions)
    plan = explain_plan(resolved_df, capsys)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert [row[1:] for row in resolved_df.collect()] == [("7", 7, 0)]


def test_reading_active_dimensions_prunes_closed_partitions(spark, warehouse):
    table = STORE_HISTORY.table
    rows = [
        (n, "S1", "Main", march_datetime(1), OPEN_END, flag)
        for n, flag in enumerate(["True", "False"])
    ]
    warehouse.save(table, create_df(spark, table.schema, rows), partition_label())
    assert_same_rows(read_active_dimensions(warehouse)[STORE_HISTORY], rows[:1])
