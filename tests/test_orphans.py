"""Tests for counting orphan sales across multiple load days at once. All test data is synthetic."""

from tests.support.compare import assert_same_rows
from tests.support.plans import collect_operator_metrics
from tests.support.tables import create_df, march_datetime
from tierhouse.operators.loads import Loads
from tierhouse.operators.series import count_orphans_by_day
from tierhouse.schemas import SALES, STORES
from tierhouse.session import materialize


def single_file_loads(spark, feed, rows):
    return Loads.of(
        feed,
        materialize(create_df(spark, feed.staging.schema, rows).coalesce(1), "test"),
    )


def orphans(spark, sales, stores):
    """Count orphans per day from (transaction, store, day) ``sales`` and (store, day) ``stores``."""
    sales = [
        (sale_id, "P1", "C1", store_id, None, None, march_datetime(day))
        for sale_id, store_id, day in sales
    ]
    stores = [(store_id, "Main", march_datetime(day)) for store_id, day in stores]
    return count_orphans_by_day(
        single_file_loads(spark, SALES, sales),
        [single_file_loads(spark, STORES, stores)],
    )


def test_ids_are_not_shuffled_once_per_day(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    sales = [(n, f"S{n}", day) for n in range(200) for day in range(1, 8)]
    orphan_counts_df = orphans(spark, sales, [sale[1:] for sale in sales])
    assert (
        max(
            collect_operator_metrics(
                orphan_counts_df, "Exchange", "shuffleRecordsWritten"
            )
        )
        <= 2 * 200
    )


def test_handles_nulls_duplicates_and_added_or_removed_ids(spark):
    daily_sales = [
        (1, "S1"),
        (1, "S1"),
        (1, "S2"),
        (None, "S2"),
        (None, "S2"),
        (2, None),
        (3, "s1 "),
    ]
    sales = [(*sale, day) for sale in daily_sales for day in (1, 3, 4)] + [(4, "S9", 4)]
    stores = [("S1", 2), ("S1", 2), (None, 2), ("S7", 2), ("S2", 4), ("S9", 5)]
    assert_same_rows(
        orphans(spark, sales, stores),
        [
            (march_datetime(1).date(), "stores", 5, 1, 4, 3, False),
            (march_datetime(3).date(), "stores", 5, 1, 3, 2, True),
            (march_datetime(4).date(), "stores", 6, 1, 3, 3, False),
        ],
    )
    assert_same_rows(orphans(spark, [], stores), [])
