"""Tests for bronze refreshes: legacy rule pitfalls, their fixes, and orphan handling."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, march_datetime
from tierhouse.operators.loads import Loads, apply_retention
from tierhouse.operators.refresh import (
    HELD,
    STAYS,
    OrphanPolicy,
    append_newest,
    drop_orphans,
    insert_unseen,
    replace_snapshot,
)
from tierhouse.schemas import STORES


def run_refresh(spark, refresh, bronze_rows, staged_rows, **options):
    schema = STORES.staging.schema
    loads = Loads.of(STORES, create_df(spark, schema, staged_rows))
    return (
        refresh(create_df(spark, schema, bronze_rows), loads, **options)
        .filter(STAYS)
        .drop(HELD, STAYS)
    )


def test_row_with_null_is_duplicated_unless_null_safe(spark):
    rows = [("S1", None, march_datetime(8))]
    assert_same_rows(run_refresh(spark, insert_unseen, rows, rows), rows * 2)
    assert_same_rows(
        run_refresh(spark, insert_unseen, rows, rows, null_safe=True), rows
    )


def test_rerun_inserts_earlier_load_unless_deduplicated_first(spark):
    staged_rows = [
        ("S1", "Main", march_datetime(8, 7)),
        ("S1", "Main", march_datetime(8, 9)),
    ]
    bronze_rows = staged_rows[1:]
    assert_same_rows(
        run_refresh(spark, insert_unseen, bronze_rows, staged_rows), staged_rows
    )
    assert_same_rows(
        run_refresh(spark, insert_unseen, bronze_rows, staged_rows, dedupe_first=True),
        bronze_rows,
    )


def test_unchanged_row_is_dropped_unless_load_times_are_compared(spark):
    bronze_rows = [("S1", "Main", march_datetime(7))]
    staged_rows = [("S1", "Main", march_datetime(8))]
    assert_same_rows(
        run_refresh(
            spark, insert_unseen, bronze_rows, staged_rows, compare_load_time=False
        ),
        [],
    )
    assert_same_rows(
        run_refresh(spark, insert_unseen, bronze_rows, staged_rows), staged_rows
    )


def test_append_duplicates_on_rerun_but_replace_is_idempotent(spark):
    rows = [("S1", "Main", march_datetime(8)), (None, None, march_datetime(8))]
    assert_same_rows(run_refresh(spark, append_newest, rows, rows), rows * 2)
    assert_same_rows(run_refresh(spark, replace_snapshot, rows, rows * 2), rows)


@pytest.mark.parametrize("refresh", [append_newest, insert_unseen, replace_snapshot])
def test_empty_staging_deletes_nothing(spark, refresh):
    bronze_rows = [("S1", "Main", march_datetime(1))] * 2
    assert_same_rows(run_refresh(spark, refresh, bronze_rows, []), bronze_rows)


@pytest.mark.parametrize(
    ("rule", "parents", "kept"),
    [
        (OrphanPolicy.NOT_IN, [10, 20], [10, None]),
        (OrphanPolicy.NOT_IN, [10, None], [10, None, 30]),
        (OrphanPolicy.NOT_IN, [], []),
        (OrphanPolicy.DROP, [10, 10, None], [10, None]),
        (OrphanPolicy.DROP, [], [None]),
        (OrphanPolicy.KEEP, [], [10, None, 30]),
    ],
)
def test_orphan_policies(spark, rule, parents, kept):
    df = create_df(
        spark, "id int, stays boolean", [(10, True), (None, True), (30, True)]
    )
    flagged_df = drop_orphans(df, "id", create_df(spark, "id int", zip(parents)), rule)
    assert_same_rows(flagged_df.filter(STAYS).select("id"), zip(kept))


def test_retention_keeps_rows_at_cutoff_and_null_timestamps(spark):
    df = create_df(
        spark,
        "loaded_at timestamp_ntz",
        zip([march_datetime(3, 23), march_datetime(4, 0), None]),
    )
    assert_same_rows(
        apply_retention(df, march_datetime(4).date()), zip([march_datetime(4, 0), None])
    )


def test_reading_latest_day_prunes_older_files(spark, at_scale, tmp_path):
    schema = STORES.staging.schema
    table_dir = tmp_path / "stg stores"
    for day in (6, 7, 8):
        create_df(spark, schema, [("S1", "Main", march_datetime(day))]).write.parquet(
            str(table_dir / str(day))
        )
    staging_df = spark.read.schema(schema).parquet(
        str(table_dir), recursiveFileLookup=True
    )
    loads = Loads.of_files(STORES, staging_df)
    for path in table_dir.glob("[67]/*.parquet"):
        # Deliberately corrupt the older files so that any read of them fails.
        path.write_bytes(b"\0" * path.stat().st_size)
    assert [day.day for day in loads.days] == [6, 7, 8]
    assert_same_rows(loads.newest(), [("S1", "Main", march_datetime(8))])
