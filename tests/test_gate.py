"""The quality gate shares work across the days of a backlog. All test data is synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import create_arrow_table, create_df, march_datetime
from tierhouse import Warehouse
from tierhouse.functions.clock import load_day
from tierhouse.operators.refresh import replace_snapshot
from tierhouse.plans.gate import gate_decisions, held_extracts_table, run_gate
from tierhouse.schemas import STORES
from tierhouse.sources.warehouse import Batch, Part, Update


def extract(day, size=20, first_id=None):
    """Build store rows with nulls and duplicates. One ID changes daily unless ``first_id`` is set."""
    first_id = day if first_id is None else first_id
    rows = [(f"S{first_id + n}", "Main", march_datetime(day)) for n in range(size)]
    null_id_rows = [
        (None, f"Shop {day}", march_datetime(day)),
        (None, None, march_datetime(day)),
    ]
    reloaded_rows = [
        (f"S{first_id}", name, march_datetime(day, 9)) for name in ("Main", None)
    ]
    return rows + rows[:3] + null_id_rows + reloaded_rows


def attach(warehouse, tmp_path, *files):
    """Attach a staging export with special characters in its path and identical file mtimes."""
    export_dir = tmp_path / "export 100% + more"
    export_dir.mkdir()
    for n, rows in enumerate(files):
        pq.write_table(
            create_arrow_table(STORES.staging.schema, rows), export_dir / f"{n}.parquet"
        )
        os.utime(export_dir / f"{n}.parquet", (1, 1))
    warehouse.attach({STORES.staging: [Part(str(export_dir))]})


def read_gate_decisions(warehouse):
    decisions_df = gate_decisions(warehouse).orderBy("load_day")
    return [(row.known_ids, row.lost_ids, row.status) for row in decisions_df.collect()]


def test_prunes_files_by_load_day(warehouse, tmp_path, monkeypatch):
    scanned_file_counts = []

    def replace_snapshot_spy(bronze_df, loads):
        scan = loads.newest()._jdf.queryExecution().sparkPlan().collectLeaves().head()
        scanned_file_counts.append(scan.selectedPartitions().totalNumberOfFiles())
        return replace_snapshot(bronze_df, loads)

    monkeypatch.setattr("tierhouse.plans.gate.replace_snapshot", replace_snapshot_spy)
    null_id_rows = [(None, "Kiosk", march_datetime(3))]
    attach(
        warehouse,
        tmp_path,
        extract(1) + extract(2)[:9],
        extract(2)[9:],
        extract(3),
        null_id_rows,
    )
    run_gate(warehouse, STORES)
    assert scanned_file_counts == [1, 2, 2]
    assert_same_rows(
        gate_decisions(warehouse).select("snapshot_rows"), zip([23, 23, 24])
    )


def test_counts_ids_without_rereading_refresh_output(warehouse, tmp_path, monkeypatch):
    attach(warehouse, tmp_path, extract(1) + extract(2, size=9) + extract(3))
    monkeypatch.setattr(
        Batch, "read", lambda *_: pytest.fail("a refresh was read back")
    )
    run_gate(warehouse, STORES)
    assert read_gate_decisions(warehouse) == [
        (0, 0, "published"),
        (20, 11, "held"),
        (20, 2, "published"),
    ]


@pytest.mark.side_by_side
def test_extracts_can_be_held_for_more_than_a_week(warehouse, tmp_path):
    sizes = [20, *range(1, 8), 19]
    attach(
        warehouse,
        tmp_path,
        *(extract(day, n, 0) for day, n in enumerate(sizes, start=1)),
    )
    run_gate(warehouse, STORES)
    held_decisions = [(20, 20 - size, "held") for size in sizes[1:-1]]
    assert read_gate_decisions(warehouse) == [
        (0, 0, "published"),
        *held_decisions,
        (20, 1, "published"),
    ]


@pytest.mark.side_by_side
def test_handles_null_ids_and_null_load_times(warehouse, tmp_path):
    rows = [
        (None, "Main", march_datetime(1)),
        ("S1", None, march_datetime(2)),
        (None, None, march_datetime(3)),
    ]
    attach(warehouse, tmp_path, [], rows, [("S2", "Main", None)])
    run_gate(warehouse, STORES)
    assert read_gate_decisions(warehouse) == [
        (0, 0, "published"),
        (0, 0, "published"),
        (1, 1, "held"),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "loaded_at",
    [march_datetime(1), march_datetime(2), None],
    ids=["older", "same day", "null"],
)
def test_backfill_matches_daily_runs(spark, tmp_path, loaded_at):
    extracts = [extract(2), extract(3), extract(4, size=9), extract(5)]
    backfill, daily = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at-once", "daily")
    )
    bronze_rows = [
        ("S1", "Not staged", loaded_at),
        *((f"S{n}", "Old", march_datetime(1)) for n in range(2, 21)),
    ]
    for warehouse in (backfill, daily):
        warehouse.save(
            STORES.bronze, create_df(spark, STORES.bronze.schema, bronze_rows)
        )
    attach(backfill, tmp_path, *reversed(extracts))
    run_gate(backfill, STORES)
    for rows in extracts:
        batch = daily.write(
            STORES.staging, create_df(spark, STORES.staging.schema, rows), load_day()
        )
        daily.commit(Update(append={STORES.staging: batch.parts}))
        run_gate(daily, STORES)
    assert_same_rows(gate_decisions(backfill), gate_decisions(daily))
    for table in (STORES.bronze, STORES.changes, held_extracts_table(STORES)):
        assert backfill.parts(table)
        assert_same_rows(backfill.read(table), daily.read(table))
