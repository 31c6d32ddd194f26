"""Streaming output is independent of batching, arrival order, replays and restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.support.compare import assert_same_rows
from tests.support.jobs import assert_matches_reference_sql
from tests.support.shop import deliveries
from tests.support.tables import create_df, march_datetime, write_landing_file
from tierhouse import FileDrop, Warehouse
from tierhouse.plans.staging import run_staging
from tierhouse.queries.catalog import JOBS
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import (
    LANDING_LINES,
    QUARANTINE,
    SALES,
    SALES_HISTORY,
    STORES,
)
from tierhouse.streaming.arrivals import (
    start_ingest_stream,
    ingest_lines,
    keep_newest_day,
    get_streamed_parts,
)
from tierhouse.streaming.sink import apply_batch_once, start_stream, read_parquet_stream

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def data(spark, odd):
    return Dataset(spark, odd)


def split_into_random_batches(df):
    """Split ``df`` by row hash into three batches that each mix rows from all days."""
    return [df.filter(pmod(F.hash(*df.columns), lit(3)) == n) for n in range(3)]


def run_micro_batches(warehouse, batches, job):
    """Apply ``job`` to each micro-batch and return the warehouse, reopening it after each one."""
    for batch_id, batch_df in enumerate(batches):
        apply_batch_once(warehouse, "fed", job, batch_df, batch_id)
        warehouse = Warehouse(warehouse.spark, warehouse.root)
    return warehouse


def read_streamed_sales(warehouse):
    return warehouse.read(SALES_HISTORY.table, get_streamed_parts(warehouse))


def test_ingests_out_of_order_lines(warehouse, data, odd):
    job = partial(ingest_lines, SALES)
    warehouse = run_micro_batches(
        warehouse, split_into_random_batches(data.lines()), job
    )
    assert_matches_reference_sql(
        warehouse.read(SALES.traced), "stream_sales_ingest", odd
    )
    assert not warehouse.read(QUARANTINE).isEmpty()


def test_reloading_existing_row_rewrites_only_its_folder(spark, warehouse):
    first = (None, "A", march_datetime(8))
    second = ("S2", "B", march_datetime(8))
    reloaded = (None, "A", march_datetime(8, 9))
    parts, job = [], partial(keep_newest_day, STORES)
    for batch_id, rows in enumerate([[first], [first, second], [reloaded]]):
        apply_batch_once(
            warehouse,
            "stores",
            job,
            create_df(spark, STORES.staging.schema, rows),
            batch_id,
        )
        parts.append(set(warehouse.parts(STORES.bronze)))
    assert parts[0] < parts[1] and parts[1] & parts[2] == parts[1] - parts[0]
    assert_same_rows(warehouse.read(STORES.bronze), [reloaded, second])


def test_stream_tracks_changes_as_loads_are_added_and_expire(spark, warehouse):
    drop = deliveries(
        spark, {day: {"customers": [f"C{day},Name,"]} for day in (1, 2, 20)}
    )
    for day in (2, 20):
        run_staging(Warehouse(spark, warehouse.root), drop, march_datetime(day, 13))
        changes_df = JOBS["stream_customer_changes"](
            spark, warehouse.root, into=warehouse.root
        )
    assert_same_rows(
        changes_df.selectExpr("day(load_day)", "left(change_action, 1) || customer_id"),
        [(1, "IC1"), (2, "DC1"), (2, "IC2"), (20, "DC2"), (20, "IC20")],
    )


def test_overwritten_file_is_reingested(spark, tmp_path):
    drop_dir = tmp_path / "the drop"
    write_landing_file(drop_dir / "b" / "sales.csv", march_datetime(1), "7")
    for day in (1, 2):
        write_landing_file(drop_dir / "a" / "sales.csv", march_datetime(day), str(day))
        staged_df = JOBS["stream_sales_ingest"](
            spark, str(drop_dir), into=str(tmp_path / "warehouse")
        )
    assert_same_rows(staged_df.select(SALES.id), zip([1, 2, 7]))


def test_replayed_batch_is_applied_exactly_once(spark, data, odd, tmp_path):
    class CrashingWarehouse(Warehouse):
        """Simulates a crash after the tables are committed but before Spark checkpoints the batch."""

        def commit(self, *updates):
            super().commit(*updates)
            raise InterruptedError

    root = str(tmp_path / "warehouse")
    source_dir = str(tmp_path / "inbox")
    data.lines().repartition(2).write.parquet(source_dir)
    source = read_parquet_stream(spark, source_dir, LANDING_LINES, files_per_batch=1)
    job = partial(ingest_lines, SALES)
    with pytest.raises(StreamingQueryException):
        start_stream(
            CrashingWarehouse(spark, root), "lines", source, job
        ).awaitTermination()
    start_stream(Warehouse(spark, root), "lines", source, job).awaitTermination()
    assert_matches_reference_sql(
        Warehouse(spark, root).read(SALES.traced), "stream_sales_ingest", odd
    )


def test_new_files_are_staged_incrementally(spark, warehouse, tmp_path):
    drop = FileDrop(spark, str(tmp_path / "drop"))
    for day in (9, 10):
        # The record with an unclosed quote is synthetic.
        write_landing_file(
            tmp_path / f"drop/{day}/stores.csv",
            march_datetime(day, 20),
            f"S{day},Main",
            '"broken',
        )
        write_landing_file(
            tmp_path / f"drop/{day}/notes.txt", march_datetime(day, 20), "no store"
        )
        start_ingest_stream(warehouse, drop, STORES).awaitTermination()
    staged_df = warehouse.read(STORES.traced).select("line_no", "store_id", "loaded_at")
    assert_same_rows(
        staged_df,
        [(2, "S9", march_datetime(9, 14)), (2, "S10", march_datetime(10, 15))],
    )
    assert_same_rows(warehouse.read(QUARANTINE).select("line_no"), zip([3, 3]))
