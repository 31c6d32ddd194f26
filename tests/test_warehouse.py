"""Tests for warehouse commits, schema enforcement and the shared folder."""

import json
import threading
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr

from tests.support.compare import assert_same_rows
from tests.support.exports import EXPORTED_TABLES
from tierhouse import Warehouse
from tierhouse.schemas import BIGINT, TEXT, Table, build_schema
from tierhouse.session import (
    in_parallel,
    materialize,
    get_shared_dir,
    temporary_scratch,
)
from tierhouse.sources.folder import Folder
from tierhouse.sources.warehouse import Part, SchemaMismatchError, Update

NUMBERS_TABLE = Table("numbers", build_schema(id=BIGINT))


def test_write_is_invisible_until_committed(spark, warehouse):
    snapshot_df = warehouse.save(NUMBERS_TABLE, spark.range(1))
    batch = warehouse.write(NUMBERS_TABLE, spark.range(5, 7))
    assert_same_rows(Warehouse(spark, warehouse.root).read(NUMBERS_TABLE), zip([0]))

    warehouse.commit(Update(append={NUMBERS_TABLE: batch.parts}, marks={"done": 1}))
    reopened = Warehouse(spark, warehouse.root)
    assert_same_rows(reopened.read(NUMBERS_TABLE), zip([0, 5, 6]))
    assert_same_rows(snapshot_df, zip([0]))
    assert reopened.mark("done") == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.save(NUMBERS_TABLE, spark.range(1))
    with pytest.raises(FileExistsError):
        concurrent_writer.save(NUMBERS_TABLE, spark.range(2))
    assert Warehouse(spark, warehouse.root).read(NUMBERS_TABLE).count() == 1


@pytest.mark.parametrize("event_lost", [False, True])
def test_write_partitions_by_label_and_collects_metrics(
    spark, warehouse, monkeypatch, event_lost
):
    if event_lost:
        monkeypatch.setattr(
            Observation, "get", property(lambda _: threading.Event().wait())
        )
        monkeypatch.setattr("tierhouse.sources.warehouse._METRICS_WAIT_SECONDS", 0.1)
    label = expr("CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN 'b' END")
    batch = warehouse.write(NUMBERS_TABLE, spark.range(6), label, seen=count("*"))
    assert batch.metrics == {"seen": 6}
    assert_same_rows(batch.read("b"), zip([1, 4]))
    assert_same_rows(batch.read(), zip(range(6)))


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, NUMBERS_TABLE.schema
    )
    batch = warehouse.write(NUMBERS_TABLE, df, col("id") % 2, seen=count("*"))
    assert batch.metrics["seen"] == batch.read().count() == 50_000


def test_partitioned_data_can_be_attached(spark, warehouse, tmp_path):
    table = Table("named", build_schema(id=BIGINT, name=TEXT))
    path = str(tmp_path / "outside")
    spark.sql("SELECT 1L AS id, 'a' AS name, 0 AS n").write.partitionBy(
        "n", "id"
    ).parquet(path)
    warehouse.attach({table: [Part(path)]})
    assert_same_rows(warehouse.read(table), [(1, "a")])


def test_unused_paths_lists_only_unreferenced_managed_folders(
    spark, warehouse, tmp_path
):
    spark.range(1).write.parquet(external_path := str(tmp_path / "outside"))
    warehouse.attach({NUMBERS_TABLE: [Part(external_path)]})
    [uncommitted_part] = warehouse.write(NUMBERS_TABLE, spark.range(1)).parts
    live_part, dropped_part = warehouse.write(
        NUMBERS_TABLE, spark.range(2), col("id")
    ).parts
    warehouse.commit(Update({NUMBERS_TABLE: [live_part]}))
    assert sorted(warehouse.unused_paths()) == sorted(
        [uncommitted_part.path, dropped_part.path]
    )
    assert spark.read.parquet(external_path, uncommitted_part.path).count() == 2


def test_reclaim_preserves_live_attached_and_previous_run_data(spark, tmp_path):
    spark.range(1).write.parquet(external_path := str(tmp_path / "outside"))
    [previous_run_part] = (
        Warehouse(spark, str(tmp_path)).write(NUMBERS_TABLE, spark.range(1, 2)).parts
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.attach({NUMBERS_TABLE: [Part(external_path)]})
    warehouse.save(NUMBERS_TABLE, spark.range(5, 9))
    live_part, _ = warehouse.write(NUMBERS_TABLE, spark.range(2, 4), col("id")).parts
    warehouse.commit(Update({NUMBERS_TABLE: [live_part]}))

    assert len(warehouse.reclaim()) == 2 and warehouse.unused_paths() == [
        previous_run_part.path
    ]
    remaining_df = spark.read.parquet(
        external_path, str(tmp_path / NUMBERS_TABLE.name), recursiveFileLookup=True
    )
    assert_same_rows(remaining_df, zip([0, 1, 2]))


def test_temporary_scratch_deletes_only_its_own_tables(spark):
    retained_df = materialize(spark.range(3), "numbers")
    with temporary_scratch(spark):
        scratch_dfs = in_parallel(
            spark, [partial(materialize, spark.range(3), "numbers")] * 2
        )
        files = [
            Path(urlparse(file).path) for df in scratch_dfs for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert retained_df.count() == 3 and not any(file.exists() for file in files)


def test_live_folders_are_recognized_through_aliased_root(spark, tmp_path):
    root = tmp_path / "warehouse"
    alias = tmp_path / "alias"
    spark.range(1).write.parquet(table_path := str(root / NUMBERS_TABLE.name))
    warehouse = Warehouse(spark, f"{root}/")
    written_parts = warehouse.write(NUMBERS_TABLE, spark.range(2), col("id")).parts
    warehouse.commit(Update({NUMBERS_TABLE: [Part(table_path), *written_parts]}))
    alias.symlink_to(root)
    assert Warehouse(spark, alias.as_uri()).unused_paths() == []


def test_declared_schema_is_enforced(spark, warehouse):
    warehouse.create([NUMBERS_TABLE])
    assert warehouse.read(NUMBERS_TABLE).dtypes == [("id", "bigint")]
    with pytest.raises(SchemaMismatchError):
        warehouse.save(
            Table("numbers", build_schema(id=TEXT)), spark.sql("SELECT 'a' AS id")
        )


@pytest.mark.parametrize("table", EXPORTED_TABLES, ids=lambda table: table.name)
def test_declared_schemas_match_sample_data(spark, sample, table):
    stored_schema = spark.read.parquet(f"{sample}/{table.name}.parquet").schema
    assert stored_schema.simpleString() == table.schema.simpleString()


def test_intermediate_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("first", "last"), [(1, 1), (1, 2), (1, 1023), (1, 1024), (700, 900)]
)
def test_open_finds_latest_commit_in_few_lookups(spark, tmp_path, first, last):
    (tmp_path / "commits").mkdir()
    for number in range(first, last + 1):
        state = {
            "number": number,
            "schemas": {},
            "tables": {},
            "marks": {"step": number},
        }
        (tmp_path / "commits" / f"{number:012d}.json").write_text(json.dumps(state))
    with (
        patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as lookup_spy,
        patch.object(
            Folder, "names", autospec=True, side_effect=Folder.names
        ) as listing_spy,
    ):
        assert Warehouse(spark, str(tmp_path)).mark("step") == last
    assert lookup_spy.call_count <= 25 and listing_spy.called == (first > 1)
