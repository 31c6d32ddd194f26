"""Loading real files from a drop folder. The faulty records here are made up for the tests."""

import gzip
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, right, substring_index

from tests.support.compare import assert_same_rows
from tests.support.exports import read_export
from tests.support.jobs import assert_matches_reference_sql
from tests.support.tables import march_datetime, write_landing_file
from tierhouse import BadRecords, FileDrop
from tierhouse.plans.archive import UPLOAD_LEDGER, archive_new_content
from tierhouse.plans.staging import LOAD_LEDGER, BadRecordError, run_staging
from tierhouse.queries.catalog import JOBS
from tierhouse.schemas import QUARANTINE, STORES


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "the drop").mkdir()
    return tmp_path / "the drop"


@pytest.fixture
def drop(spark, folder):
    return FileDrop(spark, str(folder))


def test_line_numbers_continue_across_file_splits(drop, folder, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "a.csv": [f"{n},é\r" * (n % 5) for n in range(2000)],
        "b.csv": ["", "x" * 9000, "y"],
    }
    for name, records in files.items():
        write_landing_file(folder / name, march_datetime(9), *records)
    lines_df = drop.lines(lit(True)).withColumn("file_path", right("file_path", lit(5)))
    expected = [
        (name, march_datetime(9), line_no, text)
        for name, records in files.items()
        for line_no, text in enumerate(["header", *records], start=1)
    ]
    assert_same_rows(lines_df, expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name",
    [
        "feed_schema_inference",
        "feed_quarantine",
        "strict_file_load",
        "daily_versioned_run",
    ],
)
def test_jobs_return_same_result_for_files_and_exported_lines(
    spark, sample, tmp_path, name
):
    lines = sorted(read_export(sample)["landing_lines"])
    for n, ((path, uploaded_at), file_lines) in enumerate(
        groupby(lines, key=lambda line: line[:2])
    ):
        header, *records = (line[3] for line in file_lines)
        write_landing_file(
            tmp_path / str(n) / path, uploaded_at, *records, header=header
        )
    result = JOBS[name](spark, str(tmp_path))
    if "file_path" in result.columns:
        result = result.withColumn("file_path", substring_index("file_path", "/", -3))
    assert_matches_reference_sql(result, name, sample)


def test_lists_and_reads_compressed_files(drop, folder):
    compressed = gzip.compress(b"header\nlast line without a line feed")
    (folder / "notes.txt.gz").write_bytes(compressed)
    assert_same_rows(drop.listing().select("size_bytes"), [(len(compressed),)])
    lines_df = drop.lines(lit(True)).select("line_no", "line_text")
    assert_same_rows(lines_df, [(1, "header"), (2, "last line without a line feed")])


def test_overwritten_file_is_loaded_once_per_version(warehouse, drop, folder):
    run_staging(warehouse, drop, march_datetime(8, 13))
    for day, name in ((9, "Winter"), (10, "Summer")):
        write_landing_file(
            folder / "east" / "stores.csv", march_datetime(day, 13), f"S1,{name}"
        )
        run_staging(warehouse, drop, march_datetime(day, 13))
        run_staging(warehouse, drop, march_datetime(day, 13))
    expected = [
        ("S1", "Winter", march_datetime(9, 7)),
        ("S1", "Summer", march_datetime(10, 8)),
    ]
    assert_same_rows(warehouse.read(STORES.staging), expected)


def test_file_is_staged_when_due_and_expires_after_a_week(warehouse, drop, folder):
    write_landing_file(folder / "stores.csv", march_datetime(1, 14), "S1,Main")
    row_counts = []
    for run_time in (
        march_datetime(1, 15),
        march_datetime(2, 13),
        march_datetime(9, 13),
        march_datetime(10, 13),
    ):
        run_staging(warehouse, drop, run_time)
        row_counts.append(warehouse.read(STORES.staging).count())
    assert row_counts == [0, 1, 1, 0]


def test_late_arriving_files_are_staged_without_duplicates(warehouse, drop, folder):
    write_landing_file(folder / "b" / "stores.csv", march_datetime(9, 5), "S2,Prompt")
    run_staging(warehouse, drop, march_datetime(9, 13))
    write_landing_file(folder / "a" / "stores.csv", march_datetime(9, 4), "S1,Late")
    write_landing_file(folder / "c" / "stores.csv", march_datetime(9, 6), "S3,Late")
    run_staging(warehouse, drop, march_datetime(9, 14))
    assert_same_rows(
        warehouse.read(STORES.staging).select("store_id"), zip(["S1", "S2", "S3"])
    )


@pytest.fixture
def one_bad_record(folder):
    write_landing_file(
        folder / "a" / "stores.csv", march_datetime(9), "S1,Good", 'S2,"Broken'
    )
    write_landing_file(folder / "b" / "stores.csv", march_datetime(9), "S3,Clean")


@pytest.mark.usefixtures("one_bad_record")
def test_bad_record_stays_quarantined_after_its_load_expires(warehouse, drop):
    run_staging(warehouse, drop, march_datetime(9, 13))
    assert_same_rows(
        warehouse.read(STORES.staging).select("store_id"), zip(["S1", "S3"])
    )
    run_staging(warehouse, drop, march_datetime(30, 13))
    quarantined_df = warehouse.read(QUARANTINE).drop("file_path")
    assert_same_rows(
        quarantined_df,
        [(march_datetime(9), 3, "stores", "broken_quote", None, 'S2,"Broken')],
    )


@pytest.mark.usefixtures("one_bad_record")
def test_refuse_file_policy_rejects_file_with_bad_record(warehouse, drop):
    run_staging(
        warehouse, drop, march_datetime(9, 13), bad_records=BadRecords.REFUSE_FILE
    )
    assert_same_rows(warehouse.read(STORES.staging).select("store_id"), zip(["S3"]))
    assert_same_rows(
        warehouse.read(LOAD_LEDGER).select("status"), zip(["refused", "loaded"])
    )


@pytest.mark.usefixtures("one_bad_record")
def test_abort_run_policy_raises_on_bad_record(warehouse, drop):
    with pytest.raises(BadRecordError, match="1 bad stores records"):
        run_staging(
            warehouse, drop, march_datetime(9, 13), bad_records=BadRecords.ABORT_RUN
        )
    assert not warehouse.schemas()


def test_archive_retains_overwritten_file_content(warehouse, drop, folder):
    records_by_day = {1: ["S1,A", "S2,B"], 2: ["S1,A", "S2,B"], 3: ["S2,B", "S1,A"]}
    for day, records in records_by_day.items():
        write_landing_file(folder / "stores.csv", march_datetime(day), *records)
        archive = archive_new_content(warehouse, drop, march_datetime(day, 13))
    ledger_df = warehouse.read(UPLOAD_LEDGER).select(
        F.day("run_date"), "status", "lines_loaded"
    )
    assert_same_rows(
        ledger_df, [(1, "loaded", 2), (2, "unchanged", 0), (3, "loaded", 2)]
    )
    run_staging(warehouse, archive, march_datetime(3, 13))
    assert_same_rows(
        warehouse.read(STORES.staging).select(F.day("loaded_at")), zip([1, 1, 3, 3])
    )
