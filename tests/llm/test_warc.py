"""Archives written and read back. The damaged and nested ones are made up for the tests."""

import gzip
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    create_df_with_conflicting_columns,
    fail_first_attempt,
    random_sentence,
    save_tables,
)
from tests.support.compare import assert_same_rows, run_duckdb
from tierhouse.llm.queries import ARCHIVED_PAGES_SQL, archive_round_trip
from tierhouse.llm.warc import list_archives, read_archives, write_archives
from tierhouse.llm.warc_members import ArchiveReader

pytestmark = pytest.mark.side_by_side
PAGES_SCHEMA = "page_id long, url string, html string"


def build_gzip_member(payload, level=6):
    """Build a gzipped WARC record as a third-party writer would."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_in_splits(content, split_size):
    splits = pairwise(range(0, len(content) + split_size, split_size))
    return [
        record
        for split in splits
        for record in ArchiveReader(pa.BufferReader(content)).records(*split)
    ]


def test_sample_round_trip_matches_reference_sql(spark, sample):
    assert_same_rows(
        archive_round_trip(spark, sample), run_duckdb(ARCHIVED_PAGES_SQL, sample)
    )


def test_revisit_records_require_payloads_of_at_least_100_bytes(spark, tmp_path):
    payloads = [
        None,
        "",
        "é" * 49 + "x",
        "é" * 50,
        random_sentence(random.Random(0), 200_000),
    ]
    rows = [
        (50 - n, None, html) for n, html in enumerate(payloads * 3 + ["é" * 50] * 30)
    ]
    data_dir = save_tables(
        tmp_path,
        pages=create_df_with_conflicting_columns(
            spark, [*rows, rows[3], rows[-1]], PAGES_SCHEMA
        ),
    )
    result_df = archive_round_trip(spark, data_dir)
    assert result_df.filter("record_type = 'revisit'").count() == 35
    assert_same_rows(result_df, run_duckdb(ARCHIVED_PAGES_SQL, data_dir))


def test_parallel_read_returns_each_record_once_after_write_retries(spark, tmp_path):
    rng = random.Random(1)
    archive_dir = tmp_path / "a crawl"
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08"
    url = "http://a.example/é\r\nX: y"
    rows = [
        (n, url, fake_boundary + random_sentence(rng, 300)) for n in (None, *range(400))
    ]
    write_archives(
        fail_first_attempt(
            create_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA)
        ),
        str(archive_dir),
    )
    records_df = read_archives(
        list_archives(spark, str(archive_dir)), range_bytes=9_000
    )
    result_df = records_df.selectExpr(
        "bigint(headers['x-page-id'])", "headers['warc-target-uri']", "string(payload)"
    )
    assert_same_rows(
        result_df, [(n, "http://a.example/%C3%A9%0D%0AX:%20y", t) for n, _, t in rows]
    )
    for file in archive_dir.glob("*.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )


@pytest.mark.parametrize("size", [1, 2, 37, 10**6])
def test_split_can_start_at_any_byte_offset(size):
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        build_gzip_member(b"inner"),
        b"last",
    ]
    content = b"".join(build_gzip_member(payload, level=0) for payload in payloads)
    assert [record["payload"] for record in read_in_splits(content, size)] == payloads


def test_large_nested_archive_is_read_as_single_payload():
    rng = random.Random(2)
    nested_archive = b"".join(
        build_gzip_member(rng.randbytes(2000)) for _ in range(100)
    )
    content = (
        build_gzip_member(b"first")
        + build_gzip_member(nested_archive, level=0)
        + build_gzip_member(b"last")
    )
    records = read_in_splits(content, 50_000)
    assert [record["payload"] for record in records] == [
        b"first",
        nested_archive,
        b"last",
    ]


@pytest.mark.parametrize("size", [7, 100, 10**6])
def test_reports_corruption_without_losing_valid_records(size):
    corrupt_bytes = b"\x1f\x8b\x08rubbish"
    content = (
        build_gzip_member(b"a")
        + build_gzip_member(b"b")
        + corrupt_bytes
        + build_gzip_member(b"c")
        + build_gzip_member(b"d")[:-3]
    )
    records = read_in_splits(content, size)
    assert [record.get("payload") for record in records] == [
        b"a",
        b"b",
        None,
        b"c",
        None,
    ]
    assert sum(record["length"] for record in records) == len(content)


def test_strict_read_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        build_gzip_member(b"whole") + build_gzip_member(b"cut")[:-3]
    )
    (tmp_path / "empty.warc.gz").touch()
    archives = list_archives(spark, str(tmp_path))
    permissive_df = read_archives(archives, strict=False).select("record_type")
    assert_same_rows(permissive_df, zip(["resource", "damaged"]))
    with pytest.raises(PythonException, match="no record at byte"):
        read_archives(archives).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    assert read_archives(
        write_archives(
            create_df_with_conflicting_columns(spark, [], PAGES_SCHEMA), str(tmp_path)
        )
    ).isEmpty()
    assert not list(tmp_path.iterdir())
