"""Write pages to WARC archives and read archives of any size in parallel.

Tasks access files through ``pyarrow.fs``, so the folder must be on HDFS, S3, GCS or a file system
mounted on every executor.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tierhouse.llm.arrays import Batches
from tierhouse.llm.scratch import ScratchSpace, materialize_shared
from tierhouse.llm.warc_members import ArchiveReader, build_page_member
from tierhouse.operators.skew import join_lookup
from tierhouse.sources.folder import Folder

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20
_SMALLEST_RANGE, _LARGEST_RANGE = 1 << 16, 1 << 26


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one WARC record per page and return the ``path`` and ``length`` of each file.

    ``pages`` must have ``page_id``, ``url`` and ``html``. The payload is the full HTML in UTF-8,
    or empty if it is null. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the smallest id gets a response record and the others get revisit records. Duplicate rows
    produce identical records, a row with a null id is always a response, and a null URL becomes
    ``about:blank``. Extra columns are ignored. Empty input writes no files.

    Each file is renamed to its final path only when complete, and a retried task overwrites its
    own output.
    """
    stamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    with ScratchSpace(pages.sparkSession, "revisits") as scratch:
        dedup_candidates = hashed_pages.where(
            f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
        )
        digests = scratch.table(dedup_candidates.select("page_id", "digest"))
        canonical_ids = scratch.table(
            digests.groupBy("digest")
            .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
            .where("refers_to < last")
            .drop("last")
        )
        revisits = scratch.table(
            join_lookup(digests, canonical_ids, ["digest"], "inner")
            .where("page_id > refers_to")
            .distinct()
        )
        stem = f"{Folder(pages.sparkSession, folder).location}/{uuid.uuid4().hex}"
        written_files = hashed_pages.join(
            revisits, ["page_id", "digest"], "left"
        ).mapInArrow(partial(_write_partition, stem, stamp), "path string, length long")
        return materialize_shared(written_files, "archives")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of every ``.warc.gz`` file under ``folder``."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup="true")
    return reader.format("binaryFile").load(folder).select("path", "length")


def read_archives(
    archives: DataFrame, range_bytes: int | None = None, strict: bool = True
) -> DataFrame:
    """Read records from ``archives`` (``path``, ``length``), stored as one gzip member per record.

    Each row has ``path``, ``offset``, ``length``, ``record_type``, the ``headers`` and
    ``http_headers`` maps with lowercase keys, and ``payload``. Files are divided into splits of
    ``range_bytes``, sized by default to use all cores, and each task reads the records that start
    in its splits. Corrupt data fails the job if ``strict`` is set; otherwise it is returned as a
    row of type ``damaged``. Empty files produce no records.
    """
    archives = archives.select("path", "length").where(
        "path IS NOT NULL AND length > 0"
    )
    total_bytes = archives.agg(F.sum("length")).first()[0] or 1
    target_bytes = total_bytes // (
        2 * archives.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(_LARGEST_RANGE, max(_SMALLEST_RANGE, target_bytes))
    range_bytes = range_bytes or task_bytes
    splits = archives.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    ).repartition(math.ceil(total_bytes / max(task_bytes, range_bytes)))
    return splits.mapInArrow(
        partial(_read_partition, range_bytes, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for ``uri``.

    Spark paths aren't percent-encoded, so only the root is parsed as a URI.
    """
    scheme, host, path = re.fullmatch(r"(?:(\w+):(?://([^/]*))?)?(.*)", uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def _write_partition(
    stem: str, stamp: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    uri = f"{stem}-{task_context.partitionId():05d}.warc.gz"
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{task_context.taskAttemptId()}.draft"
    slices = (
        batch[offset : offset + 64]
        for batch in batches
        for offset in range(0, batch.num_rows, 64)
    )
    members = (
        build_page_member(stamp=stamp, **page)
        for rows in slices
        for page in rows.to_pylist()
    )
    if first_member := next(members, None):
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            bytes_written = archive.write(first_member) + sum(
                map(archive.write, members)
            )
        filesystem.move(temp_path, path)
        yield pa.record_batch({"path": [uri], "length": [bytes_written]})


def _read_partition(
    range_bytes: int, strict: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            for record in ArchiveReader(file).records(
                split["start"], split["start"] + range_bytes
            ):
                if strict and record["record_type"] == "damaged":
                    raise ValueError(
                        f"{split['path']} has no record at byte {record['offset']}"
                    )
                records.append(record | {"path": split["path"]})
                buffered_bytes += 1024 + len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
