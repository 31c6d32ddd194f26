"""Replay a stored table in place through a streaming job. Later calls process only new data."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tierhouse.schemas import Table
from tierhouse.sources.folder import Folder
from tierhouse.sources.warehouse import Part, Update, Warehouse
from tierhouse.streaming.sink import (
    MAX_BATCH_BYTES,
    BatchJob,
    last_batch_marker_key,
    file_reader,
    start_stream,
)

# Reads the files under a path as a streaming DataFrame.
StreamSource = Callable[[DataStreamReader, str], DataFrame]


def parquet_source(table: Table) -> StreamSource:
    """Return a stream source that reads the declared columns of ``table`` from Parquet files."""
    return (
        lambda reader, path: reader.schema(table.schema)
        .parquet(path)
        .select(*table.columns)
    )


def replay_parts(
    warehouse: Warehouse,
    stream_name: str,
    parts: Sequence[Part],
    source: StreamSource,
    job: BatchJob,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Warehouse:
    """Stream the files in ``parts`` through ``job`` and return the updated warehouse.

    Each part has its own checkpoint, which determines which files are new. A batch holds about
    ``batch_bytes``, but always at least one file. When the stream finishes, it restarts once from
    its saved progress alone to pick up files that arrived in the meantime.

    Spark tracks files only by path. If files were replaced or deleted, their part is therefore
    reprocessed with a new checkpoint, and :func:`may_redeliver_rows` returns true from then on.
    """
    spark, root = warehouse.spark, warehouse.root
    saved_generations = warehouse.mark(f"sources/{stream_name}", {})
    generations = {
        part.path: _resolve_part_generation(
            spark, part, saved_generations.get(part.path, {})
        )
        for part in parts
    }
    if generations != saved_generations:
        stale_ids = {old["id"] for old in saved_generations.values()} - {
            new["id"] for new in generations.values()
        }
        markers = {
            last_batch_marker_key(f"{stream_name}/{generation_id}"): None
            for generation_id in stale_ids
        }
        markers[f"repeats/{stream_name}"] = bool(stale_ids) or may_redeliver_rows(
            warehouse, stream_name
        )
        warehouse.commit(
            Update(marks=markers | {f"sources/{stream_name}": generations})
        )
    for part in [*parts, *parts[-1:]]:
        source_df = source(
            file_reader(spark, batch_bytes), _to_stream_path(spark, part.path)
        )
        part_stream_name = f"{stream_name}/{generations[part.path]['id']}"
        start_stream(
            Warehouse(spark, root), part_stream_name, source_df, job
        ).awaitTermination()
    return Warehouse(spark, root)


def may_redeliver_rows(warehouse: Warehouse, stream_name: str) -> bool:
    """Return whether the stream may deliver rows that it has already delivered."""
    return warehouse.mark(f"repeats/{stream_name}", False)


def _resolve_part_generation(spark: SparkSession, part: Part, previous: dict) -> dict:
    """Return the part's generation ``id`` and the metadata used to detect file changes.

    The ``id`` stays the same as long as files are only added to the part.
    """
    if part.label:
        return previous or {"id": uuid.uuid4().hex}
    files_df = spark.read.load(
        part.path, format="binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "unix_micros(modificationTime) AS time",
        "xxhash64(path, length, modificationTime) AS hash",
    )
    old_files_digest_sql = (
        f"bit_xor(if(time <= {previous.get('until') or 0}L, hash, NULL))"
    )
    old_files_digest, max_mtime, digest = files_df.selectExpr(
        old_files_digest_sql, "max(time)", "bit_xor(hash)"
    ).first()
    is_append_only = previous and old_files_digest == previous["digest"]
    return {
        "id": previous["id"] if is_append_only else uuid.uuid4().hex,
        "until": max_mtime,
        "digest": digest,
    }


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark only streams folders and glob patterns."""
    if not Folder(spark, path).is_file:
        return path
    folder, _, file_name = path.rpartition("/")
    return folder + "/{" + re.sub(r"(\W)", r"\\\1", file_name) + "}"
