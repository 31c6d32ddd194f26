"""Apply each micro-batch of a stream to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tierhouse.schemas import Table
from tierhouse.sources.warehouse import Update, Warehouse

# Writes a micro-batch's changes and returns the updates to commit.
BatchJob = Callable[[Warehouse, DataFrame], Sequence[Update]]

MAX_BATCH_BYTES = 16 << 30


def file_reader(
    spark: SparkSession, batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a reader that limits batch size and, unlike Spark's default, never skips old files."""
    limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.options(maxFileAge="36500d", **limit_options)


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream with the schema of ``table``."""
    reader = file_reader(spark)
    if files_per_batch:
        reader = file_reader(spark, None).option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(table.schema).parquet(path, recursiveFileLookup=True)


def last_batch_marker_key(stream_name: str) -> str:
    """Return the key of the marker that stores the stream's last applied batch ID."""
    return f"stream/{stream_name}"


def apply_batch_once(
    warehouse: Warehouse,
    stream_name: str,
    job: BatchJob,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Run ``job`` on a micro-batch and commit its updates, unless the batch was already applied.

    Spark retries a batch if it fails between the sink write and its own checkpoint commit. The
    batch ID is committed atomically with the tables, which makes such retries idempotent.
    """
    marker_key = last_batch_marker_key(stream_name)
    if batch_id > warehouse.mark(marker_key, -1):
        warehouse.commit(
            *job(warehouse, batch_df), Update(marks={marker_key: batch_id})
        )


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    source_df: DataFrame,
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, with its checkpoint under the warehouse root.

    By default it processes the available data and stops. With an ``interval`` such as
    ``5 minutes``, it keeps running on a processing-time trigger.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source_df.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/streams/{stream_name}"
        )
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch_once(
                warehouse, stream_name, job, batch_df, batch_id
            )
        )
        .trigger(**trigger)
        .start()
    )
