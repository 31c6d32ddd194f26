"""Build small inputs for a single test."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def march_datetime(day: int, hour: int = 7) -> datetime:
    """Return a naive datetime in March 2024. US daylight saving time began on March 10."""
    return datetime(2024, 3, day, hour)


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from ``rows`` using the Spark ``schema``."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using a ``StructType`` or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def build_landing_lines(path: str, uploaded_at: datetime, *records: str) -> list[tuple]:
    """Build the ``landing_lines`` rows for one file version: a header followed by ``records``."""
    return [
        (path, uploaded_at, n, text)
        for n, text in enumerate(("header", *records), start=1)
    ]


def write_landing_file(
    path: Path, uploaded_at: datetime, *records: str, header: str = "header"
) -> None:
    """Write a header and ``records`` to ``path`` and set its mtime to ``uploaded_at`` (UTC)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in (header, *records)).encode())
    epoch_seconds = uploaded_at.replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))
