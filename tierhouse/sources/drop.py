"""Readers for the landing zone where upstream systems upload their files.

Upstream systems reuse file names, so the unit of ingestion is a file version: a ``file_path`` and
a ``modified_at`` timestamp in UTC. Both implementations expose file versions as numbered lines,
which lets Spark split a single large file across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.functions.logic import alias_columns
from tierhouse.functions.sql import Sql, literal
from tierhouse.schemas import FEEDS, FILE_VERSION, LANDING_LINES, Feed
from tierhouse.session import materialize


def is_feed_file(*feeds: Feed) -> Column:
    """Return a predicate matching ``file_path`` to any of ``feeds``. Supports pushdown."""
    return expr(" OR ".join(map(_matches_file_name, feeds)) or "false")


def feed_name(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return the name of the feed that ``file_path`` belongs to, or null if none matches."""
    when_clauses = (
        f"WHEN {_matches_file_name(feed)} THEN {literal(feed.name)}" for feed in feeds
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


class LandingZone(Protocol):
    """A source of uploaded files."""

    file_format: FileFormat

    def versions(self) -> DataFrame:
        """Return one row per file version, with ``file_path`` and ``modified_at``."""

    def lines(self, predicate: Column) -> DataFrame:
        """Return the lines of file versions matching ``predicate`` as ``LANDING_LINES`` rows."""

    def unnumbered_lines(self) -> DataFrame:
        """Return each ``line_text`` with its file version.

        Unlike numbered lines, these never need to be materialized.
        """


@dataclass(frozen=True)
class LineDrop:
    """A landing zone table with one row per line. It can hold multiple versions of a path."""

    table: DataFrame
    file_format: FileFormat = CSV

    def versions(self) -> DataFrame:
        return self.table.select(*FILE_VERSION).distinct()

    def lines(self, predicate: Column) -> DataFrame:
        return self.table.filter(predicate)

    def unnumbered_lines(self) -> DataFrame:
        return self.table.drop("line_no")


@dataclass(frozen=True)
class FileDrop:
    """A landing zone folder tree of text files. It exposes the latest version of each path."""

    spark: SparkSession
    path: str
    file_format: FileFormat = CSV

    def listing(self) -> DataFrame:
        """List non-empty files with their upload time and ``size_bytes``, without reading them."""
        files_df = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        return files_df.select(*_version_columns(), col("length").alias("size_bytes"))

    def versions(self) -> DataFrame:
        return self.listing().select(*FILE_VERSION)

    def lines(self, predicate: Column) -> DataFrame:
        """Return the numbered lines of files matching ``predicate``. No other file is opened."""
        return number_lines(scan_lines(self.spark.read, self.path).filter(predicate))

    def unnumbered_lines(self) -> DataFrame:
        return scan_lines(self.spark.read, self.path).drop("block")


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line under ``path`` with its file version and the start offset of its ``block``."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *_version_columns(),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`scan_lines` to ``LANDING_LINES`` without sorting any file.

    A task only knows a line's position within its own block. The lines are materialized once so
    that positions stay stable even if a file is re-uploaded. Each block is then offset by the
    line counts of the preceding blocks.
    """
    indexed_df = scanned_df.withColumn("place", monotonically_increasing_id())
    lines_df = materialize(indexed_df, "delivered-lines")
    block_keys = [*FILE_VERSION, "block"]
    blocks_df = lines_df.groupBy(*block_keys).agg(
        *alias_columns(length="count(*)", last_place="max(place)")
    )
    last_line_no = F.sum("length").over(
        Window.partitionBy(*FILE_VERSION).orderBy("block")
    )
    offsets_df = blocks_df.select(
        *block_keys, (last_line_no - col("last_place")).alias("shift")
    )
    joined_df = lines_df.join(materialize(offsets_df, "file-blocks"), block_keys)
    return joined_df.withColumn("line_no", expr("place + shift")).select(
        *LANDING_LINES.columns
    )


def _matches_file_name(feed: Feed) -> Sql:
    name = feed.file_name
    return f"endswith(file_path, {literal('/' + name)}) OR file_path = {literal(name)}"


def _version_columns() -> list[Column]:
    since_epoch = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
    )
    return [
        col("_metadata.file_path").alias("file_path"),
        expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch}").alias(
            "modified_at"
        ),
    ]
