"""Tables stored as immutable Parquet folders, with a small manifest listing the active ones.

Parquet has no DELETE or MERGE, and overwriting a folder in place loses data if the job fails.
Instead, each step writes new folders and then commits a JSON manifest containing every table's
folders, the progress markers and the step's log entries. A step's changes become visible
atomically, which makes every job restartable. Only one application may write to a warehouse at a
time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, inline, lit
from pyspark.sql.types import StructType

from tierhouse.functions.sql import comma_separated, quoted
from tierhouse.schemas import HIGH_CARDINALITY_COLUMNS, Table
from tierhouse.sources.folder import Folder, ManagedFolder

FOLDER_COLUMN = "_folder"

_COMMITS_DIR = "commits"
_LABEL_COLUMN = "part"
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")
_METRICS_WAIT_SECONDS = 20
# Disable dictionary encoding for these columns: Parquet would build and discard one in every file.
_PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in HIGH_CARDINALITY_COLUMNS
}
_LOG_SCHEMA = """log array<struct<
    run_date: date, layer: string, table_name: string, counts: map<string, bigint>>>"""


class SchemaMismatchError(ValueError):
    """A table's stored schema differs from the declared one, e.g. after a change of rules."""


class Part(NamedTuple):
    """A subset of a table: the output folder of one write, or one labelled partition of it."""

    folder: str
    label: str | None = None

    @property
    def path(self) -> str:
        return (
            self.folder
            if self.label is None
            else f"{self.folder}/{_LABEL_COLUMN}={self.label}"
        )

    @property
    def name(self) -> str:
        """For a labelled part, its ``FOLDER_COLUMN`` value in :meth:`Warehouse.located`."""
        return "/".join(self.path.split("/")[-2:])


@dataclass(frozen=True)
class Batch:
    """The result of one write. Its parts belong to no table until they are committed."""

    spark: SparkSession
    schema: StructType
    parts: list[Part]
    metrics: Mapping[str, Any]

    def labelled(self, *labels: str) -> list[Part]:
        """Return the parts whose label is in ``labels``."""
        return [part for part in self.parts if part.label in labels]

    def read(self, *labels: str) -> DataFrame:
        """Read back the written rows with all their columns, limited to ``labels`` if given."""
        return read_parts(
            self.spark, self.schema, self.labelled(*labels) if labels else self.parts
        )


@dataclass(frozen=True)
class LogEntry:
    """A run log entry with one step's counts for one table."""

    run_date: date
    layer: str
    table_name: str
    counts: Mapping[str, int]


@dataclass(frozen=True)
class Update:
    """Changes to commit atomically: table overwrites, appended parts, markers and log entries.

    Setting a marker to ``None`` deletes it.
    """

    replace: Mapping[Table, Sequence[Part]] = field(default_factory=dict)
    append: Mapping[Table, Sequence[Part]] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    log: Sequence[LogEntry] = ()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {quoted(c.name)}" for c in schema
    )
    return spark.sql(f"SELECT {comma_separated(null_exprs)} WHERE false")


def read_parts(
    spark: SparkSession, schema: StructType, parts: Iterable[Part]
) -> DataFrame:
    """Read the columns of ``schema`` from ``parts``."""
    if not (paths := [part.path for part in parts]):
        return empty_table(spark, schema)
    df = spark.read.schema(schema).parquet(*paths)
    # Attached data may be partitioned, and Spark puts partition columns last, declared or not.
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def filter_parts_by_folder(parts: Sequence[Part], folders: Iterable[str]) -> list[Part]:
    """Filter ``parts`` by ``FOLDER_COLUMN`` values. Unlabelled parts match as a single group."""
    folders = set(folders)
    unmatched_folders = folders - {part.name for part in parts if part.label}
    return [
        part
        for part in parts
        if (part.name in folders if part.label else unmatched_folders)
    ]


def find_parts_containing(parts: Sequence[Part], rows: DataFrame) -> list[Part]:
    """Return the ``parts`` containing ``rows``, which must come from :meth:`Warehouse.located`."""
    return filter_parts_by_folder(
        parts, (folder for (folder,) in rows.select(FOLDER_COLUMN).distinct().collect())
    )


def exclude_parts(parts: Sequence[Part], excluded: Iterable[Part]) -> list[Part]:
    """Return the ``parts`` that are not in ``excluded``."""
    excluded = set(excluded)
    return [part for part in parts if part not in excluded]


def _extract_part_folder(path_column: str) -> Column:
    return expr(f"substring_index(substring_index({path_column}, '/', -3), '/', 2)")


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or ``{}`` on timeout: Spark may drop their event under load."""
    metrics = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(_METRICS_WAIT_SECONDS)
    return dict(metrics)


def _get_commit_path(commit_number: int) -> str:
    return f"{_COMMITS_DIR}/{commit_number:012d}.json"


def _find_latest_commit(root: Folder) -> int:
    """Return the latest commit number, or 0 if there are no commits.

    Commit numbers are contiguous, so an exponential search takes about 40 lookups for a million
    commits. Falls back to listing the folder only if the earliest commits are missing.
    """

    def is_missing(commit_number: int) -> bool:
        return not root.has(_get_commit_path(commit_number))

    if is_missing(1):
        return max(
            (int(name.removesuffix(".json")) for name in root.names(_COMMITS_DIR)),
            default=0,
        )
    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing) - 1
    )


class Warehouse:
    """The tables under ``root`` as of the latest commit. A new root is an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.location
        self._lock = threading.Lock()
        self._written: dict[str, ManagedFolder] = {}
        self._state = {"number": 0, "schemas": {}, "tables": {}, "marks": {}}
        if latest_commit := _find_latest_commit(self._folder):
            self._state = json.loads(
                self._folder.read_text(_get_commit_path(latest_commit))
            )

    def schemas(self) -> dict[str, str]:
        """Return the declared schema of every existing table, keyed by table name."""
        return dict(self._state["schemas"])

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._state["tables"]

    def accepts(self, table: Table) -> bool:
        """Return whether the table is new or its schema exactly matches the stored one."""
        declared_schema = table.schema.simpleString()
        return (
            self._state["schemas"].get(table.name, declared_schema) == declared_schema
        )

    def parts(self, table: Table) -> list[Part]:
        """Return the parts that currently make up the table."""
        return [Part(*part) for part in self._state["tables"].get(table.name, ())]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a committed progress marker, or ``default`` if it is not set."""
        return self._state["marks"].get(name, default)

    def read(self, table: Table, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``parts``. Later commits don't affect it."""
        return read_parts(
            self.spark, table.schema, self.parts(table) if parts is None else parts
        )

    def located(self, table: Table, parts: Sequence[Part] | None = None) -> DataFrame:
        """Like :meth:`read`, but add ``FOLDER_COLUMN`` to identify the parts a change affects."""
        parts = self.parts(table) if parts is None else parts
        folder = _extract_part_folder("_metadata.file_path") if parts else lit("")
        return self.read(table, parts).withColumn(FOLDER_COLUMN, folder)

    def row_counts(self, parts: Sequence[Part]) -> dict[Part, int]:
        """Count the rows in each of the labelled ``parts`` without reading any data columns."""
        if not parts:
            return {}
        file_counts_df = (
            read_parts(self.spark, StructType(), parts)
            .groupBy("_metadata.file_path")
            .count()
        )
        counts = dict(
            file_counts_df.groupBy(_extract_part_folder("file_path"))
            .sum("count")
            .collect()
        )
        return {part: counts.get(part.name, 0) for part in parts}

    def run_log(self) -> DataFrame:
        """Return all committed log entries: ``run_date``, ``layer``, ``table_name``, ``counts``."""
        if self._state["number"]:
            commits_df = self.spark.read.schema(_LOG_SCHEMA).json(
                f"{self.root}/{_COMMITS_DIR}"
            )
        else:
            commits_df = empty_table(self.spark, StructType.fromDDL(_LOG_SCHEMA))
        return commits_df.select(inline("log"))

    def create(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of ``tables`` that doesn't exist yet."""
        self.attach({self._checked(table): [] for table in tables})

    def attach(self, parts_by_table: Mapping[Table, Sequence[Part]]) -> None:
        """Create missing tables from existing Parquet data. It is read in place, never modified."""
        if missing := {
            table: parts
            for table, parts in parts_by_table.items()
            if not self.has(table)
        }:
            self.commit(Update(missing))

    def write(
        self,
        table: Table,
        rows: DataFrame,
        label: Column | None = None,
        scattered: bool = False,
        **metrics: Column,
    ) -> Batch:
        """Write ``rows`` to a new folder of ``table``, collecting ``metrics`` during the write.

        If ``label`` is given, the output is partitioned by it, so one pass can feed several
        tables. Set ``scattered`` when many labels are spread across all tasks: rows are then
        rebalanced by label first, so tasks don't each write a small file per label. ``rows`` may
        include columns that are not in the table's schema.
        """
        relative_path = f"{table.name}/{uuid.uuid4().hex}"
        folder = f"{self.root}/{relative_path}"
        schema = rows.schema
        observation = Observation()
        self._written[folder] = ManagedFolder(self.spark, folder)
        if label is not None:
            rows = rows.withColumn(_LABEL_COLUMN, label)
        if scattered:
            rows = rows.hint("rebalance", _LABEL_COLUMN)
        metric_exprs = [value.alias(key) for key, value in metrics.items()]
        if metric_exprs:
            rows = rows.observe(observation, *metric_exprs)
        writer = rows.write.options(**_PARQUET_OPTIONS)
        if label is None:
            writer.parquet(folder)
            parts = [Part(folder)]
        else:
            writer.partitionBy(_LABEL_COLUMN).parquet(folder)
            parts = self._labelled_parts(relative_path)
        batch = Batch(self.spark, schema, parts, {})
        if not metric_exprs:
            return batch
        metric_values = (
            _get_observed_metrics(observation)
            or batch.read().agg(*metric_exprs).first().asDict()
        )
        return Batch(self.spark, schema, parts, metric_values)

    def commit(self, *updates: Update) -> None:
        """Commit ``updates`` atomically, making them durable and visible."""
        with self._lock:
            state = {
                key: dict(self._state[key]) for key in ("schemas", "tables", "marks")
            }
            state["number"] = self._state["number"] + 1
            state["log"] = [asdict(entry) for update in updates for entry in update.log]
            tables = state["tables"]
            for update in updates:
                for table, parts in update.replace.items():
                    tables[table.name] = list(parts)
                for table, parts in update.append.items():
                    tables[table.name] = [*tables.get(table.name, ()), *parts]
                for table in (*update.replace, *update.append):
                    state["schemas"][table.name] = self._checked(
                        table
                    ).schema.simpleString()
                state["marks"].update(update.marks)
            state["marks"] = {
                name: v for name, v in state["marks"].items() if v is not None
            }
            manifest_json = json.dumps(state, default=str)
            self._folder.create_text(_get_commit_path(state["number"]), manifest_json)
            self._state = json.loads(manifest_json)

    def save(
        self, table: Table, rows: DataFrame, label: Column | None = None
    ) -> DataFrame:
        """Overwrite ``table`` with ``rows``, commit, and return the written data."""
        batch = self.write(table, rows, label, scattered=label is not None)
        self.commit(Update(replace={table: batch.parts}))
        return batch.read()

    def unused_paths(self) -> list[str]:
        """List the folders no table references: expired loads, old versions and failed writes.

        Use storage-level cleanup for any that :meth:`reclaim` leaves, while no job is running.
        """
        # Identify writes by their unique ID, since the root may be reachable by several paths.
        active_parts = {
            (folder.rpartition("/")[2], label)
            for parts in self._state["tables"].values()
            for folder, label in parts
        }
        active_write_ids = {write_id for write_id, _ in active_parts}
        unused = []
        written_tables = {folder.split("/")[-2] for folder in self._written}
        for table_name in sorted(written_tables.union(self._state["tables"])):
            for write_id in filter(
                _WRITE_ID_PATTERN.fullmatch, self._folder.names(table_name)
            ):
                if write_id not in active_write_ids:
                    unused.append(f"{self.root}/{table_name}/{write_id}")
                elif (write_id, None) not in active_parts:
                    parts = self._labelled_parts(f"{table_name}/{write_id}")
                    unused += [
                        part.path
                        for part in parts
                        if (write_id, part.label) not in active_parts
                    ]
        return unused

    def reclaim(self) -> list[str]:
        """Delete the unreferenced folders written by this instance and return their paths.

        Attached data and the output of earlier runs are never deleted. Call this between jobs,
        after reading their results, as it deletes uncommitted writes and replaced table versions.
        """
        removed = []
        for path in self.unused_paths():
            table_name, write_id, *partition_dir = path.removeprefix(
                f"{self.root}/"
            ).split("/")
            if managed_folder := self._written.get(
                f"{self.root}/{table_name}/{write_id}"
            ):
                managed_folder.remove(*partition_dir)
                removed.append(path)
        return removed

    def _labelled_parts(self, relative_path: str) -> list[Part]:
        labels = (
            name.removeprefix(f"{_LABEL_COLUMN}=")
            for name in self._folder.names(relative_path)
        )
        return [Part(f"{self.root}/{relative_path}", label) for label in labels]

    def _checked(self, table: Table) -> Table:
        """Validate the schema and return ``table``. A mismatch would drop or misread columns."""
        if not self.accepts(table):
            raise SchemaMismatchError(
                f"{table.name} is stored as {self.schemas()[table.name]}"
            )
        return table
