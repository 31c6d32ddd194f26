"""Statistics for a backlog of load days, collected in a single scan of a few columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tierhouse.functions.clock import RETENTION_DAYS
from tierhouse.functions.day_sets import DayBitsets
from tierhouse.functions.logic import alias_columns
from tierhouse.functions.sql import comma_separated
from tierhouse.operators.loads import Loads

# Identify files by a short path hash to bound the data collected to the driver, regardless of the
# file count. A hash collision only causes an unnecessary file read.
_FILE_HASH = "pmod(hash(_metadata.file_path), 65536)"


@dataclass(frozen=True)
class BacklogStats:
    """Missing-id counts and file locations for a staging table's load days. Empty by default.

    ``id_losses`` maps a load day and one of the next seven to the earlier day's count of distinct
    non-null ids and how many of them are missing from the later day. ``files`` maps each day to
    the path hashes of its files.
    """

    id_losses: Mapping[tuple[date, date], tuple[int, int]] = field(default_factory=dict)
    files: Mapping[date, list[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, loads: Loads) -> BacklogStats:
        """Compute stats from the ids and load times of ``loads``, which must read files directly."""
        rows_by_day = defaultdict(list)
        id_losses = {}
        files = {}
        for row in _summarize_ids_and_files(loads).collect():
            rows_by_day[row.day].append(row)
        for day_idx, rows in rows_by_day.items():
            day, *next_days = loads.days[day_idx : day_idx + 1 + RETENTION_DAYS]
            for offset, later_day in enumerate(next_days):
                missing_count = sum(
                    row.ids for row in rows if row.next_days[offset] == "0"
                )
                id_losses[day, later_day] = sum(row.ids for row in rows), missing_count
            files[day] = [file_hash for row in rows for file_hash in row.files]
        return cls(id_losses, files)

    def pruned(self, loads: Loads) -> Loads:
        """Return a copy of ``loads`` that skips files with no rows for the day being read.

        Pruning works even if all files have the same modification time, as after an export or copy.
        """

        def read_day(day: date) -> DataFrame:
            df = loads.on(day)
            file_hashes = self.files.get(day)
            return (
                df.filter(f"{_FILE_HASH} IN ({comma_separated(file_hashes)})")
                if file_hashes
                else df
            )

        return replace(loads, read_day=read_day)


def _summarize_ids_and_files(loads: Loads) -> DataFrame:
    """Aggregate id counts and file hashes by ``day`` and the ``next_days`` presence bitmap."""
    id_column = loads.feed.id
    bitsets = DayBitsets(len(loads.days))
    return (
        loads.rows.select(
            id_column, expr(_FILE_HASH).alias("file"), loads.day_number().alias("day")
        )
        .groupingSets([[id_column], ["file"]], id_column, "file")
        .agg(*alias_columns(days=bitsets.as_text(bitsets.collect(bitsets.only("day")))))
        .groupBy("file", "days")
        .agg(count(id_column).alias("ids"))
        .withColumn("day", expr(bitsets.each_day()))
        .filter("substr(days, day + 1, 1) = '1'")
        .groupBy(
            "day", *alias_columns(next_days=f"substr(days, day + 2, {RETENTION_DAYS})")
        )
        .agg(*alias_columns(ids="sum(ids)", files="collect_list(file)"))
    )
