"""Track the last extract a job processed, without copying its data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.functions.clock import timestamp_ntz_literal, is_loaded_on
from tierhouse.operators.loads import Loads
from tierhouse.schemas import LOADED_AT, Table
from tierhouse.sources.warehouse import Part, Update, Warehouse


@dataclass(frozen=True)
class Bookmark:
    """A job's position in the ``loads`` of a feed, stored in the warehouse under ``name``.

    A date alone is not enough, since a day may receive more loads. The position consists of the
    day, its folders at the time and, for attached files, which may grow, its last load time.
    """

    warehouse: Warehouse
    loads: Loads
    name: str

    def extract(self) -> DataFrame | None:
        """Return the bookmarked extract, or None if the bookmark has never been set."""
        if not (day := self.warehouse.mark(self.name)):
            return None
        extract_df = self.warehouse.read(self._table).filter(
            is_loaded_on(date.fromisoformat(day))
        )
        if last_load := self.warehouse.mark(self._last_load):
            return extract_df.filter(
                col(LOADED_AT)
                <= timestamp_ntz_literal(datetime.fromisoformat(last_load))
            )
        return extract_df

    def is_current(self) -> bool:
        """Return True if nothing has been loaded since the bookmark was last advanced."""
        markers = self.moved().marks
        same_parts = self.warehouse.parts(self._table) == get_latest_parts(
            self.warehouse, self.loads
        )
        return same_parts and all(
            self.warehouse.mark(name) == markers[name] for name in markers
        )

    def moved(self) -> Update:
        """Return the update that advances the bookmark to the latest extract."""
        day = self.loads.newest_day
        markers = {self.name: day and str(day), self._last_load: self.loads.last_load}
        return Update(
            {self._table: get_latest_parts(self.warehouse, self.loads)}, marks=markers
        )

    @property
    def _table(self) -> Table:
        return Table(self.name, self.loads.feed.staging.schema)

    @property
    def _last_load(self) -> str:
        return f"{self.name}/last_load"


def get_latest_parts(warehouse: Warehouse, loads: Loads) -> list[Part]:
    """Return the staging folders that may contain rows from the latest load day."""
    labels = (None, str(loads.newest_day))
    return [
        part for part in warehouse.parts(loads.feed.staging) if part.label in labels
    ]
