"""Pure-Python reference implementation of the warehouse load rules, used as a test oracle."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product
from zoneinfo import ZoneInfo

from pyspark.sql.types import DataType

from tierhouse.schemas import (
    BIGINT,
    CUSTOMERS,
    DATE,
    DIMDATES,
    FEEDS,
    SALES,
    TEXT,
    Feed,
)

WHITESPACE = " \t\r"
OPEN_END_TIME = datetime(9999, 12, 31)
# Positions of the merge key within the business columns of each SCD2 table.
MATCH_KEY_INDICES = {
    "customers": (0, 2),
    "products": (0,),
    "stores": (0,),
    "sales": (0,),
}


def split_fields(line: str) -> list[str | None] | None:
    """Split a CSV line into fields, or return ``None`` if its quoting is malformed."""
    fields, remaining = [], line + ","
    while remaining:
        remaining = remaining.lstrip(WHITESPACE)
        if remaining.startswith('"'):
            segments = []
            while remaining.startswith('"'):
                segment, closing_quote, remaining = remaining[1:].partition('"')
                segments.append(segment)
            trailing, _, remaining = remaining.partition(",")
            if not closing_quote or trailing.strip(WHITESPACE):
                return None
            value = '"'.join(segments)
        else:
            value, _, remaining = remaining.partition(",")
            value = value.rstrip(WHITESPACE) or None
        fields.append(None if value in ("NULL", "null") else value)
    return fields


def cast_field(text: str | None, data_type: DataType):
    """Cast a field to ``data_type``, raising ``ValueError`` with the reject reason on failure."""
    if text is None or data_type == TEXT:
        return text
    if data_type == DATE:
        date_match = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
        try:
            return date(*map(int, date_match.groups() if date_match else "000"))
        except ValueError:
            raise ValueError("bad_date") from None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        raise ValueError("bad_number")
    unit = Decimal(1).scaleb(0 if data_type == BIGINT else -data_type.scale)
    number = Decimal(text).quantize(unit, ROUND_HALF_UP, Context(prec=len(text) + 3))
    if data_type == BIGINT and -(2**63) <= number < 2**63:
        return int(number)
    if data_type != BIGINT and abs(number) < unit.scaleb(data_type.precision):
        return number
    raise ValueError("out_of_range")


def parse_record(line: str, feed: Feed) -> tuple | str:
    """Parse a line into a tuple of business columns, or return its reject reason."""
    fields = split_fields(line)
    if fields is None:
        return "broken_quote"
    padded = fields + [None] * len(feed.columns)
    try:
        return tuple(
            cast_field(text, column.dataType)
            for text, column in zip(padded, feed.schema)
        )
    except ValueError as error:
        return str(error)


def due_date(uploaded_at: datetime) -> date:
    return uploaded_at.date() + timedelta(days=uploaded_at.time() > time(13))


def to_local_time(day: date, utc_hour: int) -> datetime:
    utc_time = datetime.combine(day, time(utc_hour), UTC)
    return utc_time.astimezone(ZoneInfo("America/Chicago")).replace(tzinfo=None)


def load_days(staged: Iterable[tuple]) -> list[date]:
    return sorted({row[-1].date() for row in staged})


def newest(staged: Sequence[tuple], up_to: date = date.max) -> list[tuple]:
    """Return the staged rows from the latest load day on or before ``up_to``."""
    latest = [day for day in load_days(staged) if day <= up_to][-1:]
    return [row for row in staged if row[-1].date() in latest]


def deduplicate_latest(rows: Iterable[tuple]) -> list[tuple]:
    return list(
        {row[:-1]: row for row in sorted(rows, key=lambda row: row[-1])}.values()
    )


def legacy_inserts(
    feed: Feed, bronze: Sequence[tuple], incoming: Sequence[tuple]
) -> list[tuple]:
    if feed == DIMDATES:
        return list(incoming)
    match_columns = slice(-1 if feed == SALES else None)
    existing = {row[match_columns] for row in bronze if None not in row}
    return deduplicate_latest(
        row for row in incoming if row[match_columns] not in existing
    )


def drop_orphan_sales(
    sales: Iterable[tuple], customers: Sequence[tuple]
) -> list[tuple]:
    ids = {row[0] for row in customers}
    return [
        row for row in sales if ids and (None in ids or row[2] is None or row[2] in ids)
    ]


def merge_scd2(
    name: str,
    history: list[tuple],
    deletes: list[tuple],
    inserts: list[tuple],
    now: datetime,
) -> list[tuple]:
    """Apply an SCD2 merge: close deleted keys, reopen reinserted keys and insert new ones."""

    def get_key(values: Sequence) -> tuple | None:
        key = tuple(values[i] for i in MATCH_KEY_INDICES[name])
        return None if None in key else key

    deleted_keys = set(map(get_key, deletes))
    inserted_keys = set(map(get_key, inserts))
    merged, existing_keys = [], set()
    for surrogate_key, *values, start, end, current_flag in history:
        if get_key(values) and not (name == "products" and values[2] is None):
            existing_keys.add(get_key(values))
            if get_key(values) in deleted_keys:
                end, current_flag = now, "False"
            elif get_key(values) in inserted_keys and current_flag == "False":
                start = now
                end = OPEN_END_TIME
                current_flag = "True"
        merged.append((surrogate_key, *values, start, end, current_flag))
    new_rows = [row for row in inserts if get_key(row) not in existing_keys]
    next_key = max((row[0] for row in history), default=0) + 1
    return merged + [
        (n, *row, now, OPEN_END_TIME, "True")
        for n, row in enumerate(new_rows, next_key)
    ]


class ReferenceWarehouse:
    """In-memory warehouse that stores each table as a list of tuples, keyed by table name."""

    def __init__(self, tables: Mapping[str, list[tuple]], legacy: bool):
        self.tables = defaultdict(list, tables)
        self.legacy = legacy
        self.deliveries = defaultdict(list)
        self.extracts = defaultdict(list)
        for path, uploaded_at, line_no, text in tables["landing_lines"]:
            for feed in FEEDS:
                if path.split("/")[-1] == feed.file_name:
                    row = (
                        parse_record(text, feed)
                        if line_no > 1 and text.strip(WHITESPACE)
                        else None
                    )
                    self.deliveries[due_date(uploaded_at)].append((feed, row))

    def run(self, day: date) -> None:
        changes = {
            feed.name: self._refresh(feed, self._stage(feed, day)) for feed in FEEDS
        }
        for name in MATCH_KEY_INDICES:
            deletes, inserts, now = *changes[name], to_local_time(day, 15)
            if name == "sales":
                deletes = self._keyed(deletes)
                inserts = self._keyed(inserts)
                now = datetime.combine(day, time(15))
            table = f"{name}_scd"
            self.tables[table] = merge_scd2(
                name, self.tables[table], deletes, inserts, now
            )

    def _stage(self, feed: Feed, day: date) -> list[tuple]:
        parsed = (
            row for row_feed, row in self.deliveries.get(day, ()) if row_feed == feed
        )
        valid_rows = [
            (*row, to_local_time(day, 13)) for row in parsed if isinstance(row, tuple)
        ]
        rows = self.tables[feed.staging.name] + valid_rows
        self.tables[feed.staging.name] = [
            r for r in rows if (day - r[-1].date()).days <= 7
        ]
        self.extracts[feed] = newest(rows) or self.extracts[feed]
        return (
            newest(self.tables[feed.staging.name])
            if self.legacy
            else self.extracts[feed]
        )

    def _refresh(
        self, feed: Feed, incoming: list[tuple]
    ) -> tuple[list[tuple], list[tuple]]:
        old_rows = self.tables[feed.bronze.name]
        inserts = legacy_inserts(feed, old_rows, incoming) if self.legacy else incoming
        days = load_days(incoming)
        new_rows = [
            row for row in old_rows + inserts if not days or row[-1].date() in days
        ]
        if feed == SALES:
            new_rows = drop_orphan_sales(new_rows, self.tables[CUSTOMERS.bronze.name])
        self.tables[feed.bronze.name] = (
            new_rows if self.legacy else deduplicate_latest(new_rows)
        )
        if self.legacy:
            retained = set(new_rows)
            return [r[:-1] for r in old_rows if r not in retained], [
                r[:-1] for r in inserts if r in retained
            ]
        before = {row[:-1] for row in old_rows}
        after = {row[:-1] for row in new_rows}
        return list(before - after), list(after - before)

    def _keyed(self, sales: list[tuple]) -> list[tuple]:
        dimensions = ("products_scd", "customers_scd", "stores_scd")
        current_keys = defaultdict(list)
        for table in dimensions:
            for surrogate_key, business_key, *_, current_flag in self.tables[table]:
                if current_flag == "True" and business_key is not None:
                    current_keys[table, business_key].append(surrogate_key)
        return [
            (sale[0], *keys, *sale[4:])
            for sale in sales
            for keys in product(
                *(current_keys[lookup] for lookup in zip(dimensions, sale[1:4]))
            )
        ]
