"""Generate small warehouse exports of synthetic edge-case rows.

Values come from very small pools to force ID collisions, duplicate rows and churn between loads.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import create_arrow_table
from tierhouse.functions.clock import OPEN_END
from tierhouse.schemas import (
    CUSTOMERS,
    DIMDATES,
    DIMENSIONS,
    FEEDS,
    LANDING_LINES,
    SALES,
    SALES_HISTORY,
    SILVER_TABLES,
    STAGING_TABLES,
    TEXT,
    Feed,
    Table,
)

EXPORTED_TABLES = (
    LANDING_LINES,
    *STAGING_TABLES,
    CUSTOMERS.bronze,
    SALES.bronze,
    *SILVER_TABLES,
)
RowsByTable = Mapping[str, Sequence[tuple]]

_NAMES = [
    "Ann",
    "ann",
    " Ann",
    "",
    "Zo\u00eb",
    "Zoe\u0308",
    'a,"b"',
    "\uff5e",
    "\U0001f600",
    "x\\",
]
_VALUE_POOLS = {
    "customer_id": ["C1", "C2", "C3", "C4", "C5", "c1", "C1 "],
    "product_id": ["P1", "P2", "P3", "P4", "P5", "p1", ""],
    "store_id": ["S1", "S2", "S3", "S4", "S5", "s1", "C1"],
    "customer_name": _NAMES,
    "product_name": _NAMES,
    "store_name": _NAMES,
    "date_of_birth": [date(1980, 2, 29), date(1990, 1, 1), date(1500, 1, 1)],
    "price": [Decimal("0.00"), Decimal("1.01"), Decimal("99.99"), Decimal("-5.50")],
    "transaction_id": [*range(1, 150), -4, 100_000, 2**63 - 1],
    "t_date": [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2031, 1, 1),
    ],
    "quantity": [Decimal(n) for n in (1, 2, 0, -3, 99)],
    "cal_date": [date(2024, 2, 27) + timedelta(n) for n in (0, 1, 2, 3, 6)],
    "date_id": [Decimal(240228), Decimal(240229)],
    "day_long_name": ["Thursday", "thursday", "Friday"],
}
# Deliberately malformed fields and boundary values.
EDGE_CASE_FIELDS = [
    *("", " ", "NULL", "null", '"NULL"', "Null"),
    *('""', '" "', '"open', '"a"b', 'a"b', '""""', '"""'),
    *(
        "2024-02-30",
        "2024-2-3",
        "2024-02-29",
        '"2024-02-29"',
        '"2024-02-29 "',
        "20240229",
    ),
    *(
        "1.005",
        "99.995",
        "99.994",
        "-99.5",
        "99.49",
        "-0.5",
        "+7",
        "007",
        "2.0",
        "1.",
        ".5",
        "1e2",
    ),
    *(
        "9223372036854775807",
        "9223372036854775807.5",
        "-9223372036854775808.4",
        "9" * 45,
    ),
    *(
        "0" * 45 + "1",
        "1." + "4" * 45,
        "0.00" + "9" * 45,
        "\u0661",
        "1 2",
        "--1",
        "1\u00a0",
        "\\",
    ),
    *(
        '"a,b"',
        ' "a"",""b" ',
        '","',
        '"1"\t',
        "\x0b1",
        "1\x0c",
        "\ufeff1",
        "a\rb",
        "\u2028",
    ),
]
_TIMESTAMPS = [
    datetime(2023, 9, 30, 9),
    datetime(2023, 11, 1),
    datetime(2023, 11, 5, 6, 30, 0, 250),
    datetime(2024, 2, 28, 12),
    datetime(2024, 2, 29, 12, 0, 0, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 15),
]


def write_export(
    data_dir: Path, tables: RowsByTable, exclude: Table | None = None
) -> str:
    """Write all export tables except ``exclude`` as Parquet; those not in ``tables`` are empty."""
    for table in set(EXPORTED_TABLES) - {exclude}:
        arrow_table = create_arrow_table(table.schema, tables.get(table.name, ()))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def read_export(data_dir: str) -> dict[str, list[tuple]]:
    """Read an export and return its rows keyed by table name."""
    arrow_tables = {
        table.name: pq.read_table(f"{data_dir}/{table.name}.parquet")
        for table in EXPORTED_TABLES
    }
    return {
        name: [tuple(r.values()) for r in rows.to_pylist()]
        for name, rows in arrow_tables.items()
    }


def generate_edge_case_tables(
    seed: int = 10, load_days: int = 5, sales: int = 200
) -> dict[str, list[tuple]]:
    """Generate export rows keyed by table name, sampling ``load_days`` dates separately per feed.

    With the defaults, every job returns rows, and merges close, reopen and insert records.
    """
    rng = random.Random(seed)
    sizes = {feed: sales if feed == SALES else 12 for feed in FEEDS}
    source_rows = {
        feed: [_random_row(rng, feed) for _ in range(size)]
        for feed, size in sizes.items()
    }
    tables = {
        feed.staging.name: _random_staging_rows(rng, source_rows[feed], load_days)
        for feed in FEEDS
    }
    for feed in (CUSTOMERS, SALES):
        tables[feed.bronze.name] = rng.choices(
            tables[feed.staging.name], k=sizes[feed] * 2
        )
    for dim in DIMENSIONS:
        tables[dim.table.name] = _random_history_rows(
            rng, rng.choices(source_rows[dim.feed], k=14)
        )
    facts = [
        (sale[0], *(rng.randrange(1, 18) for _ in DIMENSIONS), *sale[4:])
        for sale in rng.choices(source_rows[SALES][:50], k=sales // 2)
    ]
    dimension_tables = ("products_scd", "customers_scd", "stores_scd")
    key_lookups = [
        {
            business_key: surrogate_key
            for surrogate_key, business_key, *_ in tables[name]
        }
        for name in dimension_tables
    ]
    facts += [
        (
            sale[0],
            *(
                lookup.get(business_key, 0)
                for lookup, business_key in zip(key_lookups, sale[1:])
            ),
            *sale[4:],
        )
        for sale in rng.choices(source_rows[SALES][:100], k=sales // 2)
    ]
    tables[SALES_HISTORY.table.name] = _random_history_rows(rng, facts)
    tables[LANDING_LINES.name] = [
        line for f in FEEDS for line in _files(rng, f, source_rows[f])
    ]
    return tables


def _random_row(rng: random.Random, feed: Feed) -> tuple:
    def random_value(column):
        default_pool = (
            ["a"] * 9 + ["b"]
            if column.dataType == TEXT
            else [Decimal(2)] * 9 + [Decimal(1)]
        )
        is_null = rng.random() < (0.03 if feed == DIMDATES else 0.07)
        return (
            None if is_null else rng.choice(_VALUE_POOLS.get(column.name, default_pool))
        )

    return tuple(map(random_value, feed.schema))


def _random_staging_rows(
    rng: random.Random, source_rows: Sequence[tuple], load_days: int
) -> list[tuple]:
    batch_size = len(source_rows) * 3 // 4
    offsets = [timedelta(0), timedelta(hours=7), timedelta(days=1, microseconds=-1)]
    load_times = [
        datetime(2024, 3, 9) - timedelta(days=days_ago) + offset
        for days_ago in rng.sample(range(load_days + 3), load_days)
        for offset in rng.sample(offsets, rng.choice([1, 1, 2, 3]))
    ]
    return [
        (*row, load_time)
        for load_time in load_times
        for row in rng.choices(source_rows, k=batch_size)
    ]


def _random_history_rows(rng: random.Random, rows: Sequence[tuple]) -> list[tuple]:
    surrogate_keys = rng.sample(range(1, len(rows) + 4), len(rows))
    end_times = _TIMESTAMPS + [OPEN_END] * 7
    flags = ["True"] * 6 + ["False"] * 4 + ["true"]
    return [
        (key, *row, rng.choice(_TIMESTAMPS), rng.choice(end_times), rng.choice(flags))
        for key, row in zip(surrogate_keys, rows)
    ]


def _files(rng: random.Random, feed: Feed, source_rows: Sequence[tuple]) -> list[tuple]:
    """Generate landing lines for uploads around the 13:00 runs and DST start, with some re-sent."""
    offsets = [
        timedelta(hours=7.5),
        timedelta(hours=13),
        timedelta(hours=13, microseconds=1),
    ]
    upload_times = [
        datetime(2024, 3, day) + offset for day in (9, 10, 11) for offset in offsets
    ]
    lines, content = [], []
    for path in (
        f"drop/{prefix}{feed.file_name}" for prefix in ("east/", "w st/", "stray_")
    ):
        for upload_time in sorted(rng.sample(upload_times, rng.randrange(1, 5))):
            if not content or rng.random() < 0.7:
                header = rng.choice(
                    [*[feed.columns] * 2, feed.columns[::-1], feed.columns[1:]]
                )
                rows = rng.choices(
                    source_rows, k=rng.choice([0, *[len(source_rows)] * 4])
                )
                content = [
                    _random_csv_line(rng, row)
                    for row in ([name.upper() for name in header], *rows)
                ]
            first_line_number = 2 if rng.random() < 0.1 else 1
            lines += [
                (path, upload_time, n, text)
                for n, text in enumerate(content, start=first_line_number)
            ]
    return lines


def _random_csv_line(rng: random.Random, row: Sequence) -> str:
    def format_field(value) -> str:
        if value is None:
            return rng.choice(["", "NULL", "null"])
        text = str(value)
        is_unquoted = (
            text.replace("-", "").replace(".", "").isalnum() and rng.random() < 0.9
        )
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    fields = [format_field(value) for value in row]
    if rng.random() < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    fields = rng.choice(
        [fields] * 12 + [fields[:-1], fields + [rng.choice(EDGE_CASE_FIELDS)], [" \t"]]
    )
    return rng.choice([",", ",", " ,\t"]).join(fields) + rng.choice(["", "", "\r"])
