"""Compare results as multisets of rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(tuple, rows))


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} of {expected.total()} missing, such as {list(missing)[:3]}"
    )


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def mask_new_surrogate_keys(table: pa.Table, max_existing_key: int) -> pa.Table:
    """Assert surrogate keys are unique and non-null, then null out those above ``max_existing_key``."""
    keys = table["surrogate_key"].to_pylist()
    assert None not in keys and len(set(keys)) == len(keys)
    masked_keys = pa.array(
        [key if key <= max_existing_key else None for key in keys], pa.int64()
    )
    return table.set_column(
        table.column_names.index("surrogate_key"), "surrogate_key", masked_keys
    )
