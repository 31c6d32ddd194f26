"""DuckDB reference queries that define the built-in jobs' expected results independently of Spark.

A ``.sql`` file can select from any other by file name, as if it were a view.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _read_sql_files()


def build_statement(name: str) -> str:
    """Return ``<name>.sql`` with dependencies inlined as CTEs, so it needs only exported tables."""
    ctes = ",\n".join(
        f"{view} AS (\n{_read_sql_files()[view]})"
        for view in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = filter(has_statement, _RELATION_PATTERN.findall(_read_sql_files()[name]))
    return list(
        dict.fromkeys(
            [view for dep in deps for view in _resolve_dependencies(dep)] + [name]
        )
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.glob("*/*.sql")
    }
