"""Helpers for building Spark SQL expression strings.

Expressions that are repeated for every column of a table are built as strings and parsed once.
Building them from ``Column`` objects would cost a dozen JVM calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable

# A Spark SQL expression string.
Sql = str


def quoted(name: str) -> Sql:
    """Quote ``name`` as a column identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> Sql:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def comma_separated(items: Iterable[object]) -> Sql:
    """Join ``items`` with commas."""
    return ", ".join(map(str, items))
