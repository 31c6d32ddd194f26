"""Null-safe predicates, aggregates and hash functions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, coalesce, lit, when

from tierhouse.functions.sql import Sql, comma_separated, quoted


def is_true(condition: Column) -> Column:
    """Treat a null condition as false. A delete keeps exactly the rows with ``~is_true(condition)``."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more ``conditions`` with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that none of ``columns`` is null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def total(expr: Sql) -> Column:
    """Sum an integer expression as a ``bigint``, returning 0 for empty or all-null input."""
    return F.expr(f"coalesce(sum(bigint({expr})), 0)")


def alias_columns(**expressions: Sql) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Unlike plain ``xxhash64``, it is sensitive to null positions."""
    return F.expr(
        f"xxhash64({comma_separated(f'{name}, {name} IS NULL' for name in map(quoted, columns))})"
    )
