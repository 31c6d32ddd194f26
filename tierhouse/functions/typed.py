"""Strict parsing of dates and numbers from strings.

Spark's casts also accept values such as ``2024-3`` or ``1e2``. In a source file those are
errors, so the format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from tierhouse.functions.sql import Sql, literal

_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
_NUMBER_PATTERN = literal(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z")


def is_number(text: Sql) -> Sql:
    """Check that ``text`` consists of an optional sign, digits and an optional fractional part."""
    return f"rlike({text}, {_NUMBER_PATTERN})"


def try_parse_date(text: Sql) -> Sql:
    """Parse ``text`` as a yyyy-mm-dd date, returning null if it is invalid."""
    return f"if(rlike({text}, {_DATE_PATTERN}), try_cast({text} AS DATE), NULL)"


def try_cast(text: Sql, data_type: DataType) -> Sql:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range.

    Numbers are first rounded to the type's scale, with ties rounded away from zero.
    """
    type_name = data_type.simpleString()
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return try_parse_date(text)
    if not isinstance(data_type, (DecimalType, IntegralType)):
        raise TypeError(f"delimited fields cannot be read as {type_name}")
    cast_expr = f"try_cast({text} AS {type_name})"
    if isinstance(data_type, IntegralType):
        rounded_expr = f"try_cast(try_cast({text} AS DECIMAL(19, 0)) AS {type_name})"
        cast_expr = f"if(contains({text}, '.'), {rounded_expr}, {cast_expr})"
    return f"if({is_number(text)}, {cast_expr}, NULL)"


def integer_digits(number: Sql) -> Sql:
    """Count the integer digits of a numeric string, ignoring leading zeros. The minimum is 1."""
    return f"greatest(length(trim(LEADING '+-0' FROM substring_index({number}, '.', 1))), 1)"


def fractional_part(number: Sql) -> Sql:
    """Extract the digits after the decimal point of a numeric string, as a string."""
    return f"if(contains({number}, '.'), substring_index({number}, '.', -1), '')"


def loses_precision(number: Sql, scale: Sql) -> Sql:
    """Check whether rounding a numeric string to ``scale`` decimal places changes its value."""
    return f"(length(trim(TRAILING '0' FROM {fractional_part(number)})) > {scale})"
