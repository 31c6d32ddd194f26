"""Schema inference and validation for source files: types, layouts and invalid values.

Every record is read. The statistics are a few counters per field position, aggregated map-side
before the shuffle, so the scan dominates the cost however the lines are distributed across files.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    collect_list,
    explode_outer,
    expr,
    map_from_entries,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, NumericType

from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.functions.logic import alias_columns, total
from tierhouse.functions.sql import Sql, comma_separated, literal
from tierhouse.functions.typed import (
    try_parse_date,
    try_cast,
    fractional_part,
    integer_digits,
    is_number,
    loses_precision,
)
from tierhouse.operators.frames import union_with_source, union_all
from tierhouse.operators.records import (
    field_values,
    is_header,
    is_record,
    parse_records,
    tokenize_lines,
)
from tierhouse.schemas import FEEDS, FILE_VERSION, Feed
from tierhouse.sources.drop import feed_name, is_feed_file

MAX_PRECISION = 38
# Casting is fastest with per-column codegen, until the generated code is too large to JIT-compile.
_MAX_UNROLLED_COLUMNS = 7


def infer_types(
    records: DataFrame, keys: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Infer the narrowest type for each position in the records' ``tokens``, grouped by ``keys``.

    Returns ``keys``, the zero-based ``position``, the row counts ``reaching`` (field is present)
    and ``filled`` (field is non-null), and ``inferred_type``: ``DATE``, ``NUMBER(p,s)`` or ``TEXT``.
    """
    cells = (
        records.select(*keys, posexplode_outer("tokens").alias("position", "token"))
        .filter("position IS NOT NULL")
        .withColumn("value", expr(file_format.value("token")))
        .withColumn("is_number", expr(is_number("value")))
    )
    type_stats = alias_columns(
        reaching="count(*)",
        filled="count(value)",
        dates=f"count(if(octet_length(value) = 10, {try_parse_date('value')}, NULL))",
        numbers="count_if(is_number)",
        digits=f"max(if(is_number, {integer_digits('value')}, NULL))",
        scale=f"max(if(is_number, length({fractional_part('value')}), NULL))",
    )
    inferred_type = f"""
        CASE
            WHEN filled > 0 AND dates = filled THEN 'DATE'
            WHEN numbers = filled AND digits + scale <= {MAX_PRECISION}
                THEN format_string('NUMBER(%d,%d)', digits + scale, scale)
            ELSE 'TEXT'
        END"""
    return (
        cells.groupBy(*keys, "position")
        .agg(*type_stats)
        .select(
            *keys,
            "position",
            "reaching",
            "filled",
            *alias_columns(inferred_type=inferred_type),
        )
    )


def infer_file_schemas(lines: DataFrame, file_format: FileFormat = CSV) -> DataFrame:
    """Infer each field's name, type and nullability per file version, ignoring malformed lines."""
    records = tokenize_lines(lines.filter(is_record(file_format)), file_format)
    types = infer_types(records, FILE_VERSION, file_format)
    names = _extract_headers(lines, file_format).select(
        *FILE_VERSION, posexplode_outer("header").alias("position", "name")
    )
    record_count = F.max("reaching").over(Window.partitionBy(*FILE_VERSION))
    columns = alias_columns(
        field_no="position + 1",
        column_name="coalesce(name, 'c' || string(position + 1))",
        inferred_type="coalesce(inferred_type, 'TEXT')",
        nullable="zeroifnull(filled) < zeroifnull(records)",
    )
    return (
        types.join(
            names.filter("position IS NOT NULL"), [*FILE_VERSION, "position"], "full"
        )
        .withColumn("records", record_count)
        .select(*FILE_VERSION, *columns)
    )


def describe_columns(
    lines: DataFrame, feeds: Sequence[Feed] = FEEDS, file_format: FileFormat = CSV
) -> DataFrame:
    """Return each feed's count of valid ``records`` and column definitions inferred from them."""
    records = union_all(
        parse_records(lines, feed, file_format).selectExpr(
            "feed",
            f"if(reason IS NULL, slice(tokens, 1, {len(feed.columns)}), NULL) AS tokens",
        )
        for feed in feeds
    )
    types = map_from_entries(collect_list(struct("position", "inferred_type")))
    column_def = (
        """format_string('"%s" %s', name, coalesce(try_element_at(types, n), 'TEXT'))"""
    )
    column_defs = expr(f"transform(declared, (name, n) -> {column_def})")
    return (
        infer_types(records, ["feed"], file_format)
        .groupBy("feed")
        .agg(F.max("reaching").alias("records"), types.alias("types"))
        .withColumn("declared", _declared_names(feeds))
        .select("feed", "records", array_join(column_defs, ",\n").alias("description"))
    )


def check_layouts(
    lines: DataFrame, feeds: Sequence[Feed] = FEEDS, file_format: FileFormat = CSV
) -> DataFrame:
    """Check each file version's header and field counts against the declared schema."""
    lines = lines.filter(is_feed_file(*feeds))
    widths = (
        tokenize_lines(lines, file_format)
        .withColumns(
            {"is_record": is_record(file_format), "width": array_size("tokens")}
        )
        .groupBy(*FILE_VERSION, "is_record", "width")
        .count()
        .withColumn("feed", feed_name(feeds))
        .withColumn("declared", _declared_names(feeds))
    )
    violations = {
        "short_records": "width < size(declared)",
        "long_records": "width > size(declared)",
        "broken_records": "width IS NULL",
    }
    counts = [
        total(f"if(is_record AND {violations[name]}, count, 0)").alias(name)
        for name in violations
    ]
    expected_header = _declared_names(feeds)
    header = transform(
        "header",
        lambda name: translate(name, string.ascii_lowercase, string.ascii_uppercase),
    )
    status = (
        when(header == expected_header, "ok")
        .when(sort_array(header) == sort_array(expected_header), "reordered")
        .otherwise("different")
    )
    return (
        widths.groupBy(*FILE_VERSION, "feed")
        .agg(*counts)
        .join(_extract_headers(lines, file_format), FILE_VERSION, "left")
        .select(*FILE_VERSION, "feed", status.alias("header_status"), *violations)
    )


def check_precision(
    lines: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    type_overrides: Mapping[str, DataType] | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Count the source values per numeric column that are non-numeric, overflow or get rounded.

    ``type_overrides`` maps column names to types to check instead of the declared ones. Every
    numeric column gets a row, even if it has no values.
    """
    cells_by_feed, checked_columns = {}, []
    for feed in feeds:
        numeric_fields = (
            column for column in feed.schema if isinstance(column.dataType, NumericType)
        )
        if types := {
            c.name: (type_overrides or {}).get(c.name, c.dataType)
            for c in numeric_fields
        }:
            cells_by_feed[feed.name] = _unpivot_numeric_columns(
                lines, feed, types, file_format
            )
            checked_columns += [
                f"({literal(feed.name)}, {literal(name)})" for name in types
            ]
    all_columns = lines.sparkSession.sql(
        f"VALUES {comma_separated(checked_columns)} AS checked(feed, column_name)"
    )
    counts = alias_columns(
        value_count="count(value)",
        not_numbers=f"count_if(NOT fits AND NOT {is_number('value')})",
        overflows=f"count_if(NOT fits AND {is_number('value')})",
        rounded=f"count_if(fits AND contains(value, '.') AND {loses_precision('value', 'scale')})",
    )
    values = union_all([union_with_source("feed", cells_by_feed), all_columns])
    return values.groupBy("feed", "column_name").agg(*counts)


def evaluate_formats(
    lines: DataFrame, formats: Mapping[str, FileFormat], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Dry-run a load with each format and report counts per file version and ``format_name``.

    The counts are ``records``, ``bad_records``, ``broken_records`` and ``null_fields`` (in valid
    records only). Lines are read once, and tokenized once for all formats that differ only in their
    header. A line's result under the first format is reused for every format that is guaranteed to
    parse it identically.
    """
    layout_by_format = {
        name: replace(file_format, header_lines=0)
        for name, file_format in formats.items()
    }
    layouts = list(dict.fromkeys(layout_by_format.values()))

    def case_by_layout(build_expr: Callable[[FileFormat], Sql]) -> Sql:
        return _case_expr("layout", dict(enumerate(map(build_expr, layouts))))

    def case_by_feed(build_expr: Callable[[Feed], Sql]) -> Sql:
        return _case_expr(
            "feed", {literal(feed.name): build_expr(feed) for feed in feeds}
        )

    reuse_conditions = [
        layout.reads_like(layouts[0], "line_text") for layout in layouts
    ]
    effective_layouts = [
        f"if({can_reuse}, 0, {i})" for i, can_reuse in enumerate(reuse_conditions)
    ]
    fields = f"slice(tokens, 1, {case_by_feed(lambda feed: str(len(feed.columns)))})"
    values_expr = case_by_layout(
        lambda fmt: f"transform({fields}, t -> {fmt.value('t')})"
    )
    counts = {
        "records": "count_if(filled)",
        "bad_records": "count_if(filled AND nulls_if_good IS NULL)",
        "broken_records": "count_if(filled AND broken)",
        "null_fields": "sum(if(filled, nulls_if_good, 0))",
    }
    format_structs = [
        f"struct({literal(name)}, {layouts.index(layout_by_format[name])}, {file_format.header_lines})"
        for name, file_format in formats.items()
    ]
    first_common_data_line = 1 + max(
        file_format.header_lines for file_format in formats.values()
    )
    return (
        lines.filter(is_feed_file(*feeds))
        .withColumn("feed", feed_name(feeds))
        .withColumn("read_as", expr(f"array({comma_separated(effective_layouts)})"))
        .withColumn(
            "filled_in", array(*(expr(fmt.has_content("line_text")) for fmt in layouts))
        )
        .withColumn("layout", explode_outer(array_distinct("read_as")))
        .withColumn("filled", expr("filled_in[layout]"))
        .withColumn("tokens", expr(case_by_layout(lambda fmt: fmt.tokens("line_text"))))
        .withColumn("broken", expr(case_by_layout(lambda fmt: fmt.is_broken("tokens"))))
        .withColumn("texts", expr(values_expr))
        .withColumn(
            "nulls_if_good",
            expr(f"if(broken, NULL, {case_by_feed(_null_count_if_valid)})"),
        )
        .withColumn("place", expr(f"least(line_no, {first_common_data_line})"))
        .groupBy(*FILE_VERSION, "read_as", "layout", "place")
        .agg(*alias_columns(**counts))
        .selectExpr(
            "*",
            f"inline(array({comma_separated(format_structs)})) AS (format_name, its_layout, skipped)",
        )
        .filter("layout = read_as[its_layout]")
        .groupBy(*FILE_VERSION, "format_name")
        .agg(*(total(f"if(place > skipped, {name}, 0)").alias(name) for name in counts))
    )


def _null_count_if_valid(feed: Feed) -> Sql:
    """Build SQL that counts null fields in a record's ``texts``, or yields null if a cast fails."""

    def null_indicator(value: Sql, is_valid: Sql) -> Sql:
        return f"CASE WHEN {value} IS NULL THEN 1 WHEN {is_valid} THEN 0 END"

    def can_cast(value: Sql, dtype: DataType) -> Sql:
        return f"{try_cast(value, dtype)} IS NOT NULL"

    types = [column.dataType for column in feed.schema]
    if len(types) <= _MAX_UNROLLED_COLUMNS:
        values = (f"get(texts, {i})" for i in range(len(types)))
        return " + ".join(
            null_indicator(value, can_cast(value, dtype))
            for value, dtype in zip(values, types)
        )
    distinct_types = list(dict.fromkeys(types))
    indicator = null_indicator(
        "text",
        _case_expr(
            "kind",
            {i: can_cast("text", dtype) for i, dtype in enumerate(distinct_types)},
        ),
    )
    indicators = f"zip_with(texts, array({comma_separated(map(distinct_types.index, types))}), (text, kind) -> {indicator})"
    return f"aggregate({indicators}, 0, (a, b) -> a + b)"


def _case_expr(operand: Sql, branches: Mapping[object, Sql]) -> Sql:
    return f"CASE {operand} {' '.join(f'WHEN {value} THEN {result}' for value, result in branches.items())} END"


def _unpivot_numeric_columns(
    lines: DataFrame, feed: Feed, types: Mapping[str, DataType], file_format: FileFormat
) -> DataFrame:
    """Unpivot the columns in ``types`` to one row per record and column.

    Returns ``column_name``, ``value``, the target ``scale`` and ``fits`` (the cast succeeds).
    """
    distinct_types = list(dict.fromkeys(types.values()))
    stack_rows = [
        f"{literal(name)}, {distinct_types.index(dtype)}, {getattr(dtype, 'scale', 0)}, "
        f"get(tokens, {feed.columns.index(name)})"
        for name, dtype in types.items()
    ]
    cast_checks = (
        f"WHEN {i} THEN {try_cast('value', dtype)} IS NOT NULL"
        for i, dtype in enumerate(distinct_types)
    )
    return (
        tokenize_lines(
            lines.filter(is_feed_file(feed) & is_record(file_format)), file_format
        )
        .selectExpr(
            f"stack({len(stack_rows)}, {comma_separated(stack_rows)}) AS (column_name, kind, scale, token)"
        )
        .withColumn("value", expr(file_format.value("token")))
        .selectExpr(
            "column_name",
            "value",
            "scale",
            f"CASE kind {' '.join(cast_checks)} END AS fits",
        )
    )


def _extract_headers(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    header_lines = tokenize_lines(lines.filter(is_header(file_format)), file_format)
    return header_lines.select(*FILE_VERSION, field_values(file_format).alias("header"))


def _declared_names(feeds: Sequence[Feed]) -> Column:
    """Return the uppercase business column names declared for each row's ``feed``."""
    branches = (
        f"WHEN {literal(feed.name)} THEN array({comma_separated(literal(c.upper()) for c in feed.columns)})"
        for feed in feeds
    )
    return expr(f"CASE feed {' '.join(branches)} END")
