"""Parse raw lines into typed records. Lines are validated independently, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.functions.logic import alias_columns
from tierhouse.functions.sql import Sql, comma_separated, literal, quoted
from tierhouse.functions.typed import try_cast, is_number
from tierhouse.operators.frames import union_all
from tierhouse.schemas import DATE, FEEDS, FILE_VERSION, QUARANTINE, TEXT, Feed
from tierhouse.sources.drop import is_feed_file

BROKEN_QUOTE = "broken_quote"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
OUT_OF_RANGE = "out_of_range"
# Unquoting is fastest with per-column codegen, until the generated code is too large to JIT-compile.
_MAX_UNROLLED_COLUMNS = 7


def is_header(file_format: FileFormat = CSV) -> Column:
    """Check whether a line is its file's header row."""
    return F.expr("line_no = 1" if file_format.header_lines else "false")


def is_record(file_format: FileFormat = CSV) -> Column:
    """Check whether a line is a data record: a non-blank line after the header."""
    has_content = file_format.has_content("line_text")
    return F.expr(f"line_no > {file_format.header_lines} AND {has_content}")


def tokenize_lines(lines: DataFrame, file_format: FileFormat = CSV) -> DataFrame:
    """Add ``tokens``, the raw fields of each line; null for a line with malformed quoting."""
    valid_tokens = F.expr(f"if({file_format.is_broken('tokens')}, NULL, tokens)")
    tokenized = lines.withColumn("tokens", F.expr(file_format.tokens("line_text")))
    return tokenized.withColumn("tokens", valid_tokens)


def field_values(file_format: FileFormat = CSV) -> Column:
    """Decode a line's ``tokens`` into string or null values."""
    return F.expr(f"transform(tokens, token -> {file_format.value('token')})")


def parse_records(
    lines: DataFrame, feed: Feed, file_format: FileFormat = CSV
) -> DataFrame:
    """Parse the records of ``feed`` in ``lines``, mapping fields to business columns by position.

    Missing fields are null and extra ones are ignored. Besides the input and business columns, each
    record has ``tokens``, ``feed``, and a rejection ``reason`` that is null for valid records.
    ``field_no`` is the one-based position of the first field that fails to cast, if any.
    """
    records = tokenize_lines(
        lines.filter(is_feed_file(feed) & is_record(file_format)), file_format
    )
    positions = range(len(feed.columns))
    if len(positions) <= _MAX_UNROLLED_COLUMNS:
        text_exprs = [file_format.value(f"get(tokens, {n})") for n in positions]
    else:
        records = records.withColumn("_texts", field_values(file_format))
        text_exprs = [f"get(_texts, {n})" for n in positions]
    cast_exprs = {
        c.name: try_cast(f"_text_{n}", c.dataType) for n, c in enumerate(feed.schema)
    }
    return (
        records.selectExpr(
            "*", *[f"{expr} AS _text_{n}" for n, expr in enumerate(text_exprs)]
        )
        .selectExpr(
            "*", *[f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items()]
        )
        .selectExpr(
            *map(quoted, [*lines.columns, "tokens", *feed.columns]),
            f"{_first_invalid_field(feed)} AS field_no",
        )
        .selectExpr(
            "*",
            f"{literal(feed.name)} AS feed",
            f"{_rejection_reason(feed, file_format)} AS reason",
        )
    )


def bad_records(
    lines: DataFrame, feeds: Sequence[Feed] = FEEDS, file_format: FileFormat = CSV
) -> DataFrame:
    """Return the records that fail their feed's schema validation, as quarantine table rows."""
    # Catalyst would push a plain filter below the parsing and repeat the parsing for each field
    # reference. A generator that yields zero or one row is not pushed down.
    quarantine_expr = f"inline(if(reason IS NULL, NULL, array(struct({comma_separated(QUARANTINE.columns)}))))"
    return union_all(
        parse_records(lines, feed, file_format).selectExpr(quarantine_expr)
        for feed in feeds
    )


def count_records(
    lines: DataFrame, feeds: Sequence[Feed] = FEEDS, file_format: FileFormat = CSV
) -> DataFrame:
    """Compute ``records``, ``bad_records`` and ``first_bad_line`` per file version with records."""
    columns = [*FILE_VERSION, "if(reason IS NULL, NULL, line_no) AS bad_line"]
    parsed = union_all(
        parse_records(lines, f, file_format).selectExpr(*columns) for f in feeds
    )
    return parsed.groupBy(*FILE_VERSION).agg(
        *alias_columns(
            records="count(*)",
            bad_records="count(bad_line)",
            first_bad_line="min(bad_line)",
        )
    )


def _first_invalid_field(feed: Feed) -> Sql:
    when_clauses = [
        f"WHEN {quoted(column.name)} IS NULL AND _text_{n} IS NOT NULL THEN {n + 1}"
        for n, column in enumerate(feed.schema)
        if column.dataType != TEXT
    ]
    return f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS INT)"


def _rejection_reason(feed: Feed, file_format: FileFormat) -> Sql:
    date_positions = [
        n for n, column in enumerate(feed.schema, start=1) if column.dataType == DATE
    ]
    return f"""
        CASE
            WHEN tokens IS NULL THEN '{BROKEN_QUOTE}'
            WHEN field_no IS NULL THEN NULL
            WHEN field_no IN ({comma_separated(date_positions) or "NULL"}) THEN '{BAD_DATE}'
            WHEN {is_number(file_format.value("get(tokens, field_no - 1)"))} THEN '{OUT_OF_RANGE}'
            ELSE '{BAD_NUMBER}'
        END"""
