"""Trying several formats at once. The corrupted lines here are made up for the tests."""

from itertools import product

import pytest

from tests.support.compare import assert_same_rows
from tests.support.exports import EDGE_CASE_FIELDS
from tests.support.plans import collect_operator_metrics
from tests.support.tables import build_landing_lines, create_df, march_datetime
from tierhouse import FileFormat
from tierhouse.operators.inference import evaluate_formats
from tierhouse.operators.records import parse_records
from tierhouse.queries.files.jobs import CANDIDATE_FORMATS
from tierhouse.schemas import (
    DATE,
    LANDING_LINES,
    PRICE,
    PRODUCTS,
    SALES,
    Feed,
    build_schema,
)

WIDE_FEED = Feed("wide", build_schema(SALES.schema, price=PRICE, paid_on=DATE))
FEEDS = (PRODUCTS, WIDE_FEED)
FORMATS = CANDIDATE_FORMATS | {
    "other_marks": FileFormat(quote="'", blanks="_", null_tokens=("1", "NULL")),
    "raw": FileFormat(quote="", trim=False, null_tokens=(), empty_is_null=False),
}


@pytest.fixture(scope="module")
def lines(spark):
    """Build one file per edge-case line and feed, containing that line three times."""
    raw_lines = [
        "".join(chars)
        for length in range(5)
        for chars in product('1," ', repeat=length)
    ]
    raw_lines += [
        "1," * n + field
        for n in range(4)
        for field in (*EDGE_CASE_FIELDS, "'2'", "_2", "_")
    ]
    raw_lines += [
        f"2,P,C,S,2024-03-01,2,{prefix}{field}"
        for prefix in ("", "2,", "2,,")
        for field in EDGE_CASE_FIELDS
    ]
    rows = [
        (f"{n}/{feed.file_name}", march_datetime(1), line_no, text)
        for n, text in enumerate([*raw_lines, "_", None])
        for feed in FEEDS
        for line_no in (1, 2, 2)
    ]
    return create_df(spark, LANDING_LINES.schema, rows).repartition(2)


@pytest.fixture(scope="module")
def as_loaded(lines):
    """Compute the expected counts by running ``parse_records`` separately for each format."""
    counts = {
        (row.file_path, name): [0] * 4 for row in lines.collect() for name in FORMATS
    }
    for name, feed in product(FORMATS, FEEDS):
        for row in parse_records(lines, feed, FORMATS[name]).collect():
            null_count = (
                0 if row.reason else sum(row[column] is None for column in feed.columns)
            )
            for i, count in enumerate(
                (1, bool(row.reason), row.reason == "broken_quote", null_count)
            ):
                counts[row.file_path, name][i] += count
    return [(*key, *totals) for key, totals in counts.items()]


@pytest.mark.parametrize("first", ["declared", "other_marks", "raw"])
def test_evaluation_matches_parser_regardless_of_format_order(lines, as_loaded, first):
    actual_df = evaluate_formats(lines, {first: FORMATS[first]} | FORMATS, FEEDS)
    assert_same_rows(actual_df.drop("modified_at"), as_loaded)


@pytest.mark.parametrize(
    ("text", "readings"),
    [("P1,Tea,2", 2), ('P1,"Tea",2', 3), ("P1,,2", 3), ('"P1", ,2', 5)],
)
def test_line_is_split_once_for_formats_that_parse_it_identically(
    spark, configure, text, readings
):
    configure({"spark.sql.adaptive.enabled": "false"})
    line_df = create_df(
        spark,
        LANDING_LINES.schema,
        build_landing_lines("products.csv", march_datetime(1), text)[1:],
    )
    assert (
        collect_operator_metrics(
            evaluate_formats(line_df, CANDIDATE_FORMATS), "Generate", "numOutputRows"
        )[-1]
        == readings
    )
