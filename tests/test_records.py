"""Splitting lines and typing fields. The corrupted lines here are made up for the tests."""

import random
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.types import DoubleType

from tests.support import model
from tests.support.exports import EDGE_CASE_FIELDS
from tests.support.tables import build_landing_lines, create_df, march_datetime
from tierhouse import FileFormat
from tierhouse.functions.delimited import CSV
from tierhouse.operators.records import field_values, parse_records, tokenize_lines
from tierhouse.schemas import (
    DATE,
    INT,
    LANDING_LINES,
    PRODUCTS,
    SALES,
    STORES,
    TEXT,
    Feed,
    build_schema,
)


def parse_test_records(spark, feed, records, file_format=CSV):
    """Return each record's parsed values, or its rejection reason and field number."""
    lines_df = create_df(
        spark,
        LANDING_LINES.schema,
        build_landing_lines(feed.file_name, march_datetime(9), *records),
    )
    return [
        (
            (row.reason, row.field_no)
            if row.reason
            else tuple(row[name] for name in feed.columns)
        )
        for row in parse_records(lines_df, feed, file_format)
        .orderBy("line_no")
        .collect()
    ]


def test_parses_quotes_whitespace_and_nulls(spark):
    expected = {
        ' S1 ,\t" a, ""b"" " \r': ("S1", ' a, "b" '),
        'S1,5" disk\\': ("S1", '5" disk\\'),
        '"",': ("", None),
        '"NULL",null': (None, None),
        "Null": ("Null", None),
        "S1,Main,extra": ("S1", "Main"),
        'S1,"Main': ("broken_quote", None),
        'S1,Main,"extra" text': ("broken_quote", None),
    }
    assert parse_test_records(spark, STORES, [*expected, " \t\r", ""]) == list(
        expected.values()
    )


def test_prices_round_half_away_from_zero_before_range_check(spark):
    expected = {
        ",,1.005": (None, None, Decimal("1.01")),
        ",,-1.005": (None, None, Decimal("-1.01")),
        ",,+099.994": (None, None, Decimal("99.99")),
        ",,99.995": ("out_of_range", 3),
        ",,1e1": ("bad_number", 3),
        ',,""': ("bad_number", 3),
    }
    assert parse_test_records(spark, PRODUCTS, expected) == list(expected.values())


def test_reports_first_invalid_field(spark):
    records = ["1,P,C,S,2023-02-29,x", "1,P,C,S,2024-02-29,100", "x,P,C,S,2024-2-9,1"]
    expected = [("bad_date", 5), ("out_of_range", 6), ("bad_number", 1)]
    assert parse_test_records(spark, SALES, records) == expected


def test_tokenizer_matches_reference_model_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a," ', repeat=length)
    ]
    lines_df = create_df(spark, "line_text string", zip(lines)).repartition(4)
    arrow_table = tokenize_lines(lines_df).select("line_text", field_values()).toArrow()
    actual = dict(zip(arrow_table[0].to_pylist(), arrow_table[1].to_pylist()))
    assert actual == {line: model.split_fields(line) for line in lines}


@pytest.mark.parametrize("feed", [PRODUCTS, SALES], ids=lambda feed: feed.name)
def test_edge_case_casts_match_reference_model(spark, feed):
    rng = random.Random(0)
    numbers = [
        "".join(rng.choices("00459.-", k=rng.randrange(1, 24))) for _ in range(300)
    ]
    records = [
        "," * n + f"{field},"
        for n in range(6)
        for field in (*EDGE_CASE_FIELDS, *numbers)
    ]
    actual = [
        row[0] if len(row) == 2 else row
        for row in parse_test_records(spark, feed, records)
    ]
    assert actual == [model.parse_record(record, feed) for record in records]


def test_long_fields_are_not_truncated(spark):
    name = 'a "b", ' * 50_000
    records = ['S1,"' + name.replace('"', '""') + '"', "S2," + "a " * 200_000]
    assert parse_test_records(spark, STORES, records) == [
        ("S1", name),
        ("S2", ("a " * 200_000).strip()),
    ]


def test_parses_custom_format_and_feed(spark):
    feed = Feed(
        "o'clock",
        build_schema(build_schema(**{"visitor name": TEXT}), day=DATE, visits=INT),
    )
    pipe_format = FileFormat(delimiter="|", quote="'", null_tokens=("\\N",))
    records = ["'O''Neil|x' | 2024-03-01|2.5", "a,b|\\N|", "NULL||3000000000"]
    expected = [
        ("O'Neil|x", date(2024, 3, 1), 3),
        ("a,b", None, None),
        ("out_of_range", 3),
    ]
    assert parse_test_records(spark, feed, records, pipe_format) == expected


def test_rejects_invalid_formats_and_unsupported_types(spark):
    with pytest.raises(ValueError, match="differ"):
        FileFormat(delimiter="\t")
    with pytest.raises(TypeError, match="double"):
        parse_test_records(
            spark, Feed("weights", build_schema(weight=DoubleType())), ["1"]
        )
