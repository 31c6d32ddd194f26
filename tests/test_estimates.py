"""Test that estimates stay within their error bounds, even when inputs exceed sketch capacity."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.support.exports import read_export, write_export
from tests.support.tables import march_datetime
from tierhouse.queries.estimates.jobs import (
    approx_hot_keys,
    approx_snapshot_overlap,
    approx_staging_profile,
)
from tierhouse.schemas import SALES


@pytest.fixture(scope="module")
def varied(tmp_path_factory):
    """Export full, truncated and shifted extracts with cardinality far above sketch capacity."""
    rng = random.Random(0)
    weights = {
        "walk-in": 0.33,
        "just hot": 0.0115,
        "not hot": 0.004,
        None: 0.05,
        "": 0.6,
    }
    customers = rng.choices(list(weights), list(weights.values()), k=90_000)
    sales = [
        (
            n,
            f"P{n % 40_000}",
            f"C{n}" if customer_id == "" else customer_id,
            "S1",
            date(2024, 1, 1),
            Decimal(1),
        )
        for n, customer_id in enumerate(customers)
    ]
    extracts = {5: sales[:60_000], 6: sales[:9_000], 8: sales[5_000:]}
    staged = [
        (*sale, march_datetime(day))
        for day, extract in extracts.items()
        for sale in extract
    ]
    return write_export(tmp_path_factory.mktemp("varied"), {"stg_sales": staged})


@pytest.fixture(params=["sample", "odd", "empty", "varied"])
def export(request):
    return request.getfixturevalue(request.param)


def sales_by_day(export):
    daily_sales = defaultdict(list)
    for *sale, loaded_at in read_export(export)["stg_sales"]:
        daily_sales[loaded_at.date()].append(tuple(sale))
    return daily_sales


def test_staging_profile_is_within_error_bounds(spark, export):
    daily_sales = sales_by_day(export)
    profile = approx_staging_profile(spark, export).collect()
    assert sorted(row[:2] for row in profile) == sorted(
        (d, c) for d in daily_sales for c in SALES.columns
    )
    for day, column, row_count, null_count, estimate in profile:
        column_index = SALES.columns.index(column)
        values = [sale[column_index] for sale in daily_sales[day]]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_hot_keys_are_within_error_bounds(spark, export):
    sales = [sale for extract in sales_by_day(export).values() for sale in extract]
    columns = SALES.columns[1:4]
    counts = Counter(
        key for sale in sales for key in zip(columns, sale[1:]) if key[1] is not None
    )
    hot_keys = approx_hot_keys(spark, export).collect()
    assert {row[:2] for row in hot_keys} >= {
        k for k, n in counts.items() if n >= len(sales) / 100
    }
    for column, value, estimate, total_rows in hot_keys:
        assert total_rows == len(sales)
        assert (
            counts[column, value]
            >= len(sales) / 200
            >= abs(estimate - counts[column, value])
        )


def test_snapshot_overlap_is_within_error_bounds(spark, export):
    snapshots = {day: set(sales) for day, sales in sales_by_day(export).items()}
    overlaps = sorted(approx_snapshot_overlap(spark, export).collect())
    assert [(row.previous_day, row.load_day) for row in overlaps] == list(
        pairwise(sorted(snapshots))
    )
    for day, previous_day, *estimates in overlaps:
        previous = snapshots[previous_day]
        current = snapshots[day]
        exact_counts = [len(previous), len(current), len(previous & current)]
        assert estimates == pytest.approx(
            exact_counts, abs=0.05 * len(previous | current)
        )
        assert 0 <= estimates[2] == min(estimates)
