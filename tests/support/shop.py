"""Synthetic shop data (one customer, product, store and sale) and delivery helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import build_landing_lines, create_df, march_datetime
from tierhouse import LineDrop
from tierhouse.schemas import LANDING_LINES

SHOP_RECORDS = {
    "customers": ["C1,Ann,1990-01-01"],
    "products": ["P1,Tea,2.50"],
    "stores": ["S1,Main"],
    "sales": ["1,P1,C1,S1,2024-03-01,2"],
}


def deliveries(
    spark: SparkSession, files_by_day: Mapping[int, Mapping[str, Sequence[str]]]
) -> LineDrop:
    """Build a ``LineDrop`` from records keyed by day of March 2024, then by feed name."""
    lines = [
        line
        for day, files in files_by_day.items()
        for feed, records in files.items()
        for line in build_landing_lines(
            f"drop/{feed}.csv", march_datetime(day), *records
        )
    ]
    return LineDrop(create_df(spark, LANDING_LINES.schema, lines))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator counting its rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
