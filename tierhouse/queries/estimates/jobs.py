"""Compute approximate sales statistics, each in a single inexpensive pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.estimates import (
    find_frequent_values,
    profile_columns,
    estimate_snapshot_overlaps,
)
from tierhouse.operators.reports import compute_arrival_lag_percentiles
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import DIMENSIONS, SALES, STORE_HISTORY


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts per load day and sales column."""
    return profile_columns(Dataset(spark, data_dir).read(SALES.staging), SALES.columns)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return the customer, product and store hot keys that would skew the fact load.

    Includes every id with at least ``share`` of the staged sales, and none with under half of that.
    """
    key_columns = [dim.id for dim in DIMENSIONS]
    return find_frequent_values(
        Dataset(spark, data_dir).read(SALES.staging), key_columns, 0.75 * share
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between consecutive sales extracts to help detect truncated files."""
    return estimate_snapshot_overlaps(Dataset(spark, data_dir).loads(SALES))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-store percentiles of the lag in days between a sale and its arrival in silver.

    Use this to judge when a day's figures are complete.
    """
    data = Dataset(spark, data_dir)
    return compute_arrival_lag_percentiles(data.facts(), data.dimensions(STORE_HISTORY))
