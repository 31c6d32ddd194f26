"""Audit the warehouse layers. The ``*_check`` jobs return no rows for a healthy warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.calendar import validate_calendar
from tierhouse.operators.checks import (
    detect_attribute_drift,
    audit_loads,
    validate_intervals,
    find_primary_key_violations,
    find_foreign_key_violations,
    find_duplicate_current_keys,
    find_near_match_ids,
    reconcile_sales,
    find_temporal_violations,
)
from tierhouse.operators.frames import union_with_source
from tierhouse.operators.intervals import current_rows
from tierhouse.operators.series import count_delivery_gaps, count_orphans_by_day
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import (
    DIMDATES,
    DIMENSIONS,
    FEEDS,
    HISTORIES,
    LOADED_AT,
    SALES,
    SURROGATE_KEY,
    VALIDITY,
)

_MEMBER_KEYS = ["table_name", "business_id"]
_PARENT_FEEDS = [dim.feed for dim in DIMENSIONS]


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary keys that are null or duplicated within one load of a staging table."""
    data = Dataset(spark, data_dir)
    violations = {
        feed.name: find_primary_key_violations(
            data.read(feed.staging), [LOADED_AT, feed.id]
        ).selectExpr(
            LOADED_AT, f"string({feed.id}) AS key_value", "row_count", "distinct_rows"
        )
        for feed in FEEDS
    }
    return union_with_source("table_name", violations)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unmatched foreign key of each silver sale, current or historical."""
    data = Dataset(spark, data_dir)
    fact_keys = data.facts().select(
        SURROGATE_KEY, SALES.id, *(dim.foreign_key for dim in DIMENSIONS)
    )
    violations = find_foreign_key_violations(fact_keys, data.dimensions())
    return violations.select(SURROGATE_KEY, "dim_name", SALES.id, "missing_key")


def version_timing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current sales that reference a dimension version not valid on the sale date.

    A late-arriving sale is keyed to the versions current on arrival and reported at their price.
    """
    data = Dataset(spark, data_dir)
    violations = find_temporal_violations(
        current_rows(data.facts()), data.dimensions(), "t_date"
    )
    return violations.select(
        SURROGATE_KEY, SALES.id, "t_date", "dim_name", "version_key", "problem"
    )


def current_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids with multiple current silver rows, which fan out sales in loads and reports."""
    return find_duplicate_current_keys(
        _union_silver_versions(Dataset(spark, data_dir)), _MEMBER_KEYS
    )


def validity_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with inverted intervals, overlaps within an id, or inconsistent flags."""
    return validate_intervals(
        _union_silver_versions(Dataset(spark, data_dir)), _MEMBER_KEYS
    ).drop("business_id")


def dimdates_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incorrect derived columns, conflicting dates and gaps in the latest calendar."""
    return validate_calendar(Dataset(spark, data_dir).loads(DIMDATES).newest())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and freshness per staging table.

    Use this to detect missing, duplicated or truncated loads.
    """
    data = Dataset(spark, data_dir)
    return audit_loads({feed: data.read(feed.staging) for feed in FEEDS})


def extract_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows missing from each sales extract that reappear later, a sign of truncation."""
    return count_delivery_gaps(Dataset(spark, data_dir).loads(SALES))


def orphan_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged sales per load day whose customer, product or store had not been delivered."""
    sales, *parents = Dataset(spark, data_dir).all_loads(SALES, *_PARENT_FEEDS)
    return count_orphans_by_day(sales, parents)


def orphan_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan ids in the latest sales that match a known id ignoring case and whitespace."""
    sales, *parents = Dataset(spark, data_dir).all_loads(SALES, *_PARENT_FEEDS)
    return find_near_match_ids(
        sales.snapshot(), {loads.feed: loads.newest() for loads in parents}
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that differ across the latest staged day, bronze and current silver."""
    data = Dataset(spark, data_dir)
    return reconcile_sales(
        data.loads(SALES).newest(), data.read(SALES.bronze), data.facts()
    )


def silver_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension members whose current rows differ from the latest extract."""
    data = Dataset(spark, data_dir)
    drift_by_table = {
        dim.name: detect_attribute_drift(loads.newest(), data.read(dim.table), dim.feed)
        for dim, loads in zip(DIMENSIONS, data.all_loads(*_PARENT_FEEDS))
    }
    return union_with_source("table_name", drift_by_table)


def _union_silver_versions(data: Dataset) -> DataFrame:
    versions = {
        history.name: data.read(history.table).selectExpr(
            f"string({history.id}) AS business_id", SURROGATE_KEY, *VALIDITY.names
        )
        for history in HISTORIES
    }
    return union_with_source("table_name", versions)
