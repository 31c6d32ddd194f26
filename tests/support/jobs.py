"""Validate a built-in job's output against its DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests.support.compare import assert_same_rows, run_duckdb, mask_new_surrogate_keys
from tierhouse.queries.statements import build_statement

# These jobs may assign any new surrogate keys, provided they exceed those in the mapped table.
_EXISTING_TABLE_BY_JOB = {
    "silver_customers_merge": "customers_scd",
    "customers_reload_parity": "customers_scd",
    "customers_versioned_merge": "customers_scd",
    "silver_products_merge": "products_scd",
    "products_price_merge": "products_scd",
    "silver_stores_merge": "stores_scd",
    "silver_sales_merge": "sales_scd",
    "sales_correction_merge": "sales_scd",
    "stream_sales_merge": "sales_scd",
    "warehouse_initial_load": "sales_scd WHERE false",
}


def assert_matches_reference_sql(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the job's reference SQL."""
    actual = result_df.toArrow()
    expected = run_duckdb(build_statement(job_name), data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    if job_name in _EXISTING_TABLE_BY_JOB:
        max_key_sql = f"SELECT coalesce(max(surrogate_key), 0) FROM {_EXISTING_TABLE_BY_JOB[job_name]}"
        max_existing_key = run_duckdb(max_key_sql, data_dir)[0][0].as_py()
        actual = mask_new_surrogate_keys(actual, max_existing_key)
        expected = mask_new_surrogate_keys(expected, max_existing_key)
    assert_same_rows(actual, expected)
