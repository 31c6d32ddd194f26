"""Test audit and report jobs on small inputs against hand-computed results.

All test data, including the malformed lines, is synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows
from tests.support.exports import write_export
from tests.support.tables import build_landing_lines, march_datetime
from tierhouse import Warehouse
from tierhouse.functions.clock import OPEN_END
from tierhouse.queries.catalog import JOBS
from tierhouse.schemas import DIMDATES, STORE_HISTORY

pytestmark = pytest.mark.side_by_side
OPEN = (march_datetime(1), OPEN_END, "True")
SHUT = (march_datetime(1), march_datetime(2), "False")
LEAP_DAY = date(2024, 2, 29)
TICK = timedelta(microseconds=1)


def result(name, spark, export_dir, options=None, **tables):
    return JOBS[name](spark, write_export(export_dir, tables), **(options or {}))


def day(day_of_month):
    return date(2024, 3, day_of_month)


def calendar_row(cal_date, loaded_at, **column_values):
    return (
        *map((column_values | {"cal_date": cal_date}).get, DIMDATES.columns),
        loaded_at,
    )


def test_feed_header_check(spark, tmp_path):
    files = {
        1: ['STORE_ID, "store_name"', "S1,", "S1", "S1", "a,b,", " \t", '"open'],
        2: ["store_name,store_id"],
        3: ["store_id,NULL"],
        4: ['"store_id'],
    }
    lines = [
        ("a/stores.csv", march_datetime(upload_day), line_no, text)
        for upload_day, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    actual_df = result("feed_header_check", spark, tmp_path, landing_lines=lines)
    assert_same_rows(
        actual_df.drop("file_path", "feed"),
        [
            (march_datetime(1), "ok", 2, 1, 1),
            (march_datetime(2), "reordered", 0, 0, 0),
            (march_datetime(3), "different", 0, 0, 0),
            (march_datetime(4), "different", 0, 0, 0),
        ],
    )


def test_precision_check(spark, tmp_path):
    raw_prices = ("99.994", "99.995", "-99.995", "2.000", "NULL", "1e2", '"')
    records = [f"P,N,{price}" for price in raw_prices]
    lines = build_landing_lines("products.csv", march_datetime(1), *records)
    lines += build_landing_lines(
        "sales.csv", march_datetime(1), "99999,,,,,99.4", "100000,,,,no date,"
    )
    actual_df = result("precision_check", spark, tmp_path, landing_lines=lines)
    assert_same_rows(
        actual_df.filter("value_count > 0 OR column_name = 'date_id'"),
        [
            ("products", "price", 5, 1, 2, 1),
            ("sales", "transaction_id", 2, 0, 1, 0),
            ("sales", "quantity", 1, 0, 0, 1),
            ("dimdates", "date_id", 0, 0, 0, 0),
        ],
    )


def test_feed_column_description(spark, tmp_path):
    lines = build_landing_lines(
        "products.csv", march_datetime(1), "007,,0.500", "-12,NULL,10", "x,bad,100"
    )
    lines += build_landing_lines(
        "stores.csv", march_datetime(1), f"{'9' * 38},{'9' * 39}"
    )
    lines += build_landing_lines(
        "customers.csv", march_datetime(1), "2024-02-29,2023-02-29"
    )
    assert_same_rows(
        result("feed_column_description", spark, tmp_path, landing_lines=lines),
        [
            (
                "products",
                2,
                '"PRODUCT_ID" NUMBER(2,0),\n"PRODUCT_NAME" TEXT,\n"PRICE" NUMBER(5,3)',
            ),
            ("stores", 1, '"STORE_ID" NUMBER(38,0),\n"STORE_NAME" TEXT'),
            (
                "customers",
                1,
                '"CUSTOMER_ID" DATE,\n"CUSTOMER_NAME" TEXT,\n"DATE_OF_BIRTH" TEXT',
            ),
        ],
    )


def test_file_format_trial(spark, tmp_path):
    records = ["P1,NULL, 1.5", '"P,2",,"2"', '"P3" ,null', " ", "P4;Jam;x"]
    lines = build_landing_lines(
        "products.csv", march_datetime(1), *records
    ) + build_landing_lines("notes.txt", march_datetime(1), "x")
    assert_same_rows(
        result("file_format_trial", spark, tmp_path, landing_lines=lines).drop(
            "modified_at"
        ),
        [
            ("products.csv", "declared", 4, 0, 0, 6),
            ("products.csv", "no_header", 5, 0, 0, 8),
            ("products.csv", "two_headers", 3, 0, 0, 5),
            ("products.csv", "semicolon", 4, 3, 2, 2),
            ("products.csv", "unquoted", 4, 0, 0, 6),
            ("products.csv", "untrimmed", 4, 2, 1, 3),
            ("products.csv", "no_nulls", 4, 0, 0, 3),
        ],
    )


def test_missing_deliveries(spark, tmp_path):
    uploads = [
        ("a", march_datetime(1)),
        ("b", march_datetime(1, 13)),
        ("a", march_datetime(1, 13) + TICK),
        ("c", march_datetime(3)),
    ]
    lines = [
        line
        for source, uploaded_at in uploads
        for line in build_landing_lines(f"{source}/stores.csv", uploaded_at)
    ]
    lines += build_landing_lines(
        "a/notes.txt", march_datetime(1)
    ) + build_landing_lines("b/notes.txt", march_datetime(4))
    assert_same_rows(
        result("missing_deliveries", spark, tmp_path, landing_lines=lines),
        [
            ("b/stores.csv", "stores", day(2), day(1)),
            ("b/stores.csv", "stores", day(3), day(1)),
            ("a/stores.csv", "stores", day(3), day(2)),
        ],
    )


def test_dimdates_change_capture(spark, tmp_path):
    old_load = march_datetime(7)
    new_load = march_datetime(8, 0)
    rows = [
        *(
            calendar_row(day(1), loaded_at, fiscal_year=2024)
            for loaded_at in (old_load, new_load, new_load)
        ),
        calendar_row(day(2), old_load, day_long_name="Sat"),
        calendar_row(day(2), new_load, day_long_name="sat", date_id=1),
        calendar_row(day(3), old_load),
        calendar_row(day(4), new_load),
        calendar_row(None, new_load),
    ]
    assert_same_rows(
        result("dimdates_change_capture", spark, tmp_path, stg_dimdates=rows),
        [
            (day(2), "changed", 1, 1, "date_id,day_long_name"),
            (day(3), "removed", 1, 0, None),
            (day(4), "added", 0, 1, None),
        ],
    )


def test_load_audit(spark, tmp_path):
    stores = [
        ("S1", "A", march_datetime(1, 0)),
        (None, "A", march_datetime(1, 0)),
        (None, "A", march_datetime(2, 0) - TICK),
    ]
    tables = {
        "stg_stores": stores,
        "stg_customers": [("C1", None, None, march_datetime(4, 0))],
    }
    actual_df = result("load_audit", spark, tmp_path, **tables)
    assert_same_rows(
        actual_df.filter("table_name IN ('stores', 'customers')"),
        [
            ("stores", day(1), 2, 3, 2, 2, 0),
            ("stores", day(4), 0, 0, 0, 0, 3),
            ("customers", day(1), 0, 0, 0, 0, None),
            ("customers", day(4), 1, 1, 1, 0, 0),
        ],
    )


def test_layer_reconciliation(spark, tmp_path):
    def build_sales(quantities, loaded_at):
        return [
            (n, "P", "C", "S", None, quantity, loaded_at) for n, quantity in quantities
        ]

    previous_extract = build_sales([(9, 1)], march_datetime(7))
    staged = (
        build_sales([(1, 2), (1, 2), (2, None), (3, 5), (None, 1)], march_datetime(8))
        + previous_extract
    )
    bronze = build_sales([(1, 2), (2, 0), (3, 5)], march_datetime(7)) + build_sales(
        [(1, 2)], march_datetime(8)
    )
    versions = [(1, 2, OPEN), (2, None, OPEN), (3, 5, SHUT), (4, -1, OPEN)]
    silver = [
        (n, n, 1, 1, 1, None, quantity, *validity) for n, quantity, validity in versions
    ]
    tables = {"stg_sales": staged, "sales_bronze": bronze, "sales_scd": silver}
    actual_df = result("layer_reconciliation", spark, tmp_path, **tables)
    assert_same_rows(actual_df, [(3, 1, 1, 0, 5, 5, 0), (4, 0, 0, 1, 0, 0, -1)])


def test_extract_dropouts(spark, tmp_path):
    extracts = {1: [None, 1, 2], 2: [1], 4: [1, 1, 3], 5: [None]}
    rows = [
        (n, *[None] * 5, march_datetime(d, 0))
        for d, ids in extracts.items()
        for n in ids
    ]
    expected = [(day(1), 3, 0), (day(2), 1, 1), (day(4), 2, 1), (day(5), 1, 0)]
    assert_same_rows(
        result("extract_dropouts", spark, tmp_path, stg_sales=rows), expected
    )


def test_orphan_id_suggestions(spark, tmp_path):
    referenced_ids = [" c1", " c1", "C1", "C2", None]
    sales = [
        (n, None, customer_id, None, None, 1, march_datetime(8))
        for n, customer_id in enumerate(referenced_ids)
    ]
    customers = [
        (customer_id, "Name", None, march_datetime(8))
        for customer_id in ("C1", "c1", None)
    ]
    tables = {
        "stg_sales": sales,
        "stg_customers": [*customers, ("c2", "Gone", None, march_datetime(7))],
    }
    actual_df = result("orphan_id_suggestions", spark, tmp_path, **tables)
    assert_same_rows(actual_df, [("customers", " c1", 2, "C1", 2)])


def test_version_timing_check(spark, tmp_path):
    stores = [(1, "S1", "Main", march_datetime(2, 0), march_datetime(4, 0), "False")]
    sales = [(n, n, 9, 9, 1, day(n) if n else None, 1, *OPEN) for n in range(5)]
    assert_same_rows(
        result(
            "version_timing_check", spark, tmp_path, stores_scd=stores, sales_scd=sales
        ),
        [
            (1, 1, day(1), "stores", 1, "not_yet_valid"),
            (4, 4, day(4), "stores", 1, "no_longer_valid"),
        ],
    )


def test_dimension_interval_repair(spark, tmp_path):
    stores = [
        (1, "S1", "A", march_datetime(1), OPEN_END, "True"),
        (2, "S1", "B", march_datetime(3), march_datetime(4), "False"),
        (3, "S2", "A", march_datetime(1), march_datetime(2), "False"),
        (4, "S2", "B", march_datetime(2), OPEN_END, "True"),
        (5, None, "A", march_datetime(5), march_datetime(4), "True"),
    ]
    assert_same_rows(
        result("dimension_interval_repair", spark, tmp_path, stores_scd=stores),
        [
            ("stores", 1, "S1", march_datetime(1), march_datetime(3), "False"),
            ("stores", 2, "S1", march_datetime(3), OPEN_END, "True"),
            ("stores", 5, None, march_datetime(5), march_datetime(5), "False"),
        ],
    )


def test_dimension_version_compaction(spark, tmp_path):
    stores = [
        (3, "S1", None, march_datetime(1), march_datetime(2), "False"),
        (1, "S1", None, march_datetime(2), march_datetime(3), "True"),
        (2, "S1", None, march_datetime(2), march_datetime(3), "False"),
        (4, "S1", None, march_datetime(3) + TICK, march_datetime(4), "False"),
        (5, None, None, *OPEN),
        (6, None, None, *OPEN),
    ]
    sales = [(key, 1, 1, 1, key, None, 1, *SHUT) for key in (2, 3, 6, 77)]
    assert_same_rows(
        result(
            "dimension_version_compaction",
            spark,
            tmp_path,
            stores_scd=stores,
            sales_scd=sales,
        ),
        [
            ("stores", 1, "S1", march_datetime(1), march_datetime(3), "True", 3, 2),
            (
                "stores",
                4,
                "S1",
                march_datetime(3) + TICK,
                march_datetime(4),
                "False",
                1,
                0,
            ),
            ("stores", 5, None, *OPEN, 1, 0),
            ("stores", 6, None, *OPEN, 1, 1),
        ],
    )


def test_silver_rollback(spark, tmp_path):
    local_cutoff = march_datetime(2, 12)
    utc_cutoff = march_datetime(2, 18)
    stores = [
        (1, "S1", "A", march_datetime(1), local_cutoff, "False"),
        (2, "S1", "B", local_cutoff, local_cutoff + TICK, "False"),
        (3, None, "C", local_cutoff + TICK, OPEN_END, "True"),
        (4, "S2", "D", march_datetime(3), OPEN_END, "True"),
    ]
    sales = [
        (1, None, 1, 1, 3, None, 1, utc_cutoff, utc_cutoff, "False"),
        (2, 7, 1, 1, 4, None, 1, utc_cutoff + TICK, OPEN_END, "True"),
    ]
    options = {"into": str(tmp_path / "warehouse")}
    assert_same_rows(
        result(
            "silver_rollback",
            spark,
            tmp_path,
            options,
            stores_scd=stores,
            sales_scd=sales,
        ),
        [
            ("stores", 1, "S1", march_datetime(1), local_cutoff, "False", "kept"),
            ("stores", 2, "S1", local_cutoff, OPEN_END, "True", "reopened"),
            (
                "stores",
                3,
                None,
                local_cutoff + TICK,
                local_cutoff + TICK,
                "False",
                "voided",
            ),
            ("stores", 4, "S2", march_datetime(3), OPEN_END, "True", "removed"),
            ("sales", 1, None, utc_cutoff, utc_cutoff, "False", "kept"),
            ("sales", 2, "7", utc_cutoff + TICK, OPEN_END, "True", "removed"),
        ],
    )
    history_df = Warehouse(spark, options["into"]).read(STORE_HISTORY.table)
    expected_end_times = [
        ("A", local_cutoff),
        ("B", OPEN_END),
        ("C", local_cutoff + TICK),
    ]
    assert_same_rows(history_df.select("store_name", "end_time"), expected_end_times)


def test_calendar_extension(spark, tmp_path):
    sale_dates = [date(2024, 1, 31), LEAP_DAY, day(1), None]
    sales = [
        (1, None, None, None, sale_date, 1, march_datetime(8))
        for sale_date in sale_dates
    ]
    calendar = [calendar_row(day(1), march_datetime(8))]
    actual_df = result(
        "calendar_extension", spark, tmp_path, stg_sales=sales, stg_dimdates=calendar
    )
    assert_same_rows(
        actual_df.select(
            "date_id", "day_long_name", "calendar_day", "fiscal_year", "fiscal_month"
        ),
        [(240131, "Wednesday", 31, 2023, 12), (240229, "Thursday", 60, 2024, 1)],
    )


STAR_SCHEMA_TABLES = {
    "products_scd": [
        (1, "P1", "Tea", Decimal("2.50"), *SHUT),
        (2, "P2", "Free", None, *OPEN),
    ],
    "stores_scd": [(1, "S1", "Main", *OPEN)],
    "sales_scd": [
        (1, 1, 1, 1, 1, LEAP_DAY, 4, *OPEN),
        (2, 2, 1, 1, 9, LEAP_DAY, -1, *OPEN),
        (3, 3, 2, 1, 1, day(1), 3, *OPEN),
        (4, 4, 1, 1, 1, None, None, *OPEN),
        (5, 5, 1, 1, 1, date(2023, 1, 1), 9, *SHUT),
    ],
}


def test_fiscal_revenue_rollup(spark, tmp_path):
    months = [(2024, 2), (2024, 1), (None, 1)]
    calendar = [
        calendar_row(LEAP_DAY, march_datetime(8), fiscal_year=y, fiscal_month=m)
        for y, m in months
    ]
    assert_same_rows(
        result(
            "fiscal_revenue_rollup",
            spark,
            tmp_path,
            stg_dimdates=calendar,
            **STAR_SCHEMA_TABLES,
        ),
        [
            ("store", 2024, 1, "S1", 1, 4, Decimal("10")),
            ("store", 2024, 1, None, 1, -1, Decimal("-2.5")),
            ("store", None, None, "S1", 2, 3, 0),
            ("month", 2024, 1, None, 2, 3, Decimal("7.5")),
            ("month", None, None, None, 2, 3, 0),
            ("year", 2024, None, None, 2, 3, Decimal("7.5")),
            ("year", None, None, None, 2, 3, 0),
            ("all", None, None, None, 4, 6, Decimal("7.5")),
        ],
    )


def test_star_sales_export_partitions_by_month(spark, tmp_path):
    target = tmp_path / "wide"
    result(
        "star_sales_export",
        spark,
        tmp_path,
        {"target": str(target)},
        **STAR_SCHEMA_TABLES,
    )
    expected = {
        "sale_month=2024-02-01": [
            (1, "Main", Decimal("10")),
            (2, None, Decimal("-2.5")),
        ],
        "sale_month=2024-03-01": [(3, "Main", None)],
        "sale_month=__HIVE_DEFAULT_PARTITION__": [(4, "Main", None)],
    }
    assert {
        partition_dir.name for partition_dir in target.glob("*/")
    } == expected.keys()
    for partition, rows in expected.items():
        partition_df = spark.read.parquet(str(target / partition))
        assert_same_rows(
            partition_df.select("transaction_id", "store_name", "revenue"), rows
        )


def test_sales_restatement(spark, tmp_path):
    period_close = datetime(2024, 3, 1, 15)
    sales = [
        (1, 1, 1, 1, 1, LEAP_DAY, 2, period_close, period_close + TICK, "False"),
        (2, 1, 1, 1, 1, LEAP_DAY, 3, period_close + TICK, OPEN_END, "True"),
        (3, 2, 1, 1, 1, LEAP_DAY, 7, march_datetime(1), period_close, "False"),
        (4, 3, 1, 1, 9, LEAP_DAY, None, march_datetime(2), OPEN_END, "True"),
        (5, 4, 1, 1, 1, date(2024, 2, 1), 1, *OPEN),
        (6, 5, 1, 1, 1, day(1), 1, march_datetime(2), OPEN_END, "True"),
        (7, 6, 1, 1, 1, None, 1, march_datetime(2), OPEN_END, "True"),
    ]
    actual_df = result(
        "sales_restatement",
        spark,
        tmp_path,
        **STAR_SCHEMA_TABLES | {"sales_scd": sales},
    )
    assert_same_rows(
        actual_df, [("S1", LEAP_DAY, 1, 1, 2, 3), (None, LEAP_DAY, 0, 1, 0, 0)]
    )
