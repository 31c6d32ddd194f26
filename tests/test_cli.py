"""End-to-end CLI tests, from ingesting landing files to reporting on the loaded warehouse."""

from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows
from tests.support.exports import write_export
from tests.support.shop import SHOP_RECORDS
from tests.support.tables import march_datetime, write_landing_file
from tierhouse import Warehouse, cli
from tierhouse.plans.silver import MergeConflictError
from tierhouse.schemas import CUSTOMER_HISTORY, SALES_HISTORY, STORES


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_load_inspect_and_report(spark, tmp_path, capsys):
    landing_dir = tmp_path / "drop"
    root = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")
    write_landing_file(
        landing_dir / "customers.csv", march_datetime(8), "C1,Ann,1990-01-01"
    )
    write_landing_file(
        landing_dir / "products.csv", march_datetime(8), "P1,Tea,2.50", "P2,Jam,4"
    )
    write_landing_file(landing_dir / "stores.csv", march_datetime(8), "S1,Main")
    write_landing_file(
        landing_dir / "sales.csv",
        march_datetime(9),
        "1,P1,C1,S1,2024-03-08,2",
        "2,P2,C1,S1,2024-03-08,1",
    )

    options = ["--date=2024-03-09", "--catch-up", "--rules=versioned"]
    cli.main(["run", root, f"--drop={landing_dir}", *options])
    cli.main(["check", root])
    cli.main(["log", root])
    cli.main(
        ["job", "top_products_per_store", root, "--count=1", f"--output={report_path}"]
    )

    stdout = capsys.readouterr().out
    assert (
        "all keys hold" in stdout
        and "2024-03-08" in stdout
        and "inserted -> 2" in stdout
    )
    assert_same_rows(
        spark.read.parquet(report_path), [("S1", 1, "P1", 2, Decimal("5.00"))]
    )


@pytest.mark.side_by_side
def test_run_with_custom_file_format_and_reclaim(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    root = str(tmp_path / "warehouse")
    write_landing_file(
        landing_dir / "old" / "stores.csv", march_datetime(1), "units", "S0\tExpired"
    )
    write_landing_file(
        landing_dir / "stores.csv", march_datetime(20), "units", '"S1\t a,b', "NULL\t-"
    )
    format_options = [
        "--delimiter=\t",
        "--quote=",
        "--header-lines=2",
        "--no-trim",
        "--null-tokens=-",
    ]
    options = ["--date=2024-03-20", "--catch-up", "--reclaim"]
    cli.main(["run", root, f"--drop={landing_dir}", *options, *format_options])
    warehouse = Warehouse(spark, root)
    stores_df = warehouse.read(STORES.bronze).drop("loaded_at")
    assert_same_rows(stores_df, [('"S1', " a,b"), ("NULL", None)])
    assert warehouse.unused_paths() == []
    cli.main(["check", root])

    cli.main(
        [
            "job",
            "feed_quarantine",
            str(landing_dir),
            f"--output={tmp_path}/rejects",
            *format_options,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rejects").isEmpty()


@pytest.mark.side_by_side
def test_run_with_null_safe_matching_and_local_fact_timestamps(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    root = str(tmp_path / "warehouse")
    for feed, records in SHOP_RECORDS.items():
        write_landing_file(landing_dir / f"{feed}.csv", march_datetime(8), *records)
    write_landing_file(
        landing_dir / "old" / "customers.csv", march_datetime(7), "C9,No birth date,"
    )
    options = ["--catch-up", "--null-safe", "--no-facts-in-utc"]
    cli.main(["run", root, f"--drop={landing_dir}", "--date=2024-03-08", *options])
    warehouse = Warehouse(spark, root)
    flags_df = warehouse.read(CUSTOMER_HISTORY.table).select(
        "customer_id", "current_flag_status"
    )
    assert_same_rows(flags_df, [("C9", "False"), ("C1", "True")])
    assert_same_rows(
        warehouse.read(SALES_HISTORY.table).select("start_time"),
        [(march_datetime(8, 9),)],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("switches", "rows"),
    [
        ("", 4),
        ("--null-safe", 3),
        ("--dedupe-first", 3),
        ("--null-safe --dedupe-first", 2),
    ],
)
def test_flags_prevent_duplicates_on_repeated_refresh(spark, tmp_path, switches, rows):
    bronze = [
        ("C1", "Twice", march_datetime(1).date(), march_datetime(8, 9)),
        ("C2", "Undated", None, march_datetime(8, 9)),
    ]
    staged = [*bronze, ("C1", "Twice", march_datetime(1).date(), march_datetime(8, 7))]
    export = write_export(
        tmp_path, {"stg_customers": staged, "customers_bronze": bronze}
    )
    options = [f"--output={tmp_path}/out", *switches.split()]
    cli.main(["job", "bronze_customers_refresh", export, *options])
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows


@pytest.mark.side_by_side
def test_strict_merge_raises_on_conflict(odd):
    with pytest.raises(MergeConflictError):
        cli.main(["job", "silver_sales_merge", odd, "--fail-on-conflict"])


def test_files_command_lists_landing_files(tmp_path, capsys):
    write_landing_file(tmp_path / "stores.csv", march_datetime(8), "S1,Main")
    cli.main(["files", str(tmp_path)])
    assert (
        "stores.csv|2024-03-0807:00:00|15|stores|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_check_fails_when_warehouse_is_missing(tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["check", str(tmp_path)])


def test_missing_source_writes_nothing_to_target(tmp_path):
    with pytest.raises(LookupError, match="no table customers_scd"):
        cli.main(
            ["job", "stale_fact_rekey", str(tmp_path / "typo"), f"--into={tmp_path}"]
        )
    assert not list(tmp_path.iterdir())


def test_persistent_warehouse_requires_explicit_run_date(odd, tmp_path):
    with pytest.raises(SystemExit, match="--run-date"):
        cli.main(["job", "silver_merge_run", odd, f"--into={tmp_path}"])


def test_incomplete_export_is_not_treated_as_landing_directory(tmp_path):
    (tmp_path / "stg_sales.parquet").touch()
    with pytest.raises(LookupError, match="no table landing_lines"):
        cli.main(["job", "landing_file_listing", str(tmp_path)])
