"""Intraday bronze refreshes and silver merges for additional loads that arrive during the day."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tierhouse.functions.validity import is_current
from tierhouse.operators.frames import union_with_source, union_all
from tierhouse.operators.loads import Loads
from tierhouse.operators.merge import CLOSED, INSERTED, OUTCOME, REOPENED
from tierhouse.plans.bronze import run_bronze
from tierhouse.plans.rules import REPEATABLE, Rules
from tierhouse.plans.silver import run_silver
from tierhouse.schemas import HISTORIES, Feed
from tierhouse.sources.warehouse import LogEntry, Update, Warehouse

_LAYER = "intraday"
_COUNTS = (CLOSED, REOPENED, INSERTED, "bronze_rows", "current_rows")


def run_intraday(
    warehouse: Warehouse,
    run_time: datetime,
    rules: Rules = REPEATABLE,
    staged: Mapping[Feed, Loads] | None = None,
) -> None:
    """Process staging, or its earlier snapshot ``staged``, into silver at ``run_time`` (UTC).

    Tables are unchanged if there is no new load. Times at or before the latest run are skipped.
    """
    latest_run = warehouse.mark(_LAYER, {"run_no": 0, "time": ""})
    if str(run_time) <= latest_run["time"]:
        return
    run_bronze(
        warehouse,
        run_time.date(),
        rules,
        [history.feed for history in HISTORIES],
        staged,
    )
    dfs_by_table = {
        history.name: union_all(
            [
                silver_df.select(OUTCOME, is_current().alias("current")),
                warehouse.read(history.feed.bronze).selectExpr("true AS in_bronze"),
            ]
        )
        for history, silver_df in run_silver(warehouse, run_time, rules).items()
    }
    conditions = [
        *(col(OUTCOME) == name for name in _COUNTS[:3]),
        "in_bronze",
        "current",
    ]
    count_rows = (
        union_with_source("name", dfs_by_table)
        .groupBy("name")
        .agg(*map(count_if, conditions))
        .collect()
    )
    counts = {name: dict(zip(_COUNTS, values)) for name, *values in count_rows}
    run_info = {"run_no": latest_run["run_no"] + 1}
    log = [
        LogEntry(run_time.date(), _LAYER, name, run_info | counts.get(name, {}))
        for name in dfs_by_table
    ]
    warehouse.commit(Update(marks={_LAYER: run_info | {"time": run_time}}, log=log))


def read_intraday_runs(warehouse: Warehouse) -> DataFrame:
    """Return silver change counts and resulting row counts per intraday run and table."""
    log_df = warehouse.run_log().filter(col("layer") == _LAYER)
    count_exprs = (f"zeroifnull(counts.{name}) AS {name}" for name in _COUNTS)
    return log_df.selectExpr("int(counts.run_no) AS run_no", "table_name", *count_exprs)
