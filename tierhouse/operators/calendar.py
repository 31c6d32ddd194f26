"""Build and validate the date dimension, deriving its attributes from ``cal_date``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, isnull, lit

from tierhouse.functions.logic import names_where
from tierhouse.functions.sql import Sql
from tierhouse.operators.changes import compare_rows
from tierhouse.schemas import DIMDATES

FISCAL_FIRST_MONTH = 2
# Columns that depend only on the date, regardless of week or fiscal year conventions.
CHECKED_COLUMNS = (
    "date_id",
    "day_long_name",
    "calendar_day",
    "calendar_month",
    "calendar_day_in_month",
    "calendar_number_of_days_in_month",
    "calendar_quarter",
    "calendar_year",
)
# Date format patterns for the description and name columns.
_DESCRIPTION_FORMATS = {
    "date_long_description": "EEEE, MMMM d, yyyy",
    "date_short_description": "MMM d yyyy",
    "day_long_name": "EEEE",
    "day_short_name": "EEE",
    "month_long_name": "MMMM",
    "month_short_name": "MMM",
}


def build_calendar_rows(
    dates: DataFrame, fiscal_first_month: int = FISCAL_FIRST_MONTH
) -> DataFrame:
    """Build a full date dimension row for each ``cal_date``.

    Weeks are ISO weeks, and a fiscal year is named for the year it starts in. The fiscal day and
    week column types are too narrow for real values, so they are set to 0, as in source calendars.
    """
    column_exprs = _derived_columns(fiscal_first_month)
    cast_exprs = (
        f"try_cast({column_exprs.get(column.name, 0)} AS {column.dataType.simpleString()})"
        for column in DIMDATES.schema
    )
    return dates.selectExpr(*cast_exprs).toDF(*DIMDATES.columns)


def find_missing_dates(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the distinct non-null dates missing from ``calendar``, as ``cal_date``.

    ``dates`` must have a single date column.
    """
    compared = compare_rows(calendar, dates.toDF("cal_date"), ["cal_date"])
    return compared.filter("cal_date IS NOT NULL AND NOT in_before").select("cal_date")


def validate_calendar(calendar: DataFrame) -> DataFrame:
    """Validate the date dimension, returning one row per date and ``problem``.

    ``problem`` is the name of a column with an incorrect value, ``conflict`` or ``gap_after``.
    """
    expected_exprs = _derived_columns(FISCAL_FIRST_MONTH)
    cal_date = col("cal_date")

    def has_mismatch(name: str) -> Column:
        expected = f"try_cast({expected_exprs[name]} AS {DIMDATES.schema[name].dataType.simpleString()})"
        return F.expr(f"max({name} IS DISTINCT FROM {expected}) AS {name}")

    dated_rows = calendar.filter(cal_date.isNotNull())
    per_date = (
        dated_rows.selectExpr(*DIMDATES.columns)
        .distinct()
        .groupBy(cal_date)
        .agg(*map(has_mismatch, CHECKED_COLUMNS), (count("*") > 1).alias("conflict"))
    )
    with_next_day = dated_rows.select(
        date_sub(cal_date, 1).alias("cal_date"), lit(True).alias("followed")
    )
    gap_after = isnull("followed") & (
        cal_date < dated_rows.select(F.max(cal_date)).scalar()
    )
    flags = (*CHECKED_COLUMNS, "conflict", "gap_after")
    return (
        per_date.join(with_next_day.distinct(), "cal_date", "left")
        .withColumn("gap_after", gap_after)
        .select(
            cal_date,
            explode(names_where({name: col(name) for name in flags})).alias("problem"),
        )
    )


def _derived_columns(fiscal_first_month: int) -> dict[str, Sql]:
    week_start = "date_sub(cal_date, weekday(cal_date))"
    return {
        "date_id": _format_date("cal_date"),
        "cal_date": "cal_date",
        **{
            name: _format_date("cal_date", pattern)
            for name, pattern in _DESCRIPTION_FORMATS.items()
        },
        "calendar_day": "dayofyear(cal_date)",
        "calendar_week": "weekofyear(cal_date)",
        "calendar_week_start_date_id": _format_date(week_start),
        "calendar_week_end_date_id": _format_date(f"date_add({week_start}, 6)"),
        **_period_columns("calendar", first_month=1),
        **_period_columns("fiscal", fiscal_first_month),
    }


def _period_columns(prefix: str, first_month: int) -> dict[str, Sql]:
    """Build weekday, month, quarter and year expressions for years starting in ``first_month``."""
    shifted_date = f"add_months(cal_date, {1 - first_month})"
    columns = {"day_in_week": "weekday(cal_date) + 1"}
    for period, months in (("month", 1), ("quarter", 3), ("year", 12)):
        start = f"add_months(trunc({shifted_date}, '{period}'), {first_month - 1})"
        next_start = f"add_months({start}, {months})"
        columns |= {
            period: f"{period}({shifted_date})",
            f"{period}_start_date_id": _format_date(start),
            f"{period}_end_date_id": _format_date(f"date_sub({next_start}, 1)"),
            f"number_of_days_in_{period}": f"datediff({next_start}, {start})",
            f"day_in_{period}": f"datediff(cal_date, {start}) + 1",
        }
    return {f"{prefix}_{name}": expr for name, expr in columns.items()}


def _format_date(date_expr: Sql, pattern: str = "yyMMdd") -> Sql:
    return f"date_format({date_expr}, '{pattern}')"
