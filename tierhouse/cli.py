"""Load a warehouse from delivered files, inspect it, or run one of the ready-made jobs."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql.functions import desc

from tierhouse.functions.clock import silver_time
from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.plans.daily import (
    Step,
    check_constraints,
    get_latest_run_date,
    run_day,
    run_deliveries,
)
from tierhouse.plans.rules import LEGACY, NET_CHANGES, REPEATABLE, VERSIONED, BadRecords
from tierhouse.plans.silver import retry_unresolved
from tierhouse.queries.catalog import JOBS
from tierhouse.session import build_session, temporary_scratch
from tierhouse.sources.drop import FileDrop, feed_name
from tierhouse.sources.warehouse import Warehouse

_RULE_PRESETS = {
    "versioned": VERSIONED,
    "net-changes": NET_CHANGES,
    "repeatable": REPEATABLE,
    "legacy": LEGACY,
}
_BOOLEAN_FLAG = {"action": BooleanOptionalAction}
_RULE_OPTIONS = {
    "null_safe": _BOOLEAN_FLAG | {"help": "let nulls match each other"},
    "dedupe_first": _BOOLEAN_FLAG
    | {"help": "remove copies before comparing rows with bronze"},
    "match_price": _BOOLEAN_FLAG | {"help": "give each price of a product its own row"},
    "fail_on_conflict": _BOOLEAN_FLAG
    | {"help": "stop if several changes would update one row"},
    "facts_in_utc": _BOOLEAN_FLAG
    | {"help": "stamp sales in UTC, or else move them to the wall clock"},
}
_FORMAT_OPTIONS = {
    "delimiter": {"help": "the character between fields"},
    "quote": {"help": "the character around fields; empty for none"},
    "header_lines": {"type": int, "help": "the lines to skip in each file"},
    "null_tokens": {"nargs": "*", "help": "the texts that stand for null"},
    "trim": _BOOLEAN_FLAG | {"help": "drop blanks around fields"},
    "empty_is_null": _BOOLEAN_FLAG | {"help": "read an unquoted empty field as null"},
}
_JOB_OPTIONS = {
    "into": {
        "help": "the warehouse to write to; a new one in the shared folder by default"
    },
    "target": {"help": "a new folder to export to"},
    "run_date": {"type": date.fromisoformat, "help": "the date to run for"},
    "first_run": {"type": date.fromisoformat, "help": "the first date to replay"},
    "close_date": {
        "type": date.fromisoformat,
        "help": "the date on which figures were reported",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the dates to look back at",
    },
    "count": {"type": int, "help": "the length of each ranking"},
    "point": {"type": datetime.fromisoformat, "help": "the time to go back to, in UTC"},
    "max_lost_percent": {
        "type": float,
        "help": "the share of known ids that an extract may lack",
    },
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run(options: Namespace) -> None:
    """Take the delivered files through staging, bronze and silver."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    drop = FileDrop(spark, options.drop, _build_file_format(options))
    quality_settings = {
        "bad_records": BadRecords(options.bad_records),
        "max_shrink": options.max_shrink,
    }
    rules = replace(
        _RULE_PRESETS[options.rules],
        **quality_settings,
        **_get_provided_options(options, _RULE_OPTIONS),
    )
    if options.date < get_latest_run_date(warehouse):
        print(
            f"nothing to do: the warehouse has moved on to {get_latest_run_date(warehouse)}"
        )
        return
    with temporary_scratch(spark) if options.reclaim else nullcontext():
        if options.catch_up:
            run_deliveries(warehouse, drop, rules, before=options.date)
        run_day(warehouse, drop, options.date, rules, Step(options.stop_after))
        if options.retry:
            retry_unresolved(warehouse, silver_time(options.date), rules)
    if options.reclaim:
        print(
            f"removed {len(warehouse.reclaim())} folders that this run wrote and no table needs"
        )


def _files(options: Namespace) -> None:
    """List the files of a drop folder, newest first, without opening any."""
    files_df = (
        FileDrop(build_session(), options.drop)
        .listing()
        .withColumn("feed", feed_name())
    )
    files_df.orderBy(desc("modified_at"), "file_path").show(
        options.count, truncate=False
    )


def _log(options: Namespace) -> None:
    """Show what the latest runs did to each table."""
    log_df = Warehouse(build_session(), options.warehouse).run_log()
    log_df.orderBy(desc("run_date"), "table_name", "layer").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _check(options: Namespace) -> None:
    """Fail unless the silver star's primary and foreign keys hold."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if not warehouse.schemas():
        raise SystemExit(f"there is no warehouse at {warehouse.root}")
    check_constraints(warehouse)
    print("all keys hold")


def _unused(options: Namespace) -> None:
    """List the folders that no table needs any more."""
    for path in Warehouse(build_session(), options.warehouse).unused_paths():
        print(path)


def _job(options: Namespace) -> None:
    """Run a ready-made job on a warehouse or an export."""
    job_kwargs = _get_provided_options(options, _JOB_OPTIONS)
    if "into" in job_kwargs and "run_date" in options and "run_date" not in job_kwargs:
        raise SystemExit(
            "--into needs --run-date: the rows it writes are stamped with that date"
        )
    if "into" in job_kwargs and "point" in options and "point" not in job_kwargs:
        raise SystemExit("--into needs --point: all rows after it are removed")
    parameters = inspect.signature(JOBS[options.name]).parameters
    if "rules" in parameters:
        job_kwargs["rules"] = replace(
            parameters["rules"].default, **_get_provided_options(options, _RULE_OPTIONS)
        )
    if "file_format" in parameters:
        job_kwargs["file_format"] = _build_file_format(options)
    result = JOBS[options.name](build_session(), options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _get_provided_options(options: Namespace, names: Iterable[str]) -> dict:
    return {
        name: value
        for name in names
        if (value := getattr(options, name, None)) is not None
    }


def _build_file_format(options: Namespace) -> FileFormat:
    settings = _get_provided_options(options, _FORMAT_OPTIONS)
    settings["null_tokens"] = tuple(settings.get("null_tokens", CSV.null_tokens))
    settings["blanks"] = CSV.blanks.replace(options.delimiter or CSV.delimiter, "")
    return FileFormat(**settings)


def _add_arguments(parser: ArgumentParser, options: Mapping[str, dict]) -> None:
    for name, settings in options.items():
        parser.add_argument("--" + name.replace("_", "-"), **settings)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (_run, _files, _log, _check, _unused, _job):
        command_parsers[command] = subparsers.add_parser(
            command.__name__[1:], help=command.__doc__
        )
        command_parsers[command].set_defaults(command=command)
        if command not in (_files, _job):
            command_parsers[command].add_argument(
                "warehouse", help="the warehouse's root folder"
            )

    command_parsers[_files].add_argument(
        "drop", help="the folder that senders upload to"
    )
    command_parsers[_files].add_argument(
        "--count", type=int, default=_MAX_DISPLAY_ROWS, help="files to show"
    )

    run_parser = command_parsers[_run]
    run_parser.add_argument(
        "--drop", required=True, help="the folder that senders upload to"
    )
    run_parser.add_argument(
        "--date", required=True, type=date.fromisoformat, help="the run date"
    )
    run_parser.add_argument(
        "--catch-up", action="store_true", help="first run the missed delivery days"
    )
    run_parser.add_argument("--rules", choices=_RULE_PRESETS, default="net-changes")
    run_parser.add_argument(
        "--bad-records", choices=[b.value for b in BadRecords], default="quarantine"
    )
    run_parser.add_argument(
        "--max-shrink", type=float, default=1.0, help="share that a table may lose"
    )
    run_parser.add_argument(
        "--reclaim", action="store_true", help="then remove the run's own leftovers"
    )
    _add_arguments(run_parser, _RULE_OPTIONS | _FORMAT_OPTIONS)
    last_step_group = run_parser.add_mutually_exclusive_group()
    last_step_group.add_argument(
        "--stop-after", choices=[step.value for step in Step], default="sales"
    )
    last_step_group.add_argument(
        "--retry", action="store_true", help="then retry the unresolved sales"
    )

    job_subparsers = command_parsers[_job].add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "data", help="a warehouse, a folder of <table>.parquet, or a drop folder"
        )
        job_parser.add_argument(
            "--output", help="a new folder for the result; shown if not given"
        )
        parameters = inspect.signature(job).parameters
        job_options = {
            option: _JOB_OPTIONS[option]
            for option in parameters
            if option in _JOB_OPTIONS
        }
        _add_arguments(job_parser, job_options)
        _add_arguments(job_parser, _RULE_OPTIONS if "rules" in parameters else {})
        _add_arguments(
            job_parser, _FORMAT_OPTIONS if "file_format" in parameters else {}
        )
    return parser
