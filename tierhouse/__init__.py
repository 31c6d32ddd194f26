"""A layered retail warehouse on PySpark: landing files, staging, bronze and a silver star schema."""

from tierhouse.functions.delimited import FileFormat
from tierhouse.plans.daily import Step, run_day, run_deliveries
from tierhouse.plans.rules import (
    LEGACY,
    NET_CHANGES,
    REPEATABLE,
    VERSIONED,
    BadRecords,
    Rules,
)
from tierhouse.session import build_session
from tierhouse.sources.drop import FileDrop, LineDrop
from tierhouse.sources.warehouse import Warehouse

__all__ = [
    "LEGACY",
    "NET_CHANGES",
    "REPEATABLE",
    "VERSIONED",
    "BadRecords",
    "FileDrop",
    "FileFormat",
    "LineDrop",
    "Rules",
    "Step",
    "Warehouse",
    "build_session",
    "run_day",
    "run_deliveries",
]
