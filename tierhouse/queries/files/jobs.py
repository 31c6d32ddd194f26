"""Inspect landing zone files: list them, infer their schemas and detect schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tierhouse.functions.delimited import CSV, FileFormat
from tierhouse.operators.inference import (
    check_layouts,
    check_precision,
    describe_columns,
    infer_file_schemas,
    evaluate_formats,
)
from tierhouse.operators.uploads import list_files, find_missing_files
from tierhouse.queries.dataset import Dataset
from tierhouse.schemas import FEEDS, SALES
from tierhouse.session import materialize
from tierhouse.sources.drop import is_feed_file

# The declared format, plus six variants that each differ from it in one respect.
CANDIDATE_FORMATS = {
    "declared": CSV,
    "no_header": FileFormat(header_lines=0),
    "two_headers": FileFormat(header_lines=2),
    "semicolon": FileFormat(delimiter=";"),
    "unquoted": FileFormat(quote=""),
    "untrimmed": FileFormat(trim=False),
    "no_nulls": FileFormat(null_tokens=(), empty_is_null=False),
}


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landing zone paths, even unrecognized ones, with their last upload size and time."""
    return list_files(Dataset(spark, data_dir).drop().unnumbered_lines())


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files missing from each run, whose rows would be treated as deleted."""
    return find_missing_files(
        materialize(Dataset(spark, data_dir).drop().versions(), "file-versions")
    )


def feed_schema_inference(
    spark: SparkSession, data_dir: str, file_format: FileFormat = CSV
) -> DataFrame:
    """Infer each file version's column names, narrowest types and nullability from all records."""
    lines = Dataset(spark, data_dir).drop().lines(is_feed_file(*FEEDS))
    return infer_file_schemas(lines, file_format)


def feed_column_description(
    spark: SparkSession, data_dir: str, file_format: FileFormat = CSV
) -> DataFrame:
    """Return a DDL column list per feed that can store its valid records losslessly."""
    return describe_columns(Dataset(spark, data_dir).lines(), file_format=file_format)


def feed_header_check(
    spark: SparkSession, data_dir: str, file_format: FileFormat = CSV
) -> DataFrame:
    """Check each file version's header and field counts for drift that positional loading hides."""
    return check_layouts(Dataset(spark, data_dir).lines(), file_format=file_format)


def precision_check(
    spark: SparkSession,
    data_dir: str,
    id_digits: int = 5,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Report the delivered values that would overflow or be rounded in each numeric column.

    Transaction ids are checked against ``id_digits``, the precision used by legacy consumers.
    """
    lines = Dataset(spark, data_dir).lines()
    return check_precision(
        lines, FEEDS, {SALES.id: DecimalType(id_digits)}, file_format
    )


def file_format_trial(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, FileFormat] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Report how each file version parses under each candidate format, without loading it."""
    return evaluate_formats(Dataset(spark, data_dir).lines(), formats)
