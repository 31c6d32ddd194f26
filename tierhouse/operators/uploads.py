"""File-level operators: list the landing zone's files and detect uploads with new content.

Lines are aggregated to one row per version before any shuffle, so a huge file does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    format_string,
    lag,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tierhouse.functions.clock import due_date
from tierhouse.operators.frames import union_all
from tierhouse.operators.skew import join_lookup
from tierhouse.schemas import FILE_VERSION
from tierhouse.sources.drop import feed_name

LOADED = "loaded"
REFUSED = "refused"
UNCHANGED = "unchanged"
OVERWRITTEN = "overwritten"


def list_files(lines_df: DataFrame) -> DataFrame:
    """Return each path with its feed, number of ``versions`` and latest version's time and size."""
    versions_df = lines_df.groupBy(*FILE_VERSION).agg(
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
        count("*").alias("line_count"),
    )
    latest_version = F.max(struct("modified_at", "size_bytes", "line_count"))
    return (
        versions_df.groupBy("file_path")
        .agg(latest_version.alias("latest"), count("*").alias("versions"))
        .select("file_path", feed_name().alias("feed"), "latest.*", "versions")
    )


def find_missing_files(versions_df: DataFrame) -> DataFrame:
    """Find the paths missing from a run that received other files of the same feed.

    A feed's extract is the union of its senders' files, so such a run treats all rows of the
    missing file as deleted. A path is expected from its first delivery on. Returns ``file_path``,
    ``feed``, ``run_date`` and the path's ``last_delivery`` before that run.
    """
    run_date = due_date(col("modified_at")).alias("run_date")
    uploads_df = versions_df.select("file_path", feed_name().alias("feed"), run_date)
    file_runs_df = uploads_df.groupBy("file_path", "feed").agg(
        collect_set("run_date").alias("sent")
    )
    feed_runs_df = uploads_df.groupBy("feed").agg(collect_set("run_date").alias("runs"))
    return (
        join_lookup(file_runs_df, feed_runs_df, ["feed"], "inner")
        .withColumn("run_date", explode(array_except("runs", "sent")))
        .withColumn(
            "last_delivery", expr("array_max(filter(sent, day -> day < run_date))")
        )
        .filter("last_delivery IS NOT NULL")
        .drop("sent", "runs")
    )


def hash_file_versions(lines_df: DataFrame) -> DataFrame:
    """Compute each file version's content ``digest`` and count its non-header ``body_lines``.

    The digest combines the size with two differently seeded 64-bit hashes. Each line is hashed with
    its line number, so the digest is order-sensitive even though tasks may read lines in any order.
    """
    digest = format_string(
        "%d-%d-%016x%016x",
        count("*"),
        F.sum(octet_length("line_text")),
        bit_xor(xxhash64("line_no", "line_text")),
        bit_xor(xxhash64(lit("second seed"), "line_text", "line_no")),
    )
    return lines_df.groupBy(*FILE_VERSION).agg(
        digest.alias("digest"), count_if(col("line_no") > 1).alias("body_lines")
    )


def classify_uploads(
    versions_df: DataFrame, lines_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Assign a status to file versions that are not yet in the ledger.

    A run reads only a path's last upload before it, so earlier ones are ``overwritten``. That
    upload is ``unchanged`` if its content matches the previous run's, and ``loaded`` otherwise.
    Returns the version, ``run_date``, ``status``, ``lines_loaded`` and ``digest``.
    """
    uploads_df = versions_df.select(
        *FILE_VERSION, due_date(col("modified_at")).alias("run_date")
    )
    latest_df = uploads_df.groupBy("file_path", "run_date").agg(
        F.max("modified_at").alias("modified_at")
    )
    new_digests_df = hash_file_versions(lines_df).join(latest_df, FILE_VERSION, "semi")
    ledger_digests_df = ledger_df.filter(col("status") != OVERWRITTEN).select(
        *FILE_VERSION, "digest"
    )
    # A path has at most one row per run here, however often it was uploaded.
    previous_digest = lag("digest").over(
        Window.partitionBy("file_path").orderBy("modified_at")
    )
    status_df = union_all([new_digests_df, ledger_digests_df]).withColumn(
        "status", when(col("digest") == previous_digest, UNCHANGED).otherwise(LOADED)
    )
    return uploads_df.join(status_df, FILE_VERSION, "left").select(
        *FILE_VERSION,
        "run_date",
        coalesce("status", lit(OVERWRITTEN)).alias("status"),
        when(col("status") == LOADED, col("body_lines"))
        .otherwise(0)
        .alias("lines_loaded"),
        "digest",
    )
