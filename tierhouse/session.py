"""Spark session configuration, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.folder import ManagedFolder

T = TypeVar("T")

_SCRATCH = "tierhouse.scratch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Writes target only a few partition directories; concurrent writers avoid sorting all rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A daily run compiles a few hundred stages; cache them for reuse by the next day's run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Artifact isolation gives each stream its own class loader, forcing those stages to recompile.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs ten JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("tierhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    base_dir = (
        spark.sparkContext.getLocalProperty(_SCRATCH)
        or f"{get_shared_dir(spark)}/tierhouse"
    )
    return f"{base_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the jobs in this context and delete it on exit."""
    sc = spark.sparkContext
    scratch_dir = ManagedFolder(spark, new_scratch_path(spark, "run"))
    previous_path = sc.getLocalProperty(_SCRATCH)
    sc.setLocalProperty(_SCRATCH, scratch_dir.location)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH, previous_path)
        scratch_dir.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    The result is computed once, survives executor loss, and has size statistics that let the
    optimizer decide whether to broadcast it in later joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so that large tables don't block small ones."""
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
