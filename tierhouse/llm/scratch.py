"""Intermediate tables in shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierhouse.session import new_scratch_path
from tierhouse.sources.folder import ManagedFolder

# A row may hold megabytes, so the writer checks sizes from the first row on and keeps row groups
# small. Parquet v2 delta-encodes the sorted positions.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``path`` and read it back."""
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_shared(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in shared storage, retaining the files because results read from them."""
    return materialize_at(df, new_scratch_path(df.sparkSession, purpose))


class ScratchSpace(ManagedFolder):
    """A context manager for temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, new_scratch_path(spark, purpose))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table so that it is computed only once."""
        return materialize_at(df, self.new_path())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each job ends, rather than on garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
