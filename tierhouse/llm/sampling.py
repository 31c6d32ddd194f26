"""Deterministic, bounded sampling for training classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from tierhouse.llm.arrays import Batches


def deterministic_uniform(*columns: str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1), stable across runs and partitionings."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_below(df: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct rows whose ``draw`` column is below ``threshold``.

    Duplicates share a ``draw`` value, so without deduplication a large group of them could fill
    the sample.
    """
    return df.filter(col("draw") < threshold).distinct()


def fit_in_task[Model](
    examples: DataFrame, max_rows: int, fit: Callable[[pa.RecordBatch], Model]
) -> Model | None:
    """Fit a model on the ``max_rows`` examples with the lowest ``draw`` values.

    ``fit`` runs on an executor and receives the examples sorted by ``draw``. Only the model is
    collected to the driver. Returns None if there are no examples.
    """

    def fit_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        if sample := list(batches):
            sample = pa.concat_batches(sample)
            yield pa.record_batch({"model": [pickle.dumps(fit(sample))]})

    model_rows = (
        examples.orderBy("draw")
        .limit(max_rows)
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    return pickle.loads(model_rows[0].model) if model_rows else None
