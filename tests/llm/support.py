"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id group key kept score digest block segment label draw training kind start end secrets row "
    "masks row_key owner payload refers_to class_id token_ids space main_text held_out count"
).split()
_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]


def random_words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_sentence(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a random sentence of ``num_words`` words."""
    return " ".join(random_words(rng, num_words, syllables)).capitalize() + "."


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns named after the operators' internal columns.

    The result has at most three partitions.
    """
    df = create_df(spark, schema, rows)
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).coalesce(3)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass ``df`` through tasks that fail on their first attempt, after emitting all rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def save_tables(directory: Path, **tables: DataFrame) -> str:
    """Write ``tables`` as Parquet input for the queries and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def sample_rows(directory: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    arrow_table = pq.read_table(
        f"{directory}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
