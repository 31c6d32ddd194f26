"""Corpus pipeline: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. Every stage except the last preserves the columns of
``docs``, including extra ones. Texts are never truncated, and empty input produces empty output.

Quality filtering is applied per row. Deduplication and decontamination keep or drop rows that share
a ``doc_id`` together, and identify rows with a null ``doc_id`` by a hash of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tierhouse.llm.bpe import encode_texts
from tierhouse.llm.near_duplicates import cluster_near_duplicates
from tierhouse.llm.phrase_index import build_index, find_passages
from tierhouse.llm.quality import fit_quality, filter_by_quality
from tierhouse.llm.queries import read_table, load_word_vocabulary
from tierhouse.llm.scratch import ScratchSpace, materialize_shared, materialize_at
from tierhouse.llm.secret_ownership import redact_secrets
from tierhouse.session import new_scratch_path, temporary_scratch


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier. Null and blank texts are dropped."""
    return filter_by_quality(docs, fit_quality(_with_doc_ids(docs)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster and deduplicate its rows.

    Null and blank texts are treated as duplicates of each other.
    """
    near_duplicates = cluster_near_duplicates(_with_doc_ids(docs)).filter("NOT kept")
    repeated_ids = materialize_shared(
        _with_doc_ids(docs).groupBy("doc_id").count().filter("count > 1"), "repeated"
    )
    retained_docs = _exclude_rejected(docs, near_duplicates)
    return (
        retained_docs
        if repeated_ids.isEmpty()
        else retained_docs.dropDuplicates(["doc_id", "text"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Null and blank texts are kept. If the benchmark is empty, all documents are kept.
    """
    with ScratchSpace(spark, "index") as scratch:
        index = build_index(_with_doc_ids(docs), scratch.new_path())
        passages = find_passages(index, read_table(spark, sf_dir, "benchmark"), slack=0)
    return _exclude_rejected(docs, passages)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all documents with secrets redacted, except for widely copied example values.

    ``source`` identifies the owner, and null is treated as a regular owner. ``n_chars``, if
    present, is recomputed from the redacted text. Null texts stay null.
    """
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per document. Null texts have no tokens."""
    encoded = encode_texts(docs, load_word_vocabulary(spark))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory.

    Intermediate outputs are deleted; only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, "pipeline")
    with temporary_scratch(spark):
        for name, stage in STAGES:
            path = (
                output_path if name == STAGES[-1][0] else new_scratch_path(spark, name)
            )
            docs = materialize_at(stage(spark, docs, sf_dir), path)
    return docs


def _doc_id_column(docs: DataFrame) -> Column:
    """Return ``doc_id``, falling back to a surrogate id hashed from the text.

    Surrogate ids start at 2**62 so that deduplication prefers documents with a real id.
    """
    surrogate_id = shiftrightunsigned(xxhash64(docs["text"]), 2) + lit(1 << 62)
    return coalesce(docs["doc_id"].cast("long"), surrogate_id)


def _with_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_id_column(docs).alias("doc_id"), "text")


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ids in ``rejected``.

    The ids are materialized first so Spark knows whether the table is small enough to broadcast.
    """
    rejected_ids = materialize_shared(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(
        rejected_ids, _doc_id_column(docs) == rejected_ids["doc_id"], "anti"
    )
