"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from tierhouse.llm.bpe import Vocabulary, load_vocabulary, round_trip
from tierhouse.llm.deleted_interpolation import score_texts
from tierhouse.llm.language import fit_languages, predict_languages
from tierhouse.llm.main_text import extract_main_text, label_by_landmarks, learn_weights
from tierhouse.llm.near_duplicates import cluster_near_duplicates
from tierhouse.llm.phrase_index import build_index, compute_contamination, find_passages
from tierhouse.llm.quality import fit_quality, score_quality
from tierhouse.llm.secret_ownership import SECRET_RULES, secrets_by_document
from tierhouse.llm.sorted_projections import cluster_duplicate_vectors
from tierhouse.llm.warc import read_archives, write_archives
from tierhouse.llm.warc_members import PAGE_ID, REFERS_TO_PAGE_ID
from tierhouse.session import new_scratch_path

# DuckDB reference query that computes the result of archive_round_trip without any archives.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referring
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """The tokenizer ``word_bpe_49k.json`` in ``folder``, by default the local ``TOKENIZER_DIR``."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )
    return load_vocabulary(spark, f"{tokenizer_dir}/word_bpe_49k.json")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity 0.98, keeping one per component."""
    return cluster_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 90% of them."""
    return score_texts(
        read_table(spark, data_dir, "documents"), ~_is_held_out(folds=10, fold=0)
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingle similarity is at least 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, treating the document as a repository and its source as owner.

    Base spans (those from ``certain`` rules) cover the full match, so an assignment's span starts
    at its keyword.
    """

    def build_count_sql(condition: str, alias: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.{condition}))) AS {alias}"

    def build_spans_sql(secrets: str) -> str:
        span = "struct(if(s.certain, s.match_start, s.start) AS start, s.kind_no, s.kind, s.end)"
        spans = f"sort_array(transform({secrets}, s -> {span}))"
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return secrets_by_document(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            build_count_sql(f"kind = '{rule.name}'", f"n_{rule.name}")
            for rule in SECRET_RULES
            if rule.certain
        ),
        f"sha2({build_spans_sql('filter(secrets, s -> s.certain)')}, 256) AS base_sha256",
        f"{build_spans_sql('secrets')} AS spans",
        build_count_sql("verdict = 'live'", "n_live"),
        build_count_sql("verdict = 'example'", "n_example"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on the same documents."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality(documents))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = build_index(read_table(spark, data_dir, "documents"))
    passages = find_passages(index, read_table(spark, data_dir, "benchmark"))
    return compute_contamination(index, passages).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record's metadata."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    is_response = "record_type = 'response'"
    header_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return read_archives(archives).selectExpr(
        f"bigint(headers['{PAGE_ID.lower()}']) AS page_id",
        f"if({is_response}, length(payload), bigint(http_headers['content-length'])) AS payload_bytes",
        f"if({is_response}, sha2(payload, 256), {header_digest}) AS payload_digest",
        "record_type",
        f"bigint(headers['{REFERS_TO_PAGE_ID.lower()}']) AS refers_to",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with HTML landmarks."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, learn_weights(label_by_landmarks(pages)))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained on 75% of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    predictions = predict_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents, returning digests of the token ids and the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return round_trip(documents, load_word_vocabulary(spark, tokenizer_dir)).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return a predicate that is true if ``doc_id`` is null or its CRC-32 maps to ``fold``."""
    return expr(f"coalesce(crc32(string(doc_id)) % {folds} = {fold}, true)")
