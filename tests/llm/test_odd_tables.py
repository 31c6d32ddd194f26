"""Test each query and each pipeline stage in isolation on tables of mostly null values."""

import pytest

from corpus_pipeline import STAGES
from tests.llm.support import create_df_with_conflicting_columns, save_tables
from tierhouse.llm import queries

pytestmark = pytest.mark.side_by_side
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.fixture(scope="module")
def nulls(spark, tmp_path_factory):
    """Write each table with IDs 1, 1, 2 and null, leaving all other columns null."""
    tables = {
        name: create_df_with_conflicting_columns(
            spark, [(n, *[None] * schema.count(",")) for n in (1, 1, 2, None)], schema
        )
        for name, schema in SCHEMAS.items()
    }
    return save_tables(tmp_path_factory.mktemp("nulls"), **tables)


@pytest.mark.parametrize(
    ("query", "n_rows", "second"),
    [
        (queries.embedding_duplicates, 3, (0, 2, True)),
        (queries.language_model_scores, 4, (False, 1, 1, 3)),
        (queries.document_duplicates, 2, (1, False)),
        (queries.secret_scan, 4, (0, 0, 0, EMPTY_SHA256, "", 0, 0)),
        (queries.quality_scores, 4, (0, 0, False)),
        (queries.benchmark_contamination, 4, (0, 0, 0, EMPTY_SHA256, False, 0)),
        (queries.archive_round_trip, 4, (0, EMPTY_SHA256, "response", None)),
        (queries.main_texts, 4, (None, "", 0)),
        (queries.language_predictions, 4, (False, "und", 0)),
        (queries.token_round_trip, 4, (0, EMPTY_SHA256, EMPTY_SHA256)),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_handles_nulls(spark, nulls, query, n_rows, second):
    rows = query(spark, nulls).collect()
    assert len(rows) == n_rows
    assert [row[1 : 1 + len(second)] for row in rows if row[0] == 2] == [second]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality", 0),
        ("near_duplicates", 1),
        ("decontamination", 4),
        ("secrets", 4),
        ("tokens", 4),
    ],
)
def test_stage_handles_nulls(spark, nulls, name, n_rows):
    documents_df = queries.read_table(spark, nulls, "documents")
    assert len(dict(STAGES)[name](spark, documents_df, nulls).collect()) == n_rows
