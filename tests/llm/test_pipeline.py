"""The stages together, on documents and a credential that are made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    create_df_with_conflicting_columns,
    random_sentence,
    save_tables,
)
from tests.support.compare import assert_same_rows
from tierhouse.session import materialize

pytestmark = pytest.mark.side_by_side
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, data_dir, rows, items):
    documents = [(n, text, None, None, len(text) if text else None) for n, text in rows]
    benchmark_df = create_df_with_conflicting_columns(
        spark, items, "item_id long, text string"
    )
    return save_tables(
        data_dir,
        documents=create_df_with_conflicting_columns(
            spark, documents, DOCUMENTS_SCHEMA
        ),
        benchmark=benchmark_df,
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    leaked_text = random_sentence(rng, 15)
    suffix = random_sentence(rng, 90)
    clean_rows = [(n, random_sentence(rng, 120)) for n in (None, *range(40))] + [
        (40, random_sentence(rng, 50_000))
    ]
    secret_row = (50, f"Set token = 'k7Qp2xV9mZ' now. {suffix}")
    rows_to_drop = {
        "quality": [
            (60, None),
            (61, ""),
            (62, "BUY!! NOW!! " * 50),
            (None, "$$$ ### " * 50),
        ],
        "near_duplicates": [
            (70, clean_rows[1][1]),
            (71, f"So {clean_rows[2][1]}"),
            (None, clean_rows[3][1]),
        ],
        "decontamination": [
            (80, f"{random_sentence(rng, 90)} {leaked_text}"),
            (None, f"{leaked_text} {random_sentence(rng, 90)}"),
        ],
    }
    rows_to_drop["near_duplicates"] += [clean_rows[0], clean_rows[5]]
    data_dir = tables(
        spark,
        tmp_path,
        [*clean_rows, secret_row, *sum(rows_to_drop.values(), [])],
        [(1, leaked_text)],
    )

    df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        df = materialize(stage(spark, df, data_dir), name)
        rows_to_drop.pop(name, None)
        if name == "secrets":
            secret_row = (50, f"Set token = '[REDACTED]' now. {suffix}")
        assert df.dtypes == input_df.dtypes
        expected = [*clean_rows, secret_row, *sum(rows_to_drop.values(), [])]
        assert_same_rows(df.select("doc_id", "text"), expected)
    assert df.filter("n_chars != length(text)").isEmpty()

    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    tokens_df = STAGES[-1][1](spark, df, data_dir).select("doc_id", "token_ids")
    assert dict(tokens_df.collect()) == {
        n: reference_tokenizer.encode(text).ids for n, text in [*clean_rows, secret_row]
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = run(spark, tables(spark, tmp_path, [], []))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"] and result_df.isEmpty()
    )
