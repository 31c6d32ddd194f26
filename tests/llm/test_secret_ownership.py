"""Test secret detection, ownership classification and redaction. All credentials are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.support import create_df_with_conflicting_columns, save_tables
from tests.support.compare import assert_same_rows
from tierhouse.llm.queries import secret_scan
from tierhouse.llm.secret_ownership import OwnershipConfig, find_secrets, redact_secrets

pytestmark = pytest.mark.side_by_side
OWNED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
HEX = "9f8e7d6c5b4a" * 2
OPAQUE = "Zq3" + "mK9vT2pLw7" * 3


def baseline_result(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(BASELINE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = (
        sum(pattern_index == n for _, pattern_index, _ in spans)
        for n in range(len(BASELINE_PATTERNS))
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
    )


def test_baseline_spans_match_reference_regexes(spark, tmp_path, capsys):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "\u017fecret",
        "to\u212aen",
        "=",
        ": ",
        "'",
        '"',
        " ",
    ]
    fragments += ["AKIA", "Q7" * 4, HEX[:12], HEX[:11], "abcde", "\n", "é", "😀", "\0"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(200)]
    texts += [
        None,
        "",
        "token: token: abcdefgh",
        HEX,
        f"😀 secret={HEX} " * 5000,
        "f" * 500_000,
    ]
    rows = [(n, text, "one") for n, text in enumerate(texts)]
    rows += [rows[0], (0, HEX, "one"), (None, HEX, None), (None, "clean", None)]
    result_df = secret_scan(
        spark,
        save_tables(
            tmp_path,
            documents=create_df_with_conflicting_columns(
                spark, rows, OWNED_DOCUMENTS_SCHEMA
            ),
        ),
    )
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        [baseline_result(n, text) for n, text, _ in rows],
    )
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_verdicts_depend_on_distinct_owner_and_repository_counts(spark):
    sources_by_text = {
        "token=wide9Kq2x": [(f"owner{n % 3}", f"repo{n}") for n in range(5)],
        "token=mine9Kq2x": [("owner0", f"repo{n % 40}") for n in range(400)],
        "token=fork9Kq2x": [("owner0", "repo"), (None, "repo")],
        "token=changeme": [("owner0", "repo")],
        OPAQUE: [("owner1", None)],
        OPAQUE[::-1]: [("owner1", "repo"), ("owner2", "repo")],
        "db://admin:h4rd-2-guess@host": [("owner2", "repo")],
    }
    rows = [
        (n, text, *source)
        for n, text in enumerate(sources_by_text)
        for source in sources_by_text[text]
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, rows, "doc_id long, text string, team string, project string"
    )
    result_df = find_secrets(
        documents_df, OwnershipConfig(repository="project", owner="team")
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "kind", "start", "n_repositories", "n_owners", "verdict"
        ).distinct(),
        [
            (0, "assign", 6, 5, 3, "example"),
            (1, "assign", 6, 40, 1, "live"),
            (2, "assign", 6, 2, 2, "shared"),
            (3, "assign", 6, 1, 1, "placeholder"),
            (4, "opaque", 0, 1, 1, "live"),
            (6, "url", 11, 1, 1, "live"),
        ],
    )
    assert "9Kq2x" not in str(result_df.collect())


def test_scan_reports_both_extended_and_baseline_spans(spark, tmp_path):
    documents_df = create_df_with_conflicting_columns(
        spark, [(1, f"{OPAQUE} é token='{HEX}'", "one")], OWNED_DOCUMENTS_SCHEMA
    )
    [row] = secret_scan(spark, save_tables(tmp_path, documents=documents_df)).collect()
    assert (row.spans, row.n_live) == ("opaque:0:33,assign:36:67,hex:43:67", 3)


def test_assignment_span_includes_keyword_but_only_value_is_masked(spark, tmp_path):
    text = '😀 API_KEY": "mine9Kq2x" db://me:h4rd-2-guess@x'
    documents_df = create_df_with_conflicting_columns(
        spark, [(1, text, "one")], OWNED_DOCUMENTS_SCHEMA
    )
    [row] = secret_scan(spark, save_tables(tmp_path, documents=documents_df)).collect()
    assert row.spans == "assign:2:22,url:32:44"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:22").hexdigest()
    assert (
        redact_secrets(documents_df, mask="#").first().text
        == '😀 API_KEY": "#" db://me:#@x'
    )


def test_redaction_preserves_examples_and_non_secret_content(spark):
    cases = [
        (1, f"é token = '{HEX}' 😀 {HEX}.", "é token = '#' 😀 #."),
        (1, f"secret=xy{HEX}z{HEX}zz end", "secret=# end"),
        (2, HEX, "#"),
        (2, HEX, "#"),
        (None, f"token=wide9Kq2x {HEX}", "token=wide9Kq2x #"),
        (None, None, None),
        (3, "", ""),
        (4, f"ü {HEX} " * 20_000, "ü # " * 20_000),
    ]
    examples = [(n, "token=wide9Kq2x", f"owner{n}") for n in range(10, 15)]
    input_df = create_df_with_conflicting_columns(
        spark,
        [(n, text, "one") for n, text, _ in cases] + examples,
        OWNED_DOCUMENTS_SCHEMA,
    )
    expected_df = create_df_with_conflicting_columns(
        spark,
        [(n, text, "one") for n, _, text in cases] + examples,
        OWNED_DOCUMENTS_SCHEMA,
    )
    redacted_df = redact_secrets(input_df, mask="#")
    assert redacted_df.columns == input_df.columns
    assert_same_rows(redacted_df, expected_df)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(
        create_df_with_conflicting_columns(spark, [], OWNED_DOCUMENTS_SCHEMA)
    ).isEmpty()
