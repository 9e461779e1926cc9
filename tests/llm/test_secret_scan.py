"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import re

from pyspark.sql.functions import col, explode

from market_lake.llm.queries import secret_spans
from market_lake.llm.secret_scan import (
    GENERIC_RULES,
    SecretRule,
    read_ledger,
    redacted,
    scan_secrets,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_text

HEX_DIGITS = "0123456789abcdef"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_secret_scan(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for _, _, span in findings)
    counts = [sum(rule_index == i for _, rule_index, _ in findings) for i in range(3)]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_spans_match_reference_scan(spark, snapshot_of):
    texts = [
        f'😀é token = "{HEX_DIGITS}" and {HEX_DIGITS[1:]} and {HEX_DIGITS.upper()}',
        "token: password: abcdefghijklmnop, API_KEY'='elevenchars', ApiKey:twelve_chars",
        f"AKIA{'X' * 13} AKIA{'X' * 14} secret=AKIA{'1' * 16} toKen=abcdefghijklmnop",
        f"{generate_text(1, 50_000)} {f'{HEX_DIGITS} ' * 5000}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0]), *EDGE_CASE_ROWS]
    docs_df = create_documents_df(
        spark, rows, "blob", "copy", "secrets", "rule_versions", "a.b"
    )
    assert_rows_equal(
        secret_spans(spark, snapshot_of(documents=docs_df)),
        [reference_secret_scan(*r) for r in rows],
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")

    def scan(rows, rules):
        versions_df = spark.createDataFrame(
            rows, "file string, commit int, text string"
        )
        scanned_df = scan_secrets(
            versions_df, ledger_path, rules, path=["file", "commit"]
        )
        pair_count = (
            read_ledger(spark, ledger_path).select(explode("rule_versions")).count()
        )
        return (
            sorted(
                map(
                    tuple, scanned_df.select("file", "commit", "secrets.kind").collect()
                )
            ),
            pair_count,
        )

    history = [
        ("a", 1, f"pin 1234 {HEX_DIGITS}"),
        ("a", 2, "removed"),
        ("b", 1, f"pin 1234 {HEX_DIGITS}"),
    ]
    assert scan(history, GENERIC_RULES) == (
        [("a", 1, ["hex"]), ("a", 2, []), ("b", 1, ["hex"])],
        6,
    )
    new_rows = [("c", 3, history[0][2]), ("d", 3, "new")]
    assert scan(new_rows, GENERIC_RULES) == ([("c", 3, ["hex"]), ("d", 3, [])], 9)
    extended_rules = [*GENERIC_RULES, SecretRule("pin", r"pin \d{4}")]
    assert scan(new_rows, extended_rules) == (
        [("c", 3, ["pin", "hex"]), ("d", 3, [])],
        11,
    )
    assert scan(new_rows, [SecretRule("pin", r"pin \d{6}")]) == (
        [("c", 3, []), ("d", 3, [])],
        13,
    )


def test_detects_and_redacts_known_secret_formats(spark, tmp_path):
    cases = [
        (f"ghp_{'Z' * 36}", ["github_token"], "[SECRET]"),
        ("é xoxb-made-up-for-tests.", ["slack_token"], "é [SECRET]."),
        (f"eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8} 😀", ["web_token"], "[SECRET] 😀"),
        ("db://user:made-up@host", ["url_password"], "db[SECRET]host"),
        (
            "-----BEGIN PRIVATE KEY-----\nxyz\n-----END PRIVATE KEY-----!",
            ["private_key"],
            "[SECRET]!",
        ),
        (
            f"😀 token={HEX_DIGITS}xy, {HEX_DIGITS}",
            ["assign", "hex", "hex"],
            "😀 [SECRET], [SECRET]",
        ),
        (None, [], None),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    scanned_df = scan_secrets(docs_df, str(tmp_path))
    redacted_col = redacted(col("text"), col("secrets"))
    assert_rows_equal(scanned_df.select("text", "secrets.kind", redacted_col), cases)
    assert scan_secrets(docs_df.limit(0), str(tmp_path / "_empty")).collect() == []
