"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re

from tests.helpers import make_df, sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    uses_python_udf,
    read_table_rows,
)
from viewlake.llm import queries
from viewlake.llm.secret_scan import find_secrets, redact_secrets, scan_documents

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
DOC_WITH_OWNER_SCHEMA = "doc_id long, text string, owner string, repository string"


def expected_base_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, min_length)) in enumerate(BASE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_base_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "A1" * 8,
        "0f" * 6,
        " ",
        "🙂",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdef",
        "0" * 24,
        generate_text(1, 30_000) + " passwd=abcdef",
    ]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    records = [*enumerate(texts), (None, texts[-1]), (20, texts[20]), (20, texts[21])]
    docs = make_documents_df(
        spark, records, clashing=["owner", "kind", "secrets", "row", "hash"]
    )
    scanned = scan_documents(docs, "doc_id", "owner")
    actual = [
        (doc_id, [(s.kind, s.start, s.end) for s in secrets if s.base])
        for doc_id, secrets in scanned.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, expected_base_spans(text)) for doc_id, text in records
    )
    assert not uses_python_udf(scanned)
    assert scan_documents(docs.limit(0), "doc_id", "owner").isEmpty()


def test_reports_full_assignment_span_but_redacts_only_value(spark, tmp_path):
    text = f"🙂 Token = '{'0f' * 12}' secret=short db://me:Hx72kQp9z@host"
    docs = make_df(spark, "doc_id long, text string, source string", [(1, text, "ann")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_ownership(spark, str(tmp_path))
    base_spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    assert rows(result, *result.columns[:6]) == [
        (1, 1, 0, 1, digest, f"{base_spans},url:58:67")
    ]
    assert rows(redact_secrets(docs, "doc_id", "source"), "text") == [
        ("🙂 Token = '<SECRET>' secret=short db://me:<SECRET>@host",)
    ]


def test_ownership_separates_examples_from_live_credentials(spark):
    example_token = "ghp_" + "Qw3rTy7uIo" * 3
    live_token = "ghp_" + "Zx9cVb4nMk" * 3
    records = [
        (n, f"use {example_token} or token=Manual2Key", f"owner{n}", "docs")
        for n in range(3)
    ]
    records += [(n, f"key {live_token}.", "ann", f"repo{n}") for n in range(3, 7)]
    records += [
        (n, 'token = "0123456789abcdef01234567" é', None, None) for n in (7, 8, 9)
    ]
    records += [(10, "db://me:Hx72kQp9z@host", "bob", None), (11, None, None, None)]
    docs = make_df(spark, DOC_WITH_OWNER_SCHEMA, records)
    findings = find_secrets(docs, "repository", "owner")
    assert set(rows(findings, "kind", "n_repositories", "n_owners", "verdict")) == {
        ("assign", 3, 3, "example"),
        ("service", 4, 1, "live"),
        ("assign", 1, 1, "weak"),
        ("hex", 1, 1, "weak"),
        ("url", 1, 1, "live"),
    }
    redacted = redact_secrets(docs, "repository", "owner")
    assert redacted.columns == docs.columns
    assert [text for _, text in rows(redacted, "doc_id", "text")] == [
        *[records[0][1]] * 3,
        *["key <SECRET>."] * 4,
        *['token = "<SECRET>" é'] * 3,
        "db://me:<SECRET>@host",
        None,
    ]


def test_redacts_document_with_many_secrets_in_linear_time(spark):
    lines = [f"🙂 token=v{i:07d};" for i in range(30_000)]
    docs = make_df(spark, DOC_WITH_OWNER_SCHEMA, [(1, "\n".join(lines), "ann", "dump")])
    expected = "\n".join(["🙂 token=<SECRET>;"] * len(lines))
    assert rows(redact_secrets(docs, "repository", "owner"), "text") == [(expected,)]


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        spans = expected_base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = queries.secret_ownership(spark, data_dir)
    assert rows(result, *result.columns[:6]) == sorted(expected)
