"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import random
import re

from pyspark.sql import functions as F

from rankflow.llm.secret_scan import find_secrets
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, collect_documents
from tests.support.tables import make_df

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_spans_match_reference_regexes(spark):
    fragments = [
        *"  ==:\"'😀\nxF",
        "Token=",
        "ToKen=",
        "API_KEY",
        "passwd",
        "AKIA",
        "ABC123",
        "0a" * 8,
        "1234",
    ]
    rows = [
        (i, "".join(random.Random(i).choices(fragments, k=i % 50))) for i in range(800)
    ]
    rows += [
        (800, "f" * 300_000),
        (801, "é secret=12345678 " * 10_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = find_secrets(
        documents(spark, rows).withColumn("source", F.lit(None).cast("string"))
    )
    assert len(collect_documents(result_df)) == len(rows)
    for row in result_df.collect():
        assert [span[:3] for span in row.spans if span.by_rule] == reference_spans(
            row.text
        )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    single_owner_token = "made_Up0Token1For2The3Test"
    multi_owner_token = "copied_Made4Up5Token6Text"
    rows = [
        *((i, "token: from-the-manual", f"repo{i}", f"owner{i}") for i in range(3)),
        (3, "PASSWORD='from-the-manual'", "repo0", "owner0"),
        *((10 + i, "secret=one-team-only", f"repo{i}", "owner0") for i in range(5)),
        *[(15, "secret=one-team-only", None, None)] * 2,
        *((20 + i, "apikey=two-teams", "repo0", f"owner{i}") for i in range(2)),
        (30, f"use {single_owner_token} here", "repo0", "owner0"),
        (31, f"token={single_owner_token}", "repo0", "owner0"),
        *((40 + i, multi_owner_token, "repo0", f"owner{i}") for i in range(3)),
        (
            50,
            "AnOrdinaryButVeryLongIdentifier Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1",
            "repo0",
            "owner0",
        ),
    ]
    corpus = make_df(
        spark, "doc_id bigint, text string, repo string, team string", rows
    )
    result_rows = find_secrets(corpus, repository="repo", owner="team").collect()
    findings = {
        row.doc_id: [(s.kind, s.verdict, s.repositories, s.owners) for s in row.spans]
        for row in result_rows
    }
    assert len(result_rows) == len(rows)
    assert findings[3] == [("assign", "example", 3, 3)]
    assert findings[10] == findings[15] == [("assign", "live", 5, 1)]
    assert findings[20] == [("assign", "shared", 2, 2)]
    assert findings[30] == [("opaque", "live", 1, 1)]
    assert findings[31] == [("assign", "live", 1, 1)]
    assert findings[40] == findings[50] == []
