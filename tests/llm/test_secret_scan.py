"""Tests for secret scanning against a Python regex reference. All credentials in this file are fake."""

import hashlib
import random
import re

from orderflow.llm.jobs import build_secret_report
from orderflow.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_nulls_first
from tests.support import frame, collect_sorted, get_physical_plan

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "paſſwd",
    "Secret'",
    "=",
    ":",
    " ",
    '"',
    "😀",
    "\n",
    "AKIA",
    "0123abcd",
    "Q7Z9K2M",
    "f",
]


def find_secret_matches(text: str) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_matches_and_offsets_equal_regex_reference(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choices(
                TEXT_FRAGMENTS, [3, 1, 1, 1, 3, 1, 1, 1, 1, 1, 2, 5, 4, 1], k=40
            )
        )
        for _ in range(300)
    ]
    texts += [
        "token=token:0123456789abcdef",
        "a" * 15,
        "a" * 16,
        "AKIA" + "B" * 13,
        "AKIA" + "B" * 14,
    ]
    texts += ["é token = 0123456789abcdef " * 5000, "a" * 1_000_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (7, texts[7]), (None, texts[-3])]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    report = collect_sorted(build_secret_report(spark, str(tmp_path)))

    expected = []
    for doc_id, text in rows:
        spans = find_secret_matches(text or "")
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                spans,
            )
        )
    matches = [
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row[5]))
        for row in report
    ]
    assert matches == sort_nulls_first(expected)
    assert (
        min(sum(row[col_index] for row in report[1:301]) for col_index in (1, 2, 3))
        > 20
    )
    start_offsets = [list(map(int, re.findall(r":(\d+):", row[5]))) for row in report]
    assert all(offsets == sorted(offsets) for offsets in start_offsets)


def test_ownership_distinguishes_examples_from_live_secrets_without_python_udfs(
    spark, stored_plans
):
    example_secret = "AKIAQ7Z9K2M4X8B1C5"
    live_secret = "Zq81mXv04LpTw7"
    shared_secret = "9f8e7d6c5b4a3210"
    rows = [
        (n, f"see {example_secret}", f"repo-{n}", f"owner-{n % 4}") for n in range(300)
    ]
    rows += [
        (400 + n, f"password: {live_secret}", f"fork-{n}", "ann") for n in range(6)
    ]
    rows += [
        (500, shared_secret, "a", "ann"),
        (501, shared_secret, None, None),
        (501, shared_secret, None, None),
    ]
    rows += [
        (600, "token=your_token_here 1234567890123456 secret=aaaabbbbaaaa", "a", "ann")
    ]
    scanned_df = scan_secrets(
        frame(spark, "doc_id long, text string, repository string, owner string", rows)
    )

    grouped_findings = scanned_df.selectExpr("inline(findings)").groupBy(
        "verdict", "secret_start", "n_repositories", "n_owners"
    )
    assert collect_sorted(grouped_findings.count()) == [
        ("example", 4, 300, 4, 300),
        ("live", 10, 6, 1, 6),
        ("shared", 0, 2, 2, 3),
        *(("weak", start, 1, 1, 1) for start in (6, 22, 46)),
    ]
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, get_physical_plan(scanned_df)])
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents_df(spark, []), "doc_id", "source").isEmpty()
