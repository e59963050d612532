# Every key, token and password here is fake test data and grants no access.
import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabstand.llm.queries import document_secrets
from cabstand.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.support import documents, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows

RANDOM_KEY = "q7ZrT2xLw9VbK4mYp8HdN3sGc6Jf"
RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def test_full_table_scan_finds_all_regex_spans_and_few_entropy_only_hits(
    spark, data_dir
):
    texts = dict(read_parquet_rows(data_dir, "documents", "doc_id", "text"))
    entropy_only_count = 0
    rows = document_secrets(spark, data_dir).collect()
    for row in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(RULES)
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[1]) >= min_length
        )
        expected_spans = [span for _, _, span in spans]
        assert list(row[1:4]) == [
            sum(rule_index == n for _, rule_index, _ in spans) for n in range(3)
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected_spans
        entropy_only_count += "entropy" in row.spans and not expected_spans
    assert len(rows) == len(texts) and entropy_only_count <= len(rows) / 1000


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    rows = [
        (1, f"😀 Secret = '{'ab' * 8}' AKIA{'Z' * 14}"),
        (2, "password = eleven.char"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:28,hex:12:28,access:30:48"
    no_matches = (0, 0, 0, sha256().hexdigest(), "")
    expected = [
        (1, 1, 1, 1, sha256(spans.encode()).hexdigest(), spans),
        (2, *no_matches),
        (3, *no_matches),
    ]
    assert_rows(document_secrets(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "text, spans",
    [
        ("API_KEY' : 'twelve.chars", [("assign", 12, 24)]),
        ("passwd=eleven.char", []),
        ("token=token: long.enough.value", []),
        ("to\u212aen=long.enough.value", []),
        ("😀 secret=" + "ab" * 8, [("assign", 9, 25), ("hex", 9, 25)]),
        ("AKIA" + "Z" * 14 + " AKIA" + "Z" * 13 + " " + "a" * 15, [("access", 0, 18)]),
        (f"see {RANDOM_KEY}.", [("entropy_base64", 4, 32)]),
        ("z" * 300 + RANDOM_KEY, [("entropy_base64", 0, 328)]),
        ("9F3A7C1E5B9F3A7C1E5B02D4", [("entropy_alnum", 0, 24)]),
        ("9F3A7C1E5B9F3A7C1E5B", [("entropy_hex", 0, 20)]),
        (f"token={RANDOM_KEY}", [("assign", 6, 34)]),
        (
            "Donaudampfschifffahrtsgesellschaft /usr/share/doc/python3/changelog getElementsByTagName",
            [],
        ),
        (f"sha256-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE {string.ascii_letters}", []),
    ],
)
def test_spans(text, spans):
    assert SecretScanner().spans(text) == spans


def test_allowlist_suppresses_entropy_hits_but_not_regex_matches():
    scanner = SecretScanner(allowed_values=frozenset([RANDOM_KEY]))
    assert scanner.spans(f"token: {RANDOM_KEY} {RANDOM_KEY}") == [("assign", 7, 35)]


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits + "+/", "0123456789ABCDEF"]
)
def test_detects_random_keys(alphabet):
    rng = random.Random(0)
    assert (
        sum(
            bool(SecretScanner().spans("".join(rng.choices(alphabet, k=32))))
            for _ in range(500)
        )
        >= 490
    )


@given(st.text("abcd0", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window):
    window_counts = [
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_handles_null_empty_large_and_duplicate_rows(spark):
    padding = "word " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, padding + RANDOM_KEY),
        *[(3, f"token={'ab' * 8}.x y")] * 2,
    ]
    df = with_conflicting_columns(documents(spark, rows), "secrets")
    assert [len(row.secrets) for row in find_secrets(df).collect()] == [0, 0, 1, 2, 2]
    redacted = [
        (1, None),
        (2, ""),
        (None, padding + "[REDACTED]"),
        *[(3, "token=[REDACTED] y")] * 2,
    ]
    assert_rows(redact_secrets(df).drop("secrets"), redacted)


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_secrets(redact_secrets(documents(spark, []))), [])
