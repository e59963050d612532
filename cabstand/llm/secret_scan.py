"""Detect credentials in text using regex rules, plus entropy checks for secrets that no rule matches."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cabstand.llm.arrays import release_memory

PLACEHOLDER = "[REDACTED]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class PatternRule(NamedTuple):
    """A rule that flags capture ``group`` of each ``pattern`` match if it has at least ``shortest`` characters."""

    kind: str
    pattern: re.Pattern
    group: int
    shortest: int


class CharacterClass:
    """An entropy rule for runs of characters from ``alphabet``.

    A run is flagged if it matches all ``required_patterns`` and any ``window`` consecutive characters have at least
    ``bits`` of entropy per character.
    """

    def __init__(
        self,
        kind: str,
        alphabet: str,
        required_patterns: Sequence[str],
        window: int,
        bits: float,
    ) -> None:
        self.kind = kind
        self.window = window
        self.bits = bits
        self.runs = re.compile(f"[{alphabet}]{{{window},}}")
        self.needs = [re.compile(pattern) for pattern in required_patterns]

    def looks_random(self, run: str) -> bool:
        matches_all = all(pattern.search(run) for pattern in self.needs)
        return matches_all and any(
            entropy >= self.bits for entropy in window_entropies(run, self.window)
        )


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_RULES = (
    PatternRule(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12
    ),
    PatternRule("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    PatternRule("hex", re.compile("[0-9a-f]{16,}"), 0, 16),
)
# Largest alphabet first. Each entropy threshold is set to flag random keys but not words or paths.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64",
        "A-Za-z0-9+/_-",
        ("[a-z][0-9]*[A-Z]", "[A-Z][A-Z0-9]"),
        window=24,
        bits=4.0,
    ),
    CharacterClass(
        "entropy_alnum", "A-Za-z0-9", ("[0-9][A-Za-z]+[0-9]",), window=20, bits=3.6
    ),
    CharacterClass(
        "entropy_hex", "0-9A-Fa-f", ("[0-9]", "[A-Fa-f]"), window=20, bits=3.0
    ),
)
# Known high-entropy false positives: UUIDs, subresource integrity digests, placeholders and alphabet sequences.
ALLOWED_PATTERNS = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i:example|placeholder|changeme)",
    r"(?i:abcdefghij|0123456789)",
)
_CANDIDATE_PATTERN = re.compile(
    f"[A-Za-z0-9+/_-]{{{min(char_class.window for char_class in CHARACTER_CLASSES)},}}"
)


@dataclass(frozen=True)
class SecretScanner:
    """Scan text for secrets using pattern rules and entropy checks.

    Entropy checks skip candidates that are in ``allowed_values`` or match any of ``allowed_patterns``. The allowlist
    never suppresses ``PATTERN_RULES`` findings. A pattern finding spans the secret value, which is what gets
    redacted. With ``whole_matches`` it spans the full match, including e.g. the variable name in an assignment.
    """

    allowed_values: frozenset[str] = frozenset()
    allowed_patterns: tuple[str, ...] = ALLOWED_PATTERNS
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the findings for each text, using Arrow's faster regex search to prefilter the rules."""
        hits = (
            pc.match_substring_regex(texts, rule.pattern.pattern, ignore_case=True)
            for rule in PATTERN_RULES
        )
        rows = zip(texts, *(column.to_pylist() for column in hits))
        return [
            self.spans(text.as_py() or "", compress(PATTERN_RULES, rule_mask))
            for text, *rule_mask in rows
        ]

    def spans(
        self, text: str, rules: Iterable[PatternRule] = PATTERN_RULES
    ) -> list[Span]:
        """Return findings sorted by start, then rule order. Skip entropy findings that are already fully covered."""
        findings = [
            Span(rule.kind, *match.span(0 if self.whole_matches else rule.group))
            for rule in rules
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.shortest
        ]
        covered = bytearray(len(text))
        for _, start, end in findings:
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end in self._entropy_spans(text):
            if 0 in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                findings.append(Span(kind, start, end))
        return sorted(findings, key=lambda span: span.start)

    def _entropy_spans(self, text: str) -> Iterator[Span]:
        for candidate in _CANDIDATE_PATTERN.finditer(text):
            if candidate[0] in self.allowed_values or any(
                re.search(p, candidate[0]) for p in self.allowed_patterns
            ):
                continue
            for char_class in CHARACTER_CLASSES:
                for run in char_class.runs.finditer(text, *candidate.span()):
                    if char_class.looks_random(run[0]):
                        yield Span(char_class.kind, *run.span())


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of an ASCII string, updating character counts incrementally."""
    n_log_n = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    codes = text.encode("ascii")
    counts = [0] * 128
    total = 0.0
    for position, incoming in enumerate(codes):
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        if position >= window - 1:
            yield (n_log_n[window] - total) / window
            outgoing = codes[position - window + 1]
            total -= n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] - 1]
            counts[outgoing] -= 1


def find_secrets(
    df: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_column: str = "text",
    output_column: str = "secrets",
) -> DataFrame:
    """Scan each full text and add or replace ``output_column`` with its findings, without a shuffle.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points; findings of different kinds may
    overlap. Null or empty text has no findings. Duplicate rows and other columns are preserved, and empty input
    produces empty output.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), pa.list_(span_type))

    return df.withColumn(output_column, scan(df[text_column].cast("string")))


def redact_secrets(
    df: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_column: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans ``find_secrets`` detects with ``placeholder``, merging overlaps. Nulls are preserved."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        release_memory()
        scanned = zip(texts, scanner.scan(texts))
        return pa.array(
            (
                _redact_spans(text.as_py(), spans, placeholder)
                for text, spans in scanned
            ),
            pa.string(),
        )

    return df.withColumn(text_column, redact(df[text_column].cast("string")))


def _redact_spans(
    text: str | None, spans: Sequence[Span], placeholder: str
) -> str | None:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if spans else text
