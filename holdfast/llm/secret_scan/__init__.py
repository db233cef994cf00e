"""Detect passwords, tokens and keys using regex rules and data-flow analysis of assignments.

The rules match secrets that directly follow their name or have a distinctive format. The lexer adds
secrets that reach a sensitive name through other variables, concatenation or interpolation, and
those that use syntax or characters the rules do not cover.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm import runtime, spans
from holdfast.llm.secret_scan.scoring import find_secret_literals
from holdfast.llm.spans import Span
from holdfast.llm.texts import Texts

MIN_SCORE = 0.5
# Maps each kind to (pattern that captures the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Every finding requires a match for this pattern, so other texts skip the Python scan.
_PREFILTER_PATTERN = r"[:=(<]|--|#define|ENV|setenv|AKIA|[0-9a-f]{24}"


def find_secrets(
    text: str, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> list[Span]:
    """Return the secret spans in a text, sorted by start offset and then by `RULES` order."""
    rule_spans = [
        Span(kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    findings = spans.merge_spans(rule_spans, find_secret_literals(text, min_score))
    return sorted(findings, key=lambda span: span.start)


def scan(
    docs: DataFrame, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> DataFrame:
    """Add a `spans` column of the secrets in the full text. It is empty for null or empty text.

    A span covers the secret without its name; with `whole_matches`, an `assign` span starts at the
    name. All rule matches are kept, even when different kinds overlap; a scored literal is added
    unless they already cover it. Returns one row per input row.
    """

    def scan_batch(texts: Texts) -> pa.Array:
        spans_by_row = {
            row: find_secrets(text, min_score, whole_matches)
            for row, text in texts.matching(_PREFILTER_PATTERN)
        }
        return spans.to_arrow([spans_by_row.get(row, []) for row in range(len(texts))])

    return docs.withColumn(
        "spans",
        runtime.map_text_batches(
            docs.sparkSession, scan_batch, spans.SPANS_TYPE, "text"
        ),
    )


def redact(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each secret with `[SECRET]`. Rows without secrets are unchanged."""

    def redact_batch(texts: Texts) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text in texts.matching(_PREFILTER_PATTERN):
            findings = [
                span._replace(kind="secret") for span in find_secrets(text, min_score)
            ]
            redacted[row] = spans.mask_spans(text, findings) if findings else None
        return pa.array(redacted, pa.string())

    return spans.replace_text(
        docs,
        runtime.map_text_batches(docs.sparkSession, redact_batch, "string", "text"),
    )
