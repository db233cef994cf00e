"""Utilities for detected text spans: code point ranges labelled with a kind."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.runtime import unique_column_name

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double, by_rule: boolean>>"
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "by_rule": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A text range with an exclusive end. `by_rule` distinguishes rule-based from scored spans."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    by_rule: bool = True


def to_arrow(spans_by_text: Sequence[Sequence[Span]]) -> pa.Array:
    """Convert the spans of each text to an Arrow array matching `SPANS_TYPE`."""
    return pa.array(spans_by_text, pa.list_(_ARROW_SPAN))


def merge_spans(existing: list[Span], candidates: Sequence[Span]) -> list[Span]:
    """Return the existing spans followed by any candidates they do not fully cover."""
    if not candidates:
        return existing
    covered = bytearray(max(span.end for span in (*existing, *candidates)))
    for span in existing:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return existing + [
        span for span in candidates if 0 in covered[span.start : span.end]
    ]


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Overwrite `text` where `new_text` is not null, updating `n_chars` if that column exists."""
    temp_col = unique_column_name(docs, "changed")
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def report(scanned: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Report each document's rule-based spans (counts by kind and digest) and all spans as text."""
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return scanned.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
