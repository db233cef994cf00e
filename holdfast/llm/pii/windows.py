"""Split labelled texts of any length into windows short enough for training."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm import runtime, spans
from holdfast.llm.spans import Span

# Characters kept on each side of a span where possible, since context helps to identify it.
CONTEXT_CHARS = 40

_WHITESPACE_PATTERN = re.compile(r"\s+")


def _find_window_bounds(
    text: str, labels: Sequence[Span], window_size: int
) -> list[int]:
    """Return the window start offsets followed by the text length, preferring word boundaries."""
    in_span, near_span, is_word_start = np.zeros((3, len(text) + 1), bool)
    for span in labels:
        in_span[max(span.start + 1, 0) : min(span.end, len(text))] = True
        near_span[max(span.start - CONTEXT_CHARS, 0) : span.end + CONTEXT_CHARS] = True
    is_word_start[[match.end() for match in _WHITESPACE_PATTERN.finditer(text)]] = True

    bounds = [0]
    while len(text) - bounds[-1] > window_size:
        positions = np.arange(bounds[-1] + window_size, bounds[-1], -1)
        scores = ~in_span[positions] * (
            1 + 2 * ~near_span[positions] + 4 * is_word_start[positions]
        )
        split_at = int(positions[scores.argmax()])
        while in_span[split_at]:
            split_at += 1
        if split_at == len(text):
            break
        bounds.append(split_at)
    return [*bounds, len(text)]


def split_into_windows(
    text: str, labels: Sequence[Span], window_size: int
) -> list[tuple[str, list[Span]]]:
    """Split a text into (text, spans) windows, exceeding `window_size` only to keep spans whole."""
    bounds = _find_window_bounds(text, labels, window_size)
    windows = [(text[start:end], []) for start, end in zip(bounds, bounds[1:])]
    window_ids = np.searchsorted(bounds[1:-1], [span.start for span in labels], "right")
    for window_id, span in zip(window_ids, labels):
        offset = bounds[window_id]
        windows[window_id][1].append(
            span._replace(start=span.start - offset, end=span.end - offset)
        )
    return windows


def explode_windows(examples: DataFrame, window_size: int) -> DataFrame:
    """Return one (`text`, `spans`) row per window. Drop null texts; treat null spans as empty."""
    runtime.prepare(examples.sparkSession)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = []
            for row in batch.to_pylist():
                labels = [
                    Span(span["kind"], span["start"], span["end"])
                    for span in row["spans"] or ()
                ]
                windows += split_into_windows(row["text"], labels, window_size)
            texts = pa.array([text for text, _ in windows], pa.string())
            window_spans = spans.to_arrow([labels for _, labels in windows])
            yield pa.record_batch([texts, window_spans], names=["text", "spans"])

    text = runtime.sanitise_text("text").alias("text")
    labelled_df = examples.filter("text IS NOT NULL").select(text, "spans")
    return labelled_df.mapInArrow(
        split_batches, f"text string, spans {spans.SPANS_TYPE}"
    )
