"""Detect and mask PII with fixed rules and a semi-Markov conditional random field.

Rule matches are always kept. The model scores candidate segments using span-level features, such
as shape, digit count, rule matches and context words, and predicts boundaries and entity kinds
jointly. It adds names, addresses, dates of birth, national ids, bank accounts and phone numbers
in national formats.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import runtime, spans
from holdfast.llm.pii import rules, semi_crf
from holdfast.llm.pii.examples import NUM_EXAMPLES, generate_weakly_labelled_examples
from holdfast.llm.pii.lattice import Cues, Lattice
from holdfast.llm.pii.semi_crf import SemiCrf
from holdfast.llm.pii.windows import explode_windows
from holdfast.llm.spans import Span
from holdfast.llm.texts import Texts
from holdfast.sources.scratch import checkpoint

MAX_EXAMPLE_LENGTH = 400

log = logging.getLogger(__name__)


def _build_labelled_lattice(
    examples: Sequence, kinds: tuple[str, ...]
) -> tuple[Lattice, np.ndarray]:
    """Build the training lattice and its label matrix, learning cues from plain-word spans.

    Examples are dropped with a warning if their spans overlap or, even with those cues, are not
    candidate segments.
    """

    def build_lattice(strings: list[str], cues: Cues = Cues()) -> tuple[Lattice, dict]:
        texts = Texts.of(strings)
        lattice = Lattice(texts, rules.find_in_batch(texts), cues)
        span_keys = zip(*(column.tolist() for column in lattice.spans(slice(None))))
        return lattice, {key: segment for segment, key in enumerate(span_keys)}

    def has_valid_spans(row: int, labels: Sequence) -> bool:
        sorted_bounds = sorted((span.start, span.end) for span in labels)
        is_disjoint = all(
            left[1] <= right[0] for left, right in zip(sorted_bounds, sorted_bounds[1:])
        )
        return is_disjoint and all(
            (row, *bounds) in candidates for bounds in sorted_bounds
        )

    strings = [text for text, _ in examples]
    base_lattice, candidates = build_lattice(strings)
    unmatched_starts = [
        (row, span.start)
        for row, (_, labels) in enumerate(examples)
        for span in labels
        if (row, span.start, span.end) not in candidates
    ]
    cues = base_lattice.cues_at(*np.array(unmatched_starts, int).reshape(-1, 2).T)
    _, candidates = build_lattice(strings, cues)
    valid_examples = [
        example
        for row, example in enumerate(examples)
        if has_valid_spans(row, example[1])
    ]
    if len(valid_examples) < len(examples):
        log.warning(
            "%d of %d examples are left out: their spans overlap, split a token or run too far",
            len(examples) - len(valid_examples),
            len(examples),
        )
    lattice, segment_ids = build_lattice([text for text, _ in valid_examples], cues)
    targets = np.zeros((len(segment_ids), len(kinds)))
    for row, (_, labels) in enumerate(valid_examples):
        for span in labels:
            targets[segment_ids[row, span.start, span.end], kinds.index(span.kind)] = 1
    return lattice, targets


def fit(examples: DataFrame, max_examples: int = NUM_EXAMPLES) -> SemiCrf:
    """Train a model on rows of `text` and `spans`, where each span has a kind, start and end.

    Texts are split into windows of up to `MAX_EXAMPLE_LENGTH` characters without splitting spans.
    At most `max_examples` windows are sampled, alternating between those with and without spans so
    that rare spans survive sampling. A model trained without any spans detects nothing.
    """
    windows = checkpoint(explode_windows(examples, MAX_EXAMPLE_LENGTH))
    strata = [
        windows.filter(condition)
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
        .collect()
        for condition in (F.size("spans") > 0, F.size("spans") == 0)
    ]
    sample = list(filter(None, chain.from_iterable(zip_longest(*strata))))[
        :max_examples
    ]
    kinds = tuple(sorted({span.kind for _, labels in sample for span in labels}))
    return semi_crf.train(*_build_labelled_lattice(sample, kinds), kinds)


def fit_unlabelled(docs: DataFrame, num_examples: int = NUM_EXAMPLES) -> SemiCrf:
    """Train a model on `num_examples` passages from the documents, injected with synthetic PII."""
    return fit(generate_weakly_labelled_examples(docs, num_examples), num_examples)


def detect_pii(texts: Texts, model: SemiCrf) -> list[list[Span]]:
    """Return the PII spans of each text, sorted by kind (rule kinds first) and then by start."""
    rule_spans = rules.find_in_batch(texts)
    lattice = Lattice(texts, rule_spans, model.cues)
    segments, kinds, scores = model.decode(lattice)
    model_spans = [[] for _ in rule_spans]
    columns = (*lattice.spans(segments), kinds, 1 / (1 + np.exp(-scores)))
    for row, start, end, kind, score in zip(*(column.tolist() for column in columns)):
        model_spans[row].append(
            Span(model.kinds[kind], start, end, score, by_rule=False)
        )
    kind_rank = (rules.RULE_KINDS + model.kinds).index
    return [
        sorted(
            spans.merge_spans(matched, predicted),
            key=lambda span: (kind_rank(span.kind), span.start),
        )
        for matched, predicted in zip(rule_spans, model_spans)
    ]


def mask_pii(text: str, pii_spans: list[Span]) -> str:
    """Mask the spans, then rerun the rules to mask any numbers exposed by masking adjacent spans."""
    while pii_spans:
        text = spans.mask_spans(text, pii_spans)
        pii_spans = rules.find_by_rule(text)
    return text


def _map_pii_spans(
    docs: DataFrame, model: SemiCrf, convert: Callable, return_type: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def process_batch(texts: Texts) -> pa.Array:
        return convert(texts, detect_pii(texts, broadcast_model.value))

    return runtime.map_text_batches(
        docs.sparkSession, process_batch, return_type, "text"
    )


def scan(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a `spans` column with the PII detected in the full text. Null or empty text has no spans.

    Matches from different rules may overlap. A model span is added unless rule matches cover it.
    Returns one row per input row.
    """
    spans_col = _map_pii_spans(
        docs,
        model,
        lambda _, batch_spans: spans.to_arrow(batch_spans),
        spans.SPANS_TYPE,
    )
    return docs.withColumn("spans", spans_col)


def redact(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Rows without PII are unchanged."""

    def mask_batch(texts: Texts, batch_spans: list[list[Span]]) -> pa.Array:
        rows = zip(texts.strings, batch_spans)
        masked = [
            mask_pii(text.as_py(), pii_spans) if pii_spans else None
            for text, pii_spans in rows
        ]
        return pa.array(masked, pa.string())

    return spans.replace_text(docs, _map_pii_spans(docs, model, mask_batch, "string"))
