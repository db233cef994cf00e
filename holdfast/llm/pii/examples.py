"""Generate training examples by injecting synthetic phrases into unlabelled corpus passages."""

import re
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import runtime, spans
from holdfast.llm.pii import phrases
from holdfast.llm.pii.rules import find_by_rule
from holdfast.llm.spans import Span

NUM_EXAMPLES = 4000
PASSAGE_CHARACTERS = 120

_INJECTIONS_PER_PASSAGE = 2
_PLAIN_WORD_PATTERN = re.compile(r"\b[a-z]{4,12}\b")
# Oversample the kinds that can only be identified by lexical features; they need the most examples.
_TEMPLATES = [
    *phrases.PII_TEMPLATES.items(),
    *[("address", phrases.PII_TEMPLATES["address"])] * 4,
    *[("name", phrases.PII_TEMPLATES["name"])] * 3,
    *[("name", phrases.UNPREFIXED_NAMES)] * 3,
    *[("name", phrases.LOWER_CASE_NAMES)] * 2,
    ("name", phrases.INTRODUCED_NAMES),
    ("name", phrases.CHINESE_NAMES),
    ("name", phrases.ARABIC_NAMES),
    *[("address", phrases.LOWER_CASE_ADDRESSES)] * 2,
    *[(None, phrases.LOWER_CASE_PROSE)] * 2,
    *[(None, phrases.CASELESS_PROSE)] * 3,
    *[(None, phrases.SENTENCE_STARTS)] * 2,
    *[(None, phrases.NON_PII_TEMPLATES)] * 10,
]


def inject_synthetic_phrases(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic phrases between words and return the new text with all its PII spans."""
    rng = Random(seed)
    words = _PLAIN_WORD_PATTERN.findall(passage) or [
        "".join(rng.choices("aeioubdlmnrst", k=6))
    ]
    boundaries = [
        0,
        len(passage),
        *(match.end() for match in re.finditer(r"(?<![\d)])\s", passage)),
    ]
    text, injected_spans, cursor = "", [], 0
    for position in sorted(set(rng.choices(boundaries, k=_INJECTIONS_PER_PASSAGE))):
        kind, template = rng.choice(_TEMPLATES)
        prefix, value = phrases.generate_phrase(template, words, rng)
        text += passage[cursor:position]
        text += (" " if text[-1:].strip() else "") + prefix
        if kind:
            injected_spans.append(Span(kind, len(text), len(text) + len(value)))
        text = text + value + rng.choice((" ", " ", ", ", ". ", "\n"))
        cursor = position
    text += passage[cursor:]
    return text, spans.merge_spans(injected_spans, find_by_rule(text))


def _sample_passages(docs: DataFrame, num_passages: int) -> DataFrame:
    """Sample at most one passage per `id` below `num_passages`, picking text and offset by hash."""
    num_buckets = max(docs.count(), num_passages)
    text = runtime.sanitise_text("text")
    start = (
        F.pmod(F.xxhash64(text, F.lit(1)), F.length(text) + 1) - PASSAGE_CHARACTERS // 2
    )
    window = F.substring(text, F.greatest(start, F.lit(1)), PASSAGE_CHARACTERS)
    # Trim both ends, since the window may start or end in the middle of a word or number.
    passage = F.regexp_replace(window, r"^[^\s\p{Lu}]*[\s\d()-]*|[\s\d()+-]+\S*$", "")
    return (
        docs.select(
            F.pmod(F.xxhash64(text), F.lit(num_buckets)).alias("id"),
            passage.alias("passage"),
        )
        .filter(F.col("id") < num_passages)
        .groupBy("id")
        .agg(F.min("passage").alias("passage"))
    )


def generate_weakly_labelled_examples(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate `num_examples` rows of `text` and `spans`, deterministically for any input order.

    The rules label PII already in the passages, and the remaining text serves as negative
    examples. If the corpus has too few passages, the extra rows contain only synthetic phrases.
    """
    spark = docs.sparkSession
    runtime.prepare(spark)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, batch_spans = zip(
                *(
                    inject_synthetic_phrases(row["passage"] or "", row["id"])
                    for row in batch.to_pylist()
                )
            )
            yield pa.record_batch(
                [pa.array(texts), spans.to_arrow(batch_spans)], names=["text", "spans"]
            )

    passages = spark.range(num_examples, numPartitions=1).join(
        F.broadcast(_sample_passages(docs, num_examples)), "id", "left"
    )
    return passages.mapInArrow(label_batches, f"text string, spans {spans.SPANS_TYPE}")
