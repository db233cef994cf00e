"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, using
a suffix automaton with one transition per byte. Encoding a phrase costs log2 of the reference
length, so the phrase count times that cost estimates the cross entropy. The language with the
lowest cross entropy is predicted.
"""

import math
import unicodedata
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.joins import broadcast_if_small
from holdfast.llm import runtime
from holdfast.llm.automata import pack_states
from holdfast.llm.ragged import Ragged, concat_ranges
from holdfast.llm.texts import SPACE, CharacterMap, Texts, char_byte_offsets
from holdfast.sources.scratch import checkpoint

UNDETERMINED = "und"
MAX_REFERENCE_BYTES = 2**18
# A model is about twenty times the size of its reference text.
MAX_TOTAL_REFERENCE_BYTES = 2**23
MIN_SCORE = 0.5
# A text is out of distribution if its bits per byte exceed this multiple of the 75th percentile of
# the language's held-out texts. GRACE_BYTES adds tolerance for an occasional name or code.
UNKNOWN_LANGUAGE_FACTOR = 1.75
GRACE_BYTES = 128
# Block size for vectorised parsing. Each block starts a new phrase, equally for every language.
BLOCK_BYTES = 512

_LETTER_PATTERN = r"\p{L}"
_CHUNK_BYTES = 2**21
# Held-out texts below this many bits per byte are near-duplicates, unrepresentative of unseen text.
_COPY_BITS = 1.0
_MIN_HOLDOUT_SIZE = 5
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_byte double, is_foreign boolean"
)
_ARROW_PREDICTION = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "bits_per_byte": pa.float64(),
        "is_foreign": pa.bool_(),
    }
)


def _normalise_char(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE


_normalised_chars = CharacterMap(_normalise_char, np.uint32)


def normalise_texts(texts: Texts) -> Ragged:
    """Convert each text to lower-case UTF-8, collapsing non-letters after a word to one space."""
    words = Ragged(_normalised_chars(texts.code_points), texts.offsets).squeeze(SPACE)
    utf8 = np.frombuffer(words.values.tobytes().decode("utf-32-le").encode(), np.uint8)
    return Ragged(utf8, char_byte_offsets(utf8)[words.offsets])


def _build_suffix_states(reference: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the reference's suffix automaton, starting at state 0."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for label in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and label not in transitions[state]:
            transitions[state][label] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][label]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][label] == target:
                transitions[state][label] = clone
                state = suffix_links[state]
    return transitions


class SuffixAutomaton(NamedTuple):
    """A packed transition table, the entry state for each phrase-initial byte, and a dead state."""

    labels: np.ndarray
    targets: np.ndarray
    openings: np.ndarray
    dead_end: int
    phrase_bits: float

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton. A phrase is coded as a reference position or one of 256 literals."""
        states = [*_build_suffix_states(reference), {}]
        table, offsets = pack_states(states)
        entry_states = offsets[[states[0].get(label, -1) for label in range(256)]]
        return cls(
            *table, entry_states, int(offsets[-1]), math.log2(len(reference) + 256)
        )

    def count_phrases(self, columns: list[np.ndarray], num_blocks: int) -> np.ndarray:
        """Count the phrases in each block.

        Blocks are sorted longest first. Column i holds byte i of every block that is long enough.
        """
        states = np.full(num_blocks, self.dead_end, np.int32)
        counts = np.zeros(num_blocks, np.int16)
        for labels in columns:
            slots = np.add(states[: len(labels)], labels, dtype=np.intp)
            is_mismatch = self.labels.take(slots) != labels
            counts[: len(labels)] += is_mismatch
            states = np.where(
                is_mismatch, self.openings.take(labels), self.targets.take(slots)
            )
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A suffix automaton and a bits-per-byte threshold for each language, in alphabetical order."""

    automata: dict[str, SuffixAutomaton]
    bounds: dict[str, float] = field(default_factory=dict)

    def phrase_counts(self, texts: Ragged) -> np.ndarray:
        """Return phrase counts with one row per normalised text and one column per language."""
        n_blocks = -(-texts.lengths // BLOCK_BYTES)
        text_ids = np.repeat(np.arange(len(n_blocks)), n_blocks)
        starts = texts.offsets[text_ids] + BLOCK_BYTES * concat_ranges(0, n_blocks)
        sizes = np.minimum(texts.offsets[text_ids + 1] - starts, BLOCK_BYTES)
        order = np.argsort(-sizes)
        windows = sliding_window_view(
            np.pad(texts.values, (0, BLOCK_BYTES)), BLOCK_BYTES
        )
        column_sizes = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        columns = [
            row[:size]
            for row, size in zip(windows[starts[order]].T.copy(), column_sizes)
        ]
        counts = [
            np.bincount(
                text_ids[order],
                automaton.count_phrases(columns, len(order)),
                len(n_blocks),
            )
            for automaton in self.automata.values()
        ]
        return np.column_stack(counts)

    def predict(self, texts: Texts) -> pa.Array:
        """Return the predicted language, score and cross entropy of each text in a batch."""
        if not self.automata:
            return pa.array(
                [(UNDETERMINED, 0.0, None, False)] * len(texts), _ARROW_PREDICTION
            )
        cleaned = normalise_texts(texts)
        costs = np.array(
            [automaton.phrase_bits for automaton in self.automata.values()]
        )
        bits = self.phrase_counts(cleaned) * costs
        min_bits = bits.min(axis=1)
        scores = 1 / np.exp((min_bits[:, None] - bits) / costs.mean()).sum(axis=1)
        has_letter = pc.match_substring_regex(texts.strings, _LETTER_PATTERN)
        predicted_langs = pa.array(list(self.automata)).take(bits.argmin(axis=1))
        bounds = np.array([self.bounds.get(lang, math.inf) for lang in self.automata])
        columns = {
            "lang_pred": pc.if_else(has_letter, predicted_langs, UNDETERMINED),
            "score": pc.if_else(has_letter, scores, 0.0),
            "bits_per_byte": pc.if_else(
                has_letter, min_bits / np.maximum(cleaned.lengths, 1), None
            ),
            "is_foreign": min_bits
            > bounds[bits.argmin(axis=1)] * (cleaned.lengths + GRACE_BYTES),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def _build_automaton(texts: list[str], max_bytes: int) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        normalise_texts(Texts.of([" ".join(texts)])).values[:max_bytes].tobytes()
    )


def _estimate_max_bits_per_byte(texts: list[str], max_bytes: int) -> float:
    """Estimate a language's bits-per-byte threshold from a 50/50 train/holdout split."""
    if len(texts) < 2 * _MIN_HOLDOUT_SIZE:
        return math.inf
    preds = LanguageModel({"half": _build_automaton(texts[::2], max_bytes)}).predict(
        Texts.of(texts[1::2])
    )
    bits = preds.field("bits_per_byte").drop_null().to_numpy()
    unseen = bits[bits >= _COPY_BITS]
    return (
        UNKNOWN_LANGUAGE_FACTOR * np.quantile(unseen, 0.75)
        if len(unseen) >= _MIN_HOLDOUT_SIZE
        else math.inf
    )


def _sample_reference_texts(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample slightly more than `max_bytes` of distinct texts per language, lowest hashes first.

    The cutoff comes from a log-scale histogram with buckets about 4% wide, so no task has to sort
    all of a language's texts.
    """
    key = F.shiftrightunsigned(F.xxhash64("text"), 1)
    bucketed = labelled.withColumns(
        {"key": key, "step": F.floor(16 * F.log2(key + 1.0))}
    )
    bucket_window = Window.partitionBy("lang").orderBy("step")
    preceding_bytes = F.sum(F.sum("bytes")).over(bucket_window) - F.sum("bytes")
    last_buckets = (
        bucketed.groupBy("lang", "step", "key")
        .agg(F.max(F.octet_length("text")).alias("bytes"))
        .groupBy("lang", "step")
        .agg(preceding_bytes.alias("met_before"))
        .filter(F.col("met_before") < max_bytes)
        .groupBy("lang")
        .agg(F.max("step").alias("last_step"))
    )
    cutoffs = broadcast_if_small(checkpoint(last_buckets))
    sample = bucketed.join(cutoffs, "lang").filter("step <= last_step")
    return sample.select(
        "lang", "key", F.left("text", F.lit(max_bytes)).alias("text")
    ).distinct()


def fit(
    labelled: DataFrame,
    reference_bytes: int = MAX_REFERENCE_BYTES,
    total_reference_bytes: int = MAX_TOTAL_REFERENCE_BYTES,
) -> LanguageModel:
    """Fit a model on `text` labelled by `lang`, ignoring rows with a null label or no letters.

    Each language is trained on a sample of its distinct texts, capped at `reference_bytes` or an
    equal share of `total_reference_bytes`, whichever is smaller. The sample is independent of row
    order and duplicates. The automata are built on the executors.

    The same sample calibrates each language's bits-per-byte threshold. With fewer than ten texts,
    excluding near-duplicates, the threshold cannot be estimated and is set to infinity.
    """
    runtime.prepare(labelled.sparkSession)
    labelled = labelled.select(
        F.col("lang").cast("string").alias("lang"),
        runtime.sanitise_text("text").alias("text"),
    ).filter(F.isnotnull("lang"))
    num_languages = labelled.select("lang").distinct().count()
    max_bytes = max(
        1, min(reference_bytes, total_reference_bytes // max(num_languages, 1))
    )

    def fit_language(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("key")["text"].to_pylist()
        automaton = _build_automaton(texts, max_bytes)
        bound = _estimate_max_bits_per_byte(texts, max_bytes)
        row = {"lang": sample["lang"][0].as_py(), **automaton._asdict(), "bound": bound}
        serialised = {
            name: row[name].tobytes() for name in ("labels", "targets", "openings")
        }
        return pa.Table.from_pylist([row | serialised])

    fitted = (
        _sample_reference_texts(
            labelled.filter(F.col("text").rlike(_LETTER_PATTERN)), max_bytes
        )
        .groupBy("lang")
        .applyInArrow(
            fit_language,
            "lang string, labels binary, targets binary, openings binary, "
            "dead_end long, phrase_bits double, bound double",
        )
    )
    rows = sorted(fitted.collect())
    automata = {
        row.lang: SuffixAutomaton(
            np.frombuffer(row.labels, np.uint8),
            np.frombuffer(row.targets, np.int32),
            np.frombuffer(row.openings, np.int32),
            row.dead_end,
            row.phrase_bits,
        )
        for row in rows
    }
    return LanguageModel(automata, {row.lang: row.bound for row in rows})


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return runtime.map_text_batches(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        "text",
        portion_bytes=_CHUNK_BYTES,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, a `score` from 0 to 1 and `bits_per_byte`, based only on the full text.

    The score is a softmax probability in which each extra phrase makes a language e times less
    likely. Ties are broken alphabetically. The result is `und`, 0 and null if the text is null or
    has no letters, or if the model has no languages. There is one output row per input row.
    """
    return runtime.with_struct_fields(
        docs, _predict_language(docs, model).dropFields("is_foreign")
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents, unchanged, that score at least `min_score` for a trained language.

    The score is only relative to the trained languages, so a text must also be within the predicted
    language's bits-per-byte threshold, which rejects gibberish and unknown languages.
    """
    prediction = _predict_language(docs, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["score"] >= min_score)
        & ~prediction["is_foreign"]
    )
