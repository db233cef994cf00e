"""Document-level text features, transformed to be approximately normally distributed."""

import unicodedata

import numpy as np
import pandas as pd

from holdfast.llm.common_words import COMMON_WORDS
from holdfast.llm.ragged import lengths_to_offsets, offsets_to_row_ids, find_runs
from holdfast.llm.texts import (
    CharacterMap,
    RollingHasher,
    Texts,
    lower_case,
    hash_combine,
    tally,
    word_hashes,
)

# To stabilise variance, sizes get a log transform and ratios an arcsine square root transform.
SIZE_FEATURES = (
    "words",
    "word_length",
    "word_length_spread",
    "words_per_line",
    "character_variety",
)
RATIO_FEATURES = (
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "letterless_words",
    "short_words",
    "common_words",
    "commonest_word",
    "repeated_words",
    "stuttered_words",
    "repeated_triples",
    "repeated_lines",
    "finished_lines",
)
STATISTICS = SIZE_FEATURES + RATIO_FEATURES

_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _BLANK, _NEWLINE = range(1, 8)
_SHORT_WORD_LENGTH = 3
_COMMON_WORD_HASHES = pd.Index(word_hashes(COMMON_WORDS))


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if character.isspace():
        return _NEWLINE if character in "\r\n" else _BLANK
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:!?¿¡。、，！？" else _SYMBOL


_char_classes = CharacterMap(_classify_char)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(
    row_ids: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    total = np.bincount(row_ids, minlength=n_rows)
    return _ratio(
        total - np.bincount(tally(row_ids, hashes)[0], minlength=n_rows), total
    )


def _compute_char_features(
    texts: Texts, char_classes: np.ndarray, lowercased: np.ndarray
) -> dict[str, np.ndarray]:
    n_rows = len(texts)
    row_ids = offsets_to_row_ids(texts.offsets)
    class_counts = (
        np.bincount(row_ids * 8 + char_classes, minlength=n_rows * 8)
        .reshape(n_rows, 8)
        .T
    )
    char_counts = np.bincount(
        row_ids * 128 + (lowercased & 127), minlength=n_rows * 128
    ).reshape(n_rows, 128)
    n_chars = class_counts.sum(axis=0)
    n_letters = class_counts[_SMALL] + class_counts[_CAPITAL]
    return {
        "character_variety": _ratio(n_chars**2, (char_counts**2).sum(axis=1)),
        "letters": _ratio(n_letters, n_chars),
        "capitals": _ratio(class_counts[_CAPITAL], n_letters),
        "digits": _ratio(class_counts[_DIGIT], n_chars),
        "punctuation": _ratio(class_counts[_PUNCTUATION], n_chars),
        "symbols": _ratio(class_counts[_SYMBOL], n_chars),
    }


def _compute_word_features(
    texts: Texts, char_classes: np.ndarray, hasher: RollingHasher
) -> dict[str, np.ndarray]:
    starts, ends = find_runs(char_classes < _BLANK, texts.offsets)
    n_rows = len(texts)
    row_ids = offsets_to_row_ids(np.searchsorted(starts, texts.offsets))
    n_words = np.bincount(row_ids, minlength=n_rows)
    lengths = ends - starts
    hashes = hasher(starts, ends)

    def mean(values: np.ndarray) -> np.ndarray:
        return _ratio(np.bincount(row_ids[: len(values)], values, n_rows), n_words)

    letter_cumsum = lengths_to_offsets(char_classes <= _CAPITAL)
    term_row_ids, _, term_counts = tally(row_ids, hashes)
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, term_row_ids, term_counts - 1)
    is_trigram = row_ids[:-2] == row_ids[2:]
    trigrams = hash_combine(hashes[:-2], hashes[1:-1], hashes[2:])[is_trigram]
    return {
        "words": n_words,
        "word_length": mean(lengths),
        "word_length_spread": np.sqrt(mean((lengths - mean(lengths)[row_ids]) ** 2)),
        "letterless_words": mean(letter_cumsum[starts] == letter_cumsum[ends]),
        "short_words": mean(lengths <= _SHORT_WORD_LENGTH),
        "common_words": mean(_COMMON_WORD_HASHES.get_indexer(hashes) >= 0),
        "commonest_word": _ratio(max_repeats, n_words),
        "repeated_words": _ratio(
            np.bincount(term_row_ids, term_counts - 1, n_rows), n_words
        ),
        "stuttered_words": mean(
            (hashes[:-1] == hashes[1:]) & (row_ids[:-1] == row_ids[1:])
        ),
        "repeated_triples": _duplicate_ratio(row_ids[2:][is_trigram], trigrams, n_rows),
    }


def _compute_line_features(
    texts: Texts, char_classes: np.ndarray, hasher: RollingHasher, n_words: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends = find_runs(char_classes != _NEWLINE, texts.offsets)
    n_rows, row_ids = len(texts), texts.owners(starts)
    n_lines = np.bincount(row_ids, minlength=n_rows)
    return {
        "words_per_line": _ratio(n_words, n_lines),
        "repeated_lines": _duplicate_ratio(row_ids, hasher(starts, ends), n_rows),
        "finished_lines": _ratio(
            np.bincount(row_ids, char_classes[ends - 1] == _PUNCTUATION, n_rows),
            n_lines,
        ),
    }


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the untransformed `STATISTICS` for each text. All are zero for an empty text."""
    char_classes = _char_classes(texts.code_points)
    lowercased = lower_case(texts.code_points)
    hasher = RollingHasher(lowercased)
    features = _compute_char_features(
        texts, char_classes, lowercased
    ) | _compute_word_features(texts, char_classes, hasher)
    return features | _compute_line_features(
        texts, char_classes, hasher, features["words"]
    )


def compute_feature_matrix(texts: Texts) -> np.ndarray:
    """Return the transformed features, with one row per text and columns in `STATISTICS` order."""
    features = measure(texts)
    log_sizes = [np.log1p(features[name]) for name in SIZE_FEATURES]
    return np.column_stack(
        log_sizes + [np.arcsin(np.sqrt(features[name])) for name in RATIO_FEATURES]
    )
