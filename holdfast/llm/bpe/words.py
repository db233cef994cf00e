"""Pre-tokenization for byte-level BPE. Merges never cross the resulting word boundaries.

A word is a special token, an English contraction, a run of letters, digits or other symbols
with an optional leading space, or any remaining whitespace.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm.ragged import Ragged, concat_ranges
from holdfast.llm.texts import SPACE, CharacterMap, Texts, char_byte_offsets

# Suffixes that form a word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _DIGIT, _SIGN, _WHITE = range(1, 5)


def _classify_char(char: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return _WHITE


_char_classes = CharacterMap(_classify_char)


def _word_start_mask(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word start positions, always splitting at `boundaries`."""
    classes = _char_classes(code_points)
    is_whitespace = classes == _WHITE
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != SPACE)
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _find_special_token_spans(
    texts: Texts, special_tokens: Collection[str]
) -> np.ndarray:
    pattern = "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    spans = [
        texts.offsets[row] + match.span()
        for row, text in (texts.matching(pattern) if special_tokens else ())
        for match in re.finditer(pattern, text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def split_words(
    texts: Texts, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a flat binary array, along with each text's offset into that array."""
    begins, ends = _find_special_token_spans(texts, special_tokens).T
    is_start = _word_start_mask(
        texts.code_points, np.concatenate([texts.offsets, begins, ends])
    )
    is_start[concat_ranges(begins + 1, ends - begins - 1)] = False
    word_starts = np.flatnonzero(is_start)
    words = Ragged(texts.utf8.values, char_byte_offsets(texts.utf8.values)[word_starts])
    return words.to_binary(), np.searchsorted(word_starts, texts.offsets)
