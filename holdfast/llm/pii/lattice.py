"""Candidate segment generation and segment-level feature extraction for a batch of texts."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from holdfast.llm.pii.rules import RULE_KINDS
from holdfast.llm.ragged import offsets_to_row_ids, find_runs
from holdfast.llm.spans import Span
from holdfast.llm.texts import (
    CharacterMap,
    RollingHasher,
    Texts,
    lower_case,
    hash_combine,
)

# Token limits per entity. Plain words are lower-case tokens without a digit or `@`. Unless a cue
# starts the entity, it may contain at most MAX_PLAIN_WORDS of them, and none at either end.
MAX_ENTITY_TOKENS = 8
MAX_PLAIN_WORDS = 3

_CAPITAL, _SMALL, _DIGIT, _CASELESS, _UNSPACED = b"Aa9cu"
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
_MANY = 30
_SUFFIX_LENGTH = 4


def _classify_char(character: str) -> int:
    unicode_name = unicodedata.name(character, "")
    is_caseless = unicodedata.category(character) in ("Lo", "Lm", "Mn", "Mc")
    if is_caseless and not (
        character.islower() or unicode_name.startswith(("COMBINING", "VARIATION"))
    ):
        return _UNSPACED if unicode_name.startswith(_UNSPACED_SCRIPTS) else _CASELESS
    if character.isalnum():
        return (
            _DIGIT
            if character.isdigit()
            else _CAPITAL if character.isupper() else _SMALL
        )
    return ord(character) if " " <= character <= "~" or character == "\n" else ord("?")


def _build_byte_mask(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_classes = CharacterMap(_classify_char)
_ALPHANUMERIC = _build_byte_mask(b"Aa9cu")
_CONSPICUOUS = _build_byte_mask(b"A9@cu")
_CONNECTOR = _build_byte_mask(b".@_%+-/:'")
_NUMBER_SIGN = _build_byte_mask(b"+(")
_SEPARATOR = _build_byte_mask(b" ,.)")


class Cues(NamedTuple):
    """Hashes of words that may precede (`leads`) or start (`openings`) a plain-word entity."""

    leads: np.ndarray = np.empty(0, np.uint64)
    openings: np.ndarray = np.empty(0, np.uint64)


class _ShapeHasher:
    """Hashes the character classes of spans, collapsing the runs flagged in `repeats`."""

    def __init__(self, classes: np.ndarray, repeats: np.ndarray):
        self._kept = np.flatnonzero(~repeats)
        self._hasher = RollingHasher(classes[self._kept])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hasher(
            self._kept.searchsorted(starts), self._kept.searchsorted(ends)
        )


class Lattice:
    """Tokens and candidate entity segments, where segment i spans tokens `firsts[i]` to `lasts[i]`.

    A token is an alphanumeric run, including single connector characters inside it and a `+` or `(`
    before a number. In scripts without spaces each letter is a token, and segments are built both
    from those tokens and from whole runs. Segments never cross a line or sentence boundary.
    """

    def __init__(
        self, texts: Texts, by_rule: Sequence[Sequence[Span]], cues: Cues = Cues()
    ):
        self._texts, self.cues = texts, cues
        self._classes = classes = _classes(texts.code_points)
        self._signs = self._signs_in_tokens()
        in_token = _ALPHANUMERIC.take(classes)
        in_token[self._signs] = True
        run_starts, run_ends = find_runs(in_token, texts.offsets)
        unspaced = np.flatnonzero(classes == _UNSPACED)
        split_points = np.union1d(
            unspaced[~np.isin(unspaced, run_starts)],
            unspaced[~np.isin(unspaced + 1, run_ends)] + 1,
        )
        self.starts = np.insert(
            run_starts, run_starts.searchsorted(split_points), split_points
        )
        self.ends = np.insert(
            run_ends, run_ends.searchsorted(split_points), split_points
        )
        self.token_offsets = np.searchsorted(self.starts, texts.offsets)
        self.owners = offsets_to_row_ids(self.token_offsets)

        repeats = np.append(False, classes[1:] == classes[:-1])[: len(classes)]
        repeats[self.starts] = False
        self._outline = _ShapeHasher(classes, repeats)
        self._shape = _ShapeHasher(classes, repeats & (classes != _DIGIT))
        self._digits = np.flatnonzero(classes == _DIGIT)
        normalised = lower_case(texts.code_points)
        normalised[self._digits] = _DIGIT
        self._spelling = RollingHasher(normalised)
        self._words = self._spelling(self.starts, self.ends)
        self.firsts, self.lasts = self._segments(cues, split_points)
        self._rule_marks = np.zeros(len(classes) + 1, np.int32)
        matches = (
            (offset, span)
            for offset, spans in zip(texts.offsets, by_rule)
            for span in spans
        )
        for match_id, (offset, span) in enumerate(matches, 1):
            tag = match_id * len(RULE_KINDS) + RULE_KINDS.index(span.kind)
            self._rule_marks[offset + span.start : offset + span.end] = tag

    def _signs_in_tokens(self) -> np.ndarray:
        classes = self._classes
        symbols = np.flatnonzero((_CONNECTOR | _NUMBER_SIGN).take(classes))
        row_ids = self._texts.owners(symbols)
        before = np.where(
            symbols > self._texts.offsets[row_ids], classes[symbols - 1], 0
        )
        after = classes.take(symbols + 1, mode="clip") * (
            symbols + 1 < self._texts.offsets[row_ids + 1]
        )
        is_infix = (
            _CONNECTOR[classes[symbols]] & _ALPHANUMERIC[before] & _ALPHANUMERIC[after]
        )
        return symbols[is_infix | (_NUMBER_SIGN[classes[symbols]] & (after == _DIGIT))]

    def _runs_on(self, tokens: np.ndarray) -> np.ndarray:
        """Return whether an entity can extend past each token. Only abbreviations may end in `.`."""
        next_tokens = np.minimum(tokens + 1, len(self.starts) - 1)
        gap_start = self.ends[tokens]
        gap_end = self.starts[next_tokens]
        first_class = self._classes.take(gap_start, mode="clip")
        last_class = self._classes[gap_end - 1]
        return (
            (next_tokens > tokens)
            & (self.owners[next_tokens] == self.owners[tokens])
            & (gap_end - gap_start <= 2)
            & (
                (gap_end == gap_start)
                | (_SEPARATOR[first_class] & _SEPARATOR[last_class])
            )
            & ((first_class != ord(".")) | (gap_start - self.starts[tokens] <= 2))
        )

    def _leads(self) -> np.ndarray:
        """Return the hash of the word before each token, or 0 at the start of a text."""
        return np.roll(self._words, 1) * (np.diff(self.owners, prepend=-1) == 0)

    def _segments(
        self, cues: Cues, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of each candidate segment.

        `split_points` are the character offsets of token boundaries within a run.
        """
        is_plain = np.ones(len(self.starts), bool)
        salient_chars = np.flatnonzero(_CONSPICUOUS.take(self._classes))
        salient_tokens = np.searchsorted(self.ends, salient_chars, "right")
        is_plain[
            salient_tokens[
                np.append(self.starts, len(self._classes))[salient_tokens]
                <= salient_chars
            ]
        ] = False

        follows_cue = pd.Index(self._leads()).isin(cues.leads)
        has_cue = follows_cue | pd.Index(self._words).isin(cues.openings)

        def expand_segments(firsts: np.ndarray, step_lasts: np.ndarray) -> np.ndarray:
            """Enumerate segments starting at `firsts`. A step from token i ends at `step_lasts[i]`."""
            lasts = step_lasts[firsts]
            plain_counts = np.zeros(len(firsts), np.int8)
            candidates = []
            for _ in range(MAX_ENTITY_TOKENS):
                allows_plain = has_cue[firsts]
                candidates.append(
                    np.stack([firsts, lasts])[:, allows_plain | ~is_plain[lasts]]
                )
                plain_counts += is_plain[lasts] & ~allows_plain
                can_extend = self._runs_on(lasts) & (plain_counts <= MAX_PLAIN_WORDS)
                firsts = firsts[can_extend]
                plain_counts = plain_counts[can_extend]
                lasts = step_lasts[lasts[can_extend] + 1]
            return np.hstack(candidates)

        firsts = np.flatnonzero(has_cue | ~is_plain)
        tokens = np.arange(len(self.starts))
        segments = expand_segments(firsts, tokens)
        if len(split_points):
            continuations = self.starts.searchsorted(split_points)
            run_lasts = np.delete(tokens, continuations - 1)
            run_segments = expand_segments(
                np.setdiff1d(firsts, continuations),
                run_lasts[run_lasts.searchsorted(tokens)],
            )
            segments = np.unique(np.hstack([segments, run_segments]), axis=1)
        return tuple(segments)

    def cues_at(self, rows: np.ndarray, starts: np.ndarray) -> Cues:
        """Return the cues that let segments begin at the given rows and character offsets.

        Offsets that are not the start of a token are ignored.
        """
        tokens = np.flatnonzero(
            np.isin(self.starts, self._texts.offsets[rows] + starts)
        )
        return Cues(np.unique(self._leads()[tokens]), np.unique(self._words[tokens]))

    def spans(
        self, segments: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's row index and its start and end offsets within that text."""
        firsts = self.firsts[segments]
        lasts = self.lasts[segments]
        offsets = self._texts.offsets[self.owners[firsts]]
        return (
            self.owners[firsts],
            self.starts[firsts] - offsets,
            self.ends[lasts] - offsets,
        )

    def _nearby(self, hasher, tokens: np.ndarray, shift: int) -> np.ndarray:
        """Return the hash of the token `shift` positions away, or 0 if it is outside the text."""
        shifted = np.clip(tokens + shift, 0, len(self.starts) - 1)
        in_bounds = (shifted == tokens + shift) & (
            self.owners[shifted] == self.owners[tokens]
        )
        return hasher(self.starts[shifted], self.ends[shifted]) * in_bounds

    def _rule_verdict(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return 2 + kind index for an exact rule match, 1 if either end is in a match, else 0."""
        tags = self._rule_marks
        first_tag, last_tag = tags[starts], tags[ends - 1]
        is_aligned = (tags[starts - 1] != first_tag) & (tags[ends] != last_tag)
        is_exact = (first_tag > 0) & (first_tag == last_tag) & is_aligned
        return np.where(
            is_exact, 2 + first_tag % len(RULE_KINDS), (first_tag > 0) | (last_tag > 0)
        )

    def features(self, segments: slice = slice(None)) -> np.ndarray:
        """Return hashed features, with one row per feature template and one column per segment."""
        firsts = self.firsts[segments]
        lasts = self.lasts[segments]
        starts = self.starts[firsts]
        ends = self.ends[lasts]
        num_tokens = lasts - firsts + 1
        hash_word = self._spelling
        hash_short_shape = self._outline
        first_word = self._nearby(hash_word, firsts, 0)
        last_word = self._nearby(hash_word, lasts, 0)
        first_shape = self._nearby(hash_short_shape, firsts, 0)
        last_shape = self._nearby(hash_short_shape, lasts, 0)
        prev_tokens = np.maximum(firsts - 1, 0)
        segment_shape = hash_short_shape(starts, ends)
        gap = hash_word(np.minimum(self.ends[prev_tokens], starts), starts)
        prev_word = self._nearby(hash_word, firsts, -1) * (gap | 1)
        num_digits = np.diff(self._digits.searchsorted([starts, ends]), axis=0)[0].clip(
            max=_MANY
        )
        symbol_start, symbol_end = self._signs.searchsorted([starts, ends])
        num_symbols = (symbol_end - symbol_start).clip(max=_MANY)
        first_symbol = np.append(self._classes[self._signs], 0)[symbol_start] * (
            num_symbols > 0
        )
        first_end = self.ends[firsts]
        templates = (
            (num_tokens,),
            (self._shape(starts, ends),),
            (segment_shape,),
            (num_digits, self._classes[starts]),
            (num_symbols, first_symbol, num_tokens, num_digits > 0),
            (self._rule_verdict(starts, ends),),
            (first_word, num_tokens > 1),
            (last_word, num_tokens > 1),
            (self._nearby(hash_word, firsts, 1) * (num_tokens > 2),),
            (
                hash_word(np.maximum(starts, first_end - _SUFFIX_LENGTH), first_end),
                last_shape,
            ),
            ((first_word == last_word) & (num_tokens > 1),),
            (prev_word, first_shape),
            (prev_word, segment_shape),
            (self._nearby(hash_word, firsts, -2), prev_word),
            (
                self._nearby(hash_short_shape, firsts, -1) * self._runs_on(prev_tokens),
                first_shape,
            ),
            (
                self._nearby(hash_short_shape, lasts, 1) * self._runs_on(lasts),
                last_shape,
            ),
        )
        return np.stack(
            [hash_combine(index, *parts) for index, parts in enumerate(templates)]
        )
