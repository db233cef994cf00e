"""Text batches stored as flat arrays of bytes or code points, and substring hashing utilities."""

import sys
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.ragged import Ragged, lengths_to_offsets

SPACE = ord(" ")
KEY_BITS = 48

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


class Texts:
    """A batch of non-null texts stored contiguously."""

    def __init__(self, strings: pa.Array):
        self.strings = strings

    @classmethod
    def of(cls, strings: Iterable[str]) -> "Texts":
        """Create a batch from Python strings."""
        return cls(pa.array(list(strings), pa.string()))

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def utf8(self) -> Ragged:
        """The UTF-8 bytes of each text."""
        return Ragged.from_binary(self.strings)

    @cached_property
    def code_points(self) -> np.ndarray:
        """The Unicode code points of all texts as one flat array."""
        return np.frombuffer(
            str(self.utf8.values.data, "utf-8").encode("utf-32-le"), "<u4"
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in `code_points`, followed by the final end offset."""
        return lengths_to_offsets(pc.utf8_length(self.strings).to_numpy())

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each code point position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def matching(self, pattern: str) -> Iterable[tuple[int, str]]:
        """Return (row index, text) for each text containing a match for the RE2 pattern."""
        rows = pc.indices_nonzero(pc.match_substring_regex(self.strings, pattern))
        return zip(rows.to_pylist(), self.strings.take(rows).to_pylist())


def char_byte_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the final end offset."""
    return np.flatnonzero(np.append((utf8 & 0xC0) != 0x80, True))


class CharacterMap:
    """A lazy lookup table from characters to positive integers; `rule` runs once per character."""

    def __init__(self, rule: Callable[[str], int], dtype: type = np.uint8):
        self._rule = rule
        self._table = np.zeros(sys.maxunicode + 1, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._table.take(code_points)
        if values.all():
            return values
        for code_point in np.unique(code_points[values == 0]).tolist():
            self._table[code_point] = self._rule(chr(code_point))
        return self._table.take(code_points)


lower_case = CharacterMap(
    lambda character: ord(character.lower()[0]) or SPACE, np.uint32
)


def hash_combine(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise into an order-sensitive 64-bit hash."""
    state = np.zeros(1, np.uint64)
    for part in parts:
        state = (
            state + np.asarray(part).astype(np.uint64, copy=False) + 1
        ) * _HASH_BASE
        state ^= state >> 29
    return state * _HASH_BASE


class RollingHasher:
    """Hashes any array slice in constant time. The hash depends only on the slice's contents."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(values) + 1)
        )
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._rescale = pow(_INVERSE_HASH_BASE, len(values), 2**64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[-1 - starts]
        return hash_combine(shifted * self._rescale)


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """Return the rolling hash each word would have as a substring of a lowercased text."""
    batch = Texts.of(words)
    return RollingHasher(lower_case(batch.code_points))(
        batch.offsets[:-1], batch.offsets[1:]
    )


def tally(
    row_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of each hash per row, truncating hashes to their top `KEY_BITS` bits.

    Returns (row ids, truncated hashes, counts), sorted by row id and then hash.
    """
    keys = row_ids.astype(np.uint64) << KEY_BITS | hashes >> (64 - KEY_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    return (
        (keys >> KEY_BITS).astype(np.int64),
        (keys % 2**KEY_BITS).astype(np.int64),
        counts,
    )
