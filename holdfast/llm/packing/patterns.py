"""Bin packing over a length histogram, at a cost independent of the number of chunks."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout, as (length, chunk count) pairs, and the number of sequences using it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def _find_dominant_set(
    free_space: int, histogram: np.ndarray
) -> tuple[int, ...] | None:
    """Return a dominant set of at most two lengths that fits in `free_space`, or None.

    Set A dominates set B if B's chunks can be grouped so that each group is no longer than a
    distinct chunk of A. Swapping B for A then never increases the number of sequences.
    """
    candidates = np.flatnonzero(histogram[: free_space + 1])
    if not len(candidates):
        return ()
    longest = int(candidates[-1])
    shortest = np.repeat(candidates[:3], np.minimum(histogram[candidates[:3]], 3))
    max_chunks = (shortest.cumsum() <= free_space).sum()
    if max_chunks == 1 or longest == free_space:
        return (longest,)
    if max_chunks > 2:
        return None

    limits = np.minimum(
        free_space - candidates, candidates - (histogram[candidates] == 1)
    )
    paired_lengths = np.append(0, candidates)[
        np.searchsorted(candidates, limits, "right")
    ]
    if (candidates + paired_lengths).max() == longest:
        return (longest,)
    return (
        (longest, int(paired_lengths[-1]))
        if paired_lengths[-1] == paired_lengths.max()
        else None
    )


def reduce_instance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Apply the reduction procedure of Martello and Toth (1990).

    Returns patterns that belong to some optimal packing, and the remaining counts by length.
    Removing chunks only removes alternatives, so a dominant set is fixed as many times as the
    counts allow. Each pattern exhausts a length, which may make further sets dominant.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    patterns, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while histogram[length]:
                remaining = histogram.copy()
                remaining[length] -= 1
                dominant_set = _find_dominant_set(capacity - length, remaining)
                if dominant_set is None:
                    break
                contents = Counter((length, *dominant_set))
                num_sequences = min(
                    int(histogram[size]) // count for size, count in contents.items()
                )
                histogram[list(contents)] -= [
                    num_sequences * count for count in contents.values()
                ]
                patterns.append(PackingPattern(tuple(contents.items()), num_sequences))
                changed = True
    return patterns, {
        length: int(histogram[length]) for length in np.flatnonzero(histogram).tolist()
    }


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing: put each chunk, longest first, in the fullest sequence it fits.

    That sequence remains the best fit until the length no longer fits, so identical sequences are
    filled in bulk. Each length adds at most two patterns.
    """
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=lambda entry: entry[0])
            is_new = index == len(bins)
            free_space, pattern = (
                (capacity, PackingPattern((), remaining)) if is_new else bins.pop(index)
            )
            num_chunks = min(free_space // length, remaining)
            num_sequences = min(pattern.sequences, remaining // num_chunks)
            extended = PackingPattern(
                (*pattern.contents, (length, num_chunks)), num_sequences
            )
            insort(bins, (free_space - num_chunks * length, extended))
            if not is_new and num_sequences < pattern.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(
                            pattern.contents, pattern.sequences - num_sequences
                        ),
                    ),
                )
            remaining -= num_chunks * num_sequences
    return [pattern for _, pattern in bins]
