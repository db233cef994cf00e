"""Finite automata over UTF-8 bytes, stored as flat arrays for vectorized traversal."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8.
_NO_TRANSITION = 0xFF


class TransitionTable(NamedTuple):
    """Sparse transition table compressed by row displacement.

    A state is identified by the offset of its row. It has a transition on a byte if
    `labels[offset + byte] == byte`, and the next state's offset is `targets[offset + byte]`.
    """

    labels: np.ndarray
    targets: np.ndarray


def pack_states(
    states: Sequence[Mapping[int, int]],
) -> tuple[TransitionTable, np.ndarray]:
    """Pack per-state maps of byte to state index. Return the table and each state's offset."""
    offsets, offset, occupied_mask = [], -1, 0
    for transitions in states:
        label_mask = sum(1 << label for label in transitions)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & label_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= label_mask
        offsets.append(offset)

    offsets = np.array(offsets, np.int32)
    labels = np.array(
        [label for transitions in states for label in transitions], np.uint8
    )
    slots = np.repeat(offsets, [len(transitions) for transitions in states]) + labels
    table = TransitionTable(
        np.full(offset + 256, _NO_TRANSITION, np.uint8),
        np.zeros(offset + 256, np.int32),
    )
    table.labels[slots] = labels
    table.targets[slots] = offsets[
        [target for transitions in states for target in transitions.values()]
    ]
    return table, offsets
