"""A minimal acyclic transducer that maps words to token IDs (Mihov and Maurel, 2001).

Each transition consumes a byte and emits token IDs. IDs are emitted as soon as all words using a
transition share them. Equivalent states are then merged, so words share suffixes as well as
prefixes. The transducer is stored as an Arrow table of transitions and read zero-copy.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.automata import pack_states
from holdfast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# This byte never occurs in valid UTF-8. Its transitions emit a word's remaining token IDs.
_END_OF_WORD = b"\xfe"

Transition = tuple[int, tuple[int, ...], int]


def build_minimal_states(
    lexicon: Mapping[bytes, Sequence[int]],
) -> list[tuple[Transition, ...]]:
    """Build states as tuples of (byte, output IDs, next state). The start state comes last."""
    registry: dict[tuple[Transition, ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        transitions = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            child_entries = list(group)
            prefix = commonprefix([ids for _, ids in child_entries])
            target = (
                0
                if label in _END_OF_WORD
                else build_state(child_entries, depth + 1, len(prefix))
            )
            transitions.append((label, prefix[num_emitted:], target))
        return registry.setdefault(tuple(transitions), len(registry))

    build_state(
        sorted((word + _END_OF_WORD, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    return list(registry)


def compile_lexicon(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon into a transducer, serialized in the Arrow IPC file format."""
    states = build_minimal_states(lexicon)
    table, offsets = pack_states(
        [{label: target for label, _, target in transitions} for transitions in states]
    )
    outputs = [()] * len(table.labels)
    for offset, transitions in zip(offsets.tolist(), states):
        for label, ids, _ in transitions:
            outputs[offset + label] = ids
    transitions = pa.record_batch(
        [table.labels, table.targets, pa.array(outputs, pa.list_(pa.int32()))],
        names=["label", "target", "ids"],
        metadata={"start": str(offsets[-1])},
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, transitions.schema) as writer:
        writer.write_batch(transitions)
    return sink.getvalue().to_pybytes()


class Transducer:
    """A memory-mapped transducer file, shared by all workers on the same host."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._start = int(batch.schema.metadata[b"start"])
        self._labels = batch["label"].to_numpy()
        self._targets = batch["target"].to_numpy()
        self._outputs = Ragged(
            batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the words found in the lexicon, and the token IDs of those words."""
        word_bytes = Ragged.from_binary(
            pc.binary_join_element_wise(words, _END_OF_WORD, b"")
        )
        matched_slots = np.full(len(word_bytes.values), -1, np.int32)
        positions = word_bytes.offsets[:-1]
        states = np.full(len(words), self._start, np.int32)
        while len(positions):
            labels = word_bytes.values[positions]
            slots = states + labels
            has_transition = self._labels[slots] == labels
            matched_slots[positions[has_transition]] = slots[has_transition]
            active = has_transition & (labels != _END_OF_WORD[0])
            positions = positions[active] + 1
            states = self._targets[slots[active]]

        found = matched_slots[word_bytes.offsets[1:] - 1] >= 0
        lengths = word_bytes.lengths[found]
        outputs = self._outputs.take(
            matched_slots[concat_ranges(word_bytes.offsets[:-1][found], lengths)]
        )
        return found, Ragged(
            outputs.values, outputs.offsets[lengths_to_offsets(lengths)]
        )
