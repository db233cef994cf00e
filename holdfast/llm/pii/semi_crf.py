"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over a lattice of segments.

A labelling is a set of non-overlapping typed segments. Its score is the sum of the segments'
feature weights plus a transition weight for each adjacent pair; other tokens score zero.
Transition weights are never positive, so segments that score zero or less can be pruned.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd

from holdfast.llm.pii.lattice import Cues, Lattice

STEPS = 50
LEARNING_RATE = 1.0
WEIGHT_DECAY = 0.1
# Per-entity decoding penalty, since entities are far rarer in a corpus than in the training data.
ENTITY_COST = 1.5

_SEGMENT_BATCH_SIZE = 2**15
_MAX_SCORE = 25.0


def viterbi_decode(
    starts: np.ndarray,
    ends: np.ndarray,
    kinds: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> list[int]:
    """Run Viterbi over typed segments and return the segment indices of the best labelling."""
    backpointers = {}
    best_closed = (0.0, -1)
    paths_by_end: dict[int, list[tuple[float, int]]] = defaultdict(list)
    for segment in np.argsort(starts, kind="stable").tolist():
        for end in [end for end in paths_by_end if end < starts[segment]]:
            best_closed = max(best_closed, *paths_by_end.pop(end))
        adjacent_paths = [
            (
                path_score + transitions[kinds[prev_segment], kinds[segment]],
                prev_segment,
            )
            for path_score, prev_segment in paths_by_end.get(starts[segment], ())
        ]
        path_score, backpointers[segment] = max([best_closed, *adjacent_paths])
        paths_by_end[ends[segment]].append((path_score + scores[segment], segment))

    _, segment = max(
        [best_closed, *(path for paths in paths_by_end.values() for path in paths)]
    )
    best_path = []
    while segment >= 0:
        best_path.append(segment)
        segment = backpointers[segment]
    return best_path[::-1]


def forward_backward(
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on a batch of short texts. Positions are token offsets within each text.

    Returns the marginal probability of each segment (row) and kind (column), and the expected
    transition counts.
    """
    num_kinds = len(transitions)
    max_length = int(ends.max())
    # This per-token scaling factor cancels out. It keeps sums over all labellings in float range.
    scale = (num_kinds + 2) ** -0.5
    potentials = (
        np.exp(np.minimum(scores, _MAX_SCORE)) * (scale ** (ends - starts))[:, None]
    )
    # The last state means that the previous token is outside any entity.
    exp_transitions = np.vstack([np.exp(transitions), np.ones(num_kinds)])
    segments_by_start = [
        np.flatnonzero(starts == position) for position in range(max_length)
    ]

    forward = np.zeros((max_length + 1, text_ids.max() + 1, num_kinds + 1))
    forward[0, :, num_kinds] = 1
    for position, segments in enumerate(segments_by_start):
        forward[position + 1, :, num_kinds] = scale * forward[position].sum(axis=1)
        incoming = (
            forward[position, text_ids[segments]]
            @ exp_transitions
            * potentials[segments]
        )
        forward[ends[segments], text_ids[segments], :num_kinds] += incoming

    backward = np.ones_like(forward)
    outgoing = np.empty_like(potentials)
    for position, segments in reversed(list(enumerate(segments_by_start))):
        outgoing[segments] = (
            potentials[segments]
            * backward[ends[segments], text_ids[segments], :num_kinds]
        )
        backward[position] = scale * backward[position + 1, :, num_kinds:]
        np.add.at(
            backward[position],
            text_ids[segments],
            outgoing[segments] @ exp_transitions.T,
        )

    norm_forward = forward[starts, text_ids] / backward[0, text_ids, num_kinds:]
    return (
        norm_forward @ exp_transitions * outgoing,
        norm_forward[:, :num_kinds].T @ outgoing * exp_transitions[:num_kinds],
    )


@dataclass(frozen=True)
class SemiCrf:
    """A trained model: feature vocabulary, per-kind feature weights and transition weights.

    The last row of `weights` is all zeros, for unknown features. `cues` comes from the training
    lattice.
    """

    kinds: tuple[str, ...]
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    cues: Cues

    def decode(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segments, kinds and scores of the best labelling of all texts in the lattice."""
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for batch_start in range(0, len(lattice.firsts), _SEGMENT_BATCH_SIZE):
            hashes = lattice.features(
                slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
            )
            scores = sum(
                self.weights.take(self.features.get_indexer(row), axis=0)
                for row in hashes
            )
            rows, kinds = np.nonzero(scores > ENTITY_COST)
            candidates.append(
                (batch_start + rows, kinds, scores[rows, kinds] - ENTITY_COST)
            )
        segments, kinds, scores = map(np.concatenate, zip(*candidates))

        firsts = lattice.firsts[segments]
        lasts = lattice.lasts[segments]
        text_padding = lattice.owners[firsts]
        best_path = viterbi_decode(
            firsts + text_padding,
            lasts + 1 + text_padding,
            kinds,
            scores,
            self.transitions,
        )
        return segments[best_path], kinds[best_path], scores[best_path]


def train(
    lattice: Lattice, targets: np.ndarray, kinds: tuple[str, ...], steps: int = STEPS
) -> SemiCrf:
    """Maximise the likelihood of `targets`, a binary segment-by-kind matrix, using RMSProp.

    Features that occur only once are dropped so that the model does not learn to rely on them.
    """
    hashes = lattice.features()
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    features = pd.Index(unique_hashes[counts > 1])
    weights = np.zeros((len(features) + 1, len(kinds)))
    transitions = np.zeros((len(kinds),) * 2)
    if not targets.any():
        return SemiCrf(kinds, features, weights, transitions, lattice.cues)

    feature_ids = features.get_indexer(hashes.ravel()).reshape(hashes.shape) % len(
        weights
    )
    text_ids = lattice.owners[lattice.firsts]
    starts = lattice.firsts - lattice.token_offsets[text_ids]
    ends = lattice.lasts + 1 - lattice.token_offsets[text_ids]
    start_counts, end_counts = np.zeros(
        (2, ends.max() + 1, text_ids.max() + 1, len(kinds)), np.float32
    )
    np.add.at(start_counts, (starts, text_ids), targets)
    np.add.at(end_counts, (ends, text_ids), targets)
    observed_transitions = end_counts.reshape(-1, len(kinds)).T @ start_counts.reshape(
        -1, len(kinds)
    )

    squared_grad_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for learning_rate in np.linspace(LEARNING_RATE, 0, steps, endpoint=False):
        scores = sum(weights.take(row, axis=0) for row in feature_ids)
        marginals, expected_transitions = forward_backward(
            text_ids, starts, ends, scores, transitions
        )
        weight_grads = [
            np.bincount(
                feature_ids.ravel(), np.tile(residuals, len(feature_ids)), len(weights)
            )
            for residuals in (targets - marginals).T
        ]
        grads = (
            np.column_stack(weight_grads),
            observed_transitions - expected_transitions,
        )
        for params, grad, squared_grad_sum in zip(
            (weights, transitions), grads, squared_grad_sums
        ):
            grad -= WEIGHT_DECAY * params
            squared_grad_sum *= 0.9
            squared_grad_sum += grad**2
            params += learning_rate * grad / np.sqrt(squared_grad_sum + 1)
        weights[-1] = 0
        np.minimum(transitions, 0, out=transitions)
    return SemiCrf(
        kinds, features, weights.astype(np.float32), transitions, lattice.cues
    )
