"""Byte-level BPE vocabulary: encodes words by exact merging and decodes token IDs back to text."""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Words of up to this many bytes use the vectorized merge, with one word per matrix row.
_MATRIX_WIDTH = 48
# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _build_byte_decoder() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    printable = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


class Vocabulary:
    """Tokens and merge rules from a `tokenizer.json`. Truncation and padding are ignored."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        id_to_bytes = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        )

        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs] + [-1], np.int32
        )
        self._no_merge = len(pairs)
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    def merge(self, words: pa.Array) -> Ragged:
        """Encode each word as token IDs by applying merges in rank order, leftmost pair first."""
        word_bytes = Ragged.from_binary(words)
        starts = word_bytes.offsets[:-1]
        counts = word_bytes.lengths
        ids = self._byte_ids[word_bytes.values]
        ranks = self._byte_ranks[
            word_bytes.values[:-1].astype(np.intp) << 8 | word_bytes.values[1:]
        ]
        long_word_indices = np.flatnonzero(counts > _MATRIX_WIDTH)
        for word_indices, merged_rows in self._merge_short(
            ids, ranks, starts, word_bytes.lengths
        ):
            ids[starts[word_indices, None] + np.arange(merged_rows.shape[1])] = (
                merged_rows
            )
            counts[word_indices] = merged_rows.shape[1]
        for word_index in long_word_indices:
            start, end = word_bytes.offsets[word_index : word_index + 2]
            merged = self._merge_long(
                ids[start:end].tolist(), ranks[start : end - 1].tolist()
            )
            ids[start : start + len(merged)], counts[word_index] = merged, len(merged)
        for token, token_id in self.specials.items():
            is_special = pc.equal(words, token.encode()).to_numpy(zero_copy_only=False)
            ids[starts[is_special]], counts[is_special] = token_id, 1
        return Ragged(ids[concat_ranges(starts, counts)], lengths_to_offsets(counts))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        token_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = Ragged.from_binary(self._spellings.take(token_ids))
        rows = (
            Ragged(tokens.values, tokens.offsets[ids.offsets]).to_binary().to_pylist()
        )
        return pa.array([row.decode(errors="replace") for row in rows], pa.string())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, self._no_merge, ranks).astype(np.int32)

    def _merge_short(self, byte_ids, byte_ranks, starts, lengths):
        """Yield indices and token IDs of fully merged words. Each pass drops one matrix column."""
        max_width = min(int(lengths.max(initial=1)), _MATRIX_WIDTH)
        word_indices = np.empty(0, np.intp)
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            positions = starts[new_indices, None] + np.arange(width)
            word_indices = np.concatenate([word_indices, new_indices])
            ids = np.vstack([ids, byte_ids[positions]])
            ranks = np.vstack([ranks, byte_ranks[positions[:, :-1]]])

            best_pos = ranks.argmin(axis=1)
            merged = self._merged[ranks[np.arange(len(word_indices)), best_pos]]
            active = merged >= 0
            yield word_indices[~active], ids[~active]

            keep_mask = active[:, None] & (np.arange(width) != best_pos[:, None] + 1)
            word_indices = word_indices[active]
            best_pos = best_pos[active]
            ids = ids[keep_mask].reshape(len(word_indices), width - 1)
            ranks = ranks[keep_mask[:, 1:]].reshape(len(word_indices), width - 2)
            ids[np.arange(len(word_indices)), best_pos] = merged[active]
            for pair_pos in (best_pos - 1, best_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[rows]
                ranks[rows, left] = self._ranks(ids[rows, left], ids[rows, left + 1])
        yield word_indices, ids

    def _merge_long(self, ids: list[int | None], ranks: list[int]) -> list[int]:
        """Apply BPE merges to one word using a min-heap, in O(n log n) time."""
        length = len(ids)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        ranks.append(self._no_merge)
        heap = [
            (rank, left) for left, rank in enumerate(ranks) if rank != self._no_merge
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right], ranks[right] = (
                int(self._merged[rank]),
                None,
                self._no_merge,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pair_pos in (prev_pos[left], left):
                ranks[pair_pos] = self._no_merge
                if pair_pos >= 0 and next_pos[pair_pos] < length:
                    pair_key = ids[pair_pos] << 32 | ids[next_pos[pair_pos]]
                    if pair_key in self._pairs:
                        ranks[pair_pos] = self._pairs.get_loc(pair_key)
                        heapq.heappush(heap, (ranks[pair_pos], pair_pos))
        return [token_id for token_id in ids if token_id is not None]
