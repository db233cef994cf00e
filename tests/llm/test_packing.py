"""Test sequence packing against exhaustive search and naive best fit, and with a round trip."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import packing, queries
from holdfast.llm.packing.patterns import PackingPattern, best_fit, reduce_instance
from holdfast.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

PIECE_SCHEMA = "doc_id long, piece int, length long"


def expand_patterns(patterns):
    return [
        sorted(Counter(dict(pattern.contents)).elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]


def min_sequence_count(lengths, capacity):
    best = [(0, capacity)]
    for mask in range(1, 2 ** len(lengths)):
        candidates = [
            (best[mask ^ 1 << i], size)
            for i, size in enumerate(lengths)
            if mask >> i & 1
        ]
        best.append(
            min(
                (count, fill + size) if fill + size <= capacity else (count + 1, size)
                for (count, fill), size in candidates
            )
        )
    return best[-1][0]


def expected_pieces(tokenizer, doc_id, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends = list(range(len(ids), 0, -capacity))[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


def assert_contiguous(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=9))
def test_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining_counts = reduce_instance(Counter(lengths), 30)
    sequences = expand_patterns(fixed_patterns)
    remaining = list(Counter(remaining_counts).elements())
    assert sorted(sum(sequences, remaining)) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in sequences)
    assert len(sequences) + min_sequence_count(remaining, 30) == min_sequence_count(
        lengths, 30
    )


def test_reduction_fixes_single_pair_and_triple_patterns():
    fixed_patterns, remaining_counts = reduce_instance(
        {99: 2, 70: 5, 30: 5, 45: 1, 28: 1, 26: 1}, 100
    )
    assert fixed_patterns == [
        PackingPattern(((99, 1),), 2),
        PackingPattern(((70, 1), (30, 1)), 5),
        PackingPattern(((45, 1), (28, 1), (26, 1)), 1),
    ]
    assert not remaining_counts
    assert reduce_instance({40: 3, 9: 20}, 100) == ([], {9: 20, 40: 3})


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_histogram_best_fit_matches_naive_best_fit(counts):
    fills = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fill = max((fill for fill in fills if fill + length <= 20), default=0)
        if fill:
            fills.remove(fill)
        fills.append(fill + length)
    sequences = expand_patterns(best_fit(counts, 20))
    assert sorted(map(sum, sequences)) == sorted(fills)
    assert Counter(sum(sequences, [])) == counts


def test_pattern_count_is_bounded_for_trillions_of_pieces():
    counts = dict(
        enumerate(np.random.default_rng(1).integers(1, 10**10, 1024).tolist(), 1)
    )
    fixed_patterns, remaining_counts = reduce_instance(counts, 1024)
    assert len(fixed_patterns + best_fit(remaining_counts, 1024)) <= 4 * 1024


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, codec, tokenizer, rows
):
    pieces_df = packing.split_documents(documents(spark, rows), codec, capacity=500)
    packed_df = packing.pack(pieces_df, capacity=500)
    packed_rows = packed_df.collect()
    assert_contiguous(packed_rows, 500)
    sequences = {
        row.sequence_id: row.packed_ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    expected = [
        piece for row in rows for piece in expected_pieces(tokenizer, *row, 500)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_splits_only_documents_exceeding_capacity(spark, codec):
    docs = documents(
        spark, [(word_count, " a" * word_count) for word_count in (3, 4, 7)]
    )
    pieces = collect_sorted_tuples(
        packing.split_documents(docs, codec, capacity=4), "doc_id", "piece", "length"
    )
    assert pieces == [(3, 0, 4), (4, 0, 1), (4, 1, 4), (7, 0, 4), (7, 1, 4)]


def test_placement_of_equal_length_pieces_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 3 if doc_id % 3 else 1 + doc_id % 10) for doc_id in range(600)]
    pieces_df = create_local_frame(spark, rows, PIECE_SCHEMA)
    shuffled_df = with_conflicting_columns(
        pieces_df.withColumnRenamed("length", "size").repartition(5)
    )
    packed_df = packing.pack(
        shuffled_df.withColumn("length", shuffled_df["size"]), capacity=10
    )
    assert_contiguous(packed_df.collect(), 10)
    assert set(packed_df.columns) > set(shuffled_df.columns)
    columns = ("doc_id", "sequence_id", "offset")
    assert collect_sorted_tuples(packed_df, *columns) == collect_sorted_tuples(
        packing.pack(pieces_df, capacity=10), *columns
    )


def test_rejects_invalid_piece_lengths(spark):
    pieces_df = create_local_frame(
        spark, [(1, 0, None), (2, 0, 11), (3, 0, 0), (4, 0, 5)], PIECE_SCHEMA
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(pieces_df, capacity=10)


def test_query_sequence_count_is_near_optimal(spark, larger_folder, tokenizer):
    packed_rows = queries.packed_sequences(spark, larger_folder).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc in read_rows(larger_folder, "documents")
        for piece in expected_pieces(tokenizer, doc["doc_id"], doc["text"], 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 1024)
    assert assert_contiguous(packed_rows, 1024) <= 1.01 * lower_bound
