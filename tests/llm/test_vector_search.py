"""Test top-k vector search against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries, vector_search
from holdfast.llm.vector_search import Block, init_top_k_distances
from holdfast.operators.frames import create_local_frame
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples


def naive_search(vectors, query_vectors, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def build_block(vectors, row_indices=slice(None)):
    block_table = pa.table(
        {
            "vec_id": np.arange(len(vectors))[row_indices],
            "vector": vectors[row_indices].tolist(),
        }
    )
    return Block.load(**vector_search.build_index_block(block_table))


@settings(deadline=None, max_examples=150)
@given(
    rows=st.integers(1, 150),
    dimensions=st.integers(1, 5),
    reach=st.sampled_from([1, 3, 1000, 10**9]),
    k=st.integers(1, 12),
)
def test_block_search_matches_brute_force(rows, dimensions, reach, k):
    vectors = np.random.default_rng(rows).integers(
        -reach, reach + 1, (rows, dimensions)
    )
    query_ids = np.arange(0, rows, 17)
    top_k_distances = init_top_k_distances(len(query_ids), k)
    query_indices, vec_ids, scores, _ = build_block(vectors).nearest(
        query_ids, vectors[query_ids], top_k_distances
    )
    vector_rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, *rest)
        for query_id, _, *rest in naive_search(vector_rows, vector_rows[::17], k)
    ]
    assert list(zip(query_ids[query_indices], vec_ids, scores)) == expected


@settings(deadline=None, max_examples=100)
@given(
    size=st.integers(1, 40),
    reach=st.sampled_from([0, 1, 1000, 10**9]),
    k=st.integers(1, 12),
)
def test_cross_block_pruning_preserves_top_k(size, reach, k):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-reach, reach + 1, (90, 3))
    shuffled_ids = rng.permutation(90)
    query_ids = np.arange(6)
    top_k_distances = init_top_k_distances(6, k)
    candidates = set()
    for start in range(0, len(shuffled_ids), size):
        block = build_block(vectors, shuffled_ids[start : start + size])
        candidates.update(
            zip(*block.nearest(query_ids, vectors[query_ids], top_k_distances)[:3])
        )
    vector_rows = list(enumerate(vectors.tolist()))
    assert {
        (query_id, *rest)
        for query_id, _, *rest in naive_search(vector_rows, vector_rows[:6], k)
    } <= candidates


def test_later_blocks_emit_few_candidates():
    vectors = np.random.default_rng(3).normal(0, 32, (10_000, 16)).astype(np.int64)
    query_ids = np.arange(20)
    top_k_distances = init_top_k_distances(20, 5)
    blocks = [
        build_block(vectors, slice(start, start + 200))
        for start in range(0, 10_000, 200)
    ]
    candidate_counts = [
        len(block.nearest(query_ids, vectors[query_ids], top_k_distances)[0])
        for block in blocks
    ]
    assert sum(candidate_counts) < 0.15 * candidate_counts[0] * len(blocks)


def test_search_reads_few_exact_vectors():
    vectors = np.random.default_rng(1).normal(0, 32, (4000, 64)).astype(np.int64)
    *_, read_count = build_block(vectors).nearest(
        np.arange(20), vectors[:20], init_top_k_distances(20, 5)
    )
    assert read_count < 0.02 * 20 * len(vectors)


@pytest.mark.parametrize(
    "low, high, width",
    [
        (0, 0, 1),
        (-128, 127, 1),
        (-129, 0, 2),
        (5, 128, 2),
        (0, 2**15, 4),
        (-(2**63), 2**63 - 1, 8),
    ],
)
def test_exact_vectors_use_smallest_lossless_dtype(low, high, width):
    stored_vectors = build_block(np.array([[low, high], [high, low]])).vectors
    assert (stored_vectors.itemsize, stored_vectors.tolist()) == (
        width,
        [[low, high], [high, low]],
    )


def test_score_overflow_raises():
    vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        build_block(vectors).nearest(np.arange(2), vectors, init_top_k_distances(2, 1))


def test_search_handles_edge_case_rows_and_ties_across_blocks(spark):
    embeddings = (np.random.default_rng(2).integers(-3, 3, (150, 4)) / 3).tolist()
    valid_rows = [
        *enumerate(embeddings),
        (7, embeddings[7]),
        (200, []),
        (201, [0.9]),
        (202, [1.0] * 6),
    ]
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_frame(
            spark, valid_rows + invalid_rows, "vec_id long, embedding array<double>"
        )
    )
    vectors_df = embeddings_df.withColumn("vector", vector_search.quantise("embedding"))
    index = vector_search.build_index(vectors_df, block_values=120)
    quantised_rows = [
        (vec_id, [math.floor(256 * x) for x in values]) for vec_id, values in valid_rows
    ]
    result_df = vector_search.search(index, vectors_df, k=3, block_values=300)
    assert collect_sorted_tuples(result_df) == naive_search(
        quantised_rows, quantised_rows, 3
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_candidates(spark, count):
    rows = [(vec_id, [vec_id, 1]) for vec_id in range(count)]
    vectors_df = create_local_frame(spark, rows, "vec_id long, vector array<long>")
    result_df = vector_search.search(
        vector_search.build_index(vectors_df), vectors_df, k=5
    )
    assert collect_sorted_tuples(result_df) == naive_search(rows, rows, 5)


def test_query_searches_all_embeddings(spark, sample_folder):
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_rows(sample_folder, "embeddings")
    ]
    query_vectors = [row for row in vectors if row[0] % 50 == 0]
    assert collect_sorted_tuples(
        queries.nearest_embeddings(spark, sample_folder)
    ) == naive_search(vectors, query_vectors, 5)
