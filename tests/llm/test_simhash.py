"""Test SimHash grouping against bit-by-bit reference fingerprints and all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdfast import joins
from holdfast.llm import queries, simhash
from holdfast.llm.ragged import Ragged, lengths_to_offsets
from holdfast.llm.simhash import bk_trees
from holdfast.llm.texts import Texts
from holdfast.operators.frames import create_local_frame
from holdfast.session import SHUFFLE_PARTITIONS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    naive_component_ids,
)
from tests.support import collect_sorted_tuples


def naive_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def naive_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [naive_fingerprint(text) for _, text in rows]
    component_ids = naive_component_ids(
        ids, lambda i, j: distance(fingerprints[i], fingerprints[j]) <= 4
    )
    return sort_rows(zip(ids, fingerprints, component_ids))


def make_clustered_fingerprints(rng, count):
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones."""
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values = list({*values, rng.choice(values) ^ flip_mask})
    return [value - 2**63 for value in values]


def make_near_duplicate_chain(count):
    """Yield texts that change by one word at a time, so the first and last are dissimilar."""
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    for step in range(count):
        words[rng.randrange(len(words))] = f"new{step}"
        yield " ".join(words)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aAÉb \t\n\v\f\r\x1c\xa0", max_size=30), min_size=1, max_size=4)
)
def test_fingerprints_match_reference(strings):
    actual = simhash.fingerprints_of(Texts.of(strings)).to_pylist()
    assert [value % 2**64 for value in actual] == list(map(naive_fingerprint, strings))


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bk_trees, "_STEP", 500)
    rng = random.Random(5)
    trees = [
        make_clustered_fingerprints(rng, 120),
        [7],
        [0, -1, 1, -2],
        make_clustered_fingerprints(rng, 40),
    ]
    values = sum(trees, [])
    nodes = Ragged(np.array(values), lengths_to_offsets([len(tree) for tree in trees]))
    batches = bk_trees.BkForest(nodes, bk_trees.build_trees(nodes)).search(
        nodes, radius
    )
    actual = [
        (values[left], values[right])
        for batch in batches
        for left, right in zip(*batch)
    ]
    pairs = [(left, right) for tree in trees for left in tree for right in tree]
    assert sorted(actual) == sorted(pair for pair in pairs if distance(*pair) <= radius)


@pytest.mark.parametrize(
    "fingerprints, bucketings", [(10**4, 5), (10**8, 15), (10**11, 70)]
)
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(
    fingerprints, bucketings
):
    bucket_masks = np.array(simhash.build_bucket_masks(fingerprints, 4)).view(np.uint64)
    assert len(bucket_masks) == bucketings
    flip_masks = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(24)], 4)], np.uint64
    )
    for shift in (0, 40):
        assert ((flip_masks[:, None] << shift & bucket_masks) == 0).any(axis=1).all()


@pytest.fixture(params=[True, False], ids=["broadcast", "merge"])
def either_join(request, monkeypatch):
    for module in (simhash, joins):
        monkeypatch.setattr(module, "fits_broadcast", lambda *_: request.param)


def test_shard_pairs_of_one_bucket_are_spread_across_partitions(spark, either_join):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(SHUFFLE_PARTITIONS, "16")
    shards_df = session.range(30, numPartitions=1).selectExpr(
        "7L AS bucket", "30L AS shards", "id AS shard", "array(id) AS nodes"
    )
    shard_pairs = (
        simhash.build_shard_pairs(shards_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    compared_pairs = sorted((*pair.probes, *pair.nodes) for pair in shard_pairs)
    assert compared_pairs == list(combinations(range(30), 2))
    assert np.bincount([pair.task for pair in shard_pairs]).max() < len(shard_pairs) / 8


def test_sharding_oversized_buckets_preserves_connected_components(spark, either_join):
    values = make_clustered_fingerprints(random.Random(6), 400)
    fingerprints_df = create_local_frame(spark, zip(values), "fingerprint long")
    shard_sizes = [
        len(tree.nodes)
        for tree in simhash.build_shard_trees(
            fingerprints_df, 4, shard_size=4
        ).collect()
    ]
    assert max(shard_sizes) <= 16
    edges = {
        frozenset(edge)
        for edge in simhash.find_near_duplicate_edges(
            fingerprints_df, shard_size=4
        ).collect()
    }
    assert naive_component_ids(
        values, lambda i, j: {values[i], values[j]} in edges
    ) == naive_component_ids(values, lambda i, j: distance(values[i], values[j]) <= 4)


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(make_near_duplicate_chain(60))]
    actual = simhash.near_duplicates(documents(spark, rows)).collect()
    expected = naive_groups(rows)
    assert (
        sort_rows(
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        )
        == expected
    )
    fingerprints = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        distance(value, fingerprints[component_id]) > 4
        for _, value, component_id in expected
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    extra_rows = [
        (None, EDGE_CASE_ROWS[4][1]),
        (905, "another text under a repeated id"),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *extra_rows, (2, "A  b C"), (1, "a b\nc")]
    )
    deduplicated_df = simhash.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        1,
        901,
        904,
        905,
        905,
        906,
        907,
        908,
    ]


def test_query_matches_reference_groups_on_sample(spark, sample_folder):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_folder, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in naive_groups(rows)
    ]
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, sample_folder)
    ) == sorted(expected)
