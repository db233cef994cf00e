"""Test SpotSigs signatures against word tuples, and matching against all-pairs comparison."""

import random
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries, spotsigs
from holdfast.llm.spotsigs import SpotSigsConfig
from holdfast.llm.texts import Texts
from holdfast.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    naive_component_ids,
)
from tests.support import collect_sorted_tuples

WORDS = ["the", "The", "of", "der", "cat", "Dog,", "été", "42", "-", "\n"]


def naive_signatures(text, config=SpotSigsConfig()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_words = [word for word in words if word not in config.anchors]
    runs = [list(run) for _, run in groupby(words, config.anchors.__contains__)]
    gaps = [len(run) * (word not in config.anchors) for run in runs for word in run]
    chains, content_index = [], 0
    for word in words:
        content_index += word not in config.anchors
        next_words = content_words[
            content_index : content_index + config.distance * config.chain_length
        ]
        chain = (word, *next_words[config.distance - 1 :: config.distance])
        chains.append((word in config.anchors and bool(next_words), chain))
    anchored_chains = {chain for is_anchored, chain in chains if is_anchored}
    gap_chains = {
        chain for gap, (_, chain) in zip(gaps, chains) if gap > config.longest_gap
    }
    return (
        anchored_chains | gap_chains
        if anchored_chains
        else {chain for _, chain in chains}
    )


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@settings(deadline=None, max_examples=200)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=1
    ),
    spots=st.builds(
        SpotSigsConfig,
        distance=st.integers(1, 2),
        chain_length=st.integers(1, 3),
        longest_gap=st.integers(0, 12),
    ),
)
def test_hashed_signature_overlaps_match_reference(strings, spots):
    actual = [
        set(row)
        for row in spots.signatures_of(Texts.of(strings)).to_lists().to_pylist()
    ]
    expected = [naive_signatures(text, spots) for text in strings]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (actual, expected)
    ]
    assert overlaps[0] == overlaps[1]


def test_navigation_boilerplate_does_not_change_signatures():
    article = "The mayor opened a new bridge over the old canal on Monday morning."
    page = f"Home News Sport Weather {article} Contact Imprint Login"
    article_signatures, page_signatures = (
        SpotSigsConfig().signatures_of(Texts.of([article, page])).to_lists().to_pylist()
    )
    assert article_signatures == page_signatures and len(article_signatures) == 4


def signature_similarity(*strings):
    return jaccard(
        *map(
            set,
            SpotSigsConfig().signatures_of(Texts.of(strings)).to_lists().to_pylist(),
        )
    )


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{number}" for number in range(count))


@pytest.mark.parametrize(
    "page", ["{}\nJoin the mailing list", "Join the mailing list\n{}"]
)
def test_unrelated_lists_with_shared_boilerplate_have_low_similarity(page):
    assert (
        signature_similarity(
            page.format(make_numbered_words("bolt", 60)),
            page.format(make_numbered_words("herb", 60)),
        )
        < 0.05
    )


def test_partial_list_contributes_to_similarity_when_mixed_with_prose():
    edited_text = f"{make_numbered_words('bolt', 50)} The mayor opened a new bridge over the old canal."
    assert signature_similarity(
        make_numbered_words("bolt", 100), edited_text
    ) == pytest.approx(0.45, abs=0.05)


def test_jaccard_is_pruned_only_when_set_sizes_cannot_meet_threshold(spark):
    rows = [
        (0, [], []),
        (1, [1], []),
        (2, [1, 2, 3, 4], [1, 2, 3, 4, 5]),
        (3, [1, 2], [2, 3]),
    ]
    pairs_df = create_local_frame(
        spark, rows, "pair int, one array<long>, other array<long>"
    )
    similarities_df = pairs_df.select(
        "pair",
        spotsigs.jaccard_similarity("one", "other").alias("exact"),
        spotsigs.jaccard_similarity("one", "other", 0.8).alias("pruned"),
        spotsigs.is_match("one", "other", 0.8).alias("matches"),
    )
    assert collect_sorted_tuples(similarities_df) == [
        (0, 1.0, 1.0, True),
        (1, 0.0, None, False),
        (2, 0.8, 0.8, True),
        (3, 1 / 3, 1 / 3, False),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_near_duplicates_match_brute_force(spark, threshold):
    rng = random.Random(7)
    signature_sets = [set(rng.sample(range(40), rng.randint(1, 16))) for _ in range(40)]
    for _ in range(160):
        signature_sets.append(
            rng.choice(signature_sets) ^ set(rng.sample(range(40), rng.randint(0, 4)))
        )
    signatures_df = create_local_frame(
        spark,
        enumerate(map(sorted, signature_sets)),
        "doc_id long, signatures array<long>",
    )
    component_ids = naive_component_ids(
        range(len(signature_sets)),
        lambda i, j: jaccard(signature_sets[i], signature_sets[j]) >= threshold,
    )
    assert 5 < len(set(component_ids)) < 150
    assert collect_sorted_tuples(
        spotsigs.near_duplicates(signatures_df, threshold)
    ) == list(enumerate(component_ids))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    groups_df = spotsigs.near_duplicates(spotsigs.fingerprint(documents(spark, rows)))
    expected = [(doc_id, 901 if doc_id in (902, 903) else doc_id) for doc_id, _ in rows]
    assert sort_rows(groups_df.collect()) == sort_rows(expected)


def test_query_matches_reference_groups_on_sample(spark, sample_folder):
    docs = read_rows(sample_folder, "documents")
    ids = [doc["doc_id"] for doc in docs]
    signature_sets = [naive_signatures(doc["text"]) for doc in docs]
    component_ids = naive_component_ids(
        ids, lambda i, j: jaccard(signature_sets[i], signature_sets[j]) >= 0.8
    )
    assert len(set(component_ids)) < len({doc["text"] for doc in docs})
    assert collect_sorted_tuples(
        queries.spot_signature_classes(spark, sample_folder)
    ) == sorted(zip(ids, component_ids))
