"""Test the quality classifier against the reference formula and on held-out documents."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import quality, queries
from holdfast.llm.quality.discriminant import Discriminant, Shrinkage, moments_of
from holdfast.llm.quality.statistics import measure, compute_feature_matrix
from holdfast.llm.texts import Texts
from holdfast.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic test data: ordinary sentences and spam.
HIGH_QUALITY_TEXTS = [
    f"The river was {'very ' * (n % 2)}calm, and {n} boats lay in the harbour."
    for n in range(12)
]
LOW_QUALITY_TEXTS = [f"BUY!! {'$$$ ' * (5 + n)}NOW!! NOW!!" for n in range(12)]


def test_statistics_match_hand_computed_values():
    actual = measure(Texts.of(["other", "The the cat.\n42 |\n42 |"]))
    expected = {
        "words": 7,
        "word_length": 16 / 7,
        "words_per_line": 7 / 3,
        "letters": 9 / 22,
        "capitals": 1 / 9,
        "digits": 4 / 22,
        "punctuation": 1 / 22,
        "symbols": 2 / 22,
        "letterless_words": 4 / 7,
        "short_words": 6 / 7,
        "common_words": 2 / 7,
        "commonest_word": 1 / 7,
        "repeated_words": 3 / 7,
        "stuttered_words": 1 / 7,
        "repeated_triples": 0,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.text("aA1.| \né", max_size=20) | st.text(max_size=20), min_size=1, max_size=4
    )
)
def test_statistics_are_finite_and_batch_independent(strings):
    batch_features = compute_feature_matrix(Texts.of(strings))
    assert np.isfinite(batch_features).all()
    assert np.allclose(
        batch_features,
        [compute_feature_matrix(Texts.of([text]))[0] for text in strings],
    )


def test_scores_match_gaussian_densities_with_shrinkage():
    rng = np.random.default_rng(1)
    class_samples = [
        rng.normal(size=(40, 3)) @ rng.normal(size=(3, 3)),
        rng.normal(1, 0.5, (60, 3)),
    ]
    points = rng.normal(size=(20, 3))
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.4 * class_covs[0] + 0.6 * class_covs[1]
    diagonal_cov = np.diag(np.vstack(class_samples).var(axis=0))

    def log_density(label):
        covariance = (
            0.9 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + 0.1 * diagonal_cov
        )
        deviations = points - class_samples[label].mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        return -(squared_distances + np.linalg.slogdet(covariance)[1]) / 2

    log_odds = log_density(1) - log_density(0) + np.log(61 / 41)
    model = Discriminant.from_moments(
        np.array([*map(moments_of, class_samples)]), Shrinkage(0.3, 0.1)
    )
    assert model.scores(points) == pytest.approx(
        0.5 + log_odds / 2 / np.sqrt(log_odds**2 + 4)
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(
        spark, [*enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), *EDGE_CASE_ROWS]
    )
    valid_labels = [
        (doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS)))
        for doc_id in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    ]
    edge_case_labels = [
        *valid_labels[:3],
        (None, 1),
        (901, None),
        (902, 7),
        (907, 0),
        (907, 1),
        (555, 1),
    ]
    stats_df = quality.with_statistics(docs_df)
    model = quality.fit(
        stats_df,
        with_conflicting_columns(
            create_local_frame(spark, valid_labels + edge_case_labels, LABEL_SCHEMA)
        ),
    )
    moments = np.array(
        [
            moments_of(compute_feature_matrix(Texts.of(texts)))
            for texts in (LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS)
        ]
    )
    reference_model = Discriminant.from_moments(moments, model.shrinkage)

    scored_rows = (
        quality.classify(stats_df, model).select("text", "score", "predicted").collect()
    )
    assert len(scored_rows) == len(valid_labels + EDGE_CASE_ROWS)
    features = compute_feature_matrix(Texts.of(row.text or "" for row in scored_rows))
    assert [row.score for row in scored_rows] == pytest.approx(
        reference_model.scores(features)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )

    filtered_df = quality.filter_by_quality(docs_df.filter("doc_id < 900"), model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == list(
        enumerate(HIGH_QUALITY_TEXTS)
    )


@pytest.mark.parametrize("labels, predicted", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, predicted):
    stats_df = quality.with_statistics(
        documents(spark, enumerate([HIGH_QUALITY_TEXTS[0], LOW_QUALITY_TEXTS[0], None]))
    )
    model = quality.fit(stats_df, create_local_frame(spark, labels, LABEL_SCHEMA))
    assert (
        collect_sorted_tuples(quality.classify(stats_df, model), "predicted")
        == [(predicted,)] * 3
    )


def test_held_out_accuracy(spark, larger_folder):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(larger_folder, "labels")
    }
    predictions = queries.document_quality(spark, larger_folder).collect()
    assert len(predictions) == len(read_rows(larger_folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if true_labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
