"""Document quality classification with regularised quadratic discriminant analysis.

Spark aggregates the moments of all labelled documents, so training needs no sampling and the model
is two small matrices. A second pass over the examples selects the shrinkage by cross-validation.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.joins import join_large
from holdfast.llm import runtime
from holdfast.llm.quality.discriminant import Discriminant, Shrinkage, moments_of
from holdfast.llm.quality.statistics import STATISTICS, compute_feature_matrix
from holdfast.llm.ragged import Ragged
from holdfast.llm.texts import Texts
from holdfast.sources.scratch import checkpoint

MIN_SCORE = 0.5
NUM_FOLDS = 4
# Ordered strongest first, so ties resolve to the strongest regularisation.
SHRINKAGE_GRID = tuple(
    Shrinkage(pooling, ridge)
    for ridge in (0.5, 0.3, 0.1, 0.03, 0.01, 0.001)
    for pooling in (0.9, 0.6, 0.3, 0.1, 0.0)
)

_MERGE_GROUPS = 64


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, the full text's transformed `STATISTICS`. Null text is treated as empty."""

    def compute_statistics(texts: Texts) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return Ragged(compute_feature_matrix(texts).ravel(), offsets).to_lists()

    column = runtime.map_text_batches(
        docs.sparkSession, compute_statistics, "array<double>", "text"
    )
    return docs.withColumn("statistics", column)


def _tree_aggregate(
    examples: DataFrame, batch_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `batch_fn(features, labels, folds)` over all batches.

    Each task emits one partial sum, and these are merged in groups before the driver collects them.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape).ravel()
        for batch in batches:
            labels = batch["label"].to_numpy()
            folds = batch["fold"].to_numpy()
            total += batch_fn(
                _to_feature_matrix(batch["statistics"]), labels, folds
            ).ravel()
        if total.any():
            yield pa.record_batch({"part": [total]})

    zeros = F.array_repeat(F.lit(0.0), math.prod(shape))
    array_sum = F.aggregate(
        F.collect_list("part"), zeros, lambda acc, x: F.zip_with(acc, x, F.try_add)
    )
    group_sums = (
        examples.mapInArrow(sum_partition, "part array<double>")
        .withColumn("group", F.pmod(F.xxhash64("part"), F.lit(_MERGE_GROUPS)))
        .groupBy("group")
        .agg(array_sum.alias("total"))
    )
    return sum(
        (np.reshape(row.total, shape) for row in sorted(group_sums.collect())),
        np.zeros(shape),
    )


def _moments_by_fold(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    groups = product(range(NUM_FOLDS), (0, 1))
    return np.array(
        [moments_of(features[(folds == f) & (labels == label)]) for f, label in groups]
    )


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    shrinkages: Sequence[Shrinkage] = SHRINKAGE_GRID,
) -> Discriminant:
    """Fit a model that predicts `labels.quality` from the `statistics` of all labelled documents.

    Labels other than 0 and 1, labels without a `doc_id` and documents with conflicting labels are
    ignored; repeated labels are deduplicated. The shrinkage with the lowest cross-validated squared
    error is selected, and duplicate documents share a fold. If either class has no examples, every
    score falls back to the prior.
    """
    runtime.prepare(features_df.sparkSession)
    label = F.col("quality").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    examples = checkpoint(
        join_large(
            features_df.select("doc_id", "statistics"), valid_labels, "doc_id"
        ).select(
            "statistics",
            "label",
            F.pmod(F.xxhash64("statistics"), F.lit(NUM_FOLDS)).alias("fold"),
        )
    )
    dim = len(STATISTICS) + 1
    fold_moments = _tree_aggregate(examples, _moments_by_fold, (NUM_FOLDS, 2, dim, dim))
    fold_models = [
        [
            Discriminant.from_moments(train_moments, shrinkage)
            for shrinkage in shrinkages
        ]
        for train_moments in (
            np.delete(fold_moments, fold, axis=0).sum(axis=0)
            for fold in range(NUM_FOLDS)
        )
    ]

    def sum_squared_errors(
        features: np.ndarray, targets: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        errors = np.zeros(len(shrinkages))
        for fold, models in enumerate(fold_models):
            held_out, expected = features[folds == fold], targets[folds == fold]
            errors += [
                ((model.scores(held_out) - expected) ** 2).sum() for model in models
            ]
        return errors

    best_index = (
        _tree_aggregate(examples, sum_squared_errors, (len(shrinkages),))
        .round(9)
        .argmin()
    )
    return Discriminant.from_moments(fold_moments.sum(axis=0), shrinkages[best_index])


def classify(features_df: DataFrame, model: Discriminant) -> DataFrame:
    """Add `score` in [0, 1] and `predicted`, which is 1 when the score is at least 0.5.

    The score depends only on `statistics`, so identical texts score the same. Returns one row per
    input row; null and empty texts are scored like any other.
    """

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_to_feature_matrix(statistics)))

    runtime.prepare(features_df.sparkSession)
    scored_df = features_df.withColumn("score", score("statistics"))
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: Discriminant, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents whose text scores at least `min_score`, with columns unchanged."""

    def score(texts: Texts) -> pa.Array:
        return pa.array(model.scores(compute_feature_matrix(texts)))

    return docs.filter(
        runtime.map_text_batches(docs.sparkSession, score, "double", "text")
        >= min_score
    )
