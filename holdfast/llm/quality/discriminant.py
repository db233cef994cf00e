"""Regularised quadratic discriminant analysis for two classes (Friedman, 1989)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Prevents a feature that was constant in training from dominating the score when it does vary.
_MIN_VARIANCE = 1e-3


class Shrinkage(NamedTuple):
    """Weights that shrink a class covariance towards the pooled one, then the overall variances."""

    pooling: float
    ridge: float


class Gaussian(NamedTuple):
    """A multivariate normal, stored as its mean and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -(Mahalanobis distance^2 + log det) / 2."""
        whitened = (features - self.mean) @ self.inverse_factor.T
        return (
            np.log(self.inverse_factor.diagonal()).sum() - (whitened**2).sum(axis=1) / 2
        )


def moments_of(features: np.ndarray) -> np.ndarray:
    """Return the count, sums and sums of products as one matrix, additive across partitions."""
    augmented = np.column_stack([np.ones(len(features)), features])
    return augmented.T @ augmented


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)


@dataclass(frozen=True)
class Discriminant:
    """The prior log odds of class 1, and the class distributions if both classes had examples."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...]
    shrinkage: Shrinkage

    @classmethod
    def from_moments(cls, moments: np.ndarray, shrinkage: Shrinkage) -> "Discriminant":
        """Fit from the moments of classes 0 and 1, factorising each covariance once up front."""
        counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior_log_odds, (), shrinkage)
        means, scatters = zip(*map(_mean_and_scatter, moments))
        pooled_cov = sum(scatters) / counts.sum()
        overall_variances = (
            _mean_and_scatter(moments.sum(axis=0))[1].diagonal() / counts.sum()
        )
        ridge_target = np.diag(np.maximum(overall_variances, _MIN_VARIANCE))

        classes = []
        for count, mean, scatter in zip(counts, means, scatters):
            blended_cov = (
                1 - shrinkage.pooling
            ) * scatter / count + shrinkage.pooling * pooled_cov
            covariance = (
                1 - shrinkage.ridge
            ) * blended_cov + shrinkage.ridge * ridge_target
            classes.append(
                Gaussian(mean, np.linalg.inv(np.linalg.cholesky(covariance)))
            )
        return cls(prior_log_odds, tuple(classes), shrinkage)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return scores in [0, 1] that increase with the log odds of class 1; even odds give 0.5.

        Log odds can reach the thousands, where the logistic function saturates and ties at 0 and 1.
        This sigmoid has the same slope at the midpoint and preserves the ranking.
        """
        log_odds = np.full(len(features), self.prior_log_odds)
        for sign, distribution in zip((-1, 1), self.classes):
            log_odds += sign * distribution.log_density(features)
        return 0.5 + log_odds / (2 * np.hypot(log_odds, 2))
