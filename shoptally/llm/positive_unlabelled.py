"""Positive-unlabelled (PU) learning: train a classifier without labelled negatives.

Given the fraction `prior` of positives in the unlabelled data, the risk on the unobserved negatives
is the risk of classifying unlabelled examples as negative, minus `prior` times the risk of
classifying positives as negative. This estimator is unbiased, but overfitting drives it below zero.
The non-negative risk estimator prevents that (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Unlabelled data that doesn't fit in memory is read in repeated full passes. Each pass averages
examples with similar scores under the current weights, and the following gradient steps use these
averages. The learning rate decays, so the final steps closely approximate the per-example risk.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

# Knots of the piecewise-linear basis, in robust standard deviations on either side of the centre.
KNOTS = np.array([2.0, 4.0, 8.0])
MIN_DEVIATION = 0.01

# Strong enough that the model doesn't learn to reject a single outlier in the unlabelled data.
L2_PENALTY = 0.5
STEPS = 400
LEARNING_RATE = 0.1

STEPS_PER_PASS = 25
# Log-odds bin edges. Scores are similar within a bin, and in each tail, where the sigmoid saturates.
BANDS = np.linspace(-16, 16, 513)
# Basis values are summed as integer multiples of this unit, so sums don't depend on row order.
_FIXED_POINT_UNIT = 2.0**-24

# A BatchAggregator maps feature rows to integer keys and integer values. A DatasetAggregator applies
# one to the whole dataset, in arbitrary batches, and returns the sum of the values per key.
BatchAggregator = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
DatasetAggregator = Callable[[BatchAggregator], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Classifier:
    """An additive model over each feature's deviation from its median among the positives."""

    centre: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Score each example from 0 to 1, where higher means more likely to be positive."""
        return _sigmoid(
            _log_odds(
                _expand_basis(features, self.centre, self.deviation), self.weights
            )
        )


@dataclass(frozen=True)
class _UnlabelledDataset:
    """Unlabelled `examples`, as an array or a `DatasetAggregator`, and their `basis` expansion."""

    examples: np.ndarray | DatasetAggregator
    basis: Callable[[np.ndarray], np.ndarray]

    def groups(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's mean basis vector and its fraction of the dataset.

        For in-memory data, each example is its own group.
        """
        if isinstance(self.examples, np.ndarray):
            count = len(self.examples)
            return self.basis(self.examples), np.full(count, 1 / count, np.float32)
        keys, values = self.examples(partial(_aggregate_groups, self.basis, weights))
        groups, group_indices = np.unique(keys // len(weights), return_inverse=True)
        sums = np.zeros((len(groups), len(weights)))
        sums[group_indices, keys % len(weights)] = values
        means = sums / sums[:, :1]
        fractions = sums[:, 0] / sums[:, 0].sum()
        return means.astype(np.float32), fractions.astype(np.float32)

    def ranks(self, weights: np.ndarray, ranked: np.ndarray) -> np.ndarray:
        """Return a histogram of the examples' log odds, using `ranked` as the sorted bin edges."""
        aggregator = partial(_count_ranks, self.basis, weights, ranked)
        in_memory = isinstance(self.examples, np.ndarray)
        ranks, counts = (
            aggregator(self.examples) if in_memory else self.examples(aggregator)
        )
        return np.bincount(ranks, counts, len(ranked) + 1)


def fit(
    positives: np.ndarray,
    unlabelled: np.ndarray | DatasetAggregator,
    prior: float | None = None,
) -> Classifier:
    """Minimise the non-negative risk under the sigmoid loss. `prior` is estimated if not given."""
    lower, centre, upper = np.quantile(positives, [0.16, 0.5, 0.84], axis=0)
    deviation = np.maximum((upper - lower) / 2, MIN_DEVIATION)
    basis = partial(_expand_basis, centre=centre, deviation=deviation)
    positives, unlabelled = basis(positives), _UnlabelledDataset(unlabelled, basis)
    initial_weights = _fit_logistic_regression(positives, unlabelled)
    prior = (
        _estimate_prior(positives, unlabelled, initial_weights)
        if prior is None
        else prior
    )

    def compute_gradient(
        weights: np.ndarray, group_means: np.ndarray, fractions: np.ndarray
    ) -> np.ndarray:
        positive_score, positive_grad = _mean_score(
            positives, 1 / len(positives), weights
        )
        unlabelled_score, unlabelled_grad = _mean_score(group_means, fractions, weights)
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score < prior * positive_score:
            return -negative_grad
        return negative_grad - prior * positive_grad

    # Predicting the majority class early would saturate the loss, so warm-start from a ranking.
    group_means, fractions = unlabelled.groups(initial_weights)
    initial_weights[0] -= np.quantile(
        group_means @ initial_weights,
        1 - prior,
        weights=fractions,
        method="inverted_cdf",
    )
    weights = _minimise_with_adam(
        compute_gradient, unlabelled, initial_weights, L2_PENALTY / len(positives)
    )
    return Classifier(centre, deviation, weights, prior)


def _estimate_prior(
    positives: np.ndarray, unlabelled: _UnlabelledDataset, weights: np.ndarray
) -> float:
    """Estimate the positive class prior using best-bin estimation (Garg et al., 2021).

    `weights` rank examples by similarity to the positives. Only positives score above a high enough
    threshold, so the fraction of unlabelled examples above it is `prior` times that of positives.
    """
    thresholds = np.sort(_log_odds(positives, weights))
    cumulative_counts = np.cumsum(unlabelled.ranks(weights, thresholds))
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = 1 - cumulative_counts[:-1] / cumulative_counts[-1]
    margin = len(thresholds) ** -0.5 + cumulative_counts[-1] ** -0.5
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(1.0, unlabelled_tail[best_bin] / positive_tail[best_bin]))


def _expand_basis(
    features: np.ndarray, centre: np.ndarray, deviation: np.ndarray
) -> np.ndarray:
    """Expand features into an intercept and one ramp function per feature, sign and knot.

    Each ramp rises from 0 at the knot to 1 at twice the knot.
    """
    z_scores = (features - centre) / deviation
    ramps = np.clip(np.hstack([z_scores, -z_scores])[:, :, None] / KNOTS - 1, 0, 1)
    columns = [np.ones((len(features), 1)), ramps.reshape(len(features), -1)]
    return np.hstack(columns, dtype=np.float32)


def _log_odds(basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute log odds per row. Unlike a matrix product, rounding doesn't depend on the batch."""
    return (basis * weights).sum(axis=1)


def _count_ranks(
    basis: Callable, weights: np.ndarray, ranked: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ranks = np.searchsorted(ranked, _log_odds(basis(features), weights), "right")
    return np.unique(ranks, return_counts=True)


def _aggregate_groups(
    basis: Callable, weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each basis column, grouping by log-odds bin and the most extreme feature and its sign."""
    rows = basis(features)
    dominant_features = (
        rows[:, 1:].reshape(len(rows), -1, len(KNOTS)).sum(axis=2).argmax(axis=1)
    )
    bins = np.searchsorted(BANDS, _log_odds(rows, weights))
    groups = dominant_features * (len(BANDS) + 1) + bins
    examples, columns = np.nonzero(rows)
    keys, key_indices = np.unique(
        groups[examples] * len(weights) + columns, return_inverse=True
    )
    return keys, np.bincount(
        key_indices, np.rint(rows[examples, columns] / _FIXED_POINT_UNIT)
    ).astype(np.int64)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: _UnlabelledDataset
) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabelled examples and return its weights."""

    def compute_gradient(
        weights: np.ndarray, group_means: np.ndarray, fractions: np.ndarray
    ) -> np.ndarray:
        positive_errors = _sigmoid(-(positives @ weights))
        unlabelled_errors = _sigmoid(group_means @ weights)
        return (
            fractions * unlabelled_errors
        ) @ group_means - positive_errors @ positives / len(positives)

    initial_weights = np.zeros(positives.shape[1], np.float32)
    return _minimise_with_adam(
        compute_gradient, unlabelled, initial_weights, 1 / len(positives)
    )


def _mean_score(
    basis: np.ndarray, fractions: np.ndarray | float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = _sigmoid(basis @ weights)
    return (fractions * scores).sum(), (fractions * scores * (1 - scores)) @ basis


def _minimise_with_adam(
    gradient_fn: Callable,
    unlabelled: _UnlabelledDataset,
    weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Run Adam with linear learning rate decay and an L2 `penalty` that excludes the intercept."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        if (step - 1) % STEPS_PER_PASS == 0:
            group_means, fractions = unlabelled.groups(weights)
        grad = gradient_fn(weights, group_means, fractions)
        grad[1:] += penalty * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - LEARNING_RATE * (1 - step / STEPS) * update
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
