"""A generalized additive model with pairwise interactions (Lou et al., 2013).

The log odds are a sum over lookup tables: one per feature and one per selected feature pair. Each
table is a sum of shallow trees, boosted round-robin so that no feature absorbs another's effect.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from tallyfold.llm.training import logistic


class BoostingParams(NamedTuple):
    """Hyperparameters: bins per feature, interaction terms, boosting rounds and tree settings."""

    bins: int = 64
    pairs: int = 6
    cycles: int = 60
    depth: int = 2
    learning_rate: float = 0.1
    ridge: float = 5.0


class AdditiveModel(NamedTuple):
    """A fitted model: bin ``edges`` per feature and a lookup table per feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log odds: the intercept plus every table's value at the row's bins."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[feature] for feature in term)]
        return total


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams,
) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions that best explain the residuals."""
    weights = weights / weights.mean()
    prior = (weights @ labels + 0.5) / (len(labels) + 1)
    edges = [_compute_bin_edges(values, params.bins) for values in features.T]
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, {})
    bins = model.bins(features)
    log_odds = model.log_odds(features)

    def fit_term_tree(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit a tree to the residuals; return it, each row's cell index and the estimated gain."""
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        cell_indices = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probability = logistic(log_odds)
        gradient, hessian = (
            np.bincount(cell_indices, weights * values, np.prod(shape)).reshape(shape)
            for values in (labels - probability, probability * (1 - probability))
        )
        tree = _fit_tree(gradient, hessian, params.depth, params.ridge)
        return tree, cell_indices, float((tree * gradient).sum())

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * params.cycles:
            tree, cell_indices, _ = fit_term_tree(term)
            model.tables[term] = model.tables.get(term, 0) + params.learning_rate * tree
            log_odds[:] += params.learning_rate * tree.ravel()[cell_indices]

    boost(list(combinations(range(len(edges)), 1)))
    pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_term_tree(pair)[2]
    )
    boost(pairs[: params.pairs])
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges: half at quantiles, half evenly spaced to cover gaps in the data."""
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Greedily fit a tree to a histogram and return the Newton step for each cell."""
    gradient_sum = gradient.sum()
    hessian_sum = hessian.sum()
    best_split = None
    best_gain = gradient_sum**2 / (hessian_sum + ridge)
    for axis in range(gradient.ndim if depth else 0):
        sums = np.stack(
            [histogram.swapaxes(0, axis) for histogram in (gradient, hessian)]
        )
        sums = sums.reshape(2, gradient.shape[axis], -1)
        # An interaction may not show in either feature alone, so look ahead one split when scoring.
        left_sums = (
            (sums if depth > 1 else sums.sum(axis=2, keepdims=True)).cumsum(1).cumsum(2)
        )
        gains = (
            _best_gain(left_sums, ridge)
            + _best_gain(left_sums[:, -1:] - left_sums, ridge)
        )[:-1]
        if gains.max(initial=0) > best_gain:
            # Splits across empty bins have equal gain; the middle one leaves a margin on each side.
            ties = np.flatnonzero(gains == gains.max())
            best_split = (axis, ties[len(ties) // 2] + 1)
            best_gain = gains.max()
    if best_split is None:
        return np.full(gradient.shape, gradient_sum / (hessian_sum + ridge))
    axis, split_index = best_split
    children = zip(
        np.split(gradient, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1, ridge) for child in children], axis
    )


def _best_gain(cumulative_sums: np.ndarray, ridge: float) -> np.ndarray:
    """Return the best gain from at most one split, per row of cumulative gradients and Hessians."""
    sides = cumulative_sums, cumulative_sums[:, :, -1:] - cumulative_sums
    return sum(gradient**2 / (hessian + ridge) for gradient, hessian in sides).max(
        axis=1
    )
