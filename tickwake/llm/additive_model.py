"""A generalized additive model with pairwise interactions, trained by cyclic gradient boosting.

Each feature is binned. Every cycle fits one shallow tree per feature to the residuals and adds its
leaf values, scaled by the learning rate, to that feature's lookup table. The feature pairs that
best explain the remaining residuals are then fitted in the same way (Lou, Caruana, Gehrke and
Hooker, "Accurate intelligible models with pairwise interactions", 2013).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 256
_PAIR_BINS = 16
# Added to a leaf's Hessian sum to shrink updates for leaves with few or well-predicted rows.
_L2_REGULARIZATION = 0.5


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters: cycle counts, number of interaction ``pairs`` and learning rate.

    ``least_gain`` is the minimum split gain, where gain is about twice the log-likelihood
    improvement. Random splits rarely reach the default, which prevents overfitting to label noise.
    """

    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 20
    learning_rate: float = 0.04
    least_gain: float = 4.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus one table lookup per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _logistic(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If a class is absent, it predicts the smoothed positive rate."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(rows), intercept)

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        probabilities = _logistic(log_odds)
        weights = (labels - probabilities, probabilities * (1 - probabilities))
        sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(terms: list[Term], fit_tree: Callable, cycles: int) -> None:
        term_cells = [(term, term.cells(rows)) for term in terms]
        for _ in range(cycles):
            for term, cells in term_cells:
                step = params.learning_rate * fit_tree(
                    build_histograms(term, cells), params.least_gain
                )
                term.table[...] += step
                log_odds[...] += step.ravel()[cells]

    features = range(rows.shape[1])
    main_effects = [
        _empty_term({feature: _compute_bin_edges(rows[:, feature], _BINS)})
        for feature in features
    ]
    boost(main_effects, _fit_interval_tree, params.cycles)

    coarse_edges = [
        (feature, _compute_bin_edges(rows[:, feature], _PAIR_BINS))
        for feature in features
    ]
    interactions = [_empty_term(dict(pair)) for pair in combinations(coarse_edges, 2)]
    interactions.sort(
        key=lambda term: -_quadrant_gains(
            build_histograms(term, term.cells(rows))
        ).max()
    )
    boost(interactions[: params.pairs], _fit_quadrant_tree, params.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions[: params.pairs]))


def _empty_term(edges_by_feature: dict[int, np.ndarray]) -> Term:
    shape = [len(edges) + 1 for edges in edges_by_feature.values()]
    return Term(
        tuple(edges_by_feature), tuple(edges_by_feature.values()), np.zeros(shape)
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.linspace(0, 1, max_bins - max_bins // 4, endpoint=False)[1:]
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, quantiles, method="lower")
    )
    split_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 4]
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _fit_interval_tree(
    sums: np.ndarray, least_gain: float, depth: int = 2
) -> np.ndarray:
    """Fit a tree on one feature and return each bin's leaf value.

    ``sums`` holds the per-bin sums of negative gradients and Hessians.
    """
    left = sums.cumsum(axis=1)
    total = left[:, -1:]
    if depth and sums.shape[1] > 1:
        gains = (_leaf_score(left) + _leaf_score(total - left) - _leaf_score(total))[
            :-1
        ]
        if gains.max() >= least_gain:
            children = np.split(sums, [gains.argmax() + 1], axis=1)
            return np.concatenate(
                [_fit_interval_tree(child, least_gain, depth - 1) for child in children]
            )
    return np.full(sums.shape[1], _leaf_value(sums))


def _fit_quadrant_tree(sums: np.ndarray, least_gain: float) -> np.ndarray:
    """Fit the best tree with one split per feature of a pair and return each cell's leaf value."""
    gains = _quadrant_gains(sums)
    values = np.zeros(gains.shape)
    if gains.max() >= least_gain:
        row_split, column_split = np.add(
            np.unravel_index(gains.argmax(), gains.shape), 1
        )
        for rows in (np.s_[:row_split], np.s_[row_split:]):
            for columns in (np.s_[:column_split], np.s_[column_split:]):
                values[rows, columns] = _leaf_value(sums[:, rows, columns])
    return values


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    upper_left = sums.cumsum(axis=1).cumsum(axis=2)
    upper = upper_left[:, :, -1:]
    left = upper_left[:, -1:, :]
    total = upper_left[:, -1:, -1:]
    quadrants = (
        upper_left,
        upper - upper_left,
        left - upper_left,
        total - upper - left + upper_left,
    )
    return sum(map(_leaf_score, quadrants)) - _leaf_score(total)


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _leaf_value(sums: np.ndarray) -> float:
    return sums[0].sum() / (sums[1].sum() + _L2_REGULARIZATION)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
