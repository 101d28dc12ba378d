"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair
(Lou, Caruana, Gehrke and Hooker, 2013). The tables are learned by cyclic gradient boosting, which updates
each in turn with a shallow tree fitted to the current residuals and scaled by the learning rate.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

_L2_PENALTY = 1.0


@dataclass
class Term:
    """Lookup table of log-odds contributions for a feature or feature pair, with bin edges in ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    num_pairs: int = 8,
    num_rounds: int = 60,
    learning_rate: float = 0.05,
    max_bins: int = 256,
    max_pair_bins: int = 32,
) -> AdditiveModel:
    """Fit the model to finite feature values and labels in [0, 1]. With no training rows, it always predicts 0.5.

    Main effects are boosted first, followed by the ``num_pairs`` interactions that best explain the residuals.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    main_edges = [_compute_bin_edges(column, max_bins) for column in values.T]
    main_effects = [_init_term((feature,), main_edges) for feature in features]
    _boost(main_effects, values, labels, log_odds, num_rounds, learning_rate, depth=2)

    pair_edges = [_compute_bin_edges(column, max_pair_bins) for column in values.T]
    grad_hess = _compute_gradients_and_hessians(labels, log_odds)
    candidates = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    candidates.sort(
        key=lambda term: -_find_best_split(
            _build_histograms(term, term.cells(values), grad_hess)
        )[0]
    )
    _boost(
        candidates[:num_pairs],
        values,
        labels,
        log_odds,
        num_rounds,
        learning_rate,
        depth=1,
    )
    return AdditiveModel(intercept, main_effects + candidates[:num_pairs])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(column)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(column, np.arange(max_bins) / max_bins, method="lower"),
        )
    )
    lower_indices = (
        np.unique(np.minimum(lower_indices, len(distinct) - 2))
        if len(distinct) > 1
        else lower_indices[:0]
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
    depth: int,
) -> None:
    """Run cyclic boosting, updating each term's table and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            step = learning_rate * _fit_tree(
                _build_histograms(
                    term, cells, _compute_gradients_and_hessians(labels, log_odds)
                ),
                depth,
            )
            term.table += step
            log_odds += step.take(cells)


def _compute_gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _build_histograms(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in grad_hess
        ]
    )


def _find_best_split(histograms: np.ndarray) -> tuple[float, list[int]]:
    """Return the maximum gain from splitting every axis once, and the number of bins left of each split."""
    leaves = [histograms]
    for axis in range(1, histograms.ndim):
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = left_sums + [leaf.take([-1], axis) - leaf for leaf in left_sums]
    gains = sum(gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in leaves)
    return float(gains.max()), [
        index + 1 for index in np.unravel_index(gains.argmax(), gains.shape)
    ]


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of up to ``depth`` levels, each splitting every axis; return the Newton step of each cell's leaf."""
    gradient, hessian = histograms
    steps = np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))
    if depth and gradient.size > 1:
        for leaf in product(
            *(
                (slice(split), slice(split, None))
                for split in _find_best_split(histograms)[1]
            )
        ):
            steps[leaf] = _fit_tree(histograms[:, *leaf], depth - 1)
    return steps
