"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log odds are a sum of table lookups, with one table per binned feature and one per selected feature pair. The tables
are fitted by cyclic gradient boosting: each cycle adds one shallow tree to each table in turn. A low learning rate
spreads the effect across correlated features, so each table can be interpreted independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from roadledger.llm.classifiers import sigmoid

_BINS, _PAIR_BINS = 64, 16
_LEARNING_RATE = 0.1
_TREE_DEPTH = 2
# Added to each leaf's Hessian sum to shrink leaves with few examples towards zero.
_LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features. A value maps to the first bin with upper edge >= value."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]
    ) -> "Term":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, values: np.ndarray, targets: np.ndarray, n_cycles: int, n_pairs: int
    ) -> "AdditiveModel":
        """Fit the main effects, then the ``n_pairs`` pairwise interactions with the highest gain on the residuals."""
        intercept = float(
            np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
        )
        if not len(targets):
            return cls(intercept, ())
        logits = np.full(len(targets), intercept)
        main_edges, pair_edges = (
            [_compute_bin_edges(column, n_bins) for column in values.T]
            for n_bins in (_BINS, _PAIR_BINS)
        )
        main_terms = [
            Term.blank((feature,), main_edges) for feature in range(len(main_edges))
        ]
        _run_boosting(main_terms, values, targets, logits, n_cycles)

        probs = sigmoid(logits)

        def compute_gain(term: Term) -> float:
            grad, hess = _compute_gradient_histograms(
                term, term.cells(values), targets, probs
            )
            return float((_grow_tree(grad, hess, _TREE_DEPTH) * grad).sum())

        candidate_terms = (
            Term.blank(pair, pair_edges)
            for pair in combinations(range(len(pair_edges)), 2)
        )
        pair_terms = sorted(candidate_terms, key=compute_gain, reverse=True)[:n_pairs]
        _run_boosting(pair_terms, values, targets, logits, n_cycles)
        return cls(intercept, (*main_terms, *pair_terms))

    def chances(self, values: np.ndarray) -> np.ndarray:
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(values)]
        return sigmoid(logits)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges as midpoints between adjacent distinct values, placed at quantiles and in the widest gaps."""
    distinct = np.unique(column)
    quantile_idx = np.searchsorted(
        distinct,
        np.quantile(column, np.linspace(0, 1, n_bins * 3 // 4), method="lower"),
    )
    gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    lower_idx = np.union1d(quantile_idx[quantile_idx < len(distinct) - 1], gap_idx)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _run_boosting(
    terms: Sequence[Term],
    values: np.ndarray,
    targets: np.ndarray,
    logits: np.ndarray,
    n_cycles: int,
) -> None:
    """Add one tree per cycle to each term's table, updating the tables and ``logits`` in place."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for term, cells in term_cells * n_cycles:
        step = _LEARNING_RATE * _grow_tree(
            *_compute_gradient_histograms(term, cells, targets, sigmoid(logits)),
            _TREE_DEPTH
        )
        term.table[...] += step
        logits += step.ravel()[cells]


def _compute_gradient_histograms(
    term: Term, cells: np.ndarray, targets: np.ndarray, probs: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each cell of the term's table."""
    derivatives = targets - probs, probs * (1 - probs)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _grow_tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree with Newton-step leaf values and return its prediction for each cell."""
    splits = [
        _find_best_split(grad, hess, axis, depth)
        for axis in range(grad.ndim)
        if depth and grad.shape[axis] > 1
    ]
    if not splits:
        return np.full(grad.shape, grad.sum() / (hess.sum() + _LEAF_L2_PENALTY))
    _, split_idx, axis = max(splits)
    children = zip(
        np.split(grad, [split_idx], axis),
        np.split(hess, [split_idx], axis),
        strict=True,
    )
    return np.concatenate([_grow_tree(*child, depth - 1) for child in children], axis)


def _find_best_split(
    grad: np.ndarray, hess: np.ndarray, axis: int, depth: int
) -> tuple[float, int, int]:
    """Return ``(gain, split index, axis)`` for the best split along an axis.

    A pure interaction has zero gain on its first split, so the search looks ahead one level when depth allows: each
    child is scored by its best split along the other axis.
    """
    histograms = np.stack(
        [
            np.moveaxis(sums, axis, 0).reshape(sums.shape[axis], -1)
            for sums in (grad, hess)
        ]
    )
    prefix_sums = (
        (histograms if depth > 1 else histograms.sum(axis=2, keepdims=True))
        .cumsum(axis=1)
        .cumsum(axis=2)
    )

    def compute_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)

    children = prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1]
    gains = sum(
        (compute_gain(child) + compute_gain(child[:, :, -1:] - child)).max(axis=1)
        for child in children
    )
    return gains.max(), gains.argmax() + 1, axis
