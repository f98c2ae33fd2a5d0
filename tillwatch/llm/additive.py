"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair. Cyclic boosting
adds one shallow tree to each table per round, so the fitted model consists only of directly interpretable tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tillwatch.llm.training import base_log_odds, sigmoid

_LEAF_L2_PENALTY = 1.0

TreeFitter = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature in `features`, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of `feature_matrix`."""
        bin_indices = [
            np.searchsorted(edges, feature_matrix[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `feature_matrix`."""
        contributions = (
            term.table.ravel()[term.cells(feature_matrix)] for term in self.terms
        )
        return sigmoid(sum(contributions, np.full(len(feature_matrix), self.intercept)))


def fit_additive_model(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    prior: float = 0.5,
    pairs: int = 8,
    max_bins: int = 128,
    max_interaction_bins: int = 16,
    num_rounds: int = 60,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost a main effect for each feature, then the `pairs` interactions that best explain the residuals.

    With no training rows, the model predicts `prior`.
    """
    intercept = base_log_odds(labels, prior)
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term], fit_tree: TreeFitter) -> None:
        nonlocal log_odds
        indexed_terms = [(term, term.cells(feature_matrix)) for term in terms]
        for term, cell_indices in indexed_terms * num_rounds:
            step = (
                learning_rate
                * fit_tree(
                    _histogram(term, cell_indices, _derivatives(log_odds, labels))
                )[1]
            )
            term.table[...] += step
            log_odds += step.ravel()[cell_indices]

    main_effects = _init_terms(feature_matrix, 1, max_bins)
    boost(main_effects, _fit_three_leaf_tree)
    derivatives = _derivatives(log_odds, labels)
    interactions = _init_terms(feature_matrix, 2, max_interaction_bins)
    interactions.sort(
        key=lambda term: -_fit_interaction_tree(
            _histogram(term, term.cells(feature_matrix), derivatives)
        )[0]
    )
    boost(interactions[:pairs], _fit_interaction_tree)
    return AdditiveModel(intercept, main_effects + interactions[:pairs])


def _init_terms(feature_matrix: np.ndarray, order: int, max_bins: int) -> list[Term]:
    edges = [_bin_edges(column, max_bins) for column in feature_matrix.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint between two adjacent distinct values."""
    distinct = np.unique(column)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(column, np.arange(1, max_bins) / max_bins, method="lower"),
        )
    )
    lower_indices = lower_indices[lower_indices + 1 < len(distinct)]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    term: Term, cell_indices: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the residuals and Hessians for each cell of the term's table and stack them along the first axis."""
    return np.stack(
        [
            np.bincount(cell_indices, weights, term.table.size).reshape(
                term.table.shape
            )
            for weights in derivatives
        ]
    )


def _leaf_value(derivative_sums: np.ndarray) -> np.ndarray:
    return derivative_sums[0] / (derivative_sums[1] + _LEAF_L2_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting after each bin of the last axis. The final entry represents no split."""
    left_sums = histogram.cumsum(axis=-1)
    right_sums = left_sums[..., -1:] - left_sums
    return left_sums[0] * _leaf_value(left_sums) + right_sums[0] * _leaf_value(
        right_sums
    )


def _fit_stump(
    histogram: np.ndarray, split_index: int | None = None
) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin values of a stump that splits before `split_index` (default: the best split)."""
    if not histogram.size:
        return 0.0, np.zeros(0)
    gains = _split_gains(histogram)
    split_index = split_index or gains.argmax() + 1
    leaf_values = [
        _leaf_value(child.sum(axis=1))
        for child in np.split(histogram, [split_index], axis=1)
    ]
    return gains[split_index - 1], np.repeat(
        leaf_values, [split_index, len(gains) - split_index]
    )


def _fit_three_leaf_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Find the best split on one feature, then split whichever child gives the higher total gain."""
    left, right = np.split(histogram, [_split_gains(histogram).argmax() + 1], axis=1)
    (left_gain, left_values), (right_gain, right_values) = max(
        (_fit_stump(left), _fit_stump(right, right.shape[1])),
        (_fit_stump(left, left.shape[1]), _fit_stump(right)),
        key=lambda children: children[0][0] + children[1][0],
    )
    return left_gain + right_gain, np.concatenate([left_values, right_values])


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature of a pair, then splits each child on the other feature."""
    (gain, values), (transposed_gain, transposed_values) = _split_rows_then_columns(
        histogram
    ), _split_rows_then_columns(histogram.swapaxes(1, 2))
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _split_rows_then_columns(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    top_sums = histogram.cumsum(axis=1)
    bottom_sums = top_sums[:, -1:] - top_sums
    gains = _split_gains(top_sums).max(axis=1) + _split_gains(bottom_sums).max(axis=1)
    best_row = gains.argmax()
    child_values = [
        _fit_stump(child_sums[:, best_row])[1] for child_sums in (top_sums, bottom_sums)
    ]
    return gains[best_row], np.repeat(
        child_values, [best_row + 1, len(gains) - best_row - 1], axis=0
    )
