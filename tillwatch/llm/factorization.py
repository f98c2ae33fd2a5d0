"""A factorization machine for sparse features (Rendle, 2010).

Each feature has a linear weight and a low-dimensional vector of latent factors. Each pair of features in a row adds
the inner product of their factors, so an interaction can be predictive even when neither feature is on its own.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.training import base_log_odds, minimize, sigmoid

_INIT_SCALE = 0.1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows in coordinate (COO) format: the row, column and value of each nonzero entry."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values`, which has one value per stored entry, by row."""
        return np.bincount(self.rows, entry_values, self.count)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product."""
        return self.row_sums(self.values * vector[self.columns])


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a `bias`, one linear weight per feature, and `factors` of shape (rank, n_features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, data: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(self.evaluate(data)[0])

    def evaluate(self, data: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's log odds and factor sums.

        The square-of-sums identity gives all pairwise interactions in time linear in the number of nonzero entries.
        """
        factor_sums = [data.times(factor) for factor in self.factors]
        self_terms = data.row_sums(
            np.square(data.values) * np.square(self.factors).sum(axis=0)[data.columns]
        )
        interactions = (sum(map(np.square, factor_sums)) - self_terms) / 2
        return self.bias + data.times(self.weights) + interactions, factor_sums


def fit_factorization_machine(
    data: SparseRows,
    labels: np.ndarray,
    n_features: int,
    prior: float = 0.5,
    rank: int = 4,
    weight_penalty: float = 0.02,
    factor_penalty: float = 0.2,
    max_steps: int = 150,
) -> FactorizationMachine:
    """Fit a factorization machine with L2-regularised logistic loss. With no training rows, it predicts `prior`."""
    base_bias = base_log_odds(labels, prior)

    def build_model(parameters: np.ndarray) -> FactorizationMachine:
        bias, weights, factors = np.split(parameters, [1, 1 + n_features])
        return FactorizationMachine(
            base_bias + bias[0], weights, factors.reshape(rank, n_features)
        )

    def sum_by_column(entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(data.columns, entry_values, n_features)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(parameters)
        log_odds, factor_sums = model.evaluate(data)
        errors = sigmoid(log_odds) - labels
        entry_grads = errors[data.rows] * data.values
        self_terms = sum_by_column(entry_grads * data.values)
        factor_grads = [
            sum_by_column(entry_grads * total[data.rows]) - factor * self_terms
            for total, factor in zip(factor_sums, model.factors)
        ]
        loss = (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ np.square(parameters) / 2
        return (
            loss,
            np.concatenate([[errors.sum()], sum_by_column(entry_grads), *factor_grads])
            + penalties * parameters,
        )

    penalties = np.repeat(
        [weight_penalty, factor_penalty], [1 + n_features, rank * n_features]
    )
    initial_parameters = np.concatenate(
        [
            np.zeros(1 + n_features),
            np.random.default_rng(0).normal(0, _INIT_SCALE, rank * n_features),
        ]
    )
    return build_model(minimize(objective, initial_parameters, max_steps))
