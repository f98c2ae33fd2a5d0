"""A tree-structured conditional random field (CRF) with binary (on/off) node states.

A node's features determine its unary potential, and a table per node kind holds the pairwise potentials of parent
and child states. On a tree, an upward and a downward pass of sum-product message passing give exact marginals.
Messages are represented as log odds and batched across all trees, one depth at a time.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import counts_to_offsets, counts_to_segment_ids
from tillwatch.llm.training import minimize, sigmoid


@dataclass(frozen=True)
class Forest:
    """Per-node arrays of parent (-1 for a root), depth, kind and feature count, plus the flattened hashed `features`."""

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    feature_counts: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting with the roots."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            counts_to_offsets(np.bincount(self.depths))[1:-1],
        )


@dataclass(frozen=True)
class Beliefs:
    """Node marginals (`on`), probabilities conditional on an off or on parent (`given`) and the log partition function."""

    on: np.ndarray
    given: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeCRF:
    """Hashed `features` in ascending order, their `weights`, and log `potentials` by kind, parent and child state."""

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is on. Unseen features are ignored."""
        indices = np.searchsorted(self.features, forest.features)
        weights = np.append(self.weights, 0)[indices] * (
            np.append(self.features, -1)[indices] == forest.features
        )
        unary = np.bincount(
            counts_to_segment_ids(forest.feature_counts), weights, len(forest.parents)
        )
        return sum_product(
            forest.parents, forest.levels(), unary, self.potentials[forest.kinds]
        ).on


def sum_product(
    parents: np.ndarray,
    levels: list[np.ndarray],
    unary: np.ndarray,
    pairwise: np.ndarray,
) -> Beliefs:
    """Compute exact beliefs from each node's `unary` log potential and its `pairwise` log potentials with its parent."""
    roots, *child_levels = levels
    upward, log_partition = unary.astype(float), 0.0
    for nodes in reversed(child_levels):
        edge_potentials = pairwise[nodes]
        message = np.logaddexp(
            edge_potentials[:, :, 0], edge_potentials[:, :, 1] + upward[nodes, None]
        )
        np.add.at(upward, parents[nodes], message[:, 1] - message[:, 0])
        log_partition += message[:, 0].sum()
    marginals = sigmoid(upward)
    conditionals = sigmoid(pairwise[:, :, 1] - pairwise[:, :, 0] + upward[:, None])
    for nodes in child_levels:
        parent_on = marginals[parents[nodes]]
        marginals[nodes] = (1 - parent_on) * conditionals[
            nodes, 0
        ] + parent_on * conditionals[nodes, 1]
    return Beliefs(
        marginals, conditionals, log_partition + np.logaddexp(0, upward[roots]).sum()
    )


def fit_tree_crf(
    forest: Forest,
    states: np.ndarray,
    num_kinds: int,
    l2_penalty: float = 1.0,
    max_steps: int = 100,
) -> TreeCRF:
    """Fit a tree CRF to the observed node `states` by maximum likelihood with L2 regularisation.

    Each tree's nodes must be contiguous. Features that occur in only one tree are dropped to avoid overfitting.
    """
    node_ids = counts_to_segment_ids(forest.feature_counts)
    tree_ids = np.cumsum(forest.parents < 0)[node_ids]
    features, first_indices, columns = np.unique(
        forest.features, return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(
            columns, tree_ids != tree_ids[first_indices][columns], len(features)
        )
        > 0
    )
    features, node_ids, columns = (
        features[is_shared],
        node_ids[is_shared[columns]],
        counts_to_offsets(is_shared)[columns[is_shared[columns]]],
    )
    levels = forest.levels()
    children = np.flatnonzero(forest.parents >= 0)
    kind_one_hot = np.eye(num_kinds)[:, forest.kinds[children]]

    def build_crf(parameters: np.ndarray) -> TreeCRF:
        return TreeCRF(
            features,
            parameters[: len(features)],
            parameters[len(features) :].reshape(num_kinds, 2, 2),
        )

    def compute_expected_counts(
        marginals: np.ndarray, conditionals: np.ndarray
    ) -> np.ndarray:
        """Return the expected count (sufficient statistic) for each parameter."""
        parent_on = marginals[forest.parents[children]]
        parent_probs = np.column_stack([1 - parent_on, parent_on])
        child_on = kind_one_hot @ (parent_probs * conditionals[children])
        pair_counts = np.stack(
            [kind_one_hot @ parent_probs - child_on, child_on], axis=2
        )
        return np.append(
            np.bincount(columns, marginals[node_ids], len(features)), pair_counts
        )

    observed_counts = compute_expected_counts(
        states.astype(float), np.column_stack([states, states])
    )
    # Precondition each parameter by its frequency so that rare and common features converge at similar rates.
    scale = 1 / np.sqrt(
        1
        + compute_expected_counts(
            np.full(len(states), 0.5), np.full((len(states), 2), 0.5)
        )
    )

    def objective(scaled_parameters: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = scaled_parameters * scale
        crf = build_crf(parameters)
        unary = np.bincount(node_ids, crf.weights[columns], len(states))
        beliefs = sum_product(
            forest.parents, levels, unary, crf.potentials[forest.kinds]
        )
        loss = (
            beliefs.log_partition
            - parameters @ observed_counts
            + l2_penalty * (parameters @ parameters) / 2
        )
        return (
            loss,
            (
                compute_expected_counts(beliefs.on, beliefs.given)
                - observed_counts
                + l2_penalty * parameters
            )
            * scale,
        )

    return build_crf(
        minimize(objective, np.zeros(len(observed_counts)), max_steps) * scale
    )
