"""A tree-structured conditional random field with exact marginals from sum-product message passing.

Each node has a feature-based unary potential per state, and each parent-child edge has a pairwise
potential per pair of states. Trees are processed in batches, one depth level at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as node-indexed arrays.

    ``levels`` lists the nodes at each depth, starting with the roots. ``features`` has one row of feature
    indices per node, and ``edge_kinds`` selects the pairwise potential for the edge to each node's parent.
    """

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: ``node_weights[feature, state]`` and ``edge_weights[kind, parent_state, child_state]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its pairwise (parent state, child state) marginals."""
        scores = self.node_weights.take(forest.features.T, axis=0).sum(axis=0)
        edge_potentials = np.exp(self.edge_weights)
        edge_marginals = np.zeros((len(scores), *edge_potentials.shape[1:]))

        # Upward pass: each child sends its parent the likelihood of its subtree under each parent state.
        for nodes in reversed(forest.levels[1:]):
            joint = (
                edge_potentials[forest.edge_kinds[nodes]]
                * _softmax(scores[nodes])[:, None, :]
            )
            message = joint.sum(axis=2)
            np.add.at(scores, forest.parents[nodes], np.log(message))
            edge_marginals[nodes] = joint / message[:, :, None]

        # Downward pass: multiply by the parent's marginal. The child's own message was divided out above.
        node_marginals = _softmax(scores)
        for nodes in forest.levels[1:]:
            edge_marginals[nodes] *= node_marginals[forest.parents[nodes]][:, :, None]
            node_marginals[nodes] = edge_marginals[nodes].sum(axis=1)
        return node_marginals, edge_marginals


def fit(
    batches: Sequence[tuple[Forest, np.ndarray]],
    num_features: int,
    num_edge_kinds: int,
    num_states: int,
    epochs: int = 12,
    learning_rate: float = 0.3,
    weight_decay: float = 0.01,
) -> TreeModel:
    """Train with AdaGrad to maximize the L2-regularized log-likelihood of each forest's labels."""
    model = TreeModel(
        np.zeros((num_features, num_states)),
        np.zeros((num_edge_kinds, num_states, num_states)),
    )
    params = model.node_weights, model.edge_weights
    squared_grad_sums = [np.ones_like(weights) for weights in params]
    for forest, labels in list(batches) * epochs:
        for weights, gradient, squared_grad_sum in zip(
            params, _gradients(model, forest, labels), squared_grad_sums
        ):
            gradient -= weight_decay * weights
            squared_grad_sum += gradient**2
            weights += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model


def _gradients(
    model: TreeModel, forest: Forest, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients of the node and edge weights: observed minus expected counts."""
    node_marginals, edge_marginals = model.marginals(forest)
    one_hot = np.eye(node_marginals.shape[1])[labels]
    feature_ids = forest.features.ravel()
    num_features = len(model.node_weights)
    node_grads = [
        np.bincount(feature_ids, errors.repeat(forest.features.shape[1]), num_features)
        for errors in (one_hot - node_marginals).T
    ]
    edge_errors = (
        one_hot[forest.parents][:, :, None] * one_hot[:, None, :] - edge_marginals
    )
    edge_errors[forest.levels[0]] = 0
    edge_grads = [
        edge_errors[forest.edge_kinds == kind].sum(axis=0)
        for kind in range(len(model.edge_weights))
    ]
    return np.column_stack(node_grads), np.array(edge_grads)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
