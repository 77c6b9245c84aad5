"""Gradient-boosted binary classifier, small enough to train on a sample and ship to tasks.

Spark ML's trees can only score rows in the JVM. A page's nodes are parsed, scored and decoded in
a single step, so using Spark ML would require shuffling every node back to its page.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.fitting import sigmoid

N_BINS = 32
LEARNING_RATE = 0.25
L2_PENALTY = 10.0
# Each tree samples about this many examples, weighted by error, and this fraction of the features.
EXAMPLES_PER_TREE = 8_000
FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class Tree:
    """A complete binary tree rooted at 1. Values above node ``n``'s threshold go to ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        n_examples = features.shape[1]
        n_leaves = len(self.leaf_values)
        example_ids = np.arange(n_examples)
        node = np.ones(n_examples, np.int64)
        row_starts = self.features * n_examples
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                features.take(row_starts[node] + example_ids) > self.thresholds[node]
            )
        return self.leaf_values[node - n_leaves]


def predict_log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the log odds of class 1 for ``features`` of shape ``(n_features, n_examples)``."""
    return sum((tree(features) for tree in trees), np.zeros(features.shape[1]))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees sequentially, each taking a Newton step on the current ensemble's logistic loss."""
    rng = np.random.default_rng(0)
    edges = np.sort(features)[:, np.linspace(0, len(labels) - 1, N_BINS).astype(int)]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features, strict=True)], np.uint8
    )
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        predicted = sigmoid(margins)
        errors = predicted - labels
        sample_probs = np.minimum(
            1, EXAMPLES_PER_TREE * np.abs(errors) / np.abs(errors).sum()
        )
        example_ids = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_ids = rng.permutation(len(features))[
            : max(1, int(FEATURE_FRACTION * len(features)))
        ]
        derivatives = (
            np.array([errors, predicted * (1 - predicted)])[:, example_ids]
            / sample_probs[example_ids]
        )
        split_features, split_bins, leaf_values = _grow_tree(
            bins[np.ix_(feature_ids, example_ids)], derivatives, depth
        )
        trees.append(
            Tree(
                feature_ids[split_features],
                edges[feature_ids[split_features], split_bins],
                leaf_values,
            )
        )
        margins += trees[-1](features)
    return trees


def _grow_tree(
    bins: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level, choosing splits from gradient and Hessian histograms."""
    n_features, n_examples = bins.shape
    split_features, split_bins = np.zeros((2, 1 << depth), np.int64)
    global_bins = bins + N_BINS * np.arange(n_features)[:, None]
    weights, node_ids = np.tile(derivatives, n_features), np.zeros(n_examples, np.int64)
    for n_nodes in 1 << np.arange(depth):
        shape = n_nodes, n_features, N_BINS
        keys = (global_bins + node_ids * n_features * N_BINS).ravel()
        left = np.array(
            [np.bincount(keys, d, np.prod(shape)).reshape(shape) for d in weights]
        )
        left = left.cumsum(axis=-1)
        gains = sum(
            grad**2 / (hess + L2_PENALTY)
            for grad, hess in (left, left[..., -1:] - left)
        )
        best_feature, best_bin = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), N_BINS
        )
        split_features[n_nodes : 2 * n_nodes], split_bins[n_nodes : 2 * n_nodes] = (
            best_feature,
            best_bin,
        )
        node_ids = 2 * node_ids + (
            bins[best_feature[node_ids], np.arange(n_examples)] > best_bin[node_ids]
        )
    grad, hess = (np.bincount(node_ids, d, 1 << depth) for d in derivatives)
    return (
        split_features,
        split_bins,
        -LEARNING_RATE * (grad / (hess + L2_PENALTY)).clip(-4, 4),
    )
