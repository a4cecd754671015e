"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import sigmoid


class BoostingConfig(NamedTuple):
    """Training hyperparameters."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    least_leaf_hessian: float = 0.25
    feature_share: float = 0.5


class Forest(NamedTuple):
    """Complete binary trees, one per row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Values above a node's threshold go right. Nodes that don't split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's class 1 probability, traversing all trees one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.bias + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Minimize log loss with Newton boosting, fitting each tree on a random feature subset."""
    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), bias)
    rng = np.random.default_rng(0)
    features_per_tree = max(1, round(config.feature_share * len(binned)))
    trees = []
    for _ in range(config.trees):
        probs = sigmoid(logits)
        feature_ids = rng.permutation(len(binned))[:features_per_tree]
        splits, split_bins, leaf_values, leaf_ids = _grow_tree(
            binned[feature_ids], probs - labels, probs * (1 - probs), config
        )
        logits += leaf_values[leaf_ids]
        trees.append(
            (feature_ids[splits], edges[feature_ids[splits], split_bins], leaf_values)
        )
    return Forest(bias, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper edges of quantile bins, midway between values and padded with infinity."""
    edges = np.full(num_bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_indices = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree and return its split features, split bins, leaf values and each sample's leaf."""
    sample_ids = np.arange(len(gradients))
    nodes = np.zeros(len(gradients), np.intp)
    split_features, split_bins = [], []
    for level in range(config.depth):
        flat_bins = nodes * config.bins + binned
        histograms = [
            _build_histograms(flat_bins, w, 2**level, config.bins)
            for w in (gradients, hessians)
        ]
        split_feature, split_bin = _find_best_splits(*histograms, config)
        nodes = 2 * nodes + (
            binned[split_feature[nodes], sample_ids] > split_bin[nodes]
        )
        split_features.append(split_feature)
        split_bins.append(split_bin)
    grad_sums, hess_sums = (
        np.bincount(nodes, w, 2**config.depth) for w in (gradients, hessians)
    )
    leaf_values = -config.learning_rate * grad_sums / (hess_sums + config.l2)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        leaf_values,
        nodes,
    )


def _build_histograms(
    flat_bins: np.ndarray, weights: np.ndarray, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Sum ``weights`` by node, feature and bin."""
    sums = [
        np.bincount(bins, weights, num_nodes * num_bins).reshape(num_nodes, num_bins)
        for bins in flat_bins
    ]
    return np.stack(sums, axis=1)


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""
    left_g = gradients.cumsum(axis=2)
    left_h = hessians.cumsum(axis=2)
    right_g = left_g[..., -1:] - left_g
    right_h = left_h[..., -1:] - left_h
    scores = left_g**2 / (left_h + config.l2) + right_g**2 / (right_h + config.l2)
    is_valid = np.minimum(left_h, right_h) >= config.least_leaf_hessian
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(len(gradients), -1)
    split_feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return split_feature, np.where(gains.max(axis=1) > 0, split_bin, config.bins - 1)
