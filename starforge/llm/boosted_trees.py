"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. A split needs ``min_gain`` gain and ``min_rows`` rows per child."""

    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    ridge: float = 1.0
    min_gain: float = 1.0
    min_rows: int = 2


@dataclass(frozen=True)
class BoostedTreesModel:
    """An ensemble of complete binary trees of equal depth, one tree per row of each array.

    Node ``n`` routes a row to node ``2n + 2`` if its value of ``features[n]`` exceeds
    ``thresholds[n]``, otherwise to ``2n + 1``. Nodes without a split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1, vectorized over all rows and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTreesModel:
    """Fit labels in [0, 1] by Newton boosting on log loss. With no rows, the model predicts 0.5."""
    n_internal = 2**params.depth - 1
    model = BoostedTreesModel(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.n_trees, n_internal), np.int64),
        thresholds=np.full((params.n_trees, n_internal), np.inf),
        leaves=np.zeros((params.n_trees, n_internal + 1)),
    )
    if not len(rows):
        return model

    bin_edges = np.array(
        [_compute_bin_edges(column, params.n_bins) for column in rows.T]
    )
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    log_odds = np.full(len(rows), model.base)
    for tree in range(params.n_trees):
        predicted = sigmoid(log_odds)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.int64)
        for level in range(params.depth):
            features, splits = _find_best_splits(
                bins, nodes, 2**level, gradients, hessians, params
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice] = features
            model.thresholds[tree, level_slice] = bin_edges[features, splits]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(rows))] > splits[nodes]
            )
        newton_steps = -np.bincount(nodes, gradients, n_internal + 1)
        newton_steps /= np.bincount(nodes, hessians, n_internal + 1) + params.ridge
        model.leaves[tree] = params.learning_rate * newton_steps
        log_odds += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between evenly spaced quantiles and the next distinct value.

    The last edge and any unused edges are infinite.
    """
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    )
    edges = (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = params.n_bins
    flat_indices = nodes * n_bins + bins
    histograms = [
        [np.bincount(column, weights, n_nodes * n_bins) for column in flat_indices]
        for weights in (gradients, hessians, None)
    ]
    left = np.reshape(histograms, (3, len(bins), n_nodes, n_bins)).cumsum(axis=3)
    total = left[..., -1:]
    right = total - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    has_min_rows = np.minimum(left[2], right[2]) >= params.min_rows
    gains = np.where(has_min_rows, score(left) + score(right) - score(total), -np.inf)
    gains = gains.transpose(1, 0, 2).reshape(n_nodes, -1)
    features, splits = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) >= params.min_gain, splits, n_bins - 1)
