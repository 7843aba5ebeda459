"""Gradient-boosted trees for binary classification, small enough to run inside any task.

The trees are oblivious: all nodes at a level share one split, so the split results form the bits
of a row's leaf index. This lets a task score its pages' nodes in the same pass that parses them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_SMOOTHING = 1.0
_MAX_STEP = 4.0

# Approximate sample size per tree. Rows are sampled in proportion to their absolute residual.
_ROWS_PER_TREE = 4000


@dataclass(frozen=True)
class TreeEnsemble:
    """The per-level split features and thresholds, and the leaf values, of each tree."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of class 1 from a matrix of shape (features, samples)."""
        total = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.values
        ):
            total += leaf_values[
                _get_leaf_indices(feature_matrix, features, thresholds)
            ]
        return total


def fit(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    count: int = 200,
    depth: int = 6,
    learning_rate: float = 0.2,
) -> TreeEnsemble:
    """Fit `count` trees of `depth` levels (at most 8), each a Newton step on the logistic loss."""
    quantiles = np.arange(_BINS - 1) / (_BINS - 1)
    bin_edges = np.array(
        [_compute_bin_edges(values, quantiles) for values in feature_matrix]
    )
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)], np.uint8
    )
    rng = np.random.default_rng(0)
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(count):
        predicted = (1 + np.tanh(log_odds / 2)) / 2
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        importance = np.abs(residuals) + 1e-12
        sample_probs = np.minimum(_ROWS_PER_TREE * importance / importance.sum(), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted = (
            values[rows] / sample_probs[rows] for values in (residuals, hessians)
        )
        features, split_bins = _find_best_splits(bins[:, rows], *weighted, depth)

        leaves = _get_leaf_indices(bins, features, split_bins)
        resid_sum, hess_sum = (
            np.bincount(leaves, x, 1 << depth) for x in (residuals, hessians)
        )
        leaf_values = learning_rate * np.clip(
            resid_sum / (hess_sum + _SMOOTHING), -_MAX_STEP, _MAX_STEP
        )
        log_odds += leaf_values[leaves]
        trees.append((features, bin_edges[features, split_bins], leaf_values))
    return TreeEnsemble(*map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Compute bin edges halfway between each quantile value and the next distinct value.

    A value that spans several quantiles also gets an edge just below it. Otherwise it would share
    a bin with the rare smaller values, which are often the informative ones.
    """
    ordered = np.sort(values)
    lower = ordered[(quantiles * len(ordered)).astype(int)]
    upper = ordered[
        np.minimum(np.searchsorted(ordered, lower, "right"), len(ordered) - 1)
    ]
    previous = ordered[np.maximum(np.searchsorted(ordered, lower) - 1, 0)]
    is_repeated = np.append(lower[:-1] == lower[1:], False)
    return (lower + np.where(is_repeated, previous, upper)) / 2


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each level's feature and bin to maximize the total gain over its nodes."""
    num_features = len(bins)
    flat_bins = np.arange(num_features)[:, None] * _BINS + bins
    tiled_stats = np.tile(residuals, num_features), np.tile(hessians, num_features)
    leaves = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(depth):
        shape = (1 << level, num_features, _BINS)
        keys = (leaves * num_features * _BINS + flat_bins).reshape(-1)
        histograms = (
            np.bincount(keys, x, np.prod(shape)).reshape(shape) for x in tiled_stats
        )
        cum_resid, cum_hess = (histogram.cumsum(axis=2) for histogram in histograms)
        left_gain = cum_resid**2 / (cum_hess + _SMOOTHING)
        right_gain = (cum_resid[..., -1:] - cum_resid) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _SMOOTHING
        )
        feature, split_bin = divmod(
            (left_gain + right_gain).sum(axis=0)[:, :-1].argmax(), _BINS - 1
        )
        leaves = 2 * leaves + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return tuple(np.array(splits).T)


def _get_leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(feature_matrix.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds.astype(feature_matrix.dtype)):
        leaves += leaves + (feature_matrix[feature] > threshold)
    return leaves
