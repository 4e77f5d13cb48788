"""Gradient-boosted trees with logistic loss, for a dense feature matrix that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hopspan.llm.arrays import sigmoid

_NUM_BINS = 32
_TREE_DEPTH = 3
_NUM_LEAVES = 1 << _TREE_DEPTH
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row, with internal nodes in breadth-first order."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 50,
        learning_rate: float = 0.25,
    ) -> BoostedTrees:
        """Grow each tree level by level from gradient and Hessian histograms."""
        bin_edges = np.stack(
            [_compute_bin_edges(column) for column in feature_matrix.T]
        )
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix.T)]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        rows = np.arange(len(labels))
        split_features, split_bins = np.zeros((2, num_trees, _NUM_LEAVES - 1), np.intp)
        leaves = np.zeros((num_trees, _NUM_LEAVES))

        for tree in range(num_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for num_nodes in 1 << np.arange(_TREE_DEPTH):
                best_features, best_bins = _find_best_splits(
                    bins, nodes, num_nodes, residuals, hessians
                )
                split_features[tree, num_nodes - 1 : 2 * num_nodes - 1] = best_features
                split_bins[tree, num_nodes - 1 : 2 * num_nodes - 1] = best_bins
                nodes = 2 * nodes + (
                    bins[rows, best_features[nodes]] > best_bins[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, stat, _NUM_LEAVES) for stat in (residuals, hessians)
            )
            leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
            margins += leaves[tree, nodes]
        return cls(
            base_margin, split_features, bin_edges[split_features, split_bins], leaves
        )

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        tree_ids = np.arange(len(self.leaves))
        nodes = np.zeros((len(feature_matrix), len(tree_ids)), np.intp)
        for _ in range(_TREE_DEPTH):
            values = np.take_along_axis(
                feature_matrix, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.base + self.leaves[tree_ids, nodes - (_NUM_LEAVES - 1)].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge: a midpoint between distinct values, or infinity for the last."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    indices = (
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _NUM_BINS - 1))
        .round()
        .astype(int)
    )
    return np.concatenate(
        [midpoints[indices], np.full(_NUM_BINS - len(indices), np.inf)]
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = bins.shape[1]
    hist_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            hist_indices,
            np.repeat(stat, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + _L2_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )
