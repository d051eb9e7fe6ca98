"""Gradient-boosted trees with log loss, stored as arrays so that a task can score all its rows level by level."""

from dataclasses import dataclass

import numpy as np

from postsieve.llm.kernels.network import sigmoid

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees.

    Node k routes a row to node 2k + 2 if its feature value exceeds the threshold, and to node 2k + 1 otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, rows):
        trees = zip(self.features, self.thresholds, self.leaves)
        return sum((_predict_tree(rows, *tree) for tree in trees), np.zeros(len(rows)))


def _predict_tree(rows, features, thresholds, leaves):
    values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    node = np.zeros(len(rows), np.intp)
    for _ in range(len(features).bit_length()):
        node += (
            node
            + 1
            + (values.take(row_offsets + features.take(node)) > thresholds.take(node))
        )
    return leaves.take(node - len(features))


def fit_trees(
    rows,
    labels,
    n_trees,
    depth,
    seed,
    learning_rate=0.3,
    l2_penalty=5.0,
    rows_per_tree=6000,
):
    """Fit an ensemble by Newton boosting on binned features.

    Each tree uses a random half of the features and a sample of the rows weighted by absolute residual.
    """
    rng = np.random.default_rng(seed)
    logits = np.zeros(len(rows))
    trees = []
    bin_edges = np.quantile(
        rows, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), axis=0, method="lower"
    ).T
    binned = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, rows.T)
        ]
    )
    for _ in range(n_trees):
        probabilities = sigmoid(logits)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sample_probs = np.minimum(
            rows_per_tree * np.abs(residuals) / np.abs(residuals).sum(), 1
        )
        row_idx = np.flatnonzero(rng.random(len(rows)) < sample_probs)
        feature_idx = rng.permutation(rows.shape[1])[: (rows.shape[1] + 1) // 2]
        weighted = (
            residuals[row_idx] / sample_probs[row_idx],
            hessians[row_idx] / sample_probs[row_idx],
        )
        columns, bins, leaves = _grow_tree(
            binned[row_idx][:, feature_idx], *weighted, depth, l2_penalty
        )
        trees.append(
            (
                feature_idx[columns],
                bin_edges[feature_idx[columns], bins],
                learning_rate * leaves,
            )
        )
        logits += _predict_tree(rows, *trees[-1])
    return BoostedTrees(*map(np.array, zip(*trees)))


def _grow_tree(binned, residuals, hessians, depth, l2_penalty):
    """Fit one tree. Return each split's column, the last bin that each split sends left, and the leaf values."""
    n_rows, n_cols = binned.shape
    flat_bins = binned + np.arange(n_cols) * _NUM_BINS
    node = np.zeros(n_rows, np.intp)
    columns = []
    bins = []
    for level in range(depth):
        hist_idx = (flat_bins + node[:, None] * n_cols * _NUM_BINS).ravel()
        cum_residual, cum_hessian = (
            np.bincount(hist_idx, values.repeat(n_cols), n_cols * _NUM_BINS << level)
            .reshape(-1, n_cols, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + l2_penalty
        )
        gains = (cum_residual**2 / (cum_hessian + l2_penalty) + right_gain)[..., :-1]
        split_column, split_bin = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), _NUM_BINS - 1
        )
        columns.append(split_column)
        bins.append(split_bin)
        node = 2 * node + (
            binned[np.arange(n_rows), split_column[node]] > split_bin[node]
        )
    leaves = np.bincount(node, residuals, 1 << depth) / (
        np.bincount(node, hessians, 1 << depth) + l2_penalty
    )
    return np.concatenate(columns), np.concatenate(bins), leaves
