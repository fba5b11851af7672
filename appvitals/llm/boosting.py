"""Gradient-boosted trees for binary classification, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEAF_PENALTY = 1.0
_MIN_LEAF_CURVATURE = 0.5


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per row. Node i has children 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        num_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "Forest":
        """Fit on binned features, taking one Newton step on the logistic loss per tree."""
        bin_edges = np.array([_bin_edges(column) for column in x.T])
        bins = np.column_stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        )
        base_margin = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        margins, trees = np.full(len(y), base_margin), []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            features, split_bins, leaf_values, leaf_idx = _grow_tree(
                bins, probs - y, probs * (1 - probs), depth
            )
            margins += learning_rate * leaf_values[leaf_idx]
            trees.append(
                (features, bin_edges[features, split_bins], learning_rate * leaf_values)
            )
        return cls(*map(np.array, zip(*trees)), base_margin)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated log odds for each row."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(x), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(x, self.features[tree_idx, node_idx], axis=1)
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return self.base + self.leaves[tree_idx, node_idx - num_internal_nodes].sum(
            axis=1
        )


@dataclass(frozen=True)
class CalibratedForests:
    """One forest per fold, with an isotonic curve mapping their mean margin to a probability."""

    forests: tuple[Forest, ...]
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        folds: np.ndarray,
        num_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.15,
    ) -> "CalibratedForests":
        """Fit one forest per fold and calibrate on the out-of-fold margins.

        With fewer than two non-empty folds, the model predicts the positive class rate, or 0 if
        there is no training data.
        """
        if len(set(folds)) < 2:
            return cls((), np.zeros(1), np.array([y.sum() / max(len(y), 1)]))
        forests, margins = [], np.empty(len(y))
        for fold in sorted(set(folds)):
            is_holdout = folds == fold
            forests.append(
                Forest.fit(
                    x[~is_holdout], y[~is_holdout], num_trees, depth, learning_rate
                )
            )
            margins[is_holdout] = forests[-1].margins(x[is_holdout])
        return cls(tuple(forests), *fit_isotonic(margins, y))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict the calibrated positive class probability for each row."""
        margin_sum = sum(
            (forest.margins(x) for forest in self.forests), np.zeros(len(x))
        )
        return np.interp(
            margin_sum / max(len(self.forests), 1), self.knots, self.chances
        )


def fit_isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators (PAVA); return knots and values."""
    unique_x, inverse, counts = np.unique(x, return_inverse=True, return_counts=True)
    pools = []
    for low, total, count in zip(unique_x, np.bincount(inverse, y), counts):
        high = low
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, prev_total, prev_count = pools.pop()
            total = total + prev_total
            count = count + prev_count
        pools.append((low, high, total, count))
    pools = np.array(pools)
    knots, first_idx = np.unique(pools[:, :2], return_index=True)
    return knots, (pools[:, 2] / pools[:, 3])[first_idx // 2]


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges from distinct values to preserve resolution for sparse features."""
    unique_values = np.unique(values)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a single tree level by level.

    Return the split features, split bins, leaf values and each row's leaf index.
    """
    num_rows, num_features = bins.shape
    offsets = bins + np.arange(num_features) * _BINS
    weights = np.repeat(gradients, num_features), np.repeat(hessians, num_features)
    node_idx, splits = np.zeros(num_rows, np.int64), []
    for level in range(depth):
        shape = (1 << level, num_features, _BINS)
        histogram_idx = (offsets + node_idx[:, None] * (num_features * _BINS)).ravel()
        left = [
            np.bincount(histogram_idx, v, np.prod(shape)).reshape(shape).cumsum(2)
            for v in weights
        ]
        right = [sums[..., -1:] - sums for sums in left]
        gain = sum(g**2 / (h + _LEAF_PENALTY) for g, h in (left, right))
        # The last bin sends all rows to the left child, which is equivalent to not splitting.
        gain[..., :-1][
            np.minimum(left[1], right[1])[..., :-1] < _MIN_LEAF_CURVATURE
        ] = -np.inf
        feature, split_bin = np.divmod(
            gain.reshape(len(gain), -1).argmax(axis=1), _BINS
        )
        node_idx = 2 * node_idx + (
            bins[np.arange(num_rows), feature[node_idx]] > split_bin[node_idx]
        )
        splits.append((feature, split_bin))
    gradient_sums, hessian_sums = (
        np.bincount(node_idx, v, 1 << depth) for v in (gradients, hessians)
    )
    return (
        *map(np.concatenate, zip(*splits)),
        -gradient_sums / (hessian_sums + _LEAF_PENALTY),
        node_idx,
    )
