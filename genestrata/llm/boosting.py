"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_child_weight: float = 0.01
    feature_share: float = 0.5
    seed: int = 0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _quantile_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each midway between two distinct values, padded with inf."""
    distinct = np.unique(values)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
    )
    indices = distinct.searchsorted(quantiles[quantiles < distinct[-1]])
    edges = (distinct[indices] + distinct[indices + 1]) / 2
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    grad_hess: np.ndarray,
    settings: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature (row of ``bins``) and last left bin for a level's ``width`` nodes.

    ``grad_hess`` holds each example's gradient and Hessian. A node with no positive-gain split
    sends all bins left.
    """
    histograms = np.array(
        [
            [np.bincount(cells, weights, width * _NUM_BINS) for weights in grad_hess]
            for cells in (nodes * _NUM_BINS + feature_bins for feature_bins in bins)
        ]
    ).reshape(len(bins), 2, width, _NUM_BINS)
    left = histograms.transpose(1, 2, 0, 3).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    is_valid = np.minimum(left[1], right[1]) >= settings.min_child_weight
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        width, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _NUM_BINS - 1)


@dataclass(frozen=True)
class Forest:
    """Complete trees of equal depth, one per row. Node ``n`` has children ``2n+1`` and ``2n+2``.

    Attributes:
        features, thresholds: The split at each internal node. Values above the threshold go right.
        leaves: Each leaf's contribution, added to the initial log odds ``base``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    @classmethod
    def fit(
        cls, examples: np.ndarray, labels: np.ndarray, settings: BoostingConfig
    ) -> "Forest":
        """Minimise the logistic loss with Newton steps. With no examples, every score is 0.5."""
        base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        tree_count = settings.trees if len(labels) else 0
        leaf_count = 2**settings.depth
        forest = cls(
            np.zeros((tree_count, leaf_count - 1), np.int64),
            np.zeros((tree_count, leaf_count - 1)),
            np.zeros((tree_count, leaf_count)),
            base,
        )
        if tree_count:
            forest._grow(examples, labels, settings)
        return forest

    def _grow(
        self, examples: np.ndarray, labels: np.ndarray, settings: BoostingConfig
    ) -> None:
        edges = np.array([_quantile_bin_edges(values) for values in examples.T])
        bins = np.array(
            [
                bin_edges.searchsorted(values)
                for bin_edges, values in zip(edges, examples.T)
            ]
        )
        margins = np.full(len(labels), self.base)
        example_indices = np.arange(len(labels))
        rng = np.random.default_rng(settings.seed)
        features_per_tree = max(1, round(len(bins) * settings.feature_share))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            sampled = rng.permutation(len(bins))[:features_per_tree]
            probs = _sigmoid(margins)
            sampled_bins = bins[sampled]
            grad_hess = np.array([probs - labels, probs * (1 - probs)])
            nodes = np.zeros(len(labels), np.int64)
            for width in 2 ** np.arange(settings.depth):
                feature, split_bin = _find_best_splits(
                    sampled_bins, nodes, width, grad_hess, settings
                )
                level = slice(width - 1, 2 * width - 1)
                features[level], thresholds[level] = (
                    sampled[feature],
                    edges[sampled[feature], split_bin],
                )
                nodes = 2 * nodes + (
                    sampled_bins[feature[nodes], example_indices] > split_bin[nodes]
                )
            gradient, hessian = (
                np.bincount(nodes, weights, len(leaves)) for weights in grad_hess
            )
            leaves[:] = -settings.learning_rate * gradient / (hessian + settings.l2)
            margins += leaves[nodes]

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorised over examples and trees at each level."""
        tree_count, internal_node_count = self.features.shape
        trees = np.arange(tree_count)
        rows = np.arange(len(examples))[:, None]
        nodes = np.zeros((len(examples), tree_count), np.int64)
        for _ in range(internal_node_count.bit_length()):
            values = examples[rows, self.features[trees, nodes]]
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - internal_node_count].sum(axis=1)
        )
