"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from farelane.llm.examples import logistic


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, tree shape and regularization."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_examples: int = 3
    # Fraction of features sampled per tree, so that no single feature dominates.
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its ``feature`` exceeds the ``threshold``. Nodes without a split have an
    infinite threshold, so all samples are traversed to the same depth.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, vectorizing each level over samples and trees."""
        trees = np.arange(len(self.feature))
        num_internal_nodes = self.feature.shape[1]
        node = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return logistic(
            self.base + self.leaf[trees, node - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no samples, the model predicts 0.5."""
    num_trees = settings.trees if len(samples) else 0
    num_leaves = 2**settings.depth
    model = BoostedTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((num_trees, num_leaves - 1), np.int64),
        threshold=np.full((num_trees, num_leaves - 1), np.inf),
        leaf=np.zeros((num_trees, num_leaves)),
    )
    if not num_trees:
        return model
    edges = np.stack([_bin_edges(column, settings.bins) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    rng = np.random.default_rng(settings.seed)
    sample_indices = np.arange(len(samples))
    log_odds = np.full(len(samples), model.base)

    for tree in range(num_trees):
        probs = logistic(log_odds)
        grad, hess = labels - probs, probs * (1 - probs)
        subset = rng.permutation(len(edges))[
            : max(1, int(len(edges) * settings.feature_share))
        ]
        node = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(settings.depth):
            best, split_bin = _find_best_splits(
                binned[subset], node, width, grad, hess, settings
            )
            feature = subset[best]
            level = slice(width - 1, 2 * width - 1)
            model.feature[tree, level], model.threshold[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        grad_sum = np.bincount(node, grad, num_leaves)
        hess_sum = np.bincount(node, hess, num_leaves)
        model.leaf[tree] = settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        log_odds += model.leaf[tree, node]
    return model


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: half at quantiles, half uniform to cover gaps between classes."""
    quantile_edges = np.quantile(
        values, np.linspace(0, 1, num_bins // 2, endpoint=False)
    )
    uniform_edges = np.linspace(
        values.min(), values.max(), num_bins - num_bins // 2 + 1
    )[1:-1]
    return np.append(np.sort(np.concatenate([quantile_edges, uniform_edges])), np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and split bin (the last to go left) for each node in a level."""
    num_bins = settings.bins
    hist_indices = node * num_bins + binned

    def sum_by_side(weights: np.ndarray | None) -> np.ndarray:
        hists = np.stack(
            [np.bincount(idx, weights, num_nodes * num_bins) for idx in hist_indices]
        )
        left = hists.reshape(-1, num_nodes, num_bins).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    score = (sum_by_side(grad) ** 2 / (sum_by_side(hess) + settings.l2)).sum(axis=0)
    is_valid = sum_by_side(None).min(axis=0) >= settings.min_leaf_examples
    gain = (
        np.where(is_valid, score - score[:, :, -1:], 0)
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), num_bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, num_bins - 1)
