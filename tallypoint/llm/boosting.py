"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``l2`` regularizes leaf values; splits are chosen from ``bins`` quantiles."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 2.0
    bins: int = 64


class Tree(NamedTuple):
    """A complete binary tree. Node ``n`` branches to ``2n + 2`` above its threshold, else to ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.int64)
        row_indices = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (rows[row_indices, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


class BoostedTrees(NamedTuple):
    prior: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss. With fewer than two classes, fit only the prior."""
        num_positives = labels.sum()
        model = cls(
            float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))),
            [],
        )
        if not 0 < num_positives < len(labels):
            return model
        bin_edges = np.stack(
            [_candidate_thresholds(column, config.bins) for column in rows.T]
        )
        binned = np.stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        margins = np.full(len(labels), model.prior)
        for _ in range(config.trees):
            probs = 1 / (1 + np.exp(-margins))
            tree = _grow_tree(
                binned, bin_edges, probs - labels, probs * (1 - probs), config
            )
            model.trees.append(tree)
            margins += tree.predict(rows)
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.prior)
        )


class IsotonicCalibration(NamedTuple):
    """A non-decreasing, piecewise-linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
        """Fit by pooling adjacent violators (PAVA). Interpolating between pool centers preserves order."""
        values, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for pool in np.stack(
            [counts, np.bincount(inverse, labels), counts * values], axis=1
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        sizes, positives, margin_sums = np.transpose(pools or [[1, 0, 0]])
        return cls(margin_sums / sizes, positives / sizes)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def _candidate_thresholds(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return evenly sampled midpoints between distinct values, ending with infinity (no split)."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[
        np.linspace(0, len(midpoints) - 1, num_bins).round().astype(np.int64)
    ]


def _grow_tree(
    binned: np.ndarray,
    bin_edges: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> Tree:
    """Grow a tree level by level from histograms of the gradients and Hessians."""
    nodes, features, thresholds = np.zeros(len(gradients), np.int64), [], []
    for level in range(config.depth):
        histogram_indices, shape = nodes * config.bins + binned, (2**level, config.bins)
        grad_sum, hess_sum = (
            np.stack(
                [
                    np.bincount(indices, terms, np.prod(shape)).reshape(shape)
                    for indices in histogram_indices
                ],
                axis=1,
            ).cumsum(axis=2)
            for terms in (gradients, hessians)
        )
        gains = grad_sum**2 / (hess_sum + config.l2)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + config.l2
        )
        feature, split_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), config.bins
        )
        features.append(feature)
        thresholds.append(bin_edges[feature, split_bin])
        nodes = 2 * nodes + (
            binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
    grad_sum, hess_sum = (
        np.bincount(nodes, terms, 2**config.depth) for terms in (gradients, hessians)
    )
    leaves = -config.learning_rate * grad_sum / (hess_sum + config.l2)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)
