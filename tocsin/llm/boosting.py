"""Gradient-boosted trees for binary classification, with calibrated probabilities.

The trees are oblivious: all nodes at a given depth use the same split. A model is therefore three
small arrays, and a task scores a batch of rows with one comparison and one lookup per tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_BINS = 32

# Rows whose absolute residual is within this tolerance are excluded from the next split search.
_CONVERGENCE_TOLERANCE = 2e-3


@dataclass(frozen=True)
class BoostedTrees:
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, rows: np.ndarray) -> np.ndarray:
        level_bits = 1 << np.arange(self.features.shape[1])
        total = np.zeros(len(rows))
        for features, thresholds, leaf_values in zip(
            self.features, self.cuts, self.leaves
        ):
            total += leaf_values[(rows[:, features] > thresholds) @ level_bits]
        return total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(rows) + self.intercept)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy of the model calibrated with Platt scaling on held-out ``rows``."""
        positives = labels.sum()
        high = (positives + 1) / (positives + 2)
        low = 1 / (len(labels) - positives + 2)
        targets = np.where(labels, high, low)
        design = np.column_stack([self.margins(rows), np.ones(len(rows))])
        weights = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(design @ weights)
            hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, design.T @ (targets - probs))
        return replace(self, slope=weights[0], intercept=weights[1])


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees by minimizing the logistic loss, adding one tree per Newton step."""
    thresholds = np.full((rows.shape[1], _BINS), np.inf, np.float32)
    for feature_thresholds, column in zip(thresholds, rows.T):
        edges = _bin_edges(column)
        feature_thresholds[: len(edges)] = edges
    bins = np.column_stack(
        list(map(np.searchsorted, thresholds, rows.T))
    ) + _BINS * np.arange(len(thresholds))

    splits = np.zeros((trees, depth), int)
    leaf_values = np.zeros((trees, 1 << depth))
    margins = np.zeros(len(rows))
    for tree in range(trees):
        probs = _sigmoid(margins)
        derivatives = np.array([labels - probs, probs * (1 - probs)])
        is_active = np.abs(derivatives[0]) > _CONVERGENCE_TOLERANCE
        active_bins = bins[is_active]
        weights = derivatives[:, is_active].repeat(len(thresholds), axis=1)
        leaf_ids = np.zeros(len(rows), int)
        for level in range(depth):
            hist_indices = active_bins + thresholds.size * leaf_ids[is_active, None]
            best = splits[tree, level] = _find_best_split(
                hist_indices, weights, (1 << level, *thresholds.shape)
            )
            leaf_ids |= (bins[:, best // _BINS] > best) << level
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 1 << depth) for values in derivatives
        )
        leaf_values[tree] = learning_rate * residual_sums / (hessian_sums + 1)
        margins += leaf_values[tree, leaf_ids]
    return BoostedTrees(splits // _BINS, thresholds.ravel()[splits], leaf_values)


def _find_best_split(
    hist_indices: np.ndarray, weights: np.ndarray, shape: tuple[int, int, int]
) -> int:
    """Return the best bin to split after, from (leaf, feature, bin) gradient/Hessian histograms."""
    histograms = [
        np.bincount(hist_indices.ravel(), values, math.prod(shape))
        for values in weights
    ]
    left = np.reshape(histograms, (2, *shape)).cumsum(axis=-1)
    right = left[..., -1:] - left
    return (
        (left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1))
        .sum(axis=0)
        .argmax()
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) < _BINS:
        return values
    return np.unique(np.quantile(column, np.linspace(0, 1, _BINS - 1), method="lower"))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
