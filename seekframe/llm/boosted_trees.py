"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are bucketed into quantile bins once. Finding a node's best split then needs only the gradient and hessian
sums per feature and bin (Chen and Guestrin, 2016). Only the smaller sibling's histogram is built; the other is
obtained by subtracting it from the parent's (Ke et al., 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training a forest.

    ``l2`` shrinks leaf values toward zero. A split must reduce the total log loss by at least ``min_gain`` and leave
    each child a hessian sum of at least ``min_curvature``, so that a few mislabeled rows cannot get their own leaf.
    """

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 1.0
    min_gain: float = 1.0
    min_curvature: float = 0.25

    def __post_init__(self):
        if (
            min(self.trees, self.depth, self.learning_rate, self.l2, self.min_curvature)
            <= 0
        ):
            raise ValueError(
                "trees, depth, learning_rate, l2 and min_curvature must be positive"
            )


@dataclass(frozen=True)
class Forest:
    """A tree ensemble, with the nodes of all trees stored in parallel arrays.

    A row moves from a node to its ``left`` child, or to ``left + 1`` if its ``feature`` exceeds the ``threshold``. A
    leaf is its own left child with an infinite threshold, so ``depth`` steps always end at a leaf. An internal node
    stores the ``value`` that it would have as a leaf.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Traversal is vectorized over all rows and trees."""
        return _sigmoid(self.bias + self.value[self._paths(features)[-1]].sum(axis=1))

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return a rows-by-features matrix of each feature's contribution to the log-odds, relative to the roots."""
        row_offsets = features.shape[1] * np.arange(len(features))[:, None]
        contribs = np.zeros(features.size)
        for nodes, children in pairwise(self._paths(features)):
            deltas = self.value[children] - self.value[nodes]
            contribs += np.bincount(
                (row_offsets + self.feature[nodes]).ravel(),
                deltas.ravel(),
                features.size,
            )
        return contribs.reshape(features.shape)

    def _paths(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the decision paths: one rows-by-trees matrix of node indices per level, starting at the roots."""
        paths = [np.tile(self.roots, (len(features), 1))]
        for _ in range(self.depth):
            nodes = paths[-1]
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            paths.append(self.left[nodes] + goes_right)
        return paths


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _TreeBuilder:
    """Appends trees to a node table and keeps the training rows' logits up to date."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        bias: float,
        params: BoostingParams,
    ):
        self._columns = features.T
        self._labels = labels
        self._boosting = params
        self._bins = np.array(
            [self._binned(column) for column in self._columns], np.uint8
        )
        self._logits = np.full(len(labels), bias)
        self.nodes: list[_Node | None] = []

    @staticmethod
    def _binned(column: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.sort(column), column) * BINS // max(len(column), 1)

    def add_tree(self) -> int:
        """Fit one tree as a Newton step on the log loss, and return the index of its root."""
        probs = _sigmoid(self._logits)
        rows = np.arange(len(self._labels))
        derivatives = np.array([probs - self._labels, probs * (1 - probs)])
        root = self._reserve(1)
        stack = [(root, rows, self._histogram(rows, derivatives), self._boosting.depth)]
        while stack:
            node, rows, hist, max_depth = stack.pop()
            self.nodes[node] = leaf = self._as_leaf(node, hist)
            if not max_depth or (split := self._best_split(hist)) is None:
                self._logits[rows] += leaf.value
                continue
            left, right = self._divide(node, rows, *split)
            smaller_hist = self._histogram(min(left, right, key=len), derivatives)
            left_hist = smaller_hist if len(left) <= len(right) else hist - smaller_hist
            child = self.nodes[node].left
            stack += [
                (child, left, left_hist, max_depth - 1),
                (child + 1, right, hist - left_hist, max_depth - 1),
            ]
        return root

    def _reserve(self, count: int) -> int:
        self.nodes += [None] * count
        return len(self.nodes) - count

    def _histogram(self, rows: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
        """Sum the gradients and hessians of ``rows`` by feature and bin."""
        bins = self._bins.take(rows, axis=1)
        return np.array(
            [
                [np.bincount(col, deriv, BINS) for col in bins]
                for deriv in derivatives.take(rows, axis=1)
            ]
        )

    def _best_split(self, hist: np.ndarray) -> tuple[int, int] | None:
        """Return the best split as ``(feature, last bin of the left child)``, or ``None`` if no split qualifies."""

        def score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self._boosting.l2) / 2

        left = hist.cumsum(axis=2)
        total = left[:, :, -1:]
        is_valid = (
            np.minimum(left[1], (total - left)[1]) >= self._boosting.min_curvature
        )
        gains = np.where(
            is_valid, score(left) + score(total - left) - score(total), -np.inf
        )
        return (
            divmod(int(gains.argmax()), BINS)
            if gains.max() >= self._boosting.min_gain
            else None
        )

    def _divide(
        self, node: int, rows: np.ndarray, feature: int, last_bin: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``node`` at the midpoint between the two sides' values, and return the left and right rows."""
        goes_right = self._bins[feature, rows] > last_bin
        values = self._columns[feature, rows].astype(np.float64)
        threshold = (values[~goes_right].max() + values[goes_right].min()) / 2
        self.nodes[node] = _Node(
            feature, threshold, self._reserve(2), self.nodes[node].value
        )
        return rows[~goes_right], rows[goes_right]

    def _as_leaf(self, node: int, hist: np.ndarray) -> _Node:
        gradient, hessian = hist[:, 0].sum(axis=1)
        return _Node(
            0,
            math.inf,
            node,
            -self._boosting.learning_rate * gradient / (hessian + self._boosting.l2),
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest to finite float32 ``features`` and ``labels`` in [0, 1]. With no training rows, it predicts 0.5."""
    bias = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    builder = _TreeBuilder(features, labels, bias, params)
    roots = np.array([builder.add_tree() for _ in range(params.trees)])
    return Forest(
        bias, params.depth, roots, *map(np.array, zip(*builder.nodes, strict=True))
    )
