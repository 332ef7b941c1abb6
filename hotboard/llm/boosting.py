"""Gradient-boosted decision trees on histograms, in numpy.

Values are replaced by the number of the quantile range that they fall into, so
the best cut of a node is read from sums per range.  All trees have the same
depth and lie in flat arrays, a node's children at twice its place plus 1 and 2:
scoring walks all rows down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
DEPTH = 4
ROUNDS = 80
RATE = 0.2
SMOOTHING = 1.0  # added to the second derivatives of every leaf
LEAST = 1.0  # least sum of second derivatives in a leaf


@dataclass
class Trees:
    """``edges[feature]`` parts the ranges; ``feature``, ``cut`` and ``leaf`` have a row per tree."""

    edges: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def ranges(self, values: np.ndarray) -> np.ndarray:
        """The range of every value, one column per feature."""
        return np.stack([np.searchsorted(edge, column, "left") for edge, column in
                         zip(self.edges, values.T, strict=True)], 1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``values``."""
        ranges, rows = self.ranges(values), np.arange(len(values))
        logit = np.full(len(values), self.start)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (ranges[rows, feature[node]] > cut[node])
            logit += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-logit))


def _best_cuts(slope: np.ndarray, bend: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature and cut of each node from its sums of derivatives by feature and range.

    A node that no cut improves sends all rows to its left child.
    """
    left, weight = np.cumsum(slope, 2), np.cumsum(bend, 2)
    right, other = left[:, :, -1:] - left, weight[:, :, -1:] - weight
    gain = (left**2 / (weight + SMOOTHING) + right**2 / (other + SMOOTHING)
            - left[:, :, -1:]**2 / (weight[:, :, -1:] + SMOOTHING))
    gain[(weight < LEAST) | (other < LEAST)] = 0
    best = gain.reshape(len(gain), -1).argmax(1)
    feature, cut = np.divmod(best, BINS)
    return feature, np.where(gain.reshape(len(gain), -1).max(1) > 1e-9, cut, BINS)


def fit(values: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = ROUNDS) -> Trees:
    """Trees that predict ``label`` (0 or 1) from the columns of ``values``.

    Without rows of both labels every score is the share of label 1 (of none: a half).
    """
    total = weight.sum()
    share = (np.dot(weight, label) + 0.5) / (total + 1)
    quantiles = np.arange(1, BINS) / BINS
    edges = (np.quantile(values, quantiles, axis=0).T if len(values)
             else np.zeros((values.shape[1], BINS - 1)))
    inner = 2**DEPTH - 1
    trees = Trees(edges, np.zeros((0, inner), int), np.zeros((0, inner), int), np.zeros((0, inner + 1)),
                  float(np.log(share / (1 - share))))
    if not 0 < label.sum() < len(label):
        return trees
    ranges = trees.ranges(values)
    size = values.shape[1]
    place = ranges + np.arange(size) * BINS
    logit = np.full(len(label), trees.start)
    grown = []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-logit))
        slope, bend = weight * (label - chance), weight * chance * (1 - chance)
        feature, cut = np.zeros(inner, int), np.full(inner, BINS)
        node, rows = np.zeros(len(label), np.int64), np.arange(len(label))
        for depth in range(DEPTH):
            first, nodes = 2**depth - 1, 2**depth
            at = ((node - first)[:, None] * (size * BINS) + place).ravel()
            sums = [np.bincount(at, np.repeat(part, size), nodes * size * BINS).reshape(nodes, size, BINS)
                    for part in (slope, bend)]
            feature[first:first + nodes], cut[first:first + nodes] = _best_cuts(*sums)
            node = 2 * node + 1 + (ranges[rows, feature[node]] > cut[node])
        node -= inner
        leaf = RATE * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + SMOOTHING)
        logit += leaf[node]
        grown.append((feature, cut, leaf))
    trees.feature, trees.cut, trees.leaf = (np.stack(part) for part in zip(*grown, strict=True))
    return trees
