"""Gradient-boosted trees on numeric columns, with monotonic constraints, in numpy.

A fitted model is four arrays with one row for each tree and one column for each
node of a complete binary tree, so scoring is a few array look-ups for all rows
at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Node arrays: the children of node ``i`` are ``2i + 1`` (at most the threshold) and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = (self.feature.shape[1] + 1).bit_length() - 2
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return total


def _best_split(bins, slope, curve, monotonic, low, high, penalty):
    """Gain, feature, bin and child values of the best allowed split of some rows."""
    best = (1e-6, 0, 0, 0.0, 0.0)
    value = lambda g, h: np.clip(-g / (h + penalty), low, high)
    quality = lambda g, h, v: -(g * v + 0.5 * (h + penalty) * v * v)
    all_g, all_h = slope.sum(), curve.sum()
    whole = quality(all_g, all_h, value(all_g, all_h))
    for feature, sign in enumerate(monotonic):
        g = np.cumsum(np.bincount(bins[:, feature], slope, BINS))[:-1]
        h = np.cumsum(np.bincount(bins[:, feature], curve, BINS))[:-1]
        left, right = value(g, h), value(all_g - g, all_h - h)
        gain = quality(g, h, left) + quality(all_g - g, all_h - h, right) - whole
        gain = np.where((h > 1) & (all_h - h > 1) & (sign * (right - left) >= 0), gain, 0)
        at = int(np.argmax(gain))
        if gain[at] > best[0]:
            best = (float(gain[at]), feature, at, float(left[at]), float(right[at]))
    return best


def fit(
    x: np.ndarray, labels: np.ndarray, monotonic: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, penalty: float = 1.0
) -> Trees:
    """Fit to labels 0 and 1.

    ``monotonic`` has a sign for each column: the log odds never fall (1) or
    never rise (-1) as the column grows; 0 leaves it free.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    nodes = 2 ** (depth + 1) - 1
    model = Trees(
        np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)), float(np.log(share / (1 - share)))
    )
    score = np.full(len(x), model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = p - labels, p * (1 - p)
        held = {0: (np.arange(len(x)), -np.inf, np.inf, 0.0)}
        for node in range(nodes):
            rows, low, high, own = held.pop(node)
            if 2 * node + 2 >= nodes:
                model.value[tree, node] = rate * own
                score[rows] += rate * own
                continue
            gain, feature, at, left, right = _best_split(bins[rows], slope[rows], curve[rows], monotonic, low, high, penalty)
            if gain <= 1e-6:  # all rows go left and keep the value
                held[2 * node + 1], held[2 * node + 2] = (rows, low, high, own), (rows[:0], low, high, own)
                continue
            model.feature[tree, node], model.threshold[tree, node] = feature, edges[feature][at]
            goes = bins[rows, feature] > at
            middle, sign = (left + right) / 2, monotonic[feature]
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[sign]
            held[2 * node + 1] = (rows[~goes], *bounds[0], left)
            held[2 * node + 2] = (rows[goes], *bounds[1], right)
    return model
