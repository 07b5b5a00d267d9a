"""Gradient-boosted trees with monotonic constraints, fitted and scored with numpy.

Every tree is complete and of one depth, so a forest is three arrays: the
feature and the threshold of each inner node, and the value of each leaf.
Scoring walks all rows and all trees down one level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` are (trees, 2**depth - 1), ``leaf`` is (trees, 2**depth)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        inner = self.feature.shape[1]
        tree = np.arange(len(self.feature))
        at = np.zeros((len(rows), len(tree)), np.int64)
        row = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            right = rows[row, self.feature[tree, at]] > self.threshold[tree, at]
            at = 2 * at + 1 + right
        return _sigmoid(self.base + self.leaf[tree, at - inner].sum(axis=1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: Sequence[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    l2: float = 1.0,
    min_hessian: float = 1.0,
) -> Forest:
    """Fit boosted trees to 0/1 labels.

    ``monotone`` holds for each feature +1 (the probability never falls as
    it grows), -1 (never rises) or 0 (free).  A split on such a feature is
    taken only if its two sides are in order, and the midpoint between them
    then bounds all values below either side.
    """
    n, features = rows.shape
    sign = np.asarray(monotone)[:, None]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(features)], axis=1)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    score = np.full(n, base)
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))

    def value(gradient, hessian, low, high):
        return np.clip(-gradient / (hessian + l2), low, high)

    def loss(gradient, hessian, at):
        return gradient * at + 0.5 * (hessian + l2) * at * at

    for t in range(trees):
        p = _sigmoid(score)
        gradient, hessian = p - labels, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            sums = np.empty((2, width, features, bins))
            for f in range(features):
                key = node * bins + binned[:, f]
                sums[0, :, f] = np.bincount(key, gradient, width * bins).reshape(width, bins)
                sums[1, :, f] = np.bincount(key, hessian, width * bins).reshape(width, bins)
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            right = whole - left
            lo, hi = low[:, None, None], high[:, None, None]
            at_left, at_right = value(*left, lo, hi), value(*right, lo, hi)
            gain = loss(*whole, value(*whole, lo, hi)) - loss(*left, at_left) - loss(*right, at_right)
            allowed = (left[1] >= min_hessian) & (right[1] >= min_hessian) & (sign * (at_right - at_left) >= 0)
            gain = np.where(allowed, gain, 0.0).reshape(width, -1)
            best = gain.argmax(axis=1)
            next_low, next_high = np.repeat(low, 2), np.repeat(high, 2)
            goes_right = np.zeros(n, bool)
            for k in range(width):
                f, b = divmod(int(best[k]), bins)
                if gain[k, best[k]] <= 1e-9 or b >= len(cuts[f]):
                    continue  # all rows go left
                feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
                goes_right |= (node == k) & (binned[:, f] > b)
                middle = (at_left[k, f, b] + at_right[k, f, b]) / 2
                if monotone[f] > 0:
                    next_high[2 * k], next_low[2 * k + 1] = middle, middle
                elif monotone[f] < 0:
                    next_low[2 * k], next_high[2 * k + 1] = middle, middle
            node, low, high = 2 * node + goes_right, next_low, next_high
        leaf[t] = rate * value(
            np.bincount(node, gradient, inner + 1), np.bincount(node, hessian, inner + 1), low, high
        )
        score = score + leaf[t, node]
    return Forest(feature, threshold, leaf, base)
