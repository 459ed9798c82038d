"""Gradient-boosted trees in numpy, for two classes.

Trees are grown on histograms of feature bins and kept as flat node arrays, so
that a batch of rows walks down all trees at once.  A feature can be held
monotonic: +1 means that the score never falls as the feature rises, -1 that
it never rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Node arrays of shape (trees, nodes); a leaf's children are the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        tree = np.arange(len(self.feature))
        at = np.zeros((len(rows), len(tree)), np.int64)
        every = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            low = rows[every, self.feature[tree, at]] <= self.threshold[tree, at]
            at = np.where(low, self.left[tree, at], self.right[tree, at])
        return 1 / (1 + np.exp(-self.base - self.value[tree, at].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, monotonic: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2, least: int = 20) -> Trees:
    """Trees that tell class 1 from class 0.

    ``monotonic`` has -1, 0 or 1 for each feature; ``least`` is the fewest rows
    in a leaf.  With no rows, or one class, the score is that class's share.
    """
    nodes = 2 ** (depth + 1) - 1
    shape = (trees, nodes)
    own = np.tile(np.arange(nodes), (trees, 1))
    out = Trees(np.zeros(shape, np.int64), np.zeros(shape), own.copy(), own.copy(), np.zeros(shape), 0.0, depth)
    share = np.clip(labels.mean() if len(labels) else 1.0, 1e-3, 1 - 1e-3)
    out.base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return out
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    raw = np.full(len(rows), out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        grad, hess = labels - p, p * (1 - p)
        where = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for node in range(2**depth - 1):
            if node not in bounds:
                continue
            mine = np.flatnonzero(where == node)
            split = _best_split(binned[mine], grad[mine], hess[mine], edges, monotonic, bounds[node], least)
            if split is None:
                continue
            f, cut, low_value, high_value = split
            low, high = 2 * node + 1, 2 * node + 2
            out.feature[t, node], out.threshold[t, node] = f, edges[f][cut]
            out.left[t, node], out.right[t, node] = low, high
            where[mine] = np.where(binned[mine, f] <= cut, low, high)
            least_value, most_value = bounds[node]
            middle = (low_value + high_value) / 2
            bounds[low] = (middle if monotonic[f] < 0 else least_value, middle if monotonic[f] > 0 else most_value)
            bounds[high] = (middle if monotonic[f] > 0 else least_value, middle if monotonic[f] < 0 else most_value)
        for leaf in np.unique(where):
            mine = where == leaf
            out.value[t, leaf] = rate * np.clip(_value(grad[mine].sum(), hess[mine].sum()), *bounds[leaf])
        raw += out.value[t, where]
    return out


def _value(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad / (hess + 1.0)


def _best_split(binned, grad, hess, edges, monotonic, bounds, least):
    """The split of highest gain that keeps the order a monotonic feature asks for."""
    best, found = 1e-6, None
    for f, e in enumerate(edges):
        if not len(e):
            continue
        g, h, n = (np.cumsum(np.bincount(binned[:, f], w, len(e) + 1)) for w in (grad, hess, None))
        low, high = np.clip(_value(g[:-1], h[:-1]), *bounds), np.clip(_value(g[-1] - g[:-1], h[-1] - h[:-1]), *bounds)
        whole = np.clip(_value(g[-1], h[-1]), *bounds)
        gain = _gain(g[:-1], h[:-1], low) + _gain(g[-1] - g[:-1], h[-1] - h[:-1], high) - _gain(g[-1], h[-1], whole)
        gain[(n[:-1] < least) | (n[-1] - n[:-1] < least) | (monotonic[f] * (high - low) < 0)] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (f, cut, low[cut], high[cut])
    return found


def _gain(grad, hess, value):
    return grad * value - (hess + 1.0) * value**2 / 2
