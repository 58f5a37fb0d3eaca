"""Gradient-boosted decision trees on histograms, for two classes.

Every column is cut into bins by its quantiles; the best split of a node is read off the
sums of gradients and curvatures per bin. All trees have the same depth and are kept as
flat arrays, level by level: the children of node i are 2i + 1 and 2i + 2, so a batch of
rows walks down all trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    column: np.ndarray  # (trees, inner nodes): column to compare
    threshold: np.ndarray  # (trees, inner nodes): larger values go right
    leaf: np.ndarray  # (trees, leaves): what a tree adds to the log-odds
    base: float


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
    least_weight: float = 5.0, shrink: float = 1.0,
) -> Trees:
    """Fits trees to ``rows`` (rows x columns) and 0/1 ``labels`` by logistic loss."""
    n, columns = rows.shape
    edges = [np.unique(np.quantile(rows[:, c], np.linspace(0, 1, bins + 1)[1:-1])) for c in range(columns)]
    binned = np.stack([np.searchsorted(e, rows[:, c]) for c, e in enumerate(edges)], axis=1)
    cell = binned + np.arange(columns) * bins
    limits = np.full((columns, bins), np.inf)
    for c, e in enumerate(edges):
        limits[c, : len(e)] = e
    mean = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(mean / (1 - mean)))
    inner = 2**depth - 1
    column, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    log_odds = np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-log_odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)  # within its level
        for level in range(depth):
            at = (node[:, None] * (columns * bins) + cell).ravel()
            size = 2**level * columns * bins
            sums = [np.bincount(at, np.repeat(w, columns), size).reshape(-1, columns, bins) for w in (slope, bend)]
            (left, left_bend), (all_, all_bend) = [s.cumsum(2) for s in sums], [s.sum(2, keepdims=True) for s in sums]
            right, right_bend = all_ - left, all_bend - left_bend
            gain = left**2 / (left_bend + shrink) + right**2 / (right_bend + shrink) - all_**2 / (all_bend + shrink)
            gain[(left_bend < least_weight) | (right_bend < least_weight) | np.isinf(limits)] = 0
            best = gain.reshape(2**level, -1).argmax(1)
            useful = gain.reshape(2**level, -1)[np.arange(2**level), best] > 1e-9
            here = slice(2**level - 1, 2 ** (level + 1) - 1)
            column[t, here] = best // bins
            threshold[t, here] = np.where(useful, limits.ravel()[best], np.inf)
            node = 2 * node + (rows[np.arange(n), column[t, here][node]] > threshold[t, here][node])
        steps = np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + shrink)
        leaf[t] = rate * steps
        log_odds += leaf[t][node]
    return Trees(column, threshold, leaf, base)


def predict(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """The chance of label 1 for every row."""
    count, inner = trees.column.shape
    tree, row = np.arange(count)[None, :], np.arange(len(rows))[:, None]
    node = np.zeros((len(rows), count), np.int64)
    while inner and node.size and node[0, 0] < inner:
        node = 2 * node + 1 + (rows[row, trees.column[tree, node]] > trees.threshold[tree, node])
    return 1 / (1 + np.exp(-(trees.base + trees.leaf[tree, node - inner].sum(1))))
