"""Gradient-boosted trees over histograms, for two classes, kept as plain arrays.

All trees are complete and of one depth. Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``,
so a step down a tree is the same arithmetic for all rows and trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pointsmith.session import ship_by_value

ship_by_value(__name__)


class Model(NamedTuple):
    """``feature`` and ``limit`` per tree and inner node, ``leaf`` per tree and leaf, and the log odds to start from."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float


def _split(rows: np.ndarray, node: np.ndarray, slope: np.ndarray, bend: np.ndarray, nodes: int, bins: int,
           ridge: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The feature and the last bin to go left that gain most, for each node of a level."""
    best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.full(nodes, bins)
    for f in range(rows.shape[1]):
        at = node * bins + rows[:, f]
        left_g, left_h = (np.cumsum(np.bincount(at, x, nodes * bins).reshape(nodes, bins), 1) for x in (slope, bend))
        g, h = left_g[:, -1:], left_h[:, -1:]
        gain = left_g ** 2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g ** 2 / (h + ridge)
        gain[(left_h < least) | (h - left_h < least)] = 0
        top = gain.argmax(1)
        more = gain[np.arange(nodes), top] > best + 1e-9
        best[more], feature[more], cut[more] = gain[np.arange(nodes), top][more], f, top[more]
    return feature, cut


def fit(x: np.ndarray, y: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1, bins: int = 64,
        ridge: float = 1.0, least: float = 3.0) -> Model:
    """A model of the chance that ``y`` is 1. Without rows it says one half, with one class nearly that class."""
    odds = (y.sum() + 0.5) / (len(y) - y.sum() + 0.5)
    start = float(np.log(odds))
    feature, leaf = np.zeros((trees, 2 ** depth - 1), np.int64), np.zeros((trees, 2 ** depth))
    limit = np.full(feature.shape, np.inf)
    if len(np.unique(y)) < 2:
        return Model(feature, limit, leaf, start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    rows = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
    sums = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-sums))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            own, cut = _split(rows, node, slope, bend, 2 ** level, bins, ridge, least)
            at = 2 ** level - 1
            feature[t, at:at + len(own)] = own
            limit[t, at:at + len(own)] = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(own, cut, strict=True)]
            node = 2 * node + (rows[np.arange(len(y)), own[node]] > cut[node])
        g, h = (np.bincount(node, v, 2 ** depth) for v in (slope, bend))
        leaf[t] = rate * g / (h + ridge)
        sums += leaf[t][node]
    return Model(feature, limit, leaf, start)


def predict(model: Model, x: np.ndarray) -> np.ndarray:
    """The chance of class 1 for every row of ``x``."""
    feature, limit, leaf, start = model
    inner = feature.shape[1]
    tree, node = np.arange(len(feature)), np.zeros((len(x), len(feature)), np.int64)
    for _ in range((inner + 1).bit_length() - 1):
        value = np.take_along_axis(x, feature[tree, node], 1)
        node = 2 * node + 1 + (value > limit[tree, node])
    return 1 / (1 + np.exp(-start - leaf[tree, node - inner].sum(1)))
