"""Gradient-boosted trees for two classes, held in flat numpy arrays.

Small training samples only: ``fit`` runs in one process. Features can be
bound to act in one direction: with sign +1 the score never falls as the
feature grows, with -1 it never rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in a row; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return total


def fit(
    rows: np.ndarray,
    classes: np.ndarray,
    signs: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    least: int = 10,
    ridge: float = 1.0,
) -> Trees:
    """Boost ``trees`` trees on the logistic loss, splitting at feature quantiles.

    With one class only, or without rows, the model always answers that class
    (class 1 without rows).
    """
    share = float(np.clip(classes.mean(), 1e-6, 1 - 1e-6)) if len(classes) else 1 - 1e-6
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(np.unique(classes)) > 1:
        cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for x in rows.T]
        codes = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], axis=1)
        total = np.full(len(rows), base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = classes - chance, chance * (1 - chance)
            roots.append(len(nodes))
            _grow(nodes, np.arange(len(rows)), codes, cuts, slope, bend, signs, depth, least, ridge, -np.inf, np.inf)
            tree = _flat(nodes, roots[-1:], depth, 0.0, rate)
            total += tree.score(rows)
    return _flat(nodes, roots, depth, base, rate)


def _flat(nodes: list[list[float]], roots: list[int], depth: int, base: float, rate: float) -> Trees:
    table = np.array(nodes, float).reshape(-1, 5)
    feature, left, right = (table[:, i].astype(np.int64) for i in (0, 2, 3))
    return Trees(np.array(roots, np.int64), feature, table[:, 1], left, right, table[:, 4] * rate, depth, base)


def _grow(nodes, own, codes, cuts, slope, bend, signs, depth, least, ridge, low, high) -> int:
    """Add the subtree of the rows ``own``; its values stay within ``low`` and ``high``."""

    def worth(g, h):
        return np.clip(g / (h + ridge), low, high)

    def gain(g, h):
        w = worth(g, h)
        return g * w - 0.5 * (h + ridge) * w * w

    me, g, h = len(nodes), slope[own].sum(), bend[own].sum()
    nodes.append([0, 0.0, me, me, float(worth(g, h))])
    best, choice = 1e-6, None
    for f in range(codes.shape[1] if depth and len(own) >= 2 * least else 0):
        code, n = codes[own, f], len(cuts[f]) + 1
        gl = np.cumsum(np.bincount(code, slope[own], n))[:-1]
        hl = np.cumsum(np.bincount(code, bend[own], n))[:-1]
        nl = np.cumsum(np.bincount(code, minlength=n))[:-1]
        better = gain(gl, hl) + gain(g - gl, h - hl) - gain(g, h)
        allowed = (nl >= least) & (len(own) - nl >= least)
        allowed &= signs[f] * (worth(g - gl, h - hl) - worth(gl, hl)) >= 0
        better = np.where(allowed, better, 0.0)
        if len(better) and better.max() > best:
            cut = int(better.argmax())
            best, choice = better[cut], (f, cut, float(worth(gl[cut], hl[cut])), float(worth((g - gl)[cut], (h - hl)[cut])))
    if choice:
        f, cut, a, b = choice
        middle, goes_left = (a + b) / 2, codes[own, f] <= cut
        # On a bound feature the two sides may not cross each other further down.
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        first, second = bounds.get(int(signs[f]), ((low, high), (low, high)))
        args = codes, cuts, slope, bend, signs, depth - 1, least, ridge
        left = _grow(nodes, own[goes_left], *args, *first)
        right = _grow(nodes, own[~goes_left], *args, *second)
        nodes[me] = [f, float(cuts[f][cut]), left, right, 0.0]
    return me
