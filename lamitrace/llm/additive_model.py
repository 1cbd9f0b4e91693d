"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Every feature, and every chosen pair of features, owns a lookup table over its bins.
Boosting visits the tables in turn; each visit fits a tree of a few leaves to the
remaining error and adds it to the table. Scoring adds up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def _leaf(g: np.ndarray, h: np.ndarray, l2: float) -> np.ndarray:
    return g / (h + l2)


def _best_cut(g: np.ndarray, h: np.ndarray, l2: float) -> tuple[float, int]:
    """(gain, cut): the split of ordered bins into [:cut] and [cut:] that explains most."""
    if len(g) < 2:
        return 0.0, 0
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + l2) + gr**2 / (hr + l2) - g.sum() ** 2 / (h.sum() + l2)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, l2: float) -> np.ndarray:
    """Values per bin of a tree with up to three leaves."""
    out = np.full(len(g), _leaf(g.sum(), h.sum(), l2))
    gain, cut = _best_cut(g, h, l2)
    if gain <= 1e-12:
        return out
    parts = [(0, cut), (cut, len(g))]
    again = [_best_cut(g[a:b], h[a:b], l2) for a, b in parts]
    widest = int(np.argmax([x[0] for x in again]))
    if again[widest][0] > 1e-12:
        a, b = parts.pop(widest)
        parts += [(a, a + again[widest][1]), (a + again[widest][1], b)]
    for a, b in parts:
        out[a:b] = _leaf(g[a:b].sum(), h[a:b].sum(), l2)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """(gain, values per cell) of a tree that cuts both axes once."""
    _, i = _best_cut(g.sum(axis=1), h.sum(axis=1), l2)
    best = (0.0, np.full(g.shape, _leaf(g.sum(), h.sum(), l2)))
    # The first axis may only matter within parts of the second, so more cuts of it are tried.
    for i in {i, *range(1, g.shape[0], max(1, g.shape[0] // 8))} - {0}:
        out, gain = np.empty(g.shape), -(g.sum() ** 2) / (h.sum() + l2)
        for rows in (slice(0, i), slice(i, None)):
            gs, hs = g[rows].sum(axis=0), h[rows].sum(axis=0)
            _, j = _best_cut(gs, hs, l2)
            for cols in (slice(0, j), slice(j, None)):
                a, b = gs[cols].sum(), hs[cols].sum()
                out[rows, cols] = _leaf(a, b, l2)
                gain += a**2 / (b + l2)
        if gain > best[0]:
            best = (float(gain), out)
    return best


@dataclass
class AdditiveModel:
    """cuts per feature, a base log-odds, one table per feature and one per pair."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.cuts)], axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = self.base + sum(t[b[:, j]] for j, t in enumerate(self.tables))
        z = z + sum(t[b[:, i], b[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, max_bins: int = 32, n_pairs: int = 5, rounds: int = 150,
        rate: float = 0.1, l2: float = 1.0) -> AdditiveModel:
    """Fit to rows x and labels y of 0 and 1. Without rows every text gets 0.5."""
    y = np.asarray(y, float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(x[:, j], quantiles)) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if not 0 < y.sum() < len(y):
        return model
    b, z = model.bins(x), np.full(len(y), model.base)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            step = rate * _tree(*slopes(b[:, j], len(table)), l2)
            table += step
            z += step[b[:, j]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(model.tables[i]), len(model.tables[j]))
        cells = b[:, i] * shape[1] + b[:, j]
        g, h = slopes(cells, shape[0] * shape[1])
        return cells, g.reshape(shape), h.reshape(shape)

    gains = {(i, j): _quadrants(*grid(i, j)[1:], l2)[0] for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in sorted(gains, key=gains.get)[-n_pairs:]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            cells, g, h = grid(i, j)
            step = rate * _quadrants(g, h, l2)[1]
            table += step
            z += step.ravel()[cells]
    return model
