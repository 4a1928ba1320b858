"""A generalised additive model with pairwise interactions for two classes.

Every feature, and every chosen pair of features, has a lookup table over its bins. Shallow trees are boosted in turn
on one feature at a time and added into these tables, so that a score is a constant plus one table entry per feature
and pair. Fitting works on a bounded sample in memory; scoring takes any number of rows in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 32, 8
RATE, SMOOTHING = 0.15, 2.0


@dataclass
class AdditiveModel:
    constant: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row."""
        total = np.full(len(features), self.constant)
        for table, column in zip(self.tables, _binned(features, self.edges)):
            total += table[column]
        coarse = _binned(features, self.pair_edges)
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, cycles: int = 120, pairs: int = 6) -> AdditiveModel:
    """Fits the features' own tables first, then those of the ``pairs`` that explain most of what is left.

    Without rows of both classes, every score is the smoothed share of class 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges, pair_edges = ([_cuts(column, n) for column in features.T] for n in (BINS, PAIR_BINS))
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], pair_edges)
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    total = np.full(len(labels), model.constant)
    columns = _binned(features, edges)
    for _ in range(cycles):
        for table, column in zip(model.tables, columns):
            step = _tree(*_sums(total, labels, column, len(table)))
            table += step
            total += step[column]
    coarse = _binned(features, pair_edges)
    size = PAIR_BINS + 1
    cells = {(a, b): coarse[a] * size + coarse[b] for a, b in combinations(range(len(coarse)), 2)}

    def step_of(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        slope, weight = (s.reshape(size, size) for s in _sums(total, labels, cells[pair], size * size))
        return _pair_tree(slope, weight)

    chosen = sorted(cells, key=lambda pair: step_of(pair)[1], reverse=True)[:pairs]
    model.pairs = {pair: np.zeros((size, size)) for pair in chosen}
    for _ in range(cycles // 2):
        for pair in chosen:
            step = step_of(pair)[0]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.empty(0)


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T)]


def _sums(total: np.ndarray, labels: np.ndarray, column: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    chance = 1 / (1 + np.exp(-total))
    return np.bincount(column, labels - chance, bins), np.bincount(column, chance * (1 - chance), bins)


def _gains(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The gain of a cut after each bin but the last, along the last axis."""
    left, w = slope.cumsum(-1)[..., :-1], weight.cumsum(-1)[..., :-1]
    right, v = slope.sum(-1, keepdims=True) - left, weight.sum(-1, keepdims=True) - w
    return left**2 / (w + SMOOTHING) + right**2 / (v + SMOOTHING)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of a tree over neighbouring bins."""
    if depth == 0 or len(slope) < 2:
        return np.full(len(slope), RATE * slope.sum() / (weight.sum() + SMOOTHING))
    cut = int(_gains(slope, weight).argmax()) + 1
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The step and gain of the best tree that cuts the first feature, then the second on either side."""
    best, found = -1.0, np.zeros(slope.shape)
    for cut in range(1, len(slope)):
        sides = [(slope[:cut].sum(0), weight[:cut].sum(0)), (slope[cut:].sum(0), weight[cut:].sum(0))]
        gain = sum(_gains(*side).max() for side in sides)
        if gain > best:
            best = gain
            found = np.vstack([np.tile(_tree(*side, 1), (n, 1)) for side, n in zip(sides, (cut, len(slope) - cut))])
    return found, best - slope.sum() ** 2 / (weight.sum() + SMOOTHING)
