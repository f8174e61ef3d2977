"""A generalised additive model with pairwise interactions, boosted in cycles over lookup tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 32, 8


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over a histogram (of one or two features) split ``depth`` times along its best axis."""
    total, mass = gradient.sum(), weight.sum()
    best, cut = 0.0, None
    for axis in range(gradient.ndim if depth else 0):
        others = tuple(a for a in range(gradient.ndim) if a != axis)
        left, left_mass = np.cumsum(gradient.sum(others))[:-1], np.cumsum(weight.sum(others))[:-1]
        gain = left**2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1) - total**2 / (mass + 1)
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, total / (mass + 1))
    axis, place = cut
    halves = zip(*(np.split(h, [place], axis) for h in (gradient, weight)))
    return np.concatenate([_shallow_tree(g, w, depth - 1) for g, w in halves], axis)


class AdditiveModel:
    """Log-odds as a sum of one table look-up per feature and per chosen pair of features."""

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.15) -> AdditiveModel:
        """``x`` is rows by features, ``y`` 0 or 1. Without rows, or with one kind only, the score is constant."""
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) if len(y) else np.zeros(0) for column in x.T]
        bins = self._bins(x)
        self.tables = [np.zeros(BINS) for _ in self.edges]
        self.pairs, self.pair_tables = [], []
        if 0 < y.sum() < len(y):
            self._boost(y, [(b,) for b in bins.T], self.tables, BINS, rounds, rate)
            self._choose_pairs(bins, y - self._share(bins), pairs)
            coarse = bins * PAIR_BINS // BINS
            self.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in self.pairs]
            places = [(coarse[:, a], coarse[:, b]) for a, b in self.pairs]
            self._boost(y, places, self.pair_tables, PAIR_BINS, rounds // 2, rate, self._log_odds(bins))
        return self

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)], axis=1)

    def _boost(self, y, places, tables, size, rounds, rate, log_odds=None) -> None:
        """Each round gives every table in turn one small step towards what is still unexplained."""
        log_odds = np.full(len(y), self.base) if log_odds is None else log_odds
        for _ in range(rounds):
            for place, table in zip(places, tables):
                share = 1 / (1 + np.exp(-log_odds))
                flat = np.ravel_multi_index(place, table.shape)
                sums = [np.bincount(flat, v, table.size).reshape(table.shape) for v in (y - share, share * (1 - share))]
                step = rate * _shallow_tree(*sums)
                table += step
                log_odds += step[place]

    def _choose_pairs(self, bins: np.ndarray, residual: np.ndarray, count: int) -> None:
        """The pairs whose joint bins explain most of what single features leave over."""
        coarse, gains = bins * PAIR_BINS // BINS, []
        for a, b in combinations(range(bins.shape[1]), 2):
            flat = coarse[:, a] * PAIR_BINS + coarse[:, b]
            total, mass = np.bincount(flat, residual), np.bincount(flat)
            gains.append(((total**2 / (mass + 5)).sum(), (a, b)))
        self.pairs = [pair for _, pair in sorted(gains, reverse=True)[:count]]

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for column, table in zip(bins.T, self.tables):
            total += table[column]
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return total

    def _share(self, bins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._log_odds(bins)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row, from 0 to 1."""
        return self._share(self._bins(x)) if len(x) else np.zeros(0)
