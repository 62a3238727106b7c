"""Boosted regression trees for one stock's rows, grown level by level from histograms.

A stock has one row per trading day, so its rows always fit into a task. Spark deals the stocks; the
functions here only fit and apply the trees of one of them, for many settings at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np

BINS = 32
# Models whose trees grow in one pass; the arrays of more would not fit into a core's cache.
ABREAST = 50


@dataclass(frozen=True)
class TreeSettings:
    """How trees are grown: sampling rates per tree, and what holds back splits and leaf values."""

    learning_rate: float = 0.1
    max_depth: int = 4
    row_sampling: float = 1.0
    feature_sampling: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    l1: float = 0.0
    l2: float = 1.0


@dataclass
class Trees:
    """All trees in one list of nodes. A node's right child follows its left one; leaves have left -1."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            while (inner := self.left[at] >= 0).any():
                right = x[rows[inner], self.feature[at[inner]]] > self.threshold[at[inner]]
                at[inner] = self.left[at[inner]] + right
            out += self.value[at]
        return out


def cut_points(x: np.ndarray) -> list[np.ndarray]:
    """Thresholds of each feature: at most BINS - 1 of its own values, none of them the largest."""
    cuts = []
    for column in x.T:
        values = np.unique(column)
        picked = np.unique(np.linspace(0, len(values) - 1, BINS).astype(int)) if len(values) > BINS else np.arange(len(values))
        cuts.append(values[picked[:-1]])
    return cuts


def split_scores(total: np.ndarray, weight: np.ndarray, l1: np.ndarray) -> np.ndarray:
    return np.maximum(np.abs(total) - l1, 0) ** 2 / weight / 2


class Boosting:
    """Models of several settings that learn the same rows side by side, on squared error.

    One pass over the rows grows a level of every model's tree. A model's trees don't depend on the
    models beside it, and the same rows, settings and seed give the same trees. `forecast` has a line
    per model with its forecasts times `unit`: of the learned rows, then of the `unseen` ones.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, settings: Sequence[TreeSettings], unseen: np.ndarray | None = None,
                 unit: float = 1.0, seed: int = 0):
        self.draw, self.unit, self.learned = np.random.default_rng(seed), unit, len(y)
        self.cuts = cut_points(x)
        rows = x if unseen is None else np.concatenate([x, unseen])
        self.bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(self.cuts, rows.T)], axis=1).astype(np.int32)
        self.base = float(y.mean())
        self.settings = {k: np.array([getattr(s, k) for s in settings]) for k in asdict(settings[0])}
        self.rest = np.zeros((len(settings), len(rows)))
        self.rest[:, : len(y)] = y - self.base
        self.forecast = np.full(self.rest.shape, self.base * unit)

    def keep(self, models: np.ndarray) -> None:
        """Go on with some of the models only."""
        self.settings = {k: v[models] for k, v in self.settings.items()}
        self.rest, self.forecast = self.rest[models], self.forecast[models]

    def grow(self, trees: int = 1) -> list[tuple[np.ndarray, ...]]:
        """Add trees to every model; returns each tree's levels for the models grown last."""
        levels = []
        for _ in range(trees):
            chance, order = self.draw.random(self.learned), self.draw.permutation(self.bins.shape[1])
            for first in range(0, len(self.rest), ABREAST):
                grown = self.grow_tree(slice(first, first + ABREAST), chance, np.argsort(order))
            levels.append(grown)
        return levels

    def grow_tree(self, part: slice, chance: np.ndarray, order: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """A tree for some models. Per level: its nodes' values, which of them split, and by what feature and bin."""
        s, (models, rows) = {k: v[part] for k, v in self.settings.items()}, self.rest[part].shape
        sampled = np.zeros((models, rows), bool)
        sampled[:, : self.learned] = chance < s["row_sampling"][:, None]
        sampled[~sampled.any(1), : self.learned] = True
        picked = order < np.maximum(1, np.round(s["feature_sampling"] * len(order)))[:, None]

        # Only sampled rows shape a tree, but all rows move down in it.
        sampled, rest, step = sampled.ravel(), self.rest[part].ravel(), np.empty(models * rows)
        at, row, node = np.arange(models * rows), np.tile(np.arange(rows), models), np.repeat(np.arange(models), rows)
        model, depth, levels = np.arange(models), 0, []
        while len(model):
            used = np.flatnonzero(sampled)
            held = row[used], node[used], rest[at[used]]
            total, count = self.totals(*held, picked.argmax(1)[model])
            own = {k: s[k][model] for k in ("learning_rate", "max_depth", "gamma", "min_child_weight", "l1", "l2")}
            shrunk = np.sign(total) * np.maximum(np.abs(total) - own["l1"], 0)
            value = own["learning_rate"] * shrunk / (count + own["l2"] + 1e-12)
            split, feature, cut = self.best_splits(*held, total, count, own, picked[model], depth)
            levels.append((value, split, feature, cut))
            moves = split[node]
            step[at[~moves]] = value[node[~moves]]
            at, row, node, sampled = at[moves], row[moves], node[moves], sampled[moves]
            node = 2 * (np.cumsum(split) - 1)[node] + (self.bins[row, feature[node]] > cut[node])
            model, depth = np.repeat(model[split], 2), depth + 1
        step = step.reshape(models, rows)
        self.rest[part] -= step
        self.forecast[part] += step * self.unit
        return levels

    def totals(self, row: np.ndarray, node: np.ndarray, rest: np.ndarray, feature: np.ndarray):
        """Sum and count of every node's rows, added up in the order of one feature."""
        cell = node * BINS + self.bins[row, feature[node]]
        sums = np.bincount(cell, rest, len(feature) * BINS).reshape(-1, BINS)
        return sums.sum(1), np.bincount(node, minlength=len(feature))

    def best_splits(self, row: np.ndarray, node: np.ndarray, rest: np.ndarray, total: np.ndarray, count: np.ndarray,
                    own: dict[str, np.ndarray], picked: np.ndarray, depth: int):
        """Which nodes of a level gain by a split, and the feature and bin of the best one."""
        split, feature, cut = np.zeros(len(total), bool), np.zeros(len(total), int), np.zeros(len(total), int)
        least = np.maximum(own["min_child_weight"], 1)
        may_split = (depth < own["max_depth"]) & (count >= 2 * least)
        # Histograms are laid out for nodes that may split and their picked features only.
        of_node, of_feature = (picked & may_split[:, None]).nonzero()
        if not len(of_node):
            return split, feature, cut
        offsets = np.full(picked.shape, -BINS, np.int32)
        offsets[of_node, of_feature] = np.arange(0, len(of_node) * BINS, BINS)
        used = may_split[node].nonzero()[0]
        cell = offsets[node[used]]
        entry = (cell >= 0).ravel().nonzero()[0]
        cell = (cell + self.bins[row[used]]).ravel()[entry]
        counts = np.bincount(cell, minlength=len(of_node) * BINS)
        sums = np.bincount(cell, rest[used][entry // picked.shape[1]], len(of_node) * BINS)
        # A bin without rows splits like the one before it.
        found = counts.nonzero()[0]
        left, held = sums.reshape(-1, BINS).cumsum(1).ravel()[found], counts.reshape(-1, BINS).cumsum(1).ravel()[found]
        n = of_node[found // BINS]
        others = count[n] - held
        fits = (np.minimum(held, others) >= least[n]).nonzero()[0]
        if not len(fits):
            return split, feature, cut
        found, n, left, held, others = found[fits], n[fits], left[fits], held[fits], others[fits]
        l1, l2 = own["l1"][n], own["l2"][n]
        whole = split_scores(total, count + own["l2"] + 1e-12, own["l1"])
        gain = split_scores(left, held + l2 + 1e-12, l1) + split_scores(total[n] - left, others + l2 + 1e-12, l1)
        gain = gain - whole[n] - own["gamma"][n]
        starts = np.concatenate([[0], (n[1:] != n[:-1]).nonzero()[0] + 1])
        best = np.zeros(len(total))
        best[n[starts]] = np.maximum.reduceat(gain, starts)
        # Of equal gains the first counts, so it is written last.
        top = ((gain == best[n]) & (gain > 0)).nonzero()[0][::-1]
        nodes, chosen = n[top], found[top]
        split[nodes], feature[nodes], cut[nodes] = True, of_feature[chosen // BINS], chosen % BINS
        return split, feature, cut


def fit_trees(x: np.ndarray, y: np.ndarray, s: TreeSettings, trees: int, seed: int = 0) -> Trees:
    """Boost `trees` trees on squared error; the same rows, settings and seed give the same trees."""
    model = Boosting(x, y, [s], seed=seed)
    roots, nodes, size = [], [], 0
    for levels in model.grow(trees):
        roots.append(size)
        for value, split, feature, cut in levels:
            size += len(value)
            threshold = [float(model.cuts[f][b]) if inner else 0.0 for inner, f, b in zip(split, feature, cut)]
            nodes.append((feature, threshold, np.where(split, size + 2 * (np.cumsum(split) - 1), -1), value))
    return Trees(model.base, np.array(roots, int), *(np.concatenate(column) for column in zip(*nodes)))
