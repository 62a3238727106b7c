"""Validation error of boosted trees under many settings, in passes over the rows that all settings share.

The rows are cut into bins once and kept as blocks of arrays. A pass adds up every open node's
histograms for all settings at once, Spark sums them per setting, and only the chosen splits return.
The trees follow MLlib's boosting: the first tree counts in full, later ones learn twice what is
left of the label and count by the learning rate.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Rows of a block: their arrays for one setting fit into a core's cache.
BLOCK = 16384
LEAF = 255


@dataclass(frozen=True)
class Block:
    """Some rows, those to learn from first. `rest` is what each setting's trees leave of the label."""

    learned: int
    bins: np.ndarray
    key: np.ndarray
    label: np.ndarray
    level: np.ndarray
    rest: dict[int, np.ndarray] = field(default_factory=dict)


@dataclass
class Tree:
    """A growing tree. A node's right child follows its left one; a leaf leads to itself.

    The nodes from `first` on are its newest level, and `picked` has the features each may split by.
    """

    weight: float
    row_sampling: float
    seed: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    picked: np.ndarray
    first: int = 0
    depth: int = 0

    def place(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row reaches."""
        at, start, flat = np.zeros(len(bins), np.intp), np.arange(len(bins)) * bins.shape[1], bins.ravel()
        for _ in range(self.depth):
            at = self.left.take(at) + (flat.take(start + self.feature.take(at)) > self.cut.take(at))
        return at

    def sampled(self, key: np.ndarray) -> np.ndarray:
        """Rows that shape this tree. It hangs on their keys only, not on how they are dealt."""
        mixed = (key ^ np.uint64(self.seed)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return np.flatnonzero((mixed >> np.uint64(11)) < np.uint64(self.row_sampling * 2**53))

    def split(self, mean: np.ndarray, gains: np.ndarray, pick: np.ndarray, cut: np.ndarray, sides: np.ndarray) -> None:
        """Split the newest nodes that gain by it; their children become the newest level."""
        size, nodes = len(self.left), np.flatnonzero(gains)
        self.value[self.first:] = self.weight * mean
        inner, children = self.first + nodes, size + np.arange(2 * len(nodes))
        self.feature[inner], self.cut[inner], self.left[inner] = self.picked[nodes, pick[nodes]], cut[nodes], children[::2]
        self.feature = np.append(self.feature, np.zeros(len(children), np.intp))
        self.cut = np.append(self.cut, np.full(len(children), LEAF, np.uint8))
        self.left = np.append(self.left, children)
        self.value = np.append(self.value, self.weight * sides[nodes].ravel())
        self.first, self.depth = size, self.depth + 1


def pick_features(draw: np.random.Generator, nodes: int, features: int, share: float) -> np.ndarray:
    """A random choice of features for every node."""
    return draw.random((nodes, features)).argsort(1)[:, : int(np.ceil(share * features))]


def pack(batches: Iterable[pd.DataFrame], cuts: Sequence[np.ndarray]) -> Iterator[Block]:
    """Rows of (is_valid, key, label, level, features...) as blocks."""

    def block(rows: pd.DataFrame) -> Block:
        rows = rows.sort_values("is_valid", kind="stable")
        columns = [np.searchsorted(c, rows.iloc[:, 4 + i].to_numpy(), "left") for i, c in enumerate(cuts)]
        return Block(int((~rows["is_valid"]).sum()), np.stack(columns, axis=1).astype(np.uint8),
                     rows["key"].to_numpy().astype(np.uint64), rows["label"].to_numpy(), rows["level"].to_numpy())

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= BLOCK:
            yield block(pd.concat(held))
            held, size = [], 0
    if size:
        yield block(pd.concat(held))


def level_histograms(blocks: Iterable[Block], trees: dict[int, Tree]) -> Iterator[tuple[int, np.ndarray]]:
    """Per setting: row counts and sums of the rest by newest node, picked feature and bin."""
    out = {t: np.zeros((2, *tree.picked.shape, BINS)) for t, tree in trees.items()}
    for block in blocks:
        for t, tree in trees.items():
            rows = tree.sampled(block.key[: block.learned])
            bins, rest = block.bins.take(rows, 0), block.rest.get(t, block.label).take(rows)
            node = tree.place(bins) - tree.first
            if tree.first:
                newest = np.flatnonzero(node >= 0)
                bins, rest, node = bins.take(newest, 0), rest.take(newest), node.take(newest)
            start, flat = np.arange(len(bins)) * bins.shape[1], bins.ravel()
            counts, sums = out[t]
            for i, feature in enumerate(np.ascontiguousarray(tree.picked.T)):
                cell = node * BINS + flat.take(start + feature.take(node))
                counts[:, i] += np.bincount(cell, minlength=len(feature) * BINS).reshape(-1, BINS)
                sums[:, i] += np.bincount(cell, rest, len(feature) * BINS).reshape(-1, BINS)
    yield from out.items()


def best_splits(histograms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: its mean, whether a split lowers the squared error, the best one's feature and bin, and both sides' means."""
    whole = histograms[:, :, :1].sum(-1, keepdims=True)
    left = histograms.cumsum(-1)[..., :-1]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(whole[0] > 0, whole[1] / whole[0], 0.0)
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] * mean
        means = np.stack([left[1] / left[0], right[1] / right[0]], axis=-1)
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0.0).reshape(len(mean), -1)
    best, nodes = gain.argmax(1), np.arange(len(mean))
    pick, cut = np.divmod(best, BINS - 1)
    return mean.ravel(), gain[nodes, best] > 0, pick, cut, means[nodes, pick, cut]


def grow(blocks: RDD, settings: dict[int, dict], number: int, features: int) -> dict[int, Tree]:
    """The next tree of every setting, `number` trees after its first, a level of all of them per pass."""
    draws = {t: np.random.default_rng((t, number)) for t in settings}
    trees = {
        t: Tree(2 * s["learning_rate"] if number else 1.0, s["row_sampling"], int(draws[t].integers(2**63)),
                np.zeros(1, np.intp), np.full(1, LEAF, np.uint8), np.zeros(1, np.intp), np.zeros(1),
                pick_features(draws[t], 1, features, s["feature_sampling"]))
        for t, s in settings.items()
    }
    growing = trees
    while growing:
        sums = blocks.mapPartitions(partial(level_histograms, trees=growing))
        found = sums.reduceByKey(np.add, min(len(growing), blocks.getNumPartitions())).mapValues(best_splits).collect()
        for t, splits in found:
            tree = trees[t]
            tree.split(*splits)
            tree.picked = pick_features(draws[t], len(tree.left) - tree.first, features, settings[t]["feature_sampling"])
        growing = {t: tree for t, tree in growing.items() if len(tree.picked) and tree.depth < settings[t]["max_depth"]}
    return trees


def advance(block: Block, trees: dict[int, Tree]) -> Block:
    """The block with the forecasts of new trees taken off the rest."""
    return replace(block, rest={
        t: block.rest.get(t, block.label) - tree.value[tree.place(block.bins)] for t, tree in trees.items()
    })


def squared_errors(block: Block) -> np.ndarray:
    """Per setting, over the validation rows: their number, and the squared errors of label and of price."""
    rest, level = np.stack(list(block.rest.values()))[:, block.learned:], block.level[block.learned:]
    return np.stack([np.full(len(rest), len(level)), (rest**2).sum(1), ((rest * level) ** 2).sum(1)], axis=1)


def validation_rmse(rows: DataFrame, inputs: Sequence[str], settings: Sequence[dict], trees: int) -> list[float]:
    """RMSE in price units on the rows flagged `is_valid`, per setting, after boosting on the others.

    A setting gets `trees` trees, or fewer when one raises its validation error; that tree is left
    out. `rows` are read twice, so callers pass a stored copy.
    """
    spark = rows.sparkSession
    shares = [i / BINS for i in range(1, BINS)]
    cuts = [np.unique(c) for c in rows.where(~F.col("is_valid")).approxQuantile(list(inputs), shares, 0.001)]
    parts = max(spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    keyed = rows.select("is_valid", F.xxhash64("stock", "date").alias("key"), "label", "level", *inputs)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in pack(batches, cuts):
            yield pd.DataFrame({"block": [pickle.dumps(block)]})

    stored = keyed.repartition(parts, "key").mapInPandas(packed, "block binary")
    blocks = stored.rdd.map(lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
    active, best = dict(enumerate(settings)), {}
    for number in range(trees):
        if not active:
            break
        grown = grow(blocks, active, number, len(inputs))
        moved = blocks.map(partial(advance, trees=grown)).persist(StorageLevel.MEMORY_AND_DISK)
        errors = dict(zip(grown, moved.map(squared_errors).reduce(np.add)))
        blocks.unpersist()
        blocks = moved
        active = {t: s for t, s in active.items() if t not in best or errors[t][1] <= best[t][1]}
        best.update({t: errors[t] for t in active})
    blocks.unpersist()
    return [float(np.sqrt(best[t][2] / best[t][0])) for t in range(len(settings))]
