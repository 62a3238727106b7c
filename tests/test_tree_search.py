"""The shared search over boosted-tree settings: its trees against a plain search, and its early stop."""

from __future__ import annotations

import numpy as np
import pytest

from tickerflow.operators import tree_search

FULL = {"learning_rate": 0.1, "max_depth": 3, "row_sampling": 1.0, "feature_sampling": 1.0}


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: the label follows two of three inputs that take eight values each.
    draw = np.random.default_rng(1)
    x = draw.integers(0, 8, (3000, 3)).astype(float)
    label = 1 + 0.02 * x[:, 0] - 0.03 * (x[:, 1] > 4) + draw.normal(0, 0.01, len(x))
    made = [(f"S{i % 7}", i, bool(i % 5 == 0), float(y), 10.0 + i % 7, *map(float, v)) for i, (y, v) in enumerate(zip(label, x))]
    return spark.createDataFrame(made, "stock string, date int, is_valid boolean, label double, level double, a double, b double, c double")


def plain_tree(x, y, unseen, depth):
    """Forecasts of `unseen` by trying every split of every node."""
    best = (0.0, None, None)
    for f in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            gain = y.var() * len(y) - y[left].var() * left.sum() - y[~left].var() * (~left).sum()
            best = max(best, (gain, f, cut), key=lambda b: b[0])
    _, f, cut = best
    if f is None:
        return np.full(len(unseen), y.mean())
    left, side = x[:, f] <= cut, unseen[:, f] <= cut
    out = np.empty(len(unseen))
    out[side] = plain_tree(x[left], y[left], unseen[side], depth - 1)
    out[~side] = plain_tree(x[~left], y[~left], unseen[~side], depth - 1)
    return out


def test_trees_equal_a_plain_search(rows):
    table = rows.toPandas()
    x, y, valid = table[["a", "b", "c"]].to_numpy(), table["label"].to_numpy(), table["is_valid"].to_numpy()
    forecast, best, expected = np.zeros(len(y)), np.inf, None
    for number in range(4):
        rest = y - forecast
        forecast = forecast + (0.2 if number else 1.0) * plain_tree(x[~valid], rest[~valid], x, 3)
        error = (y - forecast)[valid]
        if (error**2).mean() > best:
            break
        best, expected = (error**2).mean(), np.sqrt(((error * table["level"][valid]) ** 2).mean())
    assert tree_search.validation_rmse(rows, ["a", "b", "c"], [FULL], 4) == pytest.approx([expected])


def test_settings_share_their_passes(rows, monkeypatch):
    passes = []
    grow = tree_search.grow
    monkeypatch.setattr(tree_search, "grow", lambda blocks, settings, *a: passes.append(len(settings)) or grow(blocks, settings, *a))
    settings = [FULL, {**FULL, "row_sampling": 0.5, "feature_sampling": 0.4}, {**FULL, "max_depth": 5}]
    together = tree_search.validation_rmse(rows, ["a", "b", "c"], settings, 3)
    assert passes[0] == 3 and len(passes) <= 3
    # Neither the settings beside it nor the way rows are dealt change a setting's result.
    assert tree_search.validation_rmse(rows.repartition(3), ["a", "b", "c"], settings[:2], 3) == pytest.approx(together[:2])


def test_a_tree_that_raises_the_error_is_left_out(rows):
    # Steps of twice the rest times 1.5 overshoot, so only the first tree counts.
    wild = {**FULL, "learning_rate": 1.5}
    once, often = (tree_search.validation_rmse(rows, ["a", "b", "c"], [wild], n)[0] for n in (1, 5))
    assert once == often
