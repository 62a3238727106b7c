"""Boosted trees per stock: one tree against an exhaustive search, and the stored models."""

from __future__ import annotations

import numpy as np

from tickerflow.operators.trees import Boosting, TreeSettings, fit_trees
from tickerflow.plans import stock_trees


def plain_tree(x, y, s, depth=0):
    """Forecast of every row by trying every split of every feature, one by one."""
    def leaf(v):
        return np.sign(v.sum()) * max(abs(v.sum()) - s.l1, 0) / (len(v) + s.l2)

    def score(v):
        return max(abs(v.sum()) - s.l1, 0) ** 2 / (len(v) + s.l2) / 2

    best = (0, None, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= max(s.min_child_weight, 1):
                gain = score(y[left]) + score(y[~left]) - score(y) - s.gamma
                if gain > best[0] + 1e-12:
                    best = (gain, f, cut)
    if depth == s.max_depth or best[1] is None:
        return np.full(len(y), leaf(y))
    out, left = np.empty(len(y)), x[:, best[1]] <= best[2]
    for side in (left, ~left):
        out[side] = plain_tree(x[side], y[side], s, depth + 1)
    return out


def test_trees_match_exhaustive_search():
    draw = np.random.default_rng(2)
    for s in (TreeSettings(1.0, 3), TreeSettings(0.5, 4, gamma=0.3, min_child_weight=4, l1=0.5, l2=2), TreeSettings(1.0, 10, l2=0)):
        x = draw.integers(0, 12, (80, 4)).astype(float)
        y = x[:, 0] * (x[:, 1] > 5) + draw.normal(size=80)
        rest, want = y - y.mean(), np.full(80, y.mean())
        for _ in range(3):
            step = s.learning_rate * plain_tree(x, rest, s)
            rest, want = rest - step, want + step
        assert np.allclose(fit_trees(x, y, s, 3).predict(x), want)


def test_models_side_by_side_equal_models_alone():
    draw = np.random.default_rng(4)
    x, unseen = draw.normal(size=(90, 5)), draw.normal(size=(20, 5))
    y = x[:, 0] * (x[:, 1] > 0) + draw.normal(size=90) / 4
    settings = [stock_trees.trial_settings(t) for t in range(60)]
    models = Boosting(x, y, settings, unseen)
    models.grow(3)
    assert np.allclose(models.forecast[:, 90:], [fit_trees(x, y, s, 3).predict(unseen) for s in settings])
    # Models that stay go on from the trees they have.
    models.keep(np.array([41, 7]))
    models.grow(4)
    assert np.allclose(models.forecast[:, 90:], [fit_trees(x, y, settings[t], 7).predict(unseen) for t in (41, 7)])


def test_report_and_stored_models(spark, sf001, tmp_path):
    store = str(tmp_path / "trees")
    first = stock_trees.train_stock_trees(spark, sf001, 12, store).toPandas().set_index("stock").sort_index()
    assert (first["status"] == "ok").all() and (first["nrmse"] < 0.1).all()
    assert first["max_depth"].between(3, 10).all() and (first["n_train"] >= 30).all()
    again = stock_trees.train_stock_trees(spark, sf001, 12, store).toPandas().set_index("stock").sort_index()
    assert first.equals(again)
    # The same models aren't better than the stored ones.
    kept = spark.read.parquet(store)
    assert kept.count() == len(first) and {"trained_at", "settings", "rmse"} <= set(kept.columns)


def test_other_stocks_change_nothing(spark, sf001):
    rows = stock_trees.feature_rows(spark, sf001)
    stock = rows.select("stock").first()[0]
    all_of_them, alone = (stock_trees.stock_histories(r) for r in (rows, rows.where(rows.stock == stock)))
    found = [
        stock_trees.fit_models(h, stock_trees.search_settings(h, 4)).where(f"stock = '{stock}'").first() for h in (all_of_them, alone)
    ]
    assert found[0] == found[1]
