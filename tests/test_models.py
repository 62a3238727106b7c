"""Per-stock models, forecasts and picks: brute-force metrics, planted signals, policies and laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerflow.operators import models as ops
from tickerflow.plans import models


@pytest.fixture(scope="module")
def pva(spark, sf001):
    return models.predictions_vs_actual(spark, sf001).toPandas()


def test_fit_recovers_planted_line(spark):
    rng = np.random.default_rng(7)
    rows = []
    for stock, (a, b, c) in {"AAA": (2.0, 0.5, -1.0), "BBB": (-3.0, 1.5, 0.25)}.items():
        for i in range(200):
            x1, x2 = rng.normal(10, 3), rng.normal(-5, 2)
            # A missing input and a constant input, as real rows have.
            rows.append((stock, [None if i % 17 == 0 else x1, x2, 4.0], a + b * x1 + c * x2, "train"))
    df = spark.createDataFrame(rows, "stock string, x array<double>, y double, split string")
    fits = {r.stock: r for r in ops.fit_least_squares(df.where(F.col("x")[0].isNotNull()), ["stock"], 3).collect()}
    assert fits["AAA"].status == "ok"
    assert fits["AAA"].coef[0] == pytest.approx(0.5, abs=1e-4)
    assert fits["AAA"].coef[1] == pytest.approx(-1.0, abs=1e-4)
    assert fits["AAA"].coef[2] == 0.0
    assert fits["BBB"].intercept + fits["BBB"].coef[2] * 4.0 == pytest.approx(-3.0, abs=1e-2)
    scored = df.join(ops.fit_least_squares(df, ["stock"], 3), "stock").select(ops.predict().alias("p"), "y").toPandas()
    assert scored["p"].notna().all()


def test_regression_metrics_brute_force(spark, sf001, pva):
    got = models.regression_metrics(spark, sf001).toPandas().set_index("stock")
    rows = pva[pva["error"].notna()]
    p = len(models.feats.FEATURES)
    assert set(got.index) == set(rows["stock"])
    for stock, g in rows.groupby("stock"):
        n = len(g)
        sse = float((g["error"] ** 2).sum())
        sst = float(((g["actual_close"] - g["actual_close"].mean()) ** 2).sum())
        rmse = math.sqrt(sse / n)
        r2 = 1 - sse / sst if sst > 0 else None
        row = got.loc[stock]
        assert row["n"] == n
        assert row["rmse"] == pytest.approx(rmse, rel=1e-9)
        assert row["nrmse"] == pytest.approx(rmse / g["actual_close"].mean(), rel=1e-9)
        assert row["r2"] == pytest.approx(r2, rel=1e-9)
        if n - p - 1 > 0:
            assert row["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p - 1), rel=1e-9)
        else:
            assert pd.isna(row["adj_r2"])


def test_forecasts_pair_with_the_next_bar(spark, sf001, pva):
    bars = models.common.bars(spark, sf001).select("stock", "date", "close").toPandas()
    by_stock = {s: g.sort_values("date") for s, g in bars.groupby("stock")}
    for r in pva.head(50).itertuples():
        later = by_stock[r.stock][by_stock[r.stock]["date"] > r.feature_date]
        if later.empty:
            assert pd.isna(r.actual_date)
        else:
            assert later.iloc[0]["date"] == r.actual_date
            assert later.iloc[0]["close"] == pytest.approx(r.actual_close)
            assert r.error == pytest.approx(r.prediction - r.actual_close)


def test_reports_read_stored_forecasts(spark, sf001, tmp_path):
    path = str(tmp_path / "forecasts")
    spark.createDataFrame(
        [("AAA", "2023-06-01", 100.0, "ok"), ("AAA", "2023-06-02", None, "failed")],
        "stock string, feature_date string, prediction double, status string",
    ).withColumn("feature_date", F.to_date("feature_date")).write.parquet(path)
    (row,) = models.predictions_vs_actual(spark, sf001, path).collect()
    assert row.error == pytest.approx(100.0 - row.actual_close)
    (worst,) = models.worst_predictions(spark, sf001, forecasts=path).collect()
    assert worst.abs_error == pytest.approx(abs(row.error))
    (metrics,) = models.regression_metrics(spark, sf001, forecasts=path).collect()
    assert metrics.n == 1 and metrics.rmse == pytest.approx(abs(row.error))


def test_models_beat_previous_close(spark, sf001):
    metrics = models.train_price_models(spark, sf001).toPandas()
    ok = metrics[metrics["status"] == "ok"]
    assert len(ok) > 0
    rows = models.feats.with_split(models.feature_table(spark, sf001), 2).where("split = 'test'")
    naive = rows.groupBy("stock").agg(
        (F.sqrt(F.avg((F.col("target") - F.col("prev_adj_close")) ** 2)) / F.avg("target")).alias("nrmse")
    ).toPandas()
    naive = naive[naive["stock"].isin(ok["stock"])]
    assert ok["nrmse"].median() <= naive["nrmse"].median()


def test_predict_statuses(spark, sf001):
    out = models.predict_prices(spark, sf001, stocks=["aaa", "NOSUCH"]).toPandas()
    assert set(out["stock"]) == {"AAA", "NOSUCH"}
    missing = out[out["stock"] == "NOSUCH"]
    assert list(missing["status"]) == ["no_data"] and missing["date"].isna().all()
    scored = out[out["stock"] == "AAA"]
    assert (scored["status"] == "ok").all()
    assert ((pd.to_datetime(scored["date"]) - pd.to_datetime(scored["feature_date"])).dt.days == 1).all()
    assert not out.duplicated(["stock", "feature_date"]).any()


def test_ablation_uses_the_same_rows(spark, sf001):
    out = models.sentiment_ablation(spark, sf001).toPandas()
    wide = out.pivot(index="stock", columns="variant", values="n_test")
    assert set(out["variant"]) == {"with", "without"}
    assert (wide["with"] == wide["without"]).all()


def test_promotion_policies(spark):
    schema = "stock string, trained_at timestamp, rmse double"
    stored = spark.createDataFrame([("A", None, 1.0), ("B", None, 2.0), ("C", None, None)], schema)
    cand = spark.createDataFrame([("A", None, 1.5), ("B", None, 1.0), ("C", None, 3.0), ("D", None, 9.0)], schema)

    def run(policy):
        return {r.stock: (r.rmse, r.action) for r in ops.promote_models(stored, cand, policy).collect()}

    assert run("NEVER") == {"A": (1.0, "kept"), "B": (2.0, "kept"), "C": (None, "kept")}
    assert run("ALWAYS") == {"A": (1.5, "replaced"), "B": (1.0, "replaced"), "C": (3.0, "replaced"), "D": (9.0, "added")}
    assert run("BETTER") == {"A": (1.0, "kept"), "B": (1.0, "replaced"), "C": (3.0, "replaced"), "D": (9.0, "added")}


def test_newest_model_wins(spark):
    reg = spark.createDataFrame(
        [("A", "2021-01-01 00:00:00", 1.0), ("A", "2022-01-01 00:00:00", 2.0), ("B", "2020-01-01 00:00:00", 3.0)],
        "stock string, trained_at string, rmse double",
    ).withColumn("trained_at", F.col("trained_at").cast("timestamp"))
    assert {r.stock: r.rmse for r in ops.newest_models(reg).collect()} == {"A": 2.0, "B": 3.0}


def test_picks_follow_their_filters(spark, sf001):
    scores = models.score_stocks(spark, sf001).toPandas()
    for horizon in ("daily", "weekly", "monthly"):
        picks = models.pick(spark.createDataFrame(scores), horizon).toPandas()
        rows = scores[scores["horizon"] == horizon].set_index("stock")
        assert len(picks) <= 5 and list(picks["rank"]) == list(range(1, len(picks) + 1))
        for r in picks.itertuples():
            assert pd.isna(r.adj_r2) or r.adj_r2 < 2
            if horizon == "daily":
                assert r.r2 > 0
            assert rows.loc[r.stock, "ratio"] == pytest.approx(r.ratio)


def test_feature_importance_is_a_distribution(spark, sf001):
    out = models.feature_importance(spark, sf001, trees=5).toPandas()
    assert sorted(out["feature"]) == sorted(models.feats.FEATURES)
    assert (out["importance"] >= 0).all() and out["importance"].sum() == pytest.approx(1.0)
    assert list(out["rank"]) == list(range(1, len(out) + 1))


def test_tuning_marks_one_best(spark, sf001):
    out = models.tune_price_model(spark, sf001, trials=4, trees=3).toPandas()
    assert list(out.sort_values("trial")["trial"]) == [0, 1, 2, 3]
    assert out["best"].sum() == 1
    assert out.loc[out["best"], "rmse"].iloc[0] == out["rmse"].min()
    assert ((out["max_depth"] >= 3) & (out["max_depth"] <= 10)).all()
