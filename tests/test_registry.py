"""Stored models: what a registry accepts, what it trains, and forecasts from a stored boosted model."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerflow.plans import boosted, common, models, registry

SETTINGS = {"learning_rate": 0.1, "max_depth": 3, "row_sampling": 0.8, "feature_sampling": 0.8}


def offered(spark, rmse: dict[str, float], day: str):
    rows = [(s, r, "ok") for s, r in rmse.items()] + [("BAD", 0.1, "failed")]
    found = spark.createDataFrame(rows, "stock string, rmse double, status string")
    types = {"trained_at": "timestamp", "n_train": "long", "n_test": "long", "features": "array<string>",
             "coef": "array<double>", "means": "array<double>", "intercept": "double", "nrmse": "double", "r2": "double"}
    return found.select("*", *[F.lit(day if c == "trained_at" else None).cast(t).alias(c) for c, t in types.items()])


def test_registry_keeps_the_better_model(spark, tmp_path):
    path = str(tmp_path / "registry")

    def promote(rmse, day, policy="BETTER"):
        out = registry.promote_models(spark, "", path, policy, offered(spark, rmse, day)).collect()
        return {r.stock: (r.rmse, r.action) for r in out}

    assert promote({"A": 2.0, "B": 2.0}, "2023-01-01") == {"A": (2.0, "added"), "B": (2.0, "added")}
    second = {"A": 1.0, "B": 3.0}
    assert promote(second, "2023-02-01") == {"A": (1.0, "replaced"), "B": (2.0, "kept")}
    assert promote(second, "2023-02-01") == {"A": (1.0, "kept"), "B": (2.0, "kept")}
    # An accepted model is in force even if it was trained earlier than the one it replaces.
    assert promote({"A": 5.0}, "2022-01-01", "ALWAYS")["A"] == (5.0, "replaced")
    assert {r.stock: r.rmse for r in registry.models_in_force(spark, path).collect()} == {"A": 5.0, "B": 2.0}


def test_missing_models_are_trained_once(spark, sf001, tmp_path):
    path = str(tmp_path / "registry")
    first = {r.stock: r.source for r in registry.resolve_models(spark, sf001, path, ["aaa", "NOSUCH"]).collect()}
    assert first == {"AAA": "trained"}
    second = {r.stock: r.source for r in registry.resolve_models(spark, sf001, path, ["AAA", "QMX"]).collect()}
    assert second == {"AAA": "stored", "QMX": "trained"}


def test_boosted_forecast_is_stored_and_close_to_the_last_close(spark, sf001, tmp_path):
    store = str(tmp_path / "boosted")
    made = boosted.boosted_close_forecast(spark, sf001, store, settings=SETTINGS).toPandas().set_index("stock")
    assert ((made["prediction"] / made["last_close"] - 1).abs() < 0.2).all()

    # Forecasting the previous close sets the standard.
    last = F.lag("close").over(Window.partitionBy("stock").orderBy("date"))
    naive = common.bars(spark, sf001).select("stock", "date", last.alias("last"))
    rows = models.feats.with_split(models.feature_table(spark, sf001), 2).where("split = 'test'").join(naive, ["stock", "date"])
    error = F.col("target") - F.col("last")
    naive = rows.groupBy("stock").agg((F.sqrt(F.avg(error * error)) / F.avg("target")).alias("nrmse")).toPandas()
    assert made["nrmse"].median() <= 1.1 * naive["nrmse"].median()

    again = boosted.boosted_close_forecast(spark, sf001, store, train=False).toPandas().set_index("stock")
    assert again["prediction"].to_dict() == pytest.approx(made["prediction"].to_dict())


def test_worse_boosted_model_does_not_replace(spark, sf001, tmp_path):
    store = str(tmp_path / "boosted")
    rows = models.materialize(boosted.next_close_rows(models.feature_rows(spark, sf001)))
    train = rows.where("split = 'train' and label is not null")
    good = models.gbt(SETTINGS, 5).fit(train)
    boosted.offer_model(good, rows, store)
    kept = boosted.stored_model(spark, store)[1]
    # Labels doubled on purpose, so this model is far off.
    boosted.offer_model(models.gbt(SETTINGS, 5).fit(train.withColumn("label", F.col("label") * 2)), rows, store)
    assert boosted.stored_model(spark, store)[1] == kept
    # On days that were easier, a worse model may have a lower error than the stored one once had.
    cheap = rows.withColumns({"level": F.col("level") / 1000, "target": F.col("target") / 1000})
    boosted.offer_model(models.gbt(SETTINGS, 5).fit(train.withColumn("label", F.col("label") * 2)), cheap, store)
    assert boosted.stored_model(spark, store)[1] == kept
    assert boosted.settings_of(boosted.stored_model(spark, store)[0]) == SETTINGS


def test_search_and_forecast_share_the_feature_rows(spark, sf001, monkeypatch):
    made = []
    for module in (boosted, models):
        monkeypatch.setattr(module, "feature_rows", lambda *a, build=module.feature_rows: made.append(1) or build(*a))
    search = models.tune_price_model
    monkeypatch.setattr(boosted, "tune_price_model", lambda *a, **k: search(*a, trials=2, trees=2, **k))
    assert boosted.boosted_close_forecast(spark, sf001, trees=2).count() > 0
    assert len(made) == 1


def test_too_little_history_gives_no_forecast(spark, sf001, monkeypatch):
    none = models.feature_rows(spark, sf001).limit(0)
    monkeypatch.setattr(boosted, "feature_rows", lambda spark, root: none)
    assert boosted.boosted_close_forecast(spark, sf001).collect() == []
