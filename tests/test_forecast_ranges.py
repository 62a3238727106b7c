"""Forecasts of several date ranges kept in one table."""

from __future__ import annotations

from tickerflow.plans.models import predict_prices, train_price_models


def test_a_range_without_bars_leaves_no_trace(spark, sf001, tmp_path):
    models, target = str(tmp_path / "models"), str(tmp_path / "forecasts")
    stock = train_price_models(spark, sf001, models).where("status = 'ok'").first()["stock"]
    empty = predict_prices(spark, sf001, "2031-01-01", "2031-02-01", [stock], models, target).collect()
    assert [tuple(r) for r in empty] == [(stock, None, None, None, "no_data")]
    made = predict_prices(spark, sf001, "2023-06-01", "2023-06-30", [stock, "NONE"], models, target).collect()
    assert {r["status"] for r in made if r["stock"] == stock} == {"ok"}
    assert [r["status"] for r in made if r["stock"] == "NONE"] == ["no_data"]
