"""The comparison of forecasting models: trades worked out by hand, and no model sees its own answer."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tickerflow.operators.frames import materialize
from tickerflow.plans import common, model_choice, models


def test_trades_and_error(spark):
    rows = [
        ("A", 10.0, 12.0, 11.0),  # bought: gains a fifth
        ("A", 10.0, 5.0, 10.5),  # bought: loses half
        ("A", 10.0, 9.0, 9.0),  # forecast below the open
        ("A", 0.0, 9.0, 9.5),  # no open to buy at
        ("A", 10.0, 9.0, None),
        ("A", 10.0, None, 11.0),
        ("B", None, 4.0, 2.0),
    ]
    table = spark.createDataFrame(rows, "stock string, open double, target double, forecast double")
    a, b = model_choice.trading_report(table, ["stock"]).orderBy("stock").collect()
    assert a["trades"] == 2 and a["profit"] == pytest.approx(1.2 * 0.5 - 1)
    assert a["nrmse"] == pytest.approx(((1 + 5.5**2 + 0 + 0.25) / 4) ** 0.5 / (35 / 4))
    assert (b["trades"], b["profit"], b["nrmse"]) == (0, 0.0, 0.5)


def test_earlier_closes_skip_missing_ones(spark):
    days = [datetime.date(2023, 1, d) for d in range(1, 6)]
    bars = spark.createDataFrame(list(zip("AAAAA", days, [10.0, None, 20.0, 10.0, 15.0])), "stock string, date date, close double")
    rows = model_choice.earlier_closes(bars, 2).orderBy("date").collect()
    assert [r["last_close"] for r in rows] == [None, 10.0, 10.0, 20.0, 10.0]
    assert rows[4]["moves"] == [-0.5, 1.0] and rows[3]["moves"] == [1.0, None]


def test_a_close_never_shapes_its_own_forecast(spark, sf001):
    table, bars = materialize(models.feature_table(spark, sf001)), common.bars(spark, sf001)
    last = table.agg(F.max("date")).first()[0]
    changed = F.col("date") == F.lit(last)
    found = []
    for factor in (1, 3):
        new_table = table.withColumn("target", F.when(changed, F.col("target") * factor).otherwise(F.col("target")))
        new_bars = bars.withColumn("close", F.when(changed, F.col("close") * factor).otherwise(F.col("close")))
        rows = materialize(model_choice.comparison_rows(new_table, new_bars))
        forecasts = model_choice.forecast_held_out(rows, 3).where(changed).orderBy("stock", "model")
        found.append([(r["stock"], r["model"], r["forecast"]) for r in forecasts.collect()])
    assert found[0] and found[0] == found[1]


def test_models_are_no_worse_than_the_last_close(spark, sf001):
    report = model_choice.compare_models(spark, sf001).toPandas()
    errors = report.pivot(index="stock", columns="model", values="nrmse")
    assert set(errors) == {"previous", "series", "forest", "boosted", "news"}
    for model in errors:
        known = errors[errors[model].notna()]
        assert known[model].median() <= 1.2 * known["previous"].median()
