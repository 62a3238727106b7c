"""Intervals for the benefit of an input cover a planted effect and stay at 0 without one."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickerflow.operators.models import benefit_intervals


def test_intervals_cover_planted_effects(spark):
    draw = np.random.default_rng(4)
    days = [dt.date(2023, 5, 1) + dt.timedelta(days=i) for i in range(70)]
    planted = {"better": 0.5, "worse": -0.4, "same": 0.0}
    rows, truth = [], {}
    for stock, effect in planted.items():
        base = draw.normal(size=70) ** 2 + 0.5
        rows += [(stock, d, float(e), float(e * (1 + effect))) for d, e in zip(days, base)]
        truth[stock] = float(np.sqrt((base * (1 + effect)).mean()) - np.sqrt(base.mean()))
    frame = spark.createDataFrame(rows, "stock string, date date, with_sq double, without_sq double")
    found = {r["stock"]: r for r in benefit_intervals(frame).collect()}
    assert {s: r["verdict"] for s, r in found.items()} == {"better": "helps", "worse": "harms", "same": "unclear"}
    for stock, r in found.items():
        assert r["n_test"] == 70 and r["benefit"] == pytest.approx(truth[stock])
        assert r["low"] <= truth[stock] <= r["high"]
    assert (found["same"]["low"], found["same"]["benefit"], found["same"]["high"]) == (0, 0, 0)
    for r in benefit_intervals(frame.repartition(5)).collect():
        assert tuple(r)[2:5] == pytest.approx(tuple(found[r["stock"]])[2:5], abs=1e-12)
