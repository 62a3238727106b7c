"""Trailing statistics from running sums and doubling blocks equal plain sliding frames.

The series are made up for the test: random values, NULL gaps, a short series
and spans that are and are not powers of two.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickerflow.operators.frames import by_stock, full_frame, with_trailing_stats

SPANS = {"one": 1, "two": 2, "five": 5, "eight": 8, "eleven": 11, "seventeen": 17}


def series(spark):
    rnd = random.Random(7)
    rows = []
    for stock, n in (("AAA", 60), ("BBB", 9), ("CCC", 45)):
        for i in range(n):
            value = None if rnd.random() < 0.08 else rnd.randint(-400, 400) / 16
            rows.append((stock, i, value))
    return spark.createDataFrame(rows, "stock string, t int, x double")


def test_matches_sliding_frames(spark):
    df = series(spark)
    w = by_stock(["t"])
    fast = with_trailing_stats(df, "x", w, means={f"m_{k}": n for k, n in SPANS.items()}, extremes=SPANS)
    slow = df.select(
        "stock", "t", "x",
        *[full_frame(F.avg, "x", w, n).alias(f"m_{k}") for k, n in SPANS.items()],
        *[full_frame(F.max, "x", w, n).alias(f"high_{k}") for k, n in SPANS.items()],
        *[full_frame(F.min, "x", w, n).alias(f"low_{k}") for k, n in SPANS.items()],
    )
    cols = slow.columns
    got = sorted(tuple(r) for r in fast.select(*cols).collect())
    want = sorted(tuple(r) for r in slow.collect())
    assert len(got) == len(want) == 114
    for a, b in zip(got, want):
        assert a[:3] == b[:3]
        for p, q in zip(a[3:], b[3:]):
            assert (p is None and q is None) or abs(p - q) < 1e-9, (a, b)
    full_rows = [r for r in want if r[cols.index("high_seventeen")] is not None]
    assert full_rows, "the data should hold full 17-row frames"
