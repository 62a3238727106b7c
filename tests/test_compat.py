"""Each as-written mode next to the default: both are kept and both give the expected rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerflow.operators.earnings import join_latest_quarter
from tickerflow.operators.features import with_split
from tickerflow.operators.models import adjusted_r2
from tickerflow.operators.news import top_articles
from tickerflow.operators.prices import resample_bars

D = dt.date


def test_top_articles_tone(spark):
    t = dt.datetime(2023, 6, 1, 12)
    rows = [("AAA", t, 0.9, 0.5, "https://a.test/x/up-day"), ("AAA", t, 0.8, -0.5, "https://a.test/x/down-day"),
            ("AAA", t, 0.7, 0.1, "https://a.test/x/flat-day"), ("AAA", t, 0.2, 0.9, "https://a.test/x/minor")]
    df = spark.createDataFrame(rows, "stock string, time_published timestamp, relevance_score double, "
                               "sentiment double, article_url string")
    assert [r["title"] for r in top_articles(df).orderBy("rank").collect()] == ["up day", "down day"]
    assert [r["title"] for r in top_articles(df, compat=True).collect()] == ["up day"]


def test_adjusted_r2_modes(spark):
    df = spark.createDataFrame([(0.5, 10, 3), (0.5, 4, 3), (0.5, 5, 3)], "r2 double, n int, p int")
    got = df.select(
        adjusted_r2(F.col("r2"), F.col("n"), F.col("p")).alias("a"),
        adjusted_r2(F.col("r2"), F.col("n"), F.col("p"), compat=True).alias("b"),
    ).collect()
    assert abs(got[0]["a"] - (1 - 0.5 * 9 / 6)) < 1e-12
    assert abs(got[0]["b"] - (1 - 0.5 * 9 / 5)) < 1e-12
    assert got[1]["a"] is None and abs(got[1]["b"] - (1 - 0.5 * 3 / -1)) < 1e-12
    assert got[2]["a"] == 1 - 0.5 * 4 / 1 and got[2]["b"] is None


def test_split_on_the_cutoff(spark):
    dates = [D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 15), D(2023, 4, 30)]
    df = spark.createDataFrame([("AAA", d) for d in dates], "stock string, date date")
    plain = sorted((r["date"], r["split"]) for r in with_split(df, 2).collect())
    assert plain == [(dates[0], "train"), (dates[1], "train"), (dates[2], "test"), (dates[3], "test")]
    both = sorted((r["date"], r["split"]) for r in with_split(df, 2, compat=True).collect())
    assert both == [(dates[0], "train"), (dates[1], "test"), (dates[1], "train"), (dates[2], "test"),
                    (dates[3], "test")]


def test_resample_empty_periods(spark):
    rows = [("AAA", D(2023, 1, 3), 1.0, 10), ("AAA", D(2023, 1, 4), 2.0, 20), ("AAA", D(2023, 1, 18), 3.0, 5),
            ("BBB", D(2023, 1, 31), 4.0, 7), ("BBB", D(2023, 4, 3), 5.0, 8)]
    bars = spark.createDataFrame(
        [(s, d, p, p, p, p, p, v) for s, d, p, v in rows],
        "stock string, date date, open double, high double, low double, close double, adj_close double, "
        "volume bigint",
    )
    weekly = {(r["stock"], r["week_end"]): (r["volume"], r["n_bars"], r["close"])
              for r in resample_bars(bars, "weekly", as_of="2023-12-31", compat=True).collect()}
    assert weekly[("AAA", D(2023, 1, 8))] == (30, 2, 2.0)
    assert weekly[("AAA", D(2023, 1, 15))] == (0, 0, None)
    assert weekly[("AAA", D(2023, 1, 22))] == (5, 1, 3.0)
    assert len([k for k in weekly if k[0] == "BBB"]) == 10
    plain = resample_bars(bars, "weekly", as_of="2023-12-31").collect()
    assert len(plain) == 4
    monthly = sorted((r["month_end"], r["volume"]) for r in
                     resample_bars(bars, "monthly", as_of="2023-12-31", compat=True).where("stock = 'BBB'").collect())
    assert monthly == [(D(2023, 1, 31), 7), (D(2023, 2, 28), 0), (D(2023, 3, 31), 0), (D(2023, 4, 30), 8)]


def test_earnings_at_fiscal_end_or_report(spark):
    bars = spark.createDataFrame([("AAA", D(2023, 4, 3), 1.0), ("AAA", D(2023, 4, 25), 2.0)],
                                 "stock string, date date, close double")
    quarters = spark.createDataFrame(
        [("AAA", D(2023, 3, 31), D(2023, 4, 20), 1.5, 1.25), ("AAA", D(2022, 12, 31), D(2023, 1, 25), 1.0, 1.0)],
        "stock string, fiscal_date_ending date, reported_date date, reported_eps double, estimated_eps double",
    ).withColumn("surprise", F.lit(None).cast("double"))
    known = {r["date"]: r["earnings_fiscal_date_ending"] for r in join_latest_quarter(bars, quarters).collect()}
    assert known == {D(2023, 4, 3): D(2022, 12, 31), D(2023, 4, 25): D(2023, 3, 31)}
    early = {r["date"]: r["earnings_fiscal_date_ending"]
             for r in join_latest_quarter(bars, quarters, on="fiscal_date_ending").collect()}
    assert early == {D(2023, 4, 3): D(2023, 3, 31), D(2023, 4, 25): D(2023, 3, 31)}


def test_fill_direction(spark):
    from tickerflow.plans.prices import minmax_scaled, news_days_with_prices

    daily = spark.createDataFrame(
        [("AAA", D(2023, 1, d), 0.25 * d) for d in (2, 3, 4, 5)], "stock string, date date, weighted_sentiment double"
    )
    bars = spark.createDataFrame(
        [("AAA", D(2023, 1, d), float(d)) for d in (2, 5)], "stock string, date date, close double"
    ).select("stock", "date", *[F.col("close").alias(c) for c in ("open", "high", "low")], "close",
             F.col("close").alias("adj_close"), F.lit(1).cast("bigint").alias("volume"))
    forward = [r["close"] for r in news_days_with_prices(daily, bars).orderBy("date").collect()]
    backward = [r["close"] for r in news_days_with_prices(daily, bars, compat=True).orderBy("date").collect()]
    assert forward == [2.0, 2.0, 2.0, 5.0]
    assert backward == [2.0, 5.0, 5.0, 5.0]
    series = news_days_with_prices(daily, bars)
    ahead = minmax_scaled(series, window=2, compat=True).orderBy("date").collect()
    behind = minmax_scaled(series, window=2).orderBy("date").collect()
    assert behind[0]["smooth_sentiment"] is None and ahead[-1]["smooth_sentiment"] is None
    assert ahead[0]["smooth_sentiment"] == behind[1]["smooth_sentiment"]


def test_feature_shift(spark):
    from tickerflow.operators.features import LAGGED, feature_rows

    rows = [("AAA", D(2023, 1, d), float(d), float(d) + 0.5) for d in (2, 3, 4, 5)]
    df = spark.createDataFrame(rows, "stock string, date date, open double, close double")
    df = df.select("*", *[F.col("open").alias(c) for c in LAGGED])
    lagged = [(r["date"].day, r["prev_adj_close"]) for r in feature_rows(df).orderBy("date").collect()]
    led = [(r["date"].day, r["prev_adj_close"]) for r in feature_rows(df, compat=True).orderBy("date").collect()]
    assert lagged == [(3, 2.0), (4, 3.0), (5, 4.0)]
    assert led == [(3, 4.0), (4, 5.0)]


def test_eps_growth_rules(spark):
    from tickerflow.operators.earnings import eps_growth_leaders

    def q(stock, month, eps):
        return (stock, D(2022, month, 28), D(2022, month, 28) + dt.timedelta(days=20), eps)

    rows = [
        # Improves now, but its oldest quarter is below the second oldest.
        q("AAA", 1, 1.0), q("AAA", 4, 2.0), q("AAA", 7, 1.0), q("AAA", 10, 1.5),
        # Oldest above second oldest; latest improves from a negative EPS.
        q("BBB", 1, 3.0), q("BBB", 4, 1.0), q("BBB", 7, -1.0), q("BBB", 10, 0.5),
        # Latest change is 0/0: the written rule falls back to the change before it.
        q("CCC", 1, 3.0), q("CCC", 4, 1.0), q("CCC", 7, 0.0), q("CCC", 10, 0.0),
        # Latest change is x/0: the written rule drops the stock.
        q("DDD", 1, 3.0), q("DDD", 4, 1.0), q("DDD", 7, 0.0), q("DDD", 10, 2.0),
    ]
    table = spark.createDataFrame(rows, "stock string, fiscal_date_ending date, reported_date date, "
                                  "reported_eps double")
    default = {r["stock"]: r["growth"] for r in eps_growth_leaders(table).collect()}
    assert default == {"AAA": 0.5, "BBB": 1.5}
    written = {r["stock"]: r["growth"] for r in eps_growth_leaders(table, compat=True).collect()}
    assert written == {"BBB": -1.5, "CCC": -1.0}
