"""Rules checked on small hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerflow.operators.articles import container_text
from tickerflow.operators.listings import profile_strings
from tickerflow.plans.models import TREE_INPUTS, gbt, relative_rows
from tickerflow.plans.prices import news_days_with_prices
from tickerflow.sinks import append_new


def day(n: int) -> dt.date:
    return dt.date(2023, 1, n)


def test_only_days_without_a_bar_are_filled(spark):
    daily = spark.createDataFrame(
        [("A", day(2), 0.1), ("A", day(3), 0.2), ("A", day(4), 0.3)], "stock string, date date, weighted_sentiment double"
    )
    columns = "stock string, date date, open double, high double, low double, close double, adj_close double, volume long"
    bars = spark.createDataFrame(
        [("A", day(2), 1.0, 2.0, 1.0, 2.0, 2.0, 10), ("A", day(3), None, 3.0, 1.0, 3.0, 3.0, None)], columns
    )
    rows = news_days_with_prices(daily, bars).orderBy("date").collect()
    assert [(r["open"], r["close"], r["volume"]) for r in rows] == [(1.0, 2.0, 10), (None, 3.0, None), (1.0, 3.0, 10)]


def test_container_id_must_match_exactly(spark):
    pages = [
        '<div data-id="article-body">no</div><DIV class=x ID="article-body">yes</DIV>',
        '<div id="ARTICLE-BODY">no</div>',
        "<div id=article-body>plain</div>",
    ]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in df.select(container_text("html")).collect()] == ["yes", None, "plain"]
    odd = spark.createDataFrame([('<div id="a+b(c">odd</div>',)], "html string")
    assert odd.select(container_text("html", "a+b(c")).first()[0] == "odd"


def test_profile_lists_columns_without_values(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("y", None)], "a string, b string")
    rows = {r["column"]: tuple(r)[1:] for r in profile_strings(df, ["a", "b"]).collect()}
    assert rows == {"a": (3, 2, "x", 2), "b": (0, 0, None, 0)}


def test_append_again_adds_nothing_even_for_null_keys(spark, tmp_path):
    rows = spark.createDataFrame([("A", None), ("B", day(2)), (None, None)], "stock string, date date")
    target = str(tmp_path / "table")
    assert [append_new(rows, target, ["stock", "date"]) for _ in range(2)] == [3, 0]
    assert spark.read.parquet(target).count() == 3


def test_learning_rate_changes_the_fit_and_no_row_is_lost(spark):
    names = [c for c in TREE_INPUTS if c != "open"]
    rows = spark.range(400).select(
        F.lit("A").alias("stock"), F.lit(day(2)).alias("date"),
        F.when(F.col("id") % 10 > 0, F.lit(100.0)).alias("open"),
        (100 + F.col("id") % 7 * 0.5).alias("target"), (F.col("id") % 4 == 0).alias("is_valid"),
        *[(90 + F.col("id") % 7).cast("double").alias(c) for c in names],
    )
    from pyspark.ml.feature import VectorAssembler

    ready = relative_rows(rows)
    assert ready.count() == 400
    ready = VectorAssembler(inputCols=TREE_INPUTS, outputCol="features").transform(ready).cache()
    settings = {"max_depth": 3, "row_sampling": 1.0, "feature_sampling": 1.0}
    fits = [gbt({"learning_rate": r, **settings}, 8, early_stop=True).fit(ready) for r in (0.01, 0.5)]
    errors = [m.transform(ready).agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0] for m in fits]
    assert all(m.getNumTrees > 1 for m in fits) and errors[0] != errors[1]


def test_related_stocks_send_links_once_and_score_both_directions(spark):
    from tickerflow.operators.news import related_stocks

    # Made up: repeated rows, an article without a link, and links that differ in case only.
    named = {"a": "AAA BBB CCC BBB", "b": "AAA BBB", "A": "AAA CCC", "d": "DDD", None: "AAA DDD AAA EEE", "": "CCC EEE"}
    rows = [(url, stock) for url, stocks in named.items() for stock in stocks.split()]
    related = related_stocks(spark.createDataFrame(rows, "article_url string, stock string"), 2)

    articles = {s: {url for url, stock in rows if stock == s} for _, s in rows}
    want = []
    for stock, own in articles.items():
        shared = {other: len((own & theirs) - {None}) for other, theirs in articles.items() if other != stock}
        scored = [(-n / (len(own) + len(articles[other]) - n), other, n) for other, n in shared.items() if n]
        want += [(stock, i, other, n, -s) for i, (s, other, n) in enumerate(sorted(scored)[:2], 1)]
    assert sorted(tuple(r) for r in related.collect()) == sorted(want)
    plan = related._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    sent = [line for line in plan.splitlines() if "Exchange hashpartitioning(article_url" in line and "ReusedExchange" not in line]
    assert len(sent) == 1
