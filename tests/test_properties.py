"""Properties every job should have: order and partitioning do not matter, reruns add nothing,
the future never leaks into the past, and resampling conserves volume."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerflow.operators import features as feats
from tickerflow.operators.news import conform_mentions, daily_sentiment, trending
from tickerflow.operators.prices import clean_bars, resample_bars, with_indicators
from tickerflow.plans.ingest import ingest_news_feed
from tickerflow.sources.tables import read_table


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(n)).repartition(n)


def test_partitioning_and_order_do_not_matter(spark, sf001):
    raw_bars = read_table(spark, sf001, "daily_bars")
    raw_mentions = read_table(spark, sf001, "news_mentions")
    for n in (1, 13):
        assert rows(with_indicators(clean_bars(shuffled(raw_bars, n))), ["stock", "date"]) == rows(
            with_indicators(clean_bars(raw_bars)), ["stock", "date"]
        )
        typed = conform_mentions(shuffled(raw_mentions, n))
        assert rows(daily_sentiment(typed), ["stock", "date"]) == rows(
            daily_sentiment(conform_mentions(raw_mentions)), ["stock", "date"]
        )
        assert rows(trending(typed, 20), ["rank"]) == rows(trending(conform_mentions(raw_mentions), 20), ["rank"])


def test_loading_twice_equals_loading_once(spark, sf001, tmp_path):
    target = str(tmp_path / "mentions")
    once = rows(ingest_news_feed(spark, sf001, target), ["stock", "time_published"])
    twice = rows(ingest_news_feed(spark, sf001, target), ["stock", "time_published"])
    assert once == twice and len(once) > 0


def test_a_later_bar_never_changes_earlier_rows(spark, sf001):
    bars = clean_bars(read_table(spark, sf001, "daily_bars"))
    last = bars.groupBy("stock").agg(F.max("date").alias("_last"))
    changed = bars.join(last, "stock").withColumn(
        "adj_close", F.when(F.col("date") == F.col("_last"), F.col("adj_close") * 3 + 7).otherwise(F.col("adj_close"))
    ).withColumn(
        "close", F.when(F.col("date") == F.col("_last"), F.col("close") * 3 + 7).otherwise(F.col("close"))
    ).drop("_last")

    def earlier(df):
        return df.join(last, "stock").where(F.col("date") < F.col("_last")).drop("_last")

    before = with_indicators(bars)
    after = with_indicators(changed)
    assert rows(earlier(before), ["stock", "date"]) == rows(earlier(after), ["stock", "date"])

    def lagged(b):
        enriched = with_indicators(b).withColumn("earnings_reported_eps", F.lit(None).cast("double"))
        for c in feats.SENTIMENT_COLUMNS:
            enriched = enriched.withColumn(c, F.lit(None).cast("double"))
        return feats.feature_table(feats.feature_rows(enriched))

    assert rows(earlier(lagged(bars)), ["stock", "date"]) == rows(earlier(lagged(changed)), ["stock", "date"])


def test_resampling_conserves_volume(spark, sf001):
    bars = clean_bars(read_table(spark, sf001, "daily_bars"))
    daily = bars.groupBy("stock").agg(F.sum("volume").alias("v"), F.count(F.lit(1)).alias("n"))
    for period, label in (("weekly", "week_end"), ("monthly", "month_end")):
        periods = resample_bars(bars, period, as_of="2100-01-01").groupBy("stock").agg(
            F.sum("volume").alias("v"), F.sum("n_bars").alias("n")
        )
        assert rows(periods, ["stock"]) == rows(daily, ["stock"]), label
