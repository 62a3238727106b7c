"""Stream jobs equal their batch counterparts across restarts, overlapping polls and late rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickerflow.operators.news import conform_mentions
from tickerflow.operators.prices import clean_bars, with_indicators
from tickerflow.plans.ingest import feed_mentions
from tickerflow.streaming.bars import OUTPUT, stream_indicators
from tickerflow.streaming.mentions import stream_mentions, stream_trending, trending_windows, window_counts

ENTRY = StructType([
    StructField("ticker", StringType()),
    StructField("relevance_score", StringType()),
    StructField("ticker_sentiment_score", StringType()),
    StructField("ticker_sentiment_label", StringType()),
])
FEED = StructType([
    StructField("item_id", LongType()),
    StructField("polled_at", TimestampType()),
    StructField("url", StringType()),
    StructField("title", StringType()),
    StructField("source", StringType()),
    StructField("time_published", StringType()),
    StructField("overall_sentiment_score", StringType()),
    StructField("ticker_sentiment", ArrayType(ENTRY)),
])
MENTION = StructType([
    StructField("ingest_seq", LongType()),
    StructField("stock", StringType()),
    StructField("time_published", TimestampType()),
    StructField("sentiment", DecimalType(6, 5)),
    StructField("relevance_score", DecimalType(6, 5)),
    StructField("sentiment_label", StringType()),
    StructField("article_url", StringType()),
    StructField("source", StringType()),
    StructField("ingested_at", TimestampType()),
])
BAR = StructType([
    StructField("stock", StringType()),
    StructField("date", DateType()),
    *[StructField(c, DoubleType()) for c in ("open", "high", "low", "close", "adj_close")],
    StructField("volume", LongType()),
    *[StructField(c, DoubleType()) for c in ("dividend", "split")],
])


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tickerflow-stream-test-")


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_mention_stream_stores_each_key_once_across_polls_and_restarts(spark):
    t0 = dt.datetime(2023, 3, 1, 12, 0)

    def item(item_id, polled_min, published, entries):
        return (item_id, t0 + dt.timedelta(minutes=polled_min), f"https://x.test/{item_id}", "t", "wire",
                published, "0.1", entries)

    poll1 = [
        item(1, 0, "20230301T100000", [("AAA", "0.5", "0.25", "Neutral"), ("BBB", "0.5", "0.5", "Bullish")]),
        item(2, 0, "20230301T1101", [("aaa ", "0.75", "-0.5", "Bearish")]),
    ]
    # The second poll repeats item 1's keys with other scores, adds a key, and
    # brings an article published far more than 300 minutes before the poll.
    poll2 = [
        item(3, 60, "20230301T100000", [("AAA", "0.5", "0.75", "Bullish")]),
        item(4, 60, "20230301T120000", [("CCC", "0.25", "0.125", "Neutral"), ("CCC", "0.5", "0.0", "Neutral")]),
        item(5, 60, "20230228T010000", [("DDD", "0.5", "0.25", "Neutral")]),
        item(6, 60, "not a time", [("EEE", "0.5", "0.25", "Neutral")]),
    ]
    landing, target, checkpoint = scratch(), scratch(), scratch()
    spark.createDataFrame(poll1, FEED).write.mode("append").parquet(landing)
    stream_mentions(spark, landing, target, checkpoint)
    spark.createDataFrame(poll2, FEED).write.mode("append").parquet(landing)
    stream_mentions(spark, landing, target, checkpoint)
    # A restart with nothing new landed adds nothing.
    got = stream_mentions(spark, landing, target, checkpoint)

    batch = feed_mentions(spark.createDataFrame(poll1 + poll2, FEED))
    keys = ["stock", "time_published"]
    assert got.count() == got.select(*keys).distinct().count() == 5
    assert rows_of(got, keys) == rows_of(batch, keys)
    first_aaa = got.where((F.col("stock") == "AAA") & (F.hour("time_published") == 10)).first()
    assert float(first_aaa["sentiment"]) == 0.25


def test_trending_stream_counts_late_rows_once(spark):
    base = dt.datetime(2023, 3, 20, 9, 30)

    def mention(seq, stock, days_back, sentiment):
        t = base - dt.timedelta(days=days_back)
        return (seq, stock, t, sentiment, 0.5, "Neutral", f"https://x.test/{seq}", "wire", base)

    first = [mention(1, "AAA", 0, 0.5), mention(2, "AAA", 1, -0.25), mention(3, "BBB", 2, None)]
    # Second batch: a repeat of key 1 (later ingest, must not count), a row 15
    # days late, and a row with a ticker needing cleaning.
    second = [mention(4, "AAA", 0, 0.75), mention(5, "AAA", 15, 0.25), mention(6, " bbb", 3, 0.5)]

    def frame(rows):
        df = spark.createDataFrame([(r[0], r[1], r[2], None, None, *r[5:]) for r in rows], MENTION)
        values = {r[0]: r[3] for r in rows}
        sentiment = F.create_map(*[F.lit(x) for k, v in values.items() for x in (k, v)])
        return df.withColumn("sentiment", sentiment[F.col("ingest_seq")].cast("decimal(6,5)"))

    landing, store, checkpoint = scratch(), scratch(), scratch()
    frame(first).write.mode("append").parquet(landing)
    stream_trending(spark, landing, store, checkpoint)
    frame(second).write.mode("append").parquet(landing)
    got = stream_trending(spark, landing, store, checkpoint)
    got_again = stream_trending(spark, landing, store, checkpoint)

    typed = conform_mentions(frame(first).unionByName(frame(second)))
    want = trending_windows(window_counts(typed).withColumn("batch_id", F.lit(0)))
    order = ["kind", "stock", "window_start"]
    assert rows_of(got, order) == rows_of(want, order) == rows_of(got_again, order)
    daily_aaa = got.where((F.col("kind") == "daily") & (F.col("stock") == "AAA")).orderBy("window_start")
    assert [(r["n"], r["mean_sentiment"]) for r in daily_aaa.collect()] == [(1, 0.25), (1, -0.25), (1, 0.5)]


def test_trending_stream_cleans_each_landed_row_once(spark, monkeypatch):
    import tickerflow.streaming.mentions as streams

    base = dt.datetime(2023, 3, 20, 9, 30)

    def mention(seq, stock, published, sentiment):
        tone = None if sentiment is None else Decimal(sentiment)
        return (seq, stock, published, tone, None, "Neutral", f"https://x.test/{seq}", "wire", base)

    first = [
        # Two rows with one key and one ingest_seq: the lower tone stays, a missing one before all others.
        mention(1, "AAA", base, "0.5"), mention(1, "AAA", base, "0.25"),
        mention(2, "BBB", base, "0.5"), mention(2, "BBB", base, None),
        # Without an ingest_seq a row comes first; without a time it is in no window.
        mention(None, "CCC", base, "0.75"), mention(3, "CCC", base, "0.5"),
        mention(4, "AAA", None, "0.5"), mention(5, None, base, "0.5"),
    ]
    second = [mention(6, "AAA", base, "0.125"), mention(7, "AAA", None, "0.5"), mention(8, "AAA", base + dt.timedelta(days=3), "0.75")]

    # Counts how often a tone is worked out.
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(tone):
        cleaned.add(1)
        return tone

    real_clean = streams.clean_mention_rows
    monkeypatch.setattr(streams, "clean_mention_rows", lambda raw: real_clean(raw).withColumn("sentiment", counted("sentiment")))
    landing, store, checkpoint = scratch(), scratch(), scratch()
    for rows in (first, second):
        spark.createDataFrame(rows, MENTION).write.mode("append").parquet(landing)
        got = stream_trending(spark, landing, store, checkpoint)

    assert cleaned.value == len([r for r in first + second if r[1] is not None])
    typed = conform_mentions(spark.createDataFrame(first + second, MENTION))
    want = trending_windows(window_counts(typed).withColumn("batch_id", F.lit(0)))
    order = ["kind", "stock", "window_start"]
    assert rows_of(got, order) == rows_of(want, order)
    daily = got.where("kind = 'daily'").orderBy("stock", "window_start").collect()
    assert [(r["stock"], r["n"], r["mean_sentiment"]) for r in daily] == [
        ("AAA", 1, 0.25), ("AAA", 1, 0.75), ("BBB", 1, None), ("CCC", 1, 0.75),
    ]


def bar_rows(stock, start, n, price0):
    out = []
    for i in range(n):
        p = price0 + (i % 17) * 0.25 + i * 0.0625
        out.append((stock, start + dt.timedelta(days=i), p, p + 1, p - 1, p, p, 1000 + i, 0.0, 1.0))
    return out


def test_indicator_stream_recomputes_a_stock_after_a_late_bar(spark):
    start = dt.date(2021, 1, 1)
    bars = bar_rows("AAA", start, 420, 10.0) + bar_rows("BBB", start + dt.timedelta(days=30), 380, 50.0)
    cut = dt.date(2022, 1, 20)
    history = [b for b in bars if b[1] < cut]
    later = sorted((b for b in bars if b[1] >= cut), key=lambda b: b[1])
    # One AAA bar is held back and arrives after newer AAA bars.
    late = [b for b in later if b[0] == "AAA"][5]
    on_time = [b for b in later if b is not late]
    half = len(on_time) // 2

    hist_dir, landing, store, checkpoint = f"{scratch()}/history", scratch(), scratch(), scratch()
    spark.createDataFrame(history, BAR).write.parquet(hist_dir)
    for part in (on_time[:half], on_time[half:], [late]):
        spark.createDataFrame(part, BAR).write.mode("append").parquet(landing)
        got = stream_indicators(spark, hist_dir, landing, store, checkpoint)

    want = with_indicators(clean_bars(spark.createDataFrame(bars, BAR))).where(
        F.col("date") >= F.lit(cut)
    ).select(*OUTPUT)
    assert want.count() > 0
    assert rows_of(got, ["stock", "date"]) == rows_of(want, ["stock", "date"])


def test_a_batch_that_fails_halfway_is_redone_exactly_once(spark, monkeypatch):
    import pytest
    from pyspark.errors import StreamingQueryException

    import tickerflow.streaming.mentions as streams

    base = dt.datetime(2023, 3, 20, 9, 30)

    def mention(seq, stock, days_back):
        return (seq, stock, base - dt.timedelta(days=days_back), None, None, "Neutral",
                f"https://x.test/{seq}", "wire", base)

    batches = [[mention(1, "AAA", 0), mention(2, "BBB", 1)], [mention(3, "AAA", 2), mention(4, "AAA", 3)]]
    landing, store, checkpoint = scratch(), scratch(), scratch()
    spark.createDataFrame(batches[0], MENTION).write.mode("append").parquet(landing)
    stream_trending(spark, landing, store, checkpoint)

    # The second batch stores its keys, then fails before storing its counts.
    real_write = streams.write_batch
    calls = []

    def failing_write(df, path, batch_id):
        calls.append(path)
        if path.endswith("window_counts"):
            raise OSError("lost the executor while writing")
        real_write(df, path, batch_id)

    monkeypatch.setattr(streams, "write_batch", failing_write)
    spark.createDataFrame(batches[1], MENTION).write.mode("append").parquet(landing)
    with pytest.raises(StreamingQueryException):
        stream_trending(spark, landing, store, checkpoint)
    assert any(p.endswith("mentions") for p in calls)
    monkeypatch.setattr(streams, "write_batch", real_write)
    got = stream_trending(spark, landing, store, checkpoint)

    typed = conform_mentions(spark.createDataFrame(batches[0] + batches[1], MENTION))
    want = trending_windows(window_counts(typed).withColumn("batch_id", F.lit(0)))
    order = ["kind", "stock", "window_start"]
    assert rows_of(got, order) == rows_of(want, order)
    daily_aaa = got.where("kind = 'daily' AND stock = 'AAA'").select(F.sum("n")).first()[0]
    assert daily_aaa == 3


def test_a_bar_older_than_the_kept_tail_rebuilds_its_stock(spark):
    start = dt.date(2020, 1, 1)
    bars = bar_rows("AAA", start, 1000, 20.0) + bar_rows("BBB", start, 600, 5.0)
    cut = start + dt.timedelta(days=950)
    # AAA's bar 300 is missing from the stored history and arrives last,
    # older than the 726 bars the stream keeps per stock.
    very_late = [b for b in bars if b[0] == "AAA"][300]
    history = [b for b in bars if b[1] < cut and b is not very_late]
    later = sorted((b for b in bars if b[1] >= cut), key=lambda b: b[1])

    hist_dir, landing, store, checkpoint = f"{scratch()}/history", scratch(), scratch(), scratch()
    spark.createDataFrame(history, BAR).write.parquet(hist_dir)
    for part in (later[: len(later) // 2], later[len(later) // 2:], [very_late]):
        spark.createDataFrame(part, BAR).write.mode("append").parquet(landing)
        got = stream_indicators(spark, hist_dir, landing, store, checkpoint)

    emitted = (F.col("date") >= F.lit(cut)) | ((F.col("stock") == "AAA") & (F.col("date") >= F.lit(very_late[1])))
    want = with_indicators(clean_bars(spark.createDataFrame(bars, BAR))).where(emitted).select(*OUTPUT)
    assert want.where("stock = 'AAA' AND date < '2021-06-01'").count() > 0
    assert rows_of(got, ["stock", "date"]) == rows_of(want, ["stock", "date"])


def test_a_batch_writes_the_state_of_its_own_stocks(spark, monkeypatch):
    import tickerflow.streaming.bars as bars_stream

    monkeypatch.setattr(bars_stream, "COPY_EVERY", 3)
    start = dt.date(2021, 1, 1)
    bars = bar_rows("AAA", start, 420, 10.0) + bar_rows("BBB", start, 420, 50.0)
    cut = start + dt.timedelta(days=400)
    hist_dir, landing, store, checkpoint = f"{scratch()}/history", scratch(), scratch(), scratch()
    spark.createDataFrame([b for b in bars if b[1] < cut], BAR).write.parquet(hist_dir)
    later = [b for b in bars if b[1] >= cut]
    for i in range(5):
        # Every other batch brings bars of one stock only.
        stocks = ("AAA", "BBB") if i % 2 else ("AAA",)
        part = [b for b in later if b[0] in stocks and (b[1] - cut).days // 4 == i]
        spark.createDataFrame(part, BAR).write.mode("append").parquet(landing)
        stream_indicators(spark, hist_dir, landing, store, checkpoint)
    missed = [b for b in later if b[0] == "BBB" and ((b[1] - cut).days // 4) % 2 == 0]
    spark.createDataFrame(missed, BAR).write.mode("append").parquet(landing)
    got = stream_indicators(spark, hist_dir, landing, store, checkpoint)

    want = with_indicators(clean_bars(spark.createDataFrame(bars, BAR))).where(F.col("date") >= F.lit(cut)).select(*OUTPUT)
    assert rows_of(got, ["stock", "date"]) == rows_of(want, ["stock", "date"])
    changed = spark.read.parquet(f"{store}/tail/changed").groupBy("batch_id").agg(F.sort_array(F.collect_set("stock"))).collect()
    assert {b: s for b, s in changed} == {1: ["AAA", "BBB"], 2: ["AAA"], 4: ["AAA"], 5: ["BBB"]}
    assert {r[0] for r in spark.read.parquet(f"{store}/tail/all").select("batch_id").distinct().collect()} == {0, 3}


def test_replaced_tails_are_not_read_again(spark):
    start = dt.date(2021, 1, 1)
    bars = bar_rows("AAA", start, 420, 10.0) + bar_rows("BBB", start, 420, 50.0)
    cut = start + dt.timedelta(days=400)
    later = [b for b in bars if b[1] >= cut]
    no_ticker, no_date = (None, *later[0][1:]), ("AAA", None, *later[0][2:])
    first, second = ([b for b in later if (b[1] - cut).days // 5 == i] for i in (0, 1))
    last = [b for b in later if (b[1] - cut).days >= 10 and b[0] == "AAA"]

    hist_dir, landing, store, checkpoint = f"{scratch()}/history", scratch(), scratch(), scratch()
    spark.createDataFrame([b for b in bars if b[1] < cut], BAR).write.parquet(hist_dir)
    for i, part in enumerate([[no_ticker], first, [*second, *second, no_date], last]):
        if i == 3:
            # Both stocks changed again after batch 1; its tails are made unreadable for the test.
            for file in Path(store, "tail/changed/batch_id=1").glob("part-*"):
                file.write_text("not a table")
        spark.createDataFrame(part, BAR).write.mode("append").parquet(landing)
        got = stream_indicators(spark, hist_dir, landing, store, checkpoint)

    landed = spark.createDataFrame([b for b in bars if b[1] < cut] + first + second + last, BAR)
    want = with_indicators(clean_bars(landed)).where(F.col("date") >= F.lit(cut)).select(*OUTPUT)
    assert want.count() == 30
    assert rows_of(got, ["stock", "date"]) == rows_of(want, ["stock", "date"])
