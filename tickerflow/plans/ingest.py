"""Ingest jobs: landed payloads to typed tables, with keyed appends and snapshot replacement.

Writers store below the shared checkpoint folder unless a target is given,
and each job returns what its table holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions import clean_ticker, parse_iso_date, round_decimal
from tickerflow.operators.dedup import keep_one
from tickerflow.operators.frames import materialize
from tickerflow.operators.news import MENTION_COLUMNS, clean_mention_rows, conform_mentions
from tickerflow.operators.prices import (
    BAR_COLUMNS,
    INDICATOR_COLUMNS,
    clean_bars,
    merge_history,
    volume_zscore,
    with_indicators,
)
from tickerflow.operators.signals import watchlist_tone
from tickerflow.session import new_store_path
from tickerflow.sinks import append_new, read_if_exists, replace_table
from tickerflow.sources import items as item_source
from tickerflow.sources import payloads as parse
from tickerflow.sources.tables import read_table

MENTION_KEYS = ["stock", "time_published"]
BAR_KEYS = ["stock", "date"]


def feed_mentions(items: DataFrame) -> DataFrame:
    """Feed items flattened to one mention per (stock, time_published).

    Overlapping polls repeat an article; the earliest poll wins, then the
    lowest item id, then the earliest entry in the ticker array.
    """
    rows = parse.feed_mention_rows(items)
    first = keep_one(rows, MENTION_KEYS, [F.col("polled_at"), F.col("item_id"), F.col("pos")])
    return first.select(*parse.MENTION_ROW_COLUMNS)


def stock_feed_mentions(items: DataFrame, stock: str) -> DataFrame:
    """One stock's feed mentions, one per publication second, with the same winner rule."""
    rows = parse.stock_feed_mention_rows(items, stock)
    first = keep_one(rows, MENTION_KEYS, [F.col("polled_at"), F.col("item_id"), F.col("pos")])
    return first.select(*parse.MENTION_ROW_COLUMNS)


def busiest_feed_ticker(items: DataFrame) -> str | None:
    """The ticker named in the most feed items (ties by ticker); one value reaches the driver."""
    named = items.select("item_id", F.explode("ticker_sentiment").alias("e")).select(
        "item_id", clean_ticker("e.ticker").alias("stock")
    ).where(F.col("stock").isNotNull()).distinct()
    counts = named.groupBy("stock").agg(F.count(F.lit(1)).alias("items"))
    top = counts.orderBy(F.col("items").desc(), F.col("stock").asc()).limit(1).collect()
    return top[0]["stock"] if top else None


def feed_mentions_for_stock(spark: SparkSession, root: str, stock: str | None = None) -> DataFrame:
    """One stock's feed mentions, one per publication second (default: the most named ticker)."""
    items = read_table(spark, root, "feed_items")
    stock = stock if stock is not None else busiest_feed_ticker(items)
    if stock is None:
        return feed_mentions(items).limit(0)
    return stock_feed_mentions(items, stock)


def ingest_news_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append feed mentions whose key the stored mentions table lacks; return the table.

    A rerun over the same items appends nothing. The table beside it, `<target>_drops`, counts the
    items that each poll lost.
    """
    target = target or new_store_path(spark, "feed_mentions")
    append_new(feed_item_drops(spark, root), f"{target}_drops", ["poll"])
    append_new(feed_mentions(read_table(spark, root, "feed_items")), target, MENTION_KEYS)
    return spark.read.parquet(target)


def feed_item_drops(spark: SparkSession, root: str) -> DataFrame:
    """How many items each hourly poll lost to an unreadable time or a missing ticker list."""
    return parse.feed_drop_counts(read_table(spark, root, "feed_items"))


def read_article_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per feed article, an overall-score row plus one row per ticker score."""
    return parse.article_sentiment_rows(read_table(spark, root, "feed_items"))


def triage_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Status of every landed price payload, flagging stocks with no usable payload."""
    return parse.triage(read_table(spark, root, "price_payloads"))


def failed_price_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Stocks whose every price payload failed, with the statuses seen."""
    return parse.failed_stocks(triage_payloads(spark, root))


def read_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """One row per stock, date and payload from every payload with a daily series."""
    return parse.price_bar_rows(read_table(spark, root, "price_payloads"))


def latest_payload_bars(payloads: DataFrame, usable_only: bool = True) -> DataFrame:
    """Bars of (usable) payloads, one per (stock, date): latest fetch, then highest payload id."""
    rows = parse.price_bar_rows(payloads, usable_only=usable_only).where(
        F.col("stock").isNotNull() & F.col("date").isNotNull()
    )
    latest = keep_one(rows, BAR_KEYS, [F.col("fetched_at"), F.col("payload_id")], largest=True)
    return latest.select(*BAR_COLUMNS)


def new_bars_with_indicators(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Fetched bars not yet stored, with indicators computed over each stock's whole history.

    Only stocks that have fetched bars are read from the stored history, and
    a fetched bar replaces a stored one on the same day for the computation.
    """
    stocks = fetched.select("stock").distinct()
    kept = stored.join(stocks, "stock", "left_semi").join(fetched.select(*BAR_KEYS), BAR_KEYS, "left_anti")
    history = fetched.unionByName(kept.select(*BAR_COLUMNS))
    indicators = with_indicators(history)
    fresh = indicators.join(fetched.select(*BAR_KEYS), BAR_KEYS, "left_semi").join(
        stored.select(*BAR_KEYS), BAR_KEYS, "left_anti"
    )
    return fresh.select(*BAR_COLUMNS, *INDICATOR_COLUMNS)


def ingest_daily_prices(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append new payload bars with indicators to the prices table; return the table.

    The table beside it, `<target>_failed`, lists the stocks without any usable payload.
    """
    payloads = read_table(spark, root, "price_payloads")
    stored = clean_bars(read_table(spark, root, "daily_bars"))
    fresh = new_bars_with_indicators(latest_payload_bars(payloads), stored)
    target = target or new_store_path(spark, "prices")
    append_new(fresh, target, BAR_KEYS)
    append_new(failed_price_stocks(spark, root), f"{target}_failed", ["stock"])
    return spark.read.parquet(target)


def merge_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars and payload bars in one history, whole-row repeats once."""
    fetched = parse.price_bar_rows(read_table(spark, root, "price_payloads"))
    return merge_history(read_table(spark, root, "daily_bars"), fetched)


def import_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per company from overview payloads: the latest fetch, then highest payload id."""
    rows = parse.overview_rows(read_table(spark, root, "overview_payloads"))
    latest = keep_one(rows, ["symbol"], [F.col("fetched_at"), F.col("payload_id")], largest=True)
    columns = ["name", "sector", *parse.OVERVIEW_NUMBERS.values(), *parse.OVERVIEW_DATES.values()]
    return latest.select("symbol", *columns)


def calendar_snapshot(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """The first upcoming report of every calendar stock that has stored bars.

    Calendar order: earliest report date, then earliest fiscal end, then the
    smallest estimate text, missing values last.
    """
    rows = calendar.select(
        clean_ticker("symbol").alias("stock"),
        parse_iso_date("report_date").alias("report_date"),
        parse_iso_date("fiscal_date_ending").alias("fiscal_date_ending"),
        F.col("estimate").alias("estimate_text"),
        "currency",
    )
    priced = bars.select(clean_ticker("stock").alias("stock")).distinct()
    order = []
    for c in ("report_date", "fiscal_date_ending", "estimate_text"):
        order += [F.col(c).isNull(), F.col(c)]
    first = keep_one(rows.join(priced, "stock", "left_semi"), ["stock"], order)
    return first.select(
        "stock",
        "report_date",
        "fiscal_date_ending",
        round_decimal("estimate_text", 15, 2).alias("estimate"),
        "currency",
    )


def refresh_earnings_calendar(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the upcoming-earnings snapshot as a whole; fails before writing if a stock repeats."""
    snapshot = calendar_snapshot(read_table(spark, root, "earnings_calendar"), read_table(spark, root, "daily_bars"))
    target = target or new_store_path(spark, "future_earnings")
    replace_table(snapshot, target, ["stock"])
    return spark.read.parquet(target)


def mention_batch(raw: DataFrame) -> DataFrame:
    """Stored-mention rows cleaned for appending, repeats kept."""
    return clean_mention_rows(raw).select(*MENTION_COLUMNS)


def append_mentions(batch: DataFrame, target: str) -> int:
    """Append batch mentions whose key the target lacks; the lowest ingest_seq wins in the batch."""
    return append_new(batch.select(*MENTION_COLUMNS), target, MENTION_KEYS, [F.col("ingest_seq")])


def import_price_items(spark: SparkSession, items_path: str) -> DataFrame:
    """Typed bars from an exported price-item store (JSON lines, every value text).

    Attribute names are resolved (`adjusted_close` or `adj_close`, ...),
    text numbers and dates are converted leniently, and one bar per (stock,
    date) is kept with the same rule as the stored bars table.
    """
    items = item_source.parse_item_lines(spark.read.text(items_path))
    return clean_bars(item_source.price_item_rows(items))


def add_missing(landed: DataFrame, target: str, keys: list[str]) -> DataFrame:
    """Append the landed rows whose key the table at `target` lacks, and return those rows."""
    stored = landed.sparkSession.read.parquet(target)
    fresh = materialize(landed.join(stored.select(*keys), keys, "left_anti"))
    fresh.write.mode("append").parquet(target)
    return fresh


def nightly_refresh(spark: SparkSession, root: str, target: str | None = None, as_of: str = "2023-07-01") -> DataFrame:
    """Add newly landed news and prices to the stored tables and report the most mentioned equities.

    `target` holds the tables `mentions` and `bars`, begun from the stored history on the first
    night, and the reports `feed_drops` and `failed_stocks`, replaced every night. A second run over
    the same landings adds nothing.
    """
    target = target or new_store_path(spark, "nightly")
    feed, payloads = read_table(spark, root, "feed_items"), read_table(spark, root, "price_payloads")
    news_at, bars_at = f"{target}/mentions", f"{target}/bars"
    found = feed_mentions(feed).withColumns({c: F.col(c).cast("double") for c in ("sentiment", "relevance_score")})
    if read_if_exists(spark, news_at) is None:
        stored = conform_mentions(read_table(spark, root, "news_mentions"), parse.MENTION_ROW_COLUMNS)
        replace_table(stored.select(*found.columns), news_at)
    if read_if_exists(spark, bars_at) is None:
        replace_table(clean_bars(read_table(spark, root, "daily_bars")), bars_at)
    new_news = add_missing(found, news_at, MENTION_KEYS)
    new_bars = add_missing(latest_payload_bars(payloads, usable_only=False), bars_at, BAR_KEYS)
    replace_table(parse.feed_drop_counts(feed), f"{target}/feed_drops")
    replace_table(parse.failed_stocks(parse.triage(payloads)), f"{target}/failed_stocks")

    def added(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("stock").agg(F.count(F.lit(1)).alias(name))

    bars = spark.read.parquet(bars_at)
    last = bars.where(F.col("date") < F.to_date(F.lit(as_of))).groupBy("stock").agg(F.max("date").alias("last_date"))
    out = watchlist_tone(spark.read.parquet(news_at), as_of)
    for part in (
        added(new_news, "added_mentions"), added(new_bars, "added_bars"), last,
        volume_zscore(bars, as_of).select("stock", "zscore"),
    ):
        out = out.join(part, "stock", "left")
    return out.na.fill(0, ["added_mentions", "added_bars"]).select(
        "rank", "stock", "mentions", "mean_sentiment", "added_mentions", "added_bars", "last_date", "zscore"
    )
