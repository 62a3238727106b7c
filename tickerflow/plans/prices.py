"""Price jobs: clean bars, indicators, resampled bars, screens, history and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.operators import news as news_ops
from tickerflow.operators import prices as ops
from tickerflow.operators.frames import by_stock, carry_forward, full_frame
from tickerflow.plans import common
from tickerflow.session import new_store_path
from tickerflow.sinks import read_by_stock, write_by_stock
from tickerflow.sources.tables import read_table

AS_OF = ops.DEFAULT_AS_OF


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars, one per stock and date, with NaN and infinities as NULL."""
    return common.bars(spark, root)


def price_indicators(spark: SparkSession, root: str, days: int | None = None, as_of=AS_OF) -> DataFrame:
    """Moving averages and trailing highs and lows for every bar after the warm-up."""
    return ops.price_indicators(common.bars(spark, root), as_of, days)


def weekly_bars(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Weekly bars labelled by their closing Sunday, finished weeks only."""
    return ops.resample_bars(common.bars(spark, root), "weekly", as_of)


def monthly_bars(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Monthly bars labelled by month end, finished months only."""
    return ops.resample_bars(common.bars(spark, root), "monthly", as_of)


def latest_snapshot(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every stock's newest bar with its indicators."""
    bars = common.bars(spark, root).where(F.col("date") < F.to_date(F.lit(str(as_of))))
    return ops.latest_snapshot(ops.price_indicators(bars, as_of), as_of)


def price_history(spark: SparkSession, root: str, stocks: Sequence[str] | None = None,
                  months: int = 3, as_of=AS_OF) -> DataFrame:
    """Recent bars of a list of stocks (default: the ten with most bars)."""
    return ops.price_history(common.bars(spark, root), stocks, months, as_of)


def volume_zscore(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """How unusual each stock's latest volume is against its last 30 days."""
    return ops.volume_zscore(common.bars(spark, root), as_of, days)


def unusual_volume_screen(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Every stock-day with volume far above its previous 30 bars."""
    return ops.unusual_volume(common.bars(spark, root), threshold)


def tracked_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with stored bars and their date ranges."""
    return ops.tracked_stocks(read_table(spark, root, "daily_bars"))


def series_order(compat: bool = False):
    """Per-stock date order; `compat` reverses it (the legacy newest-first frames)."""
    return by_stock([F.col("date").desc()]) if compat else by_stock()


def news_days_with_prices(daily: DataFrame, bars: DataFrame, compat: bool = False) -> DataFrame:
    """Each stock's news days with that day's bar; missing bars carried from earlier rows.

    A bar that exists stays as it is, nulls included. Only stocks that have bars take part. The fill runs per stock in date
    order over news days only, so it never looks ahead. With `compat` it runs
    newest first, filling a gap from the next later bar instead.
    """
    fields = ["open", "high", "low", "close", "adj_close", "volume"]
    priced = daily.select("stock", "date", F.col("weighted_sentiment").alias("sentiment")).join(
        bars.select("stock").distinct(), "stock", "left_semi"
    )
    known = bars.select("stock", "date", *fields, F.lit(True).alias("has_bar"))
    joined = priced.join(known, ["stock", "date"], "left")
    w = series_order(compat)
    return joined.select(
        "stock", "date", "sentiment",
        *[F.when(F.col("has_bar"), F.col(c)).otherwise(carry_forward(c, w)).alias(c) for c in fields],
    )


def news_price_daily(spark: SparkSession, root: str) -> DataFrame:
    """News days with prices, gaps filled from the last known bar."""
    daily = news_ops.daily_sentiment(common.mentions(spark, root, ["sentiment", "relevance_score"]))
    return news_days_with_prices(daily, common.bars(spark, root))


def prices_on_news_days(spark: SparkSession, root: str) -> DataFrame:
    """Bars on days the stock was in the news, each bar once.

    Only the distinct (stock, day) pairs of stored mentions matter, so they
    are reduced with a partial aggregate before any shuffle: a ticker that
    holds a large share of all mentions sends at most one row per day and
    task, not all of its mention rows.
    """
    raw = read_table(spark, root, "news_mentions")
    days = news_ops.clean_mention_rows(raw).select("stock", F.to_date("time_published").alias("date")).distinct()
    return common.bars(spark, root).join(days, ["stock", "date"], "left_semi").select(
        "stock", "date", "open", "high", "low", "close", "adj_close", "volume"
    )


def minmax_scaled(series: DataFrame, window: int = 7, compat: bool = False) -> DataFrame:
    """Close and sentiment scaled to [-1, 1] per stock, then a 7-row trailing mean.

    With `compat` the mean covers the row and the 6 after it (newest-first frames).
    """
    per_stock = series.groupBy("stock").agg(
        *[F.min(c).alias(f"_min_{c}") for c in ("close", "sentiment")],
        *[F.max(c).alias(f"_max_{c}") for c in ("close", "sentiment")],
    )
    scaled = series.join(per_stock, "stock").select(
        "stock",
        "date",
        *[
            F.when(
                F.col(f"_max_{c}") != F.col(f"_min_{c}"),
                2 * (F.col(c) - F.col(f"_min_{c}")) / (F.col(f"_max_{c}") - F.col(f"_min_{c}")) - 1,
            ).alias(f"scaled_{c}")
            for c in ("close", "sentiment")
        ],
    )
    w = series_order(compat)
    return scaled.select(
        "stock",
        "date",
        "scaled_close",
        "scaled_sentiment",
        full_frame(F.avg, "scaled_close", w, window).alias("smooth_close"),
        full_frame(F.avg, "scaled_sentiment", w, window).alias("smooth_sentiment"),
    )


def minmax_scaled_series(spark: SparkSession, root: str) -> DataFrame:
    """Scaled and smoothed close and tone, for side-by-side comparison."""
    return minmax_scaled(news_price_daily(spark, root))


def export_bars_by_stock(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Save clean bars as one CSV folder per stock and read them back."""
    bars = common.bars(spark, root)
    target = target or new_store_path(spark, "bars_by_stock")
    columns = [c for c in ops.BAR_COLUMNS if c != "stock"]
    write_by_stock(bars, target, columns)
    schema = StructType([f for f in bars.schema.fields if f.name != "stock"]).add("stock", "string")
    return read_by_stock(spark, target, schema).select(*ops.BAR_COLUMNS)
