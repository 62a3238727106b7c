"""News jobs: the mentions table, trending stocks, tone over time and article rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import news as ops
from tickerflow.operators import signals
from tickerflow.operators.earnings import trailing_eps
from tickerflow.operators.prices import volume_zscore as zscores
from tickerflow.plans import common
from tickerflow.session import new_store_path
from tickerflow.sinks import export_csv, replace_table
from tickerflow.sources.tables import read_table

AS_OF = ops.DEFAULT_AS_OF


def migrate_mentions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the typed mentions table and return it as stored.

    The key (stock, time_published) is checked before anything is written.
    """
    table = common.mentions(spark, root)
    target = target or new_store_path(spark, "mentions")
    replace_table(table, target, ["stock", "time_published"])
    return spark.read.parquet(target)


def dashboard(mentions: DataFrame, bars: DataFrame, as_of=AS_OF, n: int = 20, days: int = 7) -> DataFrame:
    """Most mentioned stocks of the last days with tone and latest-volume z-score.

    The z-score is computed only for the n trending stocks: a broadcast semi
    join (n rows at most) trims the bars before their aggregate.
    """
    top = ops.trending(ops.in_window(mentions, as_of, days=days), n)
    wanted = bars.join(F.broadcast(top.select("stock")), "stock", "left_semi")
    z = zscores(wanted, as_of).select("stock", "last_volume", "zscore", "n_days")
    return top.join(z, "stock", "left").select(
        "rank", "stock", "mentions", "mean_sentiment", "last_volume", "zscore", "n_days"
    )


def news_dashboard(spark: SparkSession, root: str, as_of=AS_OF, n: int = 20) -> DataFrame:
    """The 20 most mentioned stocks of the last seven days, their tone and unusual volume."""
    return dashboard(common.mentions(spark, root, ["sentiment"]), common.bars(spark, root), as_of, n)


def trending_stocks(spark: SparkSession, root: str, days: int = 30, n: int = 20, as_of=AS_OF) -> DataFrame:
    """Most mentioned stocks over a look-back of 1, 7, 30 or 7300 days."""
    if days not in (1, 7, 30, 7300):
        raise ValueError("days must be 1, 7, 30 or 7300")
    if not 5 <= n <= 40:
        raise ValueError("n must be between 5 and 40")
    return ops.trending(ops.in_window(common.mentions(spark, root, ["sentiment"]), as_of, days=days), n)


def build_watchlist(spark: SparkSession, root: str, n: int = 1000, as_of=AS_OF) -> DataFrame:
    """Equities most mentioned in the last calendar month: whose prices to collect next."""
    return ops.watchlist(ops.in_window(common.mentions(spark, root, []), as_of, months=1), n)


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored mention rows and distinct articles per stock."""
    return ops.mention_counts(read_table(spark, root, "news_mentions"))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean and relevance-weighted tone per stock and day."""
    return ops.daily_sentiment(common.mentions(spark, root, ["sentiment", "relevance_score"]))


def rolling_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """7- and 30-day weighted and 10-day plain tone means over observed news days."""
    return ops.rolling_sentiment(ops.daily_sentiment(common.mentions(spark, root, ["sentiment", "relevance_score"])))


def monthly_top_stocks(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The n most mentioned stocks of every calendar month."""
    return ops.monthly_top_stocks(common.mentions(spark, root, []), n)


def top_articles(spark: SparkSession, root: str, n: int = 10, as_of=AS_OF) -> DataFrame:
    """Each stock's most relevant, strongly toned articles of the last 30 days."""
    recent = ops.in_window(
        common.mentions(spark, root, ["sentiment", "relevance_score", "article_url"]), as_of, days=30
    )
    return ops.top_articles(recent, n)


def site_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct mentions contributed by each news site."""
    return ops.site_counts(read_table(spark, root, "news_mentions"))


def mention_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stored versus score-implied labels, and the label's ordinal code."""
    return ops.mention_labels(read_table(spark, root, "news_mentions"))


def sentiment_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of mention tone."""
    return ops.sentiment_histogram(common.mentions(spark, root, ["sentiment"]), bins)


def backfill_windows(spark: SparkSession, root: str, as_of=AS_OF, stocks: Sequence[str] = ()) -> DataFrame:
    """The one-day news windows each stock still needs, back from as_of."""
    return ops.backfill_windows(common.mentions(spark, root, []), as_of, stocks)


def export_dashboard_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the dashboard as one gzip CSV with a header and read it back."""
    report = news_dashboard(spark, root)
    target = target or new_store_path(spark, "dashboard_csv")
    export_csv(report, target, sort=[F.col("rank")])
    return (
        spark.read.option("header", True)
        .schema(report.schema)
        .csv(target)
        .orderBy("rank")
    )


def calendar_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per stock and calendar day: tone with its trend, prices and trailing earnings, gaps filled forward."""
    return signals.calendar_dataset(
        daily_sentiment(spark, root), common.bars(spark, root), trailing_eps(common.quarters(spark, root))
    )


def outlet_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """News outlets ranked by how well their tone matched the next price move."""
    return signals.outlet_accuracy(common.mentions(spark, root, ["source", "sentiment"]), common.bars(spark, root))


def buy_short_signals(spark: SparkSession, root: str, as_of: str = "2023-07-01") -> DataFrame:
    """Stocks in the news to buy at a monthly low or to short at a monthly high, by their tone."""
    return signals.buy_short_signals(common.mentions(spark, root, ["sentiment"]), common.bars(spark, root), as_of)


def related_stocks(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For every stock, the stocks most often named in the same articles."""
    return ops.related_stocks(common.mentions(spark, root, ["article_url"]), n)
