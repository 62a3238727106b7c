"""Listing jobs: active symbols, IPO years, column profiles and what to collect next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import listings as ops
from tickerflow.operators import news as news_ops
from tickerflow.plans import common
from tickerflow.sources.tables import read_table


def active_listings(spark: SparkSession, root: str) -> DataFrame:
    """Active listed symbols, one per company name, with IPO year."""
    return ops.active_listings(read_table(spark, root, "listings"))


def ipo_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Active listings per IPO year."""
    return ops.ipo_histogram(active_listings(spark, root))


def profile_listings(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct count, most frequent value and its count per listing column."""
    return ops.profile_strings(read_table(spark, root, "listings"), ops.LISTING_COLUMNS)


def missing_stocks(spark: SparkSession, root: str, as_of=news_ops.DEFAULT_AS_OF) -> DataFrame:
    """Watchlist equities that have no stored prices yet."""
    watch = news_ops.watchlist(news_ops.in_window(common.mentions(spark, root, []), as_of, months=1))
    return ops.missing_stocks(watch, common.bars(spark, root))


def prioritize_listings(spark: SparkSession, root: str) -> DataFrame:
    """Active symbols ordered by how often they are mentioned."""
    counts = news_ops.mention_counts(read_table(spark, root, "news_mentions"))
    return ops.prioritize_listings(active_listings(spark, root), counts)
