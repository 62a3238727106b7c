"""Scanning the landed tables.

Each table is a Parquet dataset `<root>/<name>.parquet`. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.session import prepare

TABLES = (
    "news_mentions",
    "feed_items",
    "daily_bars",
    "price_payloads",
    "earnings_reports",
    "earnings_calendar",
    "listings",
    "overview_payloads",
    "wire_articles",
    "sentiment_words",
    "stock_files",
    "item_exports",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table below `root`."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
