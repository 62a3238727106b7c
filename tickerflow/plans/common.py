"""The conformed tables most jobs start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators.earnings import earnings_table
from tickerflow.operators.news import conform_mentions
from tickerflow.operators.prices import clean_bars
from tickerflow.sources.tables import read_table


def mentions(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The typed mentions table, one row per (stock, time_published).

    `columns` names the value columns a job needs; the others are never read.
    """
    return conform_mentions(read_table(spark, root, "news_mentions"), columns)


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars, one row per (stock, date)."""
    return clean_bars(read_table(spark, root, "daily_bars"))


def quarters(spark: SparkSession, root: str) -> DataFrame:
    """The typed earnings table, one row per (stock, fiscal quarter)."""
    return earnings_table(read_table(spark, root, "earnings_reports"))
