"""Exchange listing transforms: active symbols, IPO years, profiles and collection priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import parse_iso_date
from tickerflow.operators.dedup import keep_one
from tickerflow.operators.ranking import number_all

LISTING_COLUMNS = ["symbol", "name", "exchange", "asset_type", "ipo_date", "delisting_date", "status"]


def is_listed(delisting_date: str = "delisting_date", status: str = "status"):
    """No delisting date (NULL, empty or the text `null`) and a status containing `Active`."""
    d = F.trim(F.col(delisting_date))
    return (F.col(delisting_date).isNull() | d.isin("", "null")) & F.col(status).contains("Active")


def active_listings(listings: DataFrame) -> DataFrame:
    """Active symbols, one per company name (latest IPO, then highest symbol), with IPO year.

    Rows without a name are distinct companies as far as anyone can tell, so
    each is kept. The per-name winner is an aggregate, combined map-side.
    """
    rows = listings.where(is_listed()).select(
        "symbol", "name", "exchange", "asset_type", parse_iso_date("ipo_date").alias("ipo_date")
    )
    named = keep_one(
        rows.where(F.col("name").isNotNull()), ["name"], [F.col("ipo_date"), F.col("symbol")], largest=True
    )
    out = named.select(*rows.columns).unionByName(rows.where(F.col("name").isNull()))
    return out.select(
        "symbol", "name", "exchange", "asset_type", "ipo_date", F.year("ipo_date").cast("int").alias("ipo_year")
    )


def ipo_histogram(active: DataFrame) -> DataFrame:
    """Active listings per IPO year; years without IPOs have no row."""
    return (
        active.where(F.col("ipo_year").isNotNull())
        .groupBy("ipo_year")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def profile_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties: smallest) and its count.

    A column without values has counts of 0 and no most frequent value.

    One unpivot and two aggregates; the second groups by column name, so its
    partial aggregation leaves one row per column per task.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column", "value"
    ).where(F.col("value").isNotNull())
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = per_value.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return every.join(found, "column", "left").fillna(0, ["count", "distinct", "freq"])


def missing_stocks(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Watchlist stocks with no stored bars (anti join on stock)."""
    priced = bars.select("stock").distinct()
    return watchlist.join(priced, "stock", "left_anti").select("rank", "stock", "mentions")


def prioritize_listings(active: DataFrame, counts: DataFrame) -> DataFrame:
    """Active symbols by mentions (most first), unmentioned ones alphabetically after."""
    joined = active.select("symbol").join(
        counts.select(F.col("stock").alias("symbol"), "mentions"), "symbol", "left"
    )
    numbered = number_all(joined, [F.col("mentions").desc_nulls_last(), F.col("symbol").asc()], "priority")
    return numbered.select("priority", "symbol", "mentions")
