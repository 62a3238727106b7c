"""Earnings jobs: the typed table, EPS changes and leaders, timelines and the as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import earnings as ops
from tickerflow.operators import picks
from tickerflow.operators.ranking import top_n
from tickerflow.plans import common
from tickerflow.session import new_store_path
from tickerflow.sinks import append_new
from tickerflow.sources.tables import read_table

AS_OF = ops.DEFAULT_AS_OF


def earnings_table(spark: SparkSession, root: str) -> DataFrame:
    """All landed quarters, typed, one per stock and fiscal end, latest fetch winning."""
    return common.quarters(spark, root).select("stock", *ops.QUARTER_COLUMNS, "surprise")


def ingest_earnings(spark: SparkSession, root: str, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Append quarters reported in the last 730 days to the earnings table.

    Only keys the table lacks are appended, so a rerun adds nothing.
    """
    recent = ops.recent_reports(read_table(spark, root, "earnings_reports"), as_of)
    target = target or new_store_path(spark, "earnings")
    append_new(recent, target, ["stock", "fiscal_date_ending"], [F.col("reported_date")])
    return spark.read.parquet(target)


def eps_changes(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-on-quarter EPS change and relative change."""
    return ops.eps_changes(common.quarters(spark, root))


def eps_growth_leaders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Stocks whose latest EPS improved most over the previous quarter."""
    return ops.eps_growth_leaders(common.quarters(spark, root), n)


def trailing_eps(spark: SparkSession, root: str) -> DataFrame:
    """Trailing four-quarter EPS for every report."""
    return ops.trailing_eps(common.quarters(spark, root))


def eps_estimate_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute EPS surprise per stock and its latest report date."""
    return ops.eps_estimate_error(common.quarters(spark, root))


def latest_quarters(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each stock's ten most recent quarters."""
    return ops.latest_quarters(common.quarters(spark, root), n)


def earnings_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Reported and upcoming quarters stacked per stock."""
    return ops.earnings_timeline(common.quarters(spark, root), read_table(spark, root, "earnings_calendar"))


def earnings_timeline_by_stock(spark: SparkSession, root: str, stock: str | None = None) -> DataFrame:
    """One stock's timeline, newest first (default: the stock with most quarters)."""
    table = common.quarters(spark, root)
    timeline = ops.earnings_timeline(table, read_table(spark, root, "earnings_calendar"))
    if stock is None:
        counts = table.groupBy("stock").agg(F.count(F.lit(1)).alias("n"))
        # One row: the busiest stock. Broadcasting it is bounded by construction.
        busiest = top_n(counts, [F.col("n").desc(), F.col("stock").asc()], 1).select("stock")
        return ops.number_timeline(timeline.join(F.broadcast(busiest), "stock", "left_semi"))
    return ops.number_timeline(timeline.where(F.col("stock") == stock.strip().upper()))


def earnings_asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Every bar with the latest quarter published strictly before its date."""
    bars = common.bars(spark, root).select("stock", "date", "close", "adj_close")
    quarters = ops.usable_quarters(common.quarters(spark, root))
    return ops.join_latest_quarter(bars, quarters)


def earnings_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every bar with the latest quarter exactly as it was known that day, for training without hindsight."""
    bars = common.bars(spark, root).select("stock", "date", "close", "adj_close")
    return ops.join_known_quarter(bars, read_table(spark, root, "earnings_reports"))


def eps_pick_returns(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 20) -> DataFrame:
    """What buying each quarter's EPS growth leaders would have earned, against the average stock."""
    return picks.pick_returns(common.quarters(spark, root), common.bars(spark, root), as_of, n)
