"""What it would have earned to follow a recommendation, quarter by quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.ranking import top_n_per_group


def growth_leaders_by_quarter(table: DataFrame, as_of: str, n: int = 20, min_quarters: int = 3) -> DataFrame:
    """The stocks with the best EPS growth at the start of each calendar quarter, as known then.

    A report counts for all quarters that begin after it. Each has few such quarters, so reports
    are repeated for them rather than compared with them.
    """
    rows = table.where(F.col("reported_eps").isNotNull() & F.col("reported_date").isNotNull())
    first = F.add_months(F.trunc("reported_date", "quarter"), 3)
    last = F.trunc(F.lit(as_of).cast("date"), "quarter")
    starts = F.when(first <= last, F.sequence(first, last, F.expr("interval 3 months")))
    known = rows.select("stock", "fiscal_date_ending", "reported_eps", F.explode(starts).alias("quarter_start"))
    w = Window.partitionBy("stock", "quarter_start").orderBy("fiscal_date_ending")
    previous = known.withColumns({"previous_eps": F.lag("reported_eps").over(w), "quarters": F.row_number().over(w), "newest": F.lead("reported_eps").over(w).isNull()})
    growing = previous.where(
        F.col("newest") & (F.col("quarters") >= min_quarters) & (F.col("reported_eps") > F.col("previous_eps")) & (F.col("previous_eps") != 0)
    )
    growth = (F.col("reported_eps") - F.col("previous_eps")) / F.abs("previous_eps")
    return top_n_per_group(growing, ["quarter_start"], [growth.desc(), F.col("stock").asc()], n).select("quarter_start", "stock")


def quarter_gains(bars: DataFrame) -> DataFrame:
    """Each stock's gain from its first to its last bar in every calendar quarter."""
    priced = bars.where("adj_close > 0").withColumn("quarter_start", F.trunc("date", "quarter"))
    gain = F.max_by("adj_close", "date") / F.min_by("adj_close", "date") - 1
    return priced.groupBy("quarter_start", "stock").agg(gain.alias("gain"))


def pick_returns(table: DataFrame, bars: DataFrame, as_of: str, n: int = 20) -> DataFrame:
    """Mean gain of the growth leaders and of all stocks per quarter, and both compounded.

    Only quarters that ended before `as_of` and have a leader with a gain count.
    """
    gains = quarter_gains(bars.where(F.col("date") < F.lit(as_of).cast("date")))
    leaders = growth_leaders_by_quarter(table, as_of, n).withColumn("picked", F.lit(True))
    marked = gains.join(leaders, ["quarter_start", "stock"], "left")
    per_quarter = marked.groupBy("quarter_start").agg(
        F.count("picked").alias("picks"),
        F.avg(F.when(F.col("picked"), F.col("gain"))).alias("mean_gain"),
        F.avg("gain").alias("market_gain"),
    )
    ended = per_quarter.where((F.col("picks") > 0) & (F.add_months("quarter_start", 3) <= F.lit(as_of).cast("date")))
    # One row per quarter of history, so a single task orders them easily.
    so_far = Window.orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, 0)
    return ended.select(
        "quarter_start", "picks", "mean_gain", "market_gain",
        (F.product(1 + F.col("mean_gain")).over(so_far) - 1).alias("total_gain"),
        (F.product(1 + F.col("market_gain")).over(so_far) - 1).alias("total_market_gain"),
    )
