"""Point-in-time model inputs: the per-bar feature table, holdout splits and resampled inputs.

Every step is a window over one stock's series in date order, so a row only
ever sees its own and earlier bars: earnings enter on the day after they are
published, sentiment is carried forward from earlier bars, and features are
the previous bar's values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.earnings import join_latest_quarter, usable_quarters
from tickerflow.operators.frames import by_stock, carry_forward, full_frame
from tickerflow.operators.news import daily_sentiment
from tickerflow.operators.prices import first_value, last_value, period_end, with_indicators

# Current-bar columns that enter the model as the previous bar's value.
LAGGED = [
    "adj_close", "volume", "ma_30", "ma_200", "high_52w", "low_52w",
    "earnings_reported_eps", "sentiment", "wsent_7", "wsent_30",
]
# Model inputs in order: today's open, then yesterday's values.
FEATURES = ["open"] + [f"prev_{c}" for c in LAGGED]
# The same inputs read from the current bar, for scoring today's row.
CURRENT = ["open"] + LAGGED
SENTIMENT_FEATURES = ["prev_sentiment", "prev_wsent_7", "prev_wsent_30"]
SENTIMENT_COLUMNS = ["sentiment", "wsent_7", "wsent_30"]


def sentiment_by_day(mentions: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Weighted daily tone and its trailing means over observed news days."""
    daily = daily_sentiment(mentions)
    w = by_stock()
    return daily.select(
        "stock",
        "date",
        F.col("weighted_sentiment").alias("sentiment"),
        full_frame(F.avg, "weighted_sentiment", w, short).alias("wsent_7"),
        full_frame(F.avg, "weighted_sentiment", w, long).alias("wsent_30"),
    )


def enriched_bars(bars: DataFrame, quarters: DataFrame, mentions: DataFrame) -> DataFrame:
    """Indicator rows with the latest published quarter and forward-filled sentiment.

    Stocks with quarters lose bars that precede their first report; stocks
    with mentions lose bars before sentiment is known. Stocks without either
    keep their bars with NULLs there.
    """
    ind = with_indicators(bars)
    with_q = join_latest_quarter(ind, usable_quarters(quarters), keep_stocks_without=True)
    mentioned = mentions.select("stock").distinct().withColumn("_mentioned", F.lit(True))
    joined = with_q.join(sentiment_by_day(mentions), ["stock", "date"], "left").join(mentioned, "stock", "left")
    w = by_stock()
    filled = joined.select(
        *[c for c in joined.columns if c not in SENTIMENT_COLUMNS],
        *[carry_forward(c, w).alias(c) for c in SENTIMENT_COLUMNS],
    )
    known = reduce(and_, [F.col(c).isNotNull() for c in SENTIMENT_COLUMNS])
    return filled.where(F.col("_mentioned").isNull() | known).drop("_mentioned")


def feature_rows(enriched: DataFrame, compat: bool = False) -> DataFrame:
    """Per bar: target close, the model inputs (lagged) and the same inputs of the bar itself.

    The first remaining bar of each stock has no previous bar and is dropped.
    With `compat`, inputs come from the next bar instead (the legacy
    shift on oldest-first data) and both the first and the last bar are
    dropped; this looks ahead and is kept only to reproduce old results.
    """
    w = by_stock()
    shift = F.lead if compat else F.lag
    rows = enriched.select(
        "stock",
        "date",
        "open",
        F.col("close").alias("target"),
        *[shift(c).over(w).alias(f"prev_{c}") for c in LAGGED],
        *[F.col(c).alias(f"cur_{c}") for c in LAGGED],
        F.row_number().over(w).alias("_n"),
        F.lead("date").over(w).isNull().alias("_last"),
    ).where(F.col("_n") > 1)
    if compat:
        rows = rows.where(~F.col("_last"))
    return rows.drop("_n", "_last")


def feature_table(rows: DataFrame) -> DataFrame:
    """The training table's published columns."""
    return rows.select("stock", "date", "open", "target", *FEATURES[1:])


def with_split(df: DataFrame, months: int = 2, date_col: str = "date", compat: bool = False) -> DataFrame:
    """Adds `cutoff` (the stock's latest date minus `months`) and `split` (train when date <= cutoff).

    With `compat`, a row dated exactly on the cutoff appears twice, once in
    train and once in test (the legacy split).
    """
    latest = F.max(date_col).over(Window.partitionBy("stock"))
    out = df.withColumn("cutoff", F.add_months(latest, -int(months)))
    d, cut = F.col(date_col), F.col("cutoff")
    if compat:
        sides = (
            F.when(d == cut, F.array(F.lit("train"), F.lit("test")))
            .when(d < cut, F.array(F.lit("train")))
            .otherwise(F.array(F.lit("test")))
        )
        return out.withColumn("split", F.explode(sides))
    return out.withColumn("split", F.when(d <= cut, "train").otherwise("test"))


def resample_features(indicators: DataFrame, daily: DataFrame, period: str = "weekly") -> DataFrame:
    """Weekly or monthly model inputs: last close and adjusted close, first of everything else."""
    rows = indicators.join(
        daily.select("stock", "date", F.col("weighted_sentiment").alias("sentiment")), ["stock", "date"], "left"
    ).withColumn("period_end", period_end(period))
    firsts = ["volume", "ma_30", "ma_200", "high_52w", "low_52w", "sentiment"]
    return rows.groupBy("stock", "period_end").agg(
        last_value("close").alias("close"),
        last_value("adj_close").alias("adj_close"),
        *[first_value(c).alias(c) for c in firsts],
    ).select("stock", "period_end", "close", "adj_close", *firsts)
