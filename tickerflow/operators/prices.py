"""Daily bar transforms: conforming, indicators, resampling, screens and snapshots.

Every per-stock window here runs over at most one row per stock and trading
day, so a window partition is bounded by the calendar, not by table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import clean_ticker, finite
from tickerflow.operators.dedup import keep_one
from tickerflow.operators.frames import by_stock, previous_full_frame, with_trailing_stats
from tickerflow.operators.ranking import top_n

DEFAULT_AS_OF = "2023-07-01"

BAR_COLUMNS = [
    "stock",
    "date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividend",
    "split",
]
PRICE_FIELDS = ["open", "high", "low", "close", "adj_close", "dividend", "split"]

# Trailing means of adjusted close, in rows.
MA_SPANS = (30, 50, 100, 200)
# Trailing highs and lows of adjusted close: name suffix and rows (4, 10 and 52 weeks).
EXTREME_SPANS = (("4w", 28), ("10w", 70), ("52w", 364))

INDICATOR_COLUMNS = [f"ma_{n}" for n in MA_SPANS] + [
    f"{side}_{name}" for name, _ in EXTREME_SPANS for side in ("high", "low")
]


def finite_values(raw: DataFrame) -> DataFrame:
    """Bar rows with a clean ticker and NaN or infinite numbers as NULL; nothing dropped."""
    return raw.select(
        clean_ticker("stock").alias("stock"),
        F.col("date").cast("date").alias("date"),
        *[finite(F.col(c).cast("double")).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        F.col("volume").cast("bigint").alias("volume"),
        *[finite(F.col(c).cast("double")).alias(c) for c in ("dividend", "split")],
    )


def finite_bars(raw: DataFrame) -> DataFrame:
    """`finite_values` rows that have a ticker and a date."""
    return finite_values(raw).where(F.col("stock").isNotNull() & F.col("date").isNotNull())


def clean_bars(raw: DataFrame) -> DataFrame:
    """One bar per (stock, date): a revised day keeps its highest close, then highest volume."""
    return keep_one(
        finite_bars(raw), ["stock", "date"], [F.col("close"), F.col("volume")], largest=True
    ).select(*BAR_COLUMNS)


def with_indicators(bars: DataFrame, drop_warmup: bool = True) -> DataFrame:
    """Adds the ten trailing indicators of adj_close; frames count rows.

    All indicators share one partitioning and sort per stock, and each costs a
    constant number of steps per row whatever its width (see
    `with_trailing_stats`).
    """
    out = with_trailing_stats(
        bars,
        "adj_close",
        by_stock(),
        means={f"ma_{n}": n for n in MA_SPANS},
        extremes=dict(EXTREME_SPANS),
    ).select(*bars.columns, *INDICATOR_COLUMNS)
    if drop_warmup:
        out = out.where(reduce(and_, [F.col(c).isNotNull() for c in INDICATOR_COLUMNS]))
    return out


def price_indicators(bars: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Indicator rows after the warm-up; with `days`, only bars from as_of minus days on."""
    out = with_indicators(bars).select(
        "stock", "date", "adj_close", "close", "volume", *INDICATOR_COLUMNS
    )
    if days is not None:
        out = out.where(F.col("date") >= F.date_sub(F.to_date(F.lit(str(as_of))), int(days)))
    return out


def period_end(period: str, date_col: str = "date"):
    """Label of a bar's period: the first Sunday on or after it, or its month's last day."""
    d = F.col(date_col)
    if period == "weekly":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if period == "monthly":
        return F.last_day(d)
    raise ValueError(f"period must be weekly or monthly, not {period!r}")


def first_value(c: str):
    """First non-null value by date within a group."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date")))


def last_value(c: str):
    """Last non-null value by date within a group."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date")))


def period_spine(periods: DataFrame, label: str, period: str) -> DataFrame:
    """Every period label from each stock's first to its last one, gaps included."""
    span = periods.groupBy("stock").agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    if period == "weekly":
        labels = F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 7 DAYS"))
    else:
        steps = F.sequence(F.lit(0), F.round(F.months_between("_hi", "_lo")).cast("int"))
        labels = F.transform(steps, lambda i: F.last_day(F.add_months(F.col("_lo"), i)))
    return span.select("stock", F.explode(labels).alias(label))


def resample_bars(bars: DataFrame, period: str = "weekly", as_of=DEFAULT_AS_OF,
                  compat: bool = False) -> DataFrame:
    """Weekly or monthly bars, periods ending before as_of only.

    An aggregate, not a window: partial aggregation runs before the shuffle.
    Periods without bars are omitted; with `compat` they appear between a
    stock's first and last period with NULL prices, volume 0 and n_bars 0,
    as a calendar resample would give them.
    """
    label = "week_end" if period == "weekly" else "month_end"
    out = (
        bars.withColumn(label, period_end(period))
        .groupBy("stock", label)
        .agg(
            first_value("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            last_value("close").alias("close"),
            last_value("adj_close").alias("adj_close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).cast("int").alias("n_bars"),
        )
    )
    if compat:
        out = period_spine(out, label, period).join(out, ["stock", label], "left").withColumns({
            "volume": F.coalesce(F.col("volume"), F.lit(0).cast("bigint")),
            "n_bars": F.coalesce(F.col("n_bars"), F.lit(0)),
        })
    return out.where(F.col(label) < F.to_date(F.lit(str(as_of)))).select(
        "stock", label, "open", "high", "low", "close", "adj_close", "volume", "n_bars"
    )


def latest_snapshot(indicators: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest indicator row of every stock before as_of."""
    cols = [c for c in indicators.columns if c != "stock"]
    row = F.struct(*cols)
    return (
        indicators.where(F.col("date") < F.to_date(F.lit(str(as_of))))
        .groupBy("stock")
        .agg(F.max_by(row, F.col("date")).alias("_row"))
        .select("stock", *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def busiest_stocks(bars: DataFrame, n: int = 10) -> DataFrame:
    """The n stocks with the most bars, ties by ticker."""
    counts = bars.groupBy("stock").agg(F.count(F.lit(1)).alias("n"))
    return top_n(counts, [F.col("n").desc(), F.col("stock").asc()], n).select("stock")


def price_history(bars: DataFrame, stocks: Sequence[str] | None = None, months: int = 3,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bars of the requested stocks in [as_of - months, as_of); tickers match in any case."""
    end = F.to_date(F.lit(str(as_of)))
    recent = bars.where((F.col("date") >= F.add_months(end, -int(months))) & (F.col("date") < end))
    if stocks is None:
        # At most n rows, so the broadcast is bounded by the parameter.
        chosen = recent.join(F.broadcast(busiest_stocks(bars)), "stock", "left_semi")
    else:
        wanted = sorted({s.strip().upper() for s in stocks if s and s.strip()})
        chosen = recent.where(F.col("stock").isin(wanted))
    return chosen.select("stock", "date", "open", "high", "low", "close", "adj_close", "volume")


def volume_zscore(bars: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """How far the latest volume sits from the mean of the last `days` calendar days."""
    end = F.to_date(F.lit(str(as_of)))
    recent = bars.where(
        (F.col("date") >= F.date_sub(end, int(days))) & (F.col("date") < end) & F.col("volume").isNotNull()
    )
    stats = recent.groupBy("stock").agg(
        F.max("date").alias("last_date"),
        F.max_by("volume", "date").alias("last_volume"),
        F.avg(F.col("volume").cast("double")).alias("mean_volume"),
        F.stddev_samp(F.col("volume").cast("double")).alias("sd_volume"),
        F.count("volume").cast("int").alias("n_days"),
    )
    z = F.when(
        (F.col("n_days") >= 2) & (F.col("sd_volume") != 0),
        (F.col("last_volume") - F.col("mean_volume")) / F.col("sd_volume"),
    )
    return stats.select(
        "stock", "last_date", "last_volume", "mean_volume", "sd_volume", z.alias("zscore"), "n_days"
    )


def unusual_volume(bars: DataFrame, threshold: float = 3.0, baseline: int = 30) -> DataFrame:
    """Bars whose volume is `threshold` standard deviations above the previous `baseline` bars."""
    w = by_stock()
    v = F.col("volume").cast("double")
    scored = bars.where(F.col("volume").isNotNull()).select(
        "stock",
        "date",
        "volume",
        previous_full_frame(F.avg, v, w, baseline).alias("baseline_mean"),
        previous_full_frame(F.stddev_samp, v, w, baseline).alias("_sd"),
    )
    z = F.when(F.col("_sd") != 0, (F.col("volume") - F.col("baseline_mean")) / F.col("_sd"))
    return (
        scored.select("stock", "date", "volume", "baseline_mean", z.alias("zscore"))
        .where(F.col("zscore") >= threshold)
    )


def tracked_stocks(raw: DataFrame) -> DataFrame:
    """Distinct tickers with stored bars, their distinct days and date range."""
    days = raw.select(clean_ticker("stock").alias("stock"), "date").where(F.col("stock").isNotNull())
    return days.groupBy("stock").agg(
        F.countDistinct("date").alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def merge_history(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored and fetched bars in one history: whole-row repeats once, revisions side by side."""
    left = finite_values(stored.select(*BAR_COLUMNS))
    right = finite_values(fetched.select(*BAR_COLUMNS))
    return left.unionByName(right).where(F.col("stock").isNotNull()).distinct()
