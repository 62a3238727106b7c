"""Quarterly earnings transforms: typed table, changes, trailing sums and the as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import as_double, clean_ticker, parse_iso_date, round_decimal
from tickerflow.operators.dedup import keep_one
from tickerflow.operators.frames import by_stock, full_frame
from tickerflow.operators.ranking import top_n, top_n_per_group

DEFAULT_AS_OF = "2023-07-01"

QUARTER_COLUMNS = ["fiscal_date_ending", "reported_date", "reported_eps", "estimated_eps"]


def parsed_reports(raw: DataFrame, decimals: bool = False) -> DataFrame:
    """Landed earnings rows parsed; rows whose fiscal end does not parse are dropped."""
    number = (lambda c: round_decimal(c, 15, 2)) if decimals else as_double
    return raw.select(
        clean_ticker("stock").alias("stock"),
        parse_iso_date("fiscal_date_ending").alias("fiscal_date_ending"),
        parse_iso_date("reported_date").alias("reported_date"),
        number("reported_eps").alias("reported_eps"),
        number("estimated_eps").alias("estimated_eps"),
        as_double("surprise").alias("surprise"),
        F.col("fetched_at"),
    ).where(F.col("stock").isNotNull() & F.col("fiscal_date_ending").isNotNull())


def earnings_table(raw: DataFrame) -> DataFrame:
    """One row per (stock, fiscal quarter); the latest fetch wins."""
    latest = keep_one(
        parsed_reports(raw), ["stock", "fiscal_date_ending"], [F.col("fetched_at")], largest=True
    )
    return latest.select("stock", *QUARTER_COLUMNS, "surprise")


def recent_reports(raw: DataFrame, as_of=DEFAULT_AS_OF, days: int = 730) -> DataFrame:
    """Quarters reported in [as_of - days, as_of), EPS as DECIMAL(15,2), latest fetch winning."""
    end = F.to_date(F.lit(str(as_of)))
    rows = parsed_reports(raw, decimals=True).where(
        (F.col("reported_date") >= F.date_sub(end, int(days))) & (F.col("reported_date") < end)
    )
    latest = keep_one(rows, ["stock", "fiscal_date_ending"], [F.col("fetched_at")], largest=True)
    return latest.select("stock", *QUARTER_COLUMNS)


def eps_changes(table: DataFrame) -> DataFrame:
    """Quarter-on-quarter EPS change, and that change over the previous EPS magnitude."""
    w = by_stock(["fiscal_date_ending"])
    prev = F.lag("reported_eps").over(w)
    rows = table.where(F.col("reported_eps").isNotNull())
    return rows.select(
        "stock",
        "fiscal_date_ending",
        "reported_eps",
        (F.col("reported_eps") - prev).alias("change"),
        F.try_divide(F.col("reported_eps") - prev, F.abs(prev)).alias("pct_change"),
    )


def eps_growth_leaders(table: DataFrame, n: int = 20, min_quarters: int = 3, compat: bool = False) -> DataFrame:
    """Stocks whose latest EPS grew most over the previous quarter's EPS magnitude.

    With `compat`, the legacy rule: a stock qualifies when its
    oldest EPS beats its second oldest, growth is divided by the signed
    previous EPS, a 0/0 latest change falls back to the change before it and
    an x/0 latest change removes the stock.
    """
    w = by_stock(["fiscal_date_ending"])
    rows = table.where(F.col("reported_eps").isNotNull() & F.col("reported_date").isNotNull())
    with_prev = rows.select(
        "stock", "fiscal_date_ending", "reported_eps", F.lag("reported_eps").over(w).alias("previous_eps"),
        F.row_number().over(w).alias("_n"),
    )
    if compat:
        return _written_growth_leaders(with_prev, n, min_quarters)
    latest = with_prev.groupBy("stock").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.max_by(F.struct("fiscal_date_ending", "reported_eps", "previous_eps"), "fiscal_date_ending").alias("q"),
    ).select("stock", "quarters", "q.*")
    growing = latest.where(
        (F.col("quarters") >= min_quarters)
        & (F.col("reported_eps") > F.col("previous_eps"))
        & (F.col("previous_eps") != 0)
    ).withColumn("growth", (F.col("reported_eps") - F.col("previous_eps")) / F.abs(F.col("previous_eps")))
    ranked = top_n(growing, [F.col("growth").desc(), F.col("stock").asc()], n)
    return ranked.select("rank", "stock", "fiscal_date_ending", "reported_eps", "previous_eps", "growth")


def _written_growth_leaders(with_prev: DataFrame, n: int, min_quarters: int) -> DataFrame:
    eps, prev = F.col("reported_eps"), F.col("previous_eps")
    zero_over_zero = (prev == 0) & (eps == prev)
    usable = prev.isNotNull() & ~zero_over_zero
    per_stock = with_prev.groupBy("stock").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.max(F.when(F.col("_n") == 1, eps)).alias("_oldest"),
        F.max(F.when(F.col("_n") == 2, eps)).alias("_second"),
        F.max_by(
            F.struct("fiscal_date_ending", "reported_eps", "previous_eps"),
            F.when(usable, F.col("fiscal_date_ending")),
        ).alias("q"),
    )
    picked = per_stock.where(
        (F.col("quarters") >= min_quarters) & (F.col("_oldest") > F.col("_second")) & F.col("q").isNotNull()
    ).select("stock", "q.*")
    growing = picked.where(F.col("previous_eps") != 0).withColumn(
        "growth", (F.col("reported_eps") - F.col("previous_eps")) / F.col("previous_eps")
    )
    ranked = top_n(growing, [F.col("growth").desc(), F.col("stock").asc()], n)
    return ranked.select("rank", "stock", "fiscal_date_ending", "reported_eps", "previous_eps", "growth")


def trailing_eps(table: DataFrame, quarters: int = 4) -> DataFrame:
    """Sum of the last four reported EPS values, in report order."""
    w = by_stock(["reported_date", "fiscal_date_ending"])
    rows = table.where(F.col("reported_eps").isNotNull() & F.col("reported_date").isNotNull())
    return rows.select(
        "stock",
        "fiscal_date_ending",
        "reported_date",
        full_frame(F.sum, "reported_eps", w, quarters).alias("ttm_eps"),
    )


def eps_estimate_error(table: DataFrame) -> DataFrame:
    """Mean absolute gap between reported and estimated EPS, and the latest quarter's report date."""
    both = F.col("reported_eps").isNotNull() & F.col("estimated_eps").isNotNull()
    return table.groupBy("stock").agg(
        F.count(F.when(both, F.lit(1))).alias("n"),
        F.avg(F.abs(F.col("reported_eps") - F.col("estimated_eps"))).alias("mean_abs_error"),
        F.max("fiscal_date_ending").alias("latest_fiscal"),
        F.max_by("reported_date", "fiscal_date_ending").alias("latest_reported"),
    )


def latest_quarters(table: DataFrame, n: int = 10) -> DataFrame:
    """Each stock's n most recent fiscal quarters, rank 1 the newest."""
    ranked = top_n_per_group(table, ["stock"], [F.col("fiscal_date_ending").desc()], n)
    return ranked.select("stock", "rank", *QUARTER_COLUMNS)


def calendar_rows(calendar: DataFrame) -> DataFrame:
    """Upcoming reports with a clean ticker and parsed fields."""
    return calendar.select(
        clean_ticker("symbol").alias("stock"),
        parse_iso_date("report_date").alias("report_date"),
        parse_iso_date("fiscal_date_ending").alias("fiscal_date_ending"),
        F.col("estimate"),
        F.col("currency"),
    )


def earnings_timeline(table: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reported and upcoming quarters in one table; repeated calendar rows stay."""
    reported = table.select(
        "stock",
        F.lit("reported").alias("kind"),
        "fiscal_date_ending",
        F.col("reported_date").alias("report_date"),
        "reported_eps",
        F.col("estimated_eps").alias("estimate"),
    )
    known = table.select("stock").distinct()
    upcoming = (
        calendar_rows(calendar)
        .join(known, "stock", "left_semi")
        .select(
            "stock",
            F.lit("upcoming").alias("kind"),
            "fiscal_date_ending",
            "report_date",
            F.lit(None).cast("double").alias("reported_eps"),
            as_double("estimate").alias("estimate"),
        )
    )
    return reported.unionByName(upcoming)


def number_timeline(timeline: DataFrame) -> DataFrame:
    """Number a stock's timeline from 1: newest quarter first, upcoming before reported."""
    w = Window.partitionBy("stock").orderBy(
        F.col("fiscal_date_ending").desc(),
        F.col("kind").desc(),
        F.col("report_date").asc(),
        F.col("estimate").asc(),
        F.col("reported_eps").asc(),
    )
    return timeline.withColumn("position", F.row_number().over(w).cast("int")).select(
        "position", "stock", "kind", "fiscal_date_ending", "report_date", "reported_eps", "estimate"
    )


def usable_quarters(table: DataFrame) -> DataFrame:
    """Quarters with a report date and both EPS values."""
    return table.where(
        F.col("reported_date").isNotNull()
        & F.col("reported_eps").isNotNull()
        & F.col("estimated_eps").isNotNull()
    )


def join_latest_quarter(bars: DataFrame, quarters: DataFrame, on: str = "reported_date",
                        prefix: str = "earnings_", keep_stocks_without: bool = False,
                        columns: Sequence[str] = QUARTER_COLUMNS) -> DataFrame:
    """Backward as-of join: each bar takes the whole latest quarter published strictly before it.

    Bars and quarters are stacked into one per-stock series; on a shared day
    the bar sorts first, so a quarter published that day is not yet visible.
    The quarter travels as one struct, so fields of different quarters never
    mix. Bars without an earlier quarter are dropped; with
    `keep_stocks_without`, stocks that have no quarter at all keep their bars
    with NULL earnings. One sort per stock, no inequality join.
    """
    q = quarters.select(
        "stock",
        F.col(on).alias("_at"),
        F.struct(*[F.col(c).alias(c) for c in columns]).alias("_quarter"),
    )
    bar_cols = [c for c in bars.columns if c not in ("stock", "date")]
    stacked = bars.select(
        "stock", "date", F.lit(0).alias("_side"), F.lit(None).alias("_fiscal"),
        F.struct(*bar_cols).alias("_bar"),
        F.lit(None).cast(q.schema["_quarter"].dataType).alias("_quarter"),
    ).unionByName(
        q.select(
            "stock", F.col("_at").alias("date"), F.lit(1).alias("_side"),
            F.col("_quarter.fiscal_date_ending").alias("_fiscal"),
            F.lit(None).cast(bars.select(F.struct(*bar_cols).alias("b")).schema["b"].dataType).alias("_bar"),
            "_quarter",
        )
    )
    w = by_stock(["date", "_side", "_fiscal"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = stacked.withColumn("_latest", F.last("_quarter", ignorenulls=True).over(w))
    matched = F.col("_latest").isNotNull()
    if keep_stocks_without:
        seen = seen.withColumn("_has_q", F.max("_side").over(Window.partitionBy("stock")))
        matched = matched | (F.col("_has_q") == 0)
    out = seen.where((F.col("_side") == 0) & matched)
    return out.select(
        "stock",
        "date",
        *[F.col(f"_bar.{c}").alias(c) for c in bar_cols],
        *[F.col(f"_latest.{c}").alias(f"{prefix}{c}") for c in columns],
    )


# Days are counted from here; 2 ** DAY_LEVELS of them reach into the year 2258.
FIRST_DAY, DAY_LEVELS = "1900-01-01", 17
KNOWN_COLUMNS = [*QUARTER_COLUMNS, "fetched_at"]


def quarter_versions(raw: DataFrame) -> DataFrame:
    """Every fetched version of a quarter, with the days on which it was the one to go by.

    `from_day` is the first day after both the fetch and the report, `to_day` the first one after
    the next fetch of that quarter (null for its latest). Of rows fetched at the same instant the
    later report date counts, then the higher reported and the higher estimated EPS.
    """
    key = ["stock", "fiscal_date_ending"]
    values = [F.col(c) for c in ("reported_date", "reported_eps", "estimated_eps")]
    fetched = keep_one(parsed_reports(raw), [*key, "fetched_at"], values, largest=True)
    following = F.lead("fetched_at").over(Window.partitionBy(*key).orderBy("fetched_at"))
    return fetched.select(
        "stock", *KNOWN_COLUMNS,
        F.date_add(F.greatest(F.to_date("fetched_at"), "reported_date"), 1).alias("from_day"),
        F.date_add(F.to_date(following), 1).alias("to_day"),
    )


def day_blocks(start: Column, end: Column) -> Column:
    """The fewest aligned blocks of 2^level days that fill [start, end), as (level, block)."""

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        first, after = F.ceil(start / size), F.floor(end / size)
        edges = F.array(F.when(first % 2 == 1, first), F.when(after % 2 == 1, after - 1))
        blocks = F.when(first < after, F.array_distinct(F.array_compact(edges)))
        return F.transform(F.coalesce(blocks, F.expr("cast(array() as array<bigint>)")), lambda b: F.struct(level.alias("level"), b.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(DAY_LEVELS - 1)), at_level))


def known_quarters(versions: DataFrame) -> DataFrame:
    """Which version was each stock's latest complete quarter, from every day on which that changed.

    A version holds for an interval of days, and a later fetch can withdraw it, so the newest one
    alone doesn't tell. Each interval is cut into aligned blocks; the best version of a block is
    kept, and a day looks at the one block of each size that contains it. That takes equality
    joins on stock and block only, whatever the number of fetches.
    """
    def day(c: str) -> Column:
        return F.datediff(F.col(c), F.lit(FIRST_DAY).cast("date"))

    sound = usable_quarters(versions).where("to_day is null or from_day < to_day")
    spans = sound.withColumn("block", F.explode(day_blocks(day("from_day"), F.coalesce(day("to_day"), F.lit(1 << DAY_LEVELS)))))
    best = spans.groupBy("stock", "block").agg(
        F.max(F.struct("reported_date", "fiscal_date_ending", "fetched_at", "reported_eps", "estimated_eps")).alias("q")
    )
    changes = sound.select("stock", F.explode(F.array_compact(F.array("from_day", "to_day"))).alias("day")).distinct()
    levels = F.sequence(F.lit(0), F.lit(DAY_LEVELS - 1))
    holders = F.transform(levels, lambda v: F.struct(v.alias("level"), F.floor(day("day") / F.pow(F.lit(2), v)).alias("block")))
    probes = changes.withColumn("block", F.explode(holders))
    current = probes.join(best, ["stock", "block"], "left").groupBy("stock", "day").agg(F.max("q").alias("q"))
    return current.select("stock", F.date_sub("day", 1).alias("before"), *[F.col(f"q.{c}").alias(c) for c in KNOWN_COLUMNS])


def join_known_quarter(bars: DataFrame, raw: DataFrame) -> DataFrame:
    """Each bar with the latest complete quarter as it was known at the start of that day.

    Only fetches before the day count, and of each quarter the newest of those, so a later
    correction never reaches back. Bars for which no quarter was known are dropped.
    """
    timeline = known_quarters(quarter_versions(raw))
    joined = join_latest_quarter(bars, timeline, on="before", columns=KNOWN_COLUMNS)
    return joined.where(F.col("earnings_fiscal_date_ending").isNotNull())
