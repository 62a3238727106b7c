"""News mention transforms: conforming, windows in time, counts, tone and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import (
    clean_ticker,
    implied_label,
    label_code,
    normalise_label,
    site_of,
    title_of,
    utc_date,
    utc_instant,
)
from tickerflow.operators.dedup import keep_one
from tickerflow.operators.frames import by_stock, full_frame
from tickerflow.operators.ranking import top_n, top_n_per_group

DEFAULT_AS_OF = "2023-07-01 00:00:00"

MENTION_COLUMNS = [
    "stock",
    "time_published",
    "sentiment",
    "relevance_score",
    "sentiment_label",
    "article_url",
    "source",
    "ingest_seq",
]


def clean_mention_rows(raw: DataFrame) -> DataFrame:
    """Stored mention rows with a clean ticker, double scores and one label spelling.

    Rows without a ticker are dropped; repeats are kept.
    """
    return raw.select(
        clean_ticker("stock").alias("stock"),
        F.col("time_published"),
        F.col("sentiment").cast("double").alias("sentiment"),
        F.col("relevance_score").cast("double").alias("relevance_score"),
        normalise_label("sentiment_label").alias("sentiment_label"),
        F.col("article_url"),
        F.col("source"),
        F.col("ingest_seq"),
    ).where(F.col("stock").isNotNull())


def conform_mentions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The typed mentions table: one row per (stock, time_published), first stored row winning.

    With `columns`, only those value columns travel through the keyed
    deduplication (and only they are read from storage); the winner is the
    same, since the lowest ingest_seq decides.
    """
    keys = ["stock", "time_published"]
    if columns is None:
        carried, out = MENTION_COLUMNS, MENTION_COLUMNS
    else:
        out = keys + [c for c in columns if c not in keys]
        carried = out + ([] if "ingest_seq" in out else ["ingest_seq"])
    rows = clean_mention_rows(raw).select(*carried)
    return keep_one(rows, keys, [F.col("ingest_seq")]).select(*out)


def in_window(mentions: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = None,
              months: int | None = None) -> DataFrame:
    """Rows with time_published in [as_of - look-back, as_of)."""
    end = utc_instant(as_of)
    if months is not None:
        start = end - F.expr(f"INTERVAL {int(months)} MONTH")
    else:
        start = end - F.expr(f"INTERVAL {int(days)} DAY")
    ts = F.col("time_published")
    return mentions.where((ts >= start) & (ts < end))


def trending(mentions: DataFrame, n: int = 20) -> DataFrame:
    """The n most mentioned stocks with their unweighted mean sentiment."""
    counts = mentions.groupBy("stock").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("mean_sentiment")
    )
    ranked = top_n(counts, [F.col("mentions").desc(), F.col("stock").asc()], n)
    return ranked.select("rank", "stock", "mentions", "mean_sentiment")


def is_equity(stock_col: str = "stock"):
    """False for crypto and forex pairs, in any letter case."""
    low = F.lower(F.col(stock_col))
    return ~(low.contains("crypto") | low.contains("forex"))


def watchlist(mentions: DataFrame, n: int = 1000) -> DataFrame:
    """The n most mentioned equities (crypto and forex removed before ranking)."""
    counts = mentions.where(is_equity()).groupBy("stock").agg(F.count(F.lit(1)).alias("mentions"))
    return top_n(counts, [F.col("mentions").desc(), F.col("stock").asc()], n).select(
        "rank", "stock", "mentions"
    )


def mention_counts(raw: DataFrame) -> DataFrame:
    """Stored rows and distinct article URLs per stock, over all history."""
    rows = raw.select(clean_ticker("stock").alias("stock"), "article_url").where(
        F.col("stock").isNotNull()
    )
    return rows.groupBy("stock").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("article_url").alias("distinct_articles"),
    )


def daily_sentiment(mentions: DataFrame) -> DataFrame:
    """Per stock and UTC calendar day: row count, mean tone and relevance-weighted tone."""
    s, r = F.col("sentiment"), F.col("relevance_score")
    both = s.isNotNull() & r.isNotNull()
    return (
        mentions.withColumn("date", utc_date("time_published"))
        .groupBy("stock", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(s).alias("mean_sentiment"),
            F.try_divide(F.sum(F.when(both, s * r)), F.sum(F.when(both, r))).alias(
                "weighted_sentiment"
            ),
        )
    )


def rolling_sentiment(daily: DataFrame, short: int = 7, long: int = 30, plain: int = 10) -> DataFrame:
    """Trailing means over observed news days; NULL until the frame is full."""
    w = by_stock()
    return daily.select(
        "stock",
        "date",
        full_frame(F.avg, "weighted_sentiment", w, short).alias(f"wsent_{short}"),
        full_frame(F.avg, "weighted_sentiment", w, long).alias(f"wsent_{long}"),
        full_frame(F.avg, "mean_sentiment", w, plain).alias(f"sent_{plain}"),
    )


def monthly_top_stocks(mentions: DataFrame, n: int = 50) -> DataFrame:
    """The n most mentioned stocks in every calendar month (years kept apart)."""
    counts = (
        mentions.withColumn("year", F.year("time_published"))
        .withColumn("month", F.month("time_published"))
        .groupBy("year", "month", "stock")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    ranked = top_n_per_group(
        counts, ["year", "month"], [F.col("mentions").desc(), F.col("stock").asc()], n
    )
    return ranked.select("year", "month", "rank", "stock", "mentions")


def top_articles(mentions: DataFrame, n: int = 10, min_relevance: float = 0.3,
                 min_tone: float = 0.2, compat: bool = False) -> DataFrame:
    """Each stock's most relevant strongly toned articles, with site and readable title.

    Strong tone means |sentiment| >= min_tone. With `compat`, only positive
    articles qualify (sentiment >= min_tone), the legacy rule.
    """
    tone = F.col("sentiment") if compat else F.abs(F.col("sentiment"))
    strong = mentions.where((F.col("relevance_score") >= min_relevance) & (tone >= min_tone))
    ranked = top_n_per_group(
        strong,
        ["stock"],
        [F.col("relevance_score").desc(), F.col("time_published").desc(), F.col("article_url").asc()],
        n,
    )
    return ranked.select(
        "stock",
        "rank",
        "time_published",
        "relevance_score",
        "sentiment",
        "article_url",
        site_of("article_url").alias("site"),
        title_of("article_url").alias("title"),
    )


def site_counts(raw: DataFrame) -> DataFrame:
    """Distinct mentions per news site, the URL itself left out of the comparison."""
    rows = raw.select(
        clean_ticker("stock").alias("stock"),
        "time_published",
        "sentiment",
        "relevance_score",
        "sentiment_label",
        "source",
        F.coalesce(F.lower(site_of("article_url")), F.lit("")).alias("site"),
    ).distinct()
    return rows.groupBy("site").agg(F.count(F.lit(1)).alias("mentions"))


def mention_labels(raw: DataFrame) -> DataFrame:
    """Implied and stored labels side by side with the stored label's ordinal code."""
    stored = normalise_label("sentiment_label", every_underscore=True)
    implied = implied_label(F.col("sentiment").cast("double"))
    return raw.select(
        "ingest_seq",
        implied.alias("implied_label"),
        stored.alias("stored_label"),
        label_code(stored).alias("label_code"),
        (stored == implied).alias("agrees"),
    )


def sentiment_histogram(mentions: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins from the minimum to the maximum; the last bin includes the maximum.

    The bounds are two scalar subqueries over the whole column, so the plan
    needs no join to spread them.
    """
    values = mentions.select(F.col("sentiment").alias("s")).where(F.col("s").isNotNull())
    lo = values.select(F.min("s")).scalar()
    hi = values.select(F.max("s")).scalar()
    width = (hi - lo) / F.lit(bins)
    spark = mentions.sparkSession
    counts = (
        values.select(
            F.when(hi == lo, F.lit(1))
            .otherwise(F.least(F.floor((F.col("s") - lo) / width) + 1, F.lit(bins)))
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    spine = spine.where((F.col("bin") == 1) | (hi > lo)).where(lo.isNotNull())
    return spine.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def backfill_windows(mentions: DataFrame, as_of=DEFAULT_AS_OF, requested: Sequence[str] = (),
                     default_days: int = 100) -> DataFrame:
    """One-day windows still to load per stock, newest first, ending at as_of."""
    end = utc_instant(as_of)
    newest = (
        mentions.where(F.col("time_published") < end)
        .groupBy("stock")
        .agg(F.max("time_published").alias("newest"))
        .select(
            "stock",
            (F.floor((F.unix_seconds(end) - F.unix_seconds(F.col("newest"))) / 86400) + 1)
            .cast("int")
            .alias("d"),
        )
    )
    spans = newest
    if requested:
        spark = mentions.sparkSession
        wanted = (
            spark.createDataFrame([(s,) for s in requested], "stock string")
            .select(clean_ticker("stock").alias("stock"))
            .where(F.col("stock").isNotNull())
            .distinct()
        )
        extra = wanted.join(newest, "stock", "left_anti").select(
            "stock", F.lit(default_days).alias("d")
        )
        spans = newest.unionByName(extra)
    k = F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("k")
    return spans.where(F.col("d") >= 1).select("stock", k).select(
        "stock",
        (end - F.make_dt_interval(days=F.col("k") + 1)).alias("window_start"),
        (end - F.make_dt_interval(days=F.col("k"))).alias("window_end"),
    )


def related_stocks(mentions: DataFrame, n: int = 10) -> DataFrame:
    """Per stock, the n others that share most of its articles.

    An article counts once per stock, however often the mention was stored. `similarity` is the
    share of articles naming both among those naming either; ties go to the lower ticker.
    """
    # An article's stocks are gathered once, bounded by the stock universe, so links travel only once.
    articles = mentions.groupBy("article_url").agg(F.collect_set("stock").alias("stocks"))
    counts = articles.select(F.explode("stocks").alias("stock")).groupBy("stock").agg(F.count(F.lit(1)).alias("articles"))
    # Mentions without a link count for their stock but tie it to no other.
    linked = F.when(F.col("article_url").isNotNull(), F.col("stocks"))
    pairs = (
        articles.select("stocks", F.explode(linked).alias("stock"))
        .select("stock", F.explode("stocks").alias("related"))
        .where("stock < related")
        .groupBy("stock", "related")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    either = F.col("own") + F.col("other") - F.col("together")
    # Both measures are the same in either direction, so each pair is scored once and then turned round.
    half = (
        pairs.join(counts.withColumnRenamed("articles", "own"), "stock")
        .join(counts.select(F.col("stock").alias("related"), F.col("articles").alias("other")), "related")
        .withColumn("similarity", F.col("together") / either)
    )
    ways = F.array(F.struct("stock", "related"), F.struct(F.col("related").alias("stock"), F.col("stock").alias("related")))
    scored = half.select(F.inline(ways), "together", "similarity")
    ranked = top_n_per_group(scored, ["stock"], [F.col("similarity").desc(), F.col("related").asc()], n)
    return ranked.select("stock", "rank", "related", "together", "similarity")
