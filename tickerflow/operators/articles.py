"""Wire-article transforms: flattening, search, lexicon scores, company tags, page text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.dedup import keep_one
from tickerflow.operators.ranking import top_n

# Final name words that a company may be mentioned without.
COMPANY_SUFFIXES = ["Inc", "Inc.", "Corp", "Corporation", "Co", "Ltd", "Group", "PLC"]
# Damping constant of the lexicon score s / sqrt(s^2 + alpha).
SCORE_ALPHA = 15.0
# Word pattern for scoring: maximal runs of letters.
LETTER_RUN = r"\p{L}+"
# Word pattern for name matching: runs of letters or digits; anything else separates.
NAME_WORD = r"[\p{L}\p{N}]+"


def read_articles(raw: DataFrame) -> DataFrame:
    """One flat row per wire article: a single source label and a UTC publication time."""
    published = F.coalesce(
        F.try_to_timestamp("published_at", F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp("published_at", F.lit("yyyy-MM-dd HH:mm:ss")),
    )
    source = F.coalesce(F.nullif(F.col("source.id"), F.lit("")), F.col("source.name"))
    return raw.select(
        "article_id", "title", "description", "url", source.alias("source"), published.alias("published_at"),
        "language",
    )


def search_articles(articles: DataFrame, keyword: str, day: str, sources: Sequence[str] | None = None,
                    language: str = "en") -> DataFrame:
    """One UTC day's articles in a language whose title or description contains the keyword."""
    needle = keyword.lower()
    hit = F.lower(F.col("title")).contains(needle) | F.coalesce(
        F.lower(F.col("description")).contains(needle), F.lit(False)
    )
    rows = articles.where(
        (F.col("language") == language) & (F.to_date("published_at") == F.to_date(F.lit(day))) & hit
    )
    if sources:
        rows = rows.where(F.col("source").isin(list(sources)))
    return rows.select("article_id", "published_at", "source", "title", "url")


def article_text(title: str = "title", description: str = "description") -> Column:
    """Title, a space, and the description (empty when missing)."""
    return F.concat_ws(" ", F.col(title), F.coalesce(F.col(description), F.lit("")))


def score_articles(articles: DataFrame, lexicon: DataFrame, alpha: float = SCORE_ALPHA) -> DataFrame:
    """Lexicon polarity per distinct title: s = sum of word weights, score = s / sqrt(s^2 + alpha).

    Words are exploded and joined to the lexicon, which is broadcast behind a
    size check. Grouping by (title, article_id) reuses the partitioning of the
    per-title deduplication, so scoring adds no shuffle.
    """
    distinct = keep_one(articles.select("article_id", "title", "description"), ["title"], [F.col("article_id")])
    words = distinct.select(
        "title", "article_id",
        F.explode_outer(F.regexp_extract_all(F.lower(article_text()), F.lit(LETTER_RUN), 0)).alias("word"),
    )
    weights = lexicon.select(F.lower("word").alias("word"), "weight")
    scored = (
        words.join(weights, "word", "left")
        .groupBy("title", "article_id")
        .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("raw_score"))
    )
    s = F.col("raw_score")
    return scored.select("article_id", "title", "raw_score", (s / F.sqrt(s * s + F.lit(alpha))).alias("score"))


def extreme_articles(scored: DataFrame, n: int = 2) -> DataFrame:
    """The n lowest and n highest scores, rank 1 the most extreme, ties by article_id."""
    low = top_n(scored, [F.col("score").asc(), F.col("article_id").asc()], n).withColumn("side", F.lit("negative"))
    high = top_n(scored, [F.col("score").desc(), F.col("article_id").asc()], n).withColumn("side", F.lit("positive"))
    return low.unionByName(high).select("side", "rank", "article_id", "title", "score")


def name_variants(listings: DataFrame) -> DataFrame:
    """Each listed name as lower-case word sequences: in full, and without a final company suffix."""
    suffixes = F.array(*[F.lit(s.lower().rstrip(".")) for s in COMPANY_SUFFIXES])
    named = listings.where(F.col("name").isNotNull()).select(
        "symbol", "name", F.regexp_extract_all(F.lower("name"), F.lit(NAME_WORD), 0).alias("w")
    )
    short = F.when(
        (F.size("w") > 1) & F.array_contains(suffixes, F.element_at("w", -1)), F.slice("w", 1, F.size("w") - 1)
    )
    variants = named.select(
        "symbol", "name", F.explode(F.array_compact(F.array(F.col("w"), short))).alias("words")
    ).where(F.size("words") > 0)
    return variants.select("symbol", "name", F.array_join("words", " ").alias("gram"), F.size("words").alias("n"))


def tag_companies(articles: DataFrame, listings: DataFrame) -> DataFrame:
    """(article, symbol) pairs where a listed name occurs as consecutive whole words, any case.

    Every article contributes its distinct word sequences of the lengths that names have. An
    equi-join on their text finds the names, so no article is ever compared with every name.
    """
    variants = name_variants(listings)
    lengths = sorted(r[0] for r in variants.select("n").distinct().collect())
    if not lengths:
        return variants.select(F.lit(None).cast("bigint").alias("article_id"), "symbol", "name").limit(0)

    def sequences(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("w") - n + 1)
        return F.when(F.size("w") >= n, F.transform(starts, lambda i: F.array_join(F.slice("w", i, n), " ")))

    words = articles.select(
        "article_id", F.regexp_extract_all(F.lower(article_text()), F.lit(NAME_WORD), 0).alias("w")
    )
    found = F.array_distinct(F.flatten(F.array_compact(F.array(*[sequences(n) for n in lengths]))))
    grams = words.select("article_id", F.explode(found).alias("gram"))
    return grams.join(variants, "gram").select("article_id", "symbol", "name").distinct()


def container_text(html: Column | str, container: str = "article-body") -> Column:
    """Text of the first div whose id is exactly `container`, nested divs included, tags read as spaces.

    The page after the opening tag is split before every div tag; a fold over
    the pieces tracks nesting depth and stops at the matching close. Pages
    without such a div give NULL; an unclosed div runs to the end of the page.
    """
    h = F.col(html) if isinstance(html, str) else html
    ident = "\\Q" + container.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    opening = rf"(?s)<(?i:div)\s(?:[^>]*\s)?(?i:id)\s*=\s*[\"']?{ident}[\"']?(?=[\s>/])[^>]*>"
    start = F.regexp_instr(h, F.lit(opening), 0)
    opened = F.regexp_extract(h, opening, 0)
    rest = F.substring(h, start + F.length(opened), F.length(h) + 1)
    pieces = F.split(rest, r"(?i)(?=<div[\s>/])|(?=</div\s*>)", -1)

    def delta(p):
        low = F.lower(p)
        return F.when(low.rlike(r"^<div[\s>/]"), F.lit(1)).when(low.rlike(r"^</div"), F.lit(-1)).otherwise(F.lit(0))

    init = F.struct(F.lit(1).alias("d"), F.lit(0).alias("k"), F.lit(0).alias("i"))

    def step(s, p):
        d = s["d"] + delta(p)
        open_ = s["k"] == 0
        return F.struct(
            F.when(open_, d).otherwise(s["d"]).alias("d"),
            F.when(open_ & (d == 0), s["i"] + 1).otherwise(s["k"]).alias("k"),
            (s["i"] + 1).alias("i"),
        )

    close_at = F.aggregate(pieces, init, step)["k"]
    inner = F.when(close_at > 0, F.slice(pieces, 1, close_at - 1)).otherwise(pieces)
    text = F.regexp_replace(F.array_join(inner, ""), r"<[^>]*>", " ")
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(start > 0, text)


def extract_article_text(raw: DataFrame, container: str = "article-body") -> DataFrame:
    """Container text of every stored page."""
    return raw.where(F.col("page_html").isNotNull()).select(
        "article_id", container_text("page_html", container).alias("text")
    )
