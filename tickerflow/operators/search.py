"""Ranked search over an inverted index: each word with the articles and places where it stands.

The index is written once, in folders by word, so a search reads only the folders of its own words.
Words and phrases are ranked by BM25: rare terms count more, repeats count less and less, and long
articles need more of them.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.articles import NAME_WORD, article_text
from tickerflow.operators.dedup import keep_one
from tickerflow.operators.ranking import top_n

FOLDERS = 64
# How fast repeats stop counting, and how much the length of an article matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(articles: DataFrame, path: str) -> None:
    """Index the first article of every distinct title.

    The article list is written last, so an index that has one is complete.
    """
    distinct = keep_one(articles.select("article_id", "title", "description", "url"), ["title"], [F.col("article_id")])
    split = distinct.withColumn("words", F.regexp_extract_all(F.lower(article_text()), F.lit(NAME_WORD), 0))
    places = split.select("article_id", F.posexplode("words").alias("place", "word"))
    postings = places.groupBy("word", "article_id").agg(F.sort_array(F.collect_list("place")).alias("places"))
    postings = postings.withColumn("folder", folder(F.col("word")))
    # Rebalancing gives a folder one file if it is small, and lets Spark split one with a common word.
    postings.hint("rebalance", "folder").write.partitionBy("folder").mode("overwrite").parquet(f"{path}/postings")
    split.select("article_id", "title", "url", F.size("words").alias("length")).write.mode("overwrite").parquet(f"{path}/articles")


def query_terms(query: str) -> list[tuple[str, ...]]:
    """The distinct words and quoted phrases of a query, in lower case."""
    terms = []
    for phrase, rest in re.findall(r'"([^"]*)"|([^"]+)', query):
        words = re.findall(r"[^\W_]+", (phrase or rest).lower())
        terms += [tuple(words)] if phrase else [(w,) for w in words]
    return [t for t in dict.fromkeys(terms) if t]


def term_counts(spark: SparkSession, path: str, term: tuple[str, ...]) -> DataFrame:
    """How often a term stands in each article; a phrase stands where its words follow one another."""
    own = [(F.col("folder") == folder(F.lit(w))) & (F.col("word") == w) for w in sorted(set(term))]
    found = spark.read.parquet(f"{path}/postings").where(reduce(or_, own))
    if len(term) == 1:
        return found.select("article_id", F.size("places").alias("f"))
    # A phrase starts wherever all of its words, moved back by their place in it, meet.
    offsets = F.filter(
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i).alias("offset")) for i, w in enumerate(term)]),
        lambda t: t["word"] == F.col("word"),
    )
    starts = F.flatten(F.transform(offsets, lambda t: F.transform("places", lambda p: p - t["offset"])))
    moved = found.select("article_id", F.explode(starts).alias("start"))
    whole = moved.groupBy("article_id", "start").count().where(F.col("count") == len(term))
    return whole.groupBy("article_id").agg(F.count("*").cast("int").alias("f"))


def rank_articles(spark: SparkSession, path: str, query: str, n: int = 100) -> DataFrame:
    """The n articles that match a query best, from the index at `path`.

    The query holds single words and double-quoted phrases, in any case. Articles without any of
    them are left out; equal scores go to the lower article_id.
    """
    articles = spark.read.parquet(f"{path}/articles")
    total, mean = articles.agg(F.count("*"), F.avg("length")).first()
    found = [term_counts(spark, path, t).withColumn("term", F.lit(i)) for i, t in enumerate(query_terms(query))]
    if not found or not total:
        return articles.limit(0).select(F.lit(0).alias("rank"), "article_id", F.lit(0.0).alias("score"), "title", "url")
    matches = reduce(DataFrame.unionByName, found)
    held = matches.groupBy("term").agg(F.count("*").alias("m"))
    rarity = F.log(1 + (total - F.col("m") + 0.5) / (F.col("m") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean
    score = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    # One row per term, so this side is as small as the query.
    scored = matches.join(F.broadcast(held), "term").join(articles.select("article_id", "length"), "article_id")
    best = scored.groupBy("article_id").agg(F.round(F.sum(score), 6).alias("score"))
    ranked = top_n(best, [F.col("score").desc(), F.col("article_id").asc()], n)
    return ranked.join(articles, "article_id").select("rank", "article_id", "score", "title", "url")
