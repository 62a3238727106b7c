"""Article jobs over the second news service: flat table, search, scores, tags and page text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import articles as ops
from tickerflow.operators import company_names, search
from tickerflow.session import new_store_path
from tickerflow.sinks import read_if_exists
from tickerflow.sources.tables import read_table


def read_articles(spark: SparkSession, root: str) -> DataFrame:
    """Wire articles flattened: one source label and a parsed UTC time."""
    return ops.read_articles(read_table(spark, root, "wire_articles")).drop("language")


def search_articles(spark: SparkSession, root: str, keyword: str = "earnings", day: str = "2023-03-15",
                    sources: Sequence[str] | None = None, language: str = "en") -> DataFrame:
    """One day's articles mentioning a keyword, optionally from listed sources only."""
    articles = ops.read_articles(read_table(spark, root, "wire_articles"))
    return ops.search_articles(articles, keyword, day, sources, language)


def score_articles(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon polarity of every distinct-title article."""
    articles = ops.read_articles(read_table(spark, root, "wire_articles"))
    return ops.score_articles(articles, read_table(spark, root, "sentiment_words"))


def extreme_articles(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The most negative and most positive scored articles."""
    return ops.extreme_articles(score_articles(spark, root), n)


def tag_companies(spark: SparkSession, root: str) -> DataFrame:
    """Listed company names found in article titles and descriptions."""
    articles = read_table(spark, root, "wire_articles")
    return ops.tag_companies(articles, read_table(spark, root, "listings"))


def extract_article_text(spark: SparkSession, root: str, container: str = "article-body") -> DataFrame:
    """Plain text of the article container of every stored page."""
    return ops.extract_article_text(read_table(spark, root, "wire_articles"), container)


def rank_articles(spark: SparkSession, root: str, query: str = 'profit "stock price"', n: int = 100,
                  index: str | None = None) -> DataFrame:
    """The English articles that match words and quoted phrases best.

    The search index at `index` is used if it is there; otherwise it is built and kept for later searches.
    """
    index = index or new_store_path(spark, "article_index")
    if read_if_exists(spark, f"{index}/articles") is None:
        search.write_index(ops.read_articles(read_table(spark, root, "wire_articles")).where("language = 'en'"), index)
    return search.rank_articles(spark, index, query, n)


def discover_companies(spark: SparkSession, root: str, exchange: str = "NASDAQ") -> DataFrame:
    """Companies in the news that the listings of one exchange lack, per article."""
    known = read_table(spark, root, "listings").where(F.col("exchange") == exchange).select("name")
    return company_names.discover_companies(read_table(spark, root, "wire_articles"), known)
