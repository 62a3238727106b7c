"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and mix documents.

Each stage takes the documents its predecessor kept and returns a DataFrame. `run` writes every
result below the shared checkpoint folder and reads it again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import decontamination, language, mixing, near_duplicates, secret_scan
from tickerflow.llm.storage import stored
from tickerflow.sources.tables import read_table


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose text has no letter or is in none of the languages learned."""
    return language.with_language(docs, language.train_on(docs, F.lit(True)))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in `row_number`; ids can be null or repeated."""
    return stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest id, null ids last."""
    rows = numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_number"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")
    first = rows.select("row_number", "doc_id").join(groups, "row_number").groupBy("component_id").agg(F.min(order).alias("first"))
    copies = rows.select("row_number").join(first.select("first.row_number"), "row_number", "left_anti")
    return rows.join(stored(copies, "copies"), "row_number", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark."""
    rows = numbered(docs)
    texts = rows.select(F.col("row_number").alias("doc_id"), "text")
    leaks = decontamination.find_items(texts, read_table(spark, sf_dir, "benchmark"))
    leaks = stored(leaks.select(F.col("doc_id").alias("row_number")).distinct(), "leaks")
    return rows.join(leaks, "row_number", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random-looking tokens in the texts."""
    ratios = secret_scan.train_markov_ratio(secret_scan.labelled_tokens(docs))
    return secret_scan.redact_secrets(docs, ratios)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of each source until its share of the words meets its weight."""
    return mixing.draw_mix(docs)


STAGES = [
    ("language", drop_unreadable),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
