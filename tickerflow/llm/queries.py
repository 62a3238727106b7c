"""The corpus jobs over the `documents` table, each returning one digest row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import (
    collocations,
    decontamination,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    nearest,
    personal_data,
    prefix_tree,
    repeated_passages,
    secret_scan,
    token_counts,
    toxicity,
)
from tickerflow.llm.columns import span_text
from tickerflow.sources.tables import read_table


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their target weights."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per fixed format, a digest of those and all spans."""
    docs = read_table(spark, root, "documents")
    ratios = secret_scan.train_markov_ratio(secret_scan.labelled_tokens(docs))
    found = secret_scan.find_secrets(docs, ratios)

    return span_digest(found, secret_scan.KINDS, 3)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per fixed format, their digest and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return span_digest(found, personal_data.KINDS, 4)


def span_digest(found: DataFrame, kinds: tuple[str, ...], fixed: int) -> DataFrame:
    """Counts of the first `fixed` kinds, a digest of the base spans, and all spans as text."""

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(kinds[:fixed])],
        F.sha2(span_text(F.col("base"), kinds), 256).alias("base_sha256"),
        span_text(F.col("spans"), kinds).alias("spans"),
    )


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, root, "documents"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece model in the folder TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, root, "documents"), model_file)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    apart = held_out(4, 2)
    found = language.identify_language(docs, language.train_on(docs, ~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    apart = held_out(3, 1)
    found = toxicity.score_toxicity(docs, toxicity.train_on(docs, labels, ~apart))
    return found.select("doc_id", apart.alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by pairs of words."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), size=2)


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items and their likeness."""
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return decontamination.find_items(docs, items)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest."""
    left = repeated_passages.remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def share_conversation_starts(spark: SparkSession, root: str) -> DataFrame:
    """The tree of first turns that conversations share, with the words that sharing saves."""
    return prefix_tree.prefix_tree(read_table(spark, root, "conversations"))


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding."""
    return nearest.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def rank_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, root, "documents"))
