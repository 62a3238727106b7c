"""Every corpus job on odd rows: no rows, ids that are null, huge or repeated, clashing columns, long texts.

All texts, keys and addresses below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickerflow.llm import (
    decontamination,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    secret_scan,
    token_counts,
    toxicity,
)

HUGE = 2**60 + 1
SCHEMA = "doc_id long, text string, lang string, source string, score string, row_number int, part string, count string"


def scan(spark, docs):
    return secret_scan.find_secrets(docs, secret_scan.train_markov_ratio(secret_scan.labelled_tokens(docs)))


def learned_toxicity(spark, docs):
    labels = spark.createDataFrame([(HUGE, 1), (5, 0), (None, 1)], "doc_id long, toxic int")
    return toxicity.score_toxicity(docs, toxicity.train_on(docs, labels, F.lit(True)))


def benchmark(spark, docs):
    items = spark.createDataFrame([(1, "some words of an item " * 5), (None, None)], "item_id long, text string")
    return decontamination.find_items(docs, items)


JOBS = {
    "fingerprints": lambda spark, docs: fingerprints.fingerprint_edits(docs),
    "secrets": scan,
    "personal data": lambda spark, docs: personal_data.find_personal_data(docs),
    "repeated passages": lambda spark, docs: repeated_passages.remove_repeats(docs),
    "near duplicates": lambda spark, docs: near_duplicates.near_duplicates(docs),
    "tokens": lambda spark, docs: token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "language": lambda spark, docs: language.identify_language(docs, language.train_on(docs, F.lit(True))),
    "toxicity": learned_toxicity,
    "mix": lambda spark, docs: mixing.mix_sources(docs),
}


def odd_rows(spark):
    long = "a line of many that repeats itself in a very long text\n" * 3_000
    texts = [(None, "no id here"), (HUGE, "an id beyond doubles"), (5, long), (5, long), (5, "same id, other text"), (7, None), (8, "")]
    return spark.createDataFrame([(i, t, "en", None, "x", 1, "p", "c") for i, t in texts], SCHEMA)


@pytest.mark.parametrize("job", JOBS)
def test_odd_rows_keep_their_ids(spark, job):
    docs = odd_rows(spark)
    found = JOBS[job](spark, docs)
    ids = sorted((r["doc_id"] is not None, r["doc_id"] or 0) for r in found.select("doc_id").collect())
    assert ids == [(False, 0), (True, 5), (True, 5), (True, 5), (True, 7), (True, 8), (True, HUGE)]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_no_rows(spark, job):
    assert JOBS[job](spark, odd_rows(spark).limit(0)).count() == 0


def test_benchmark_search_on_odd_rows(spark):
    docs = odd_rows(spark)
    assert benchmark(spark, docs).count() == benchmark(spark, docs.limit(0)).count() == 0


def test_language_stage_keeps_readable_texts_and_all_columns(spark):
    docs = odd_rows(spark)
    kept = language.with_language(docs, language.train_on(docs, F.lit(True)))
    assert kept.columns == docs.columns and kept.count() == 5
    marks = spark.createDataFrame([(1, "½ ① ²"), (2, "½ é")], "doc_id long, text string")
    got = language.identify_language(marks, language.train_network(["one text", "ein Text"], ["en", "de"])).orderBy("doc_id").collect()
    assert got[0]["lang_pred"] == "und" and got[1]["lang_pred"] != "und"


def test_ordinary_tokens_are_no_secrets(spark):
    sentences = [
        "Markets rally today as banks report steady growth and customers buy more goods online",
        "The quick identifier of an expression is resolved by the catalog before the query runs",
        "Users get their account balance after each connection, and retries are counted by the server",
        "Organic apples, jam and zucchini were exported by a company whose package was shipped to Quebec",
        "A spark may catch the dry grass, so keep the factory and its object storage under observation",
    ]
    prose = [" ".join(sentences[i % 5 :] + sentences[: i % 5]) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(prose)], "doc_id long, text string")
    ratios = secret_scan.train_markov_ratio(secret_scan.labelled_tokens(docs))
    ordinary = [
        "https://www.example.com/news/2023/01/15/markets-rally-today",
        "MAX_RETRY_COUNT_PER_CONNECTION",
        "getUserAccountBalanceByIdentifier2",
        "org/apache/spark/sql/catalyst/expressions",
        "customer_account_identifier_42",
        "=" * 60,
    ]
    keys = ["Xk29dLq7Zp04mVtY81sWbN3c", "q8ZrT1yWm0Kd5Vx2Hn7Bc4Lf", "7fGh2KpQ9sXv4MzR1tYb6NcD8wJe"]
    texts = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(ordinary + keys)], "doc_id long, text string")
    spans = [len(r["spans"]) for r in secret_scan.find_secrets(texts, ratios).orderBy("doc_id").collect()]
    assert sum(spans[: len(ordinary)]) <= 1 and spans[len(ordinary) :] == [1, 1, 1]
