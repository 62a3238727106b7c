"""Ranked search against a plain computation of every article's score."""

from __future__ import annotations

import math
import random
import re

import pytest

from tickerflow.operators import search

WORDS = "Profit stock price deal Übernahme the the the rose fell".split()


def plain_ranking(articles, query, n):
    terms = dict.fromkeys(
        tuple(re.findall(r"[^\W_]+", p.lower())) if p else (w.lower(),)
        for p, r in re.findall(r'"([^"]*)"|([^"]+)', query)
        for w in (re.findall(r"[^\W_]+", r) or ([""] if p else []))
    )
    first = {}
    for i, title, description, _ in sorted(articles):
        first.setdefault(title, (i, re.findall(r"[^\W_]+", f"{title} {description or ''}".lower())))
    mean = sum(len(w) for _, w in first.values()) / len(first)
    scores = {}
    for t in terms:
        counts = {i: sum(tuple(w[k : k + len(t)]) == t for k in range(len(w))) for i, w in first.values()}
        m = sum(c > 0 for c in counts.values())
        for i, w in first.values():
            if f := counts[i]:
                rare = math.log(1 + (len(first) - m + 0.5) / (m + 0.5))
                scores[i] = scores.get(i, 0) + rare * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    return sorted(((-round(s, 6), i) for i, s in scores.items()))[:n]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choices(WORDS, k=3)), draw.choice([None, " ".join(draw.choices(WORDS, k=draw.randrange(30)))]), f"u{i}") for i in range(300)]
    path = str(tmp_path_factory.mktemp("index"))
    search.write_index(spark.createDataFrame(rows, "article_id long, title string, description string, url string"), path)
    return rows, path


@pytest.mark.parametrize("query", ['profit "stock price"', '"the the" Rose rose', '"price the price" übernahme', "deal", '"fell"', "absent", ""])
def test_ranks_equal_plain_scores(spark, archive, query):
    rows, path = archive
    got = search.rank_articles(spark, path, query, 40).orderBy("rank").collect()
    want = plain_ranking(rows, query, 40)
    assert [r["article_id"] for r in got] == [i for _, i in want]
    assert [r["score"] for r in got] == pytest.approx([-s for s, _ in want], abs=2e-6)
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))


def test_a_search_reads_only_the_folders_of_its_words(spark, archive):
    plan = search.term_counts(spark, archive[1], ("stock", "price"))._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*folder", plan)
