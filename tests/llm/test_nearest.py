"""Nearest neighbours from posting lists, compared with the distances to all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, list string, vector int"


def all_pairs(vectors, queries, k=10):
    """The k nearest ids of each query by exact distance, ties to the smaller id."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for q in queries:
        distance = np.sqrt(((x - np.array(vectors[q], np.float32).astype(float)) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, distance)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(distance[j])) for j in order]
    return out


def found(spark, rows, queries):
    out = {}
    frame = spark.createDataFrame(rows, SCHEMA)
    for r in nearest.nearest_neighbours(frame, queries).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_recall_against_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 16)) * 2
    x = centres[draw.integers(0, 30, 6000)] + draw.normal(size=(6000, 16))
    x[3000:5000] = x[17] + draw.normal(size=(2000, 16)) * 0.001
    vectors = {i: v.tolist() for i, v in enumerate(x)}
    want = all_pairs(vectors, range(0, 6000, 100))
    got = found(spark, [(i, v, "a", 1) for i, v in vectors.items()], F.col("vec_id") % 100 == 0)
    hits = [len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want]
    assert np.mean(hits) >= 9.5 and all(len(got[q]) == 10 for q in want)
    exact = {(q, i): d for q in want for i, d in want[q]}
    assert all(abs(exact.get((q, i), d) - d) < 1e-12 for q in got for i, d in got[q])


def test_lists_meet_over_many_partitions(spark):
    # Adaptive execution would join such small lists in one task.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        vectors = {i: [1.0, float(i * i)] for i in range(4000)}
        got = found(spark, [(i, v, "", 0) for i, v in vectors.items()], F.col("vec_id") % 500 == 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == all_pairs(vectors, range(0, 4000, 500))


def test_odd_vectors_and_ties(spark):
    # Made-up broken vectors beside sound ones; many copies tie, and one id comes twice.
    sound = {i: [float(i % 4), 1.0] for i in range(40)}
    rows = [(i, v, None, None) for i, v in sound.items()]
    rows += [(0, sound[0], None, None)] * 20 + [(2**60 + 1, [0.0, 1.0], None, None)]
    broken = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows += [(100 + i, v, None, None) for i, v in enumerate(broken)] + [(None, [0.0, 1.0], None, None)]
    want = all_pairs(sound | {2**60 + 1: [0.0, 1.0]}, [0, 20])
    assert found(spark, rows, F.col("vec_id") % 20 == 0) == want
    assert found(spark, rows[:3], F.col("vec_id") == 0) == all_pairs({i: sound[i] for i in range(3)}, [0])
    assert found(spark, [], F.col("vec_id") == 0) == {}


def test_long_lists_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART_VECTORS", 50)
    monkeypatch.setattr(nearest, "PART_QUERIES", 7)
    vectors = {i: [1.0, float(i)] for i in range(300)}
    want = all_pairs(vectors, range(0, 300, 10))
    assert found(spark, [(i, v, "", 0) for i, v in vectors.items()], F.col("vec_id") % 10 == 0) == want
