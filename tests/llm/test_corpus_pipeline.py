"""The corpus pipeline on documents without an id and on repeated rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_null_ids_and_repeated_rows(spark, tmp_path):
    # Random words made up for the test.
    rng = random.Random(9)
    made = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**5)}" for _ in range(40)) for _ in range(12)]
    rows = [(i, text) for i, text in enumerate(made[:8])]
    rows += [(3, made[3])] * 3 + [(4, made[8]), (None, made[9]), (None, made[9]), (None, made[0]), (None, made[10])]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id long, text string, lang string, source string")
    bench = spark.createDataFrame([(0, made[10])], "item_id long, text string")
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))

    for name, stage in corpus_pipeline.STAGES:
        if name in ("near duplicates", "benchmark leaks", "mix"):
            docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
    # One source meets its target by giving every text once.
    want = [(i, made[i]) for i in range(8)] + [(4, made[8]), (None, made[9])]
    assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter(want)


def test_mix_keeps_to_its_limit_for_repeated_rows(spark):
    rows = [(1, "one two three", "a")] * 4 + [(None, "four five", "a")] + [(i, "w " * 50, "b") for i in range(9, 19)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = Counter(r["text"] for r in corpus_pipeline.mixing.draw_mix(docs).where("source = 'a'").collect())
    assert drawn == {"one two three": 12, "four five": 3}
