"""The tree of shared conversation starts, compared with a plain search over every prefix.

All chat turns below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def plain_tree(rows):
    """Every node with its figures, by walking all prefixes of all rebuilt conversations."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
    members = defaultdict(list)
    for c, seq in rebuilt.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = sorted(c for c in convs if rebuilt[c] == node)
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        out.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(m) == len(node) + 1 for m in below),
                sum(m not in parents for m in below),
                saved,
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


def found_tree(spark, rows):
    return sorted((tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_matches_every_prefix(spark, seed):
    draw = random.Random(seed)
    rows = [
        (conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["yes", "no thanks", "", None, "a b\tc"]), "x", 1)
        for conv in draw.sample(range(90), 60)
        for turn in [*range(draw.choice([0, 1, 2, 3, 6])), None]
    ]
    rows += [(2**60 + 7, t, "user", "long id", None, None) for t in range(5)]
    assert found_tree(spark, rows) == plain_tree(rows)


def test_hot_and_long_conversations(spark):
    # A third of all rows are one conversation, another third are copies of one short one.
    rows = [(7, t, "user", f"line {t % 5}", None, None) for t in range(400)]
    rows += [(c, t, "user", "same start", None, None) for c in range(100, 5000, 20) for t in range(2)]
    rows += [(c, 0, None, "word " * 30_000, None, None) for c in (61, 62)] + [(None, 1, "user", "no id", None, None)]
    rows += rows[:3]
    assert found_tree(spark, rows) == plain_tree(rows)


def test_empty_table_has_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_tree(spark.createDataFrame([(3, 0, "user", "alone", None, None)], SCHEMA)).where(F.col("depth") == 0).count() == 1
