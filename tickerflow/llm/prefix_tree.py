"""Find what conversations have in common from their start, for training on shared prefixes once.

Identical conversations are collapsed into one weighted sequence. The sequences that continue no
further are the leaves of a tree, and everything said about a node of the tree is a sum over the
weighted sequences or the leaves that pass through it. No two conversations are ever compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.columns import WORD
from tickerflow.llm.storage import stored

# The first turns of one conversation that others of its block start with.
BLOCK = 20
HEADS = 4
# Ids that differ in these last bits only are joined to one text before a list of ids is hashed.
RUN_BITS = 12

NODE = ("depth", "a", "b")


def running(
    rows: DataFrame, group: str, order: Sequence[str], totals: dict[str, tuple[Callable[[Column], Column], Column]]
) -> DataFrame:
    """Add totals over all rows of the group up to each row, as name: (aggregate, column).

    Rows are cut into ranges, so a group may be spread over many tasks. Only a group that crosses
    the end of a range brings something along from earlier ones: one row per range at most, which
    is why those rows are broadcast. An aggregate must be able to combine its own results.
    """
    cut = stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "ranges")
    so_far = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = cut.groupBy(group, "part").agg(*[agg(value).alias(name) for name, (agg, value) in totals.items()])
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    brought = sums.select(group, "part", *[agg(F.col(n)).over(earlier).alias(f"{n}_before") for n, (agg, _) in totals.items()])
    brought = brought.where(" or ".join(f"{name}_before is not null" for name in totals))
    inside = cut.withColumns({name: agg(value).over(so_far) for name, (agg, value) in totals.items()})

    def combined(name: str, agg: Callable[[Column], Column]) -> Column:
        before, own = F.col(f"{name}_before"), F.col(name)
        both = before.bitwiseXOR(own) if agg is F.bit_xor else before + own
        return F.when(before.isNull(), own).otherwise(both)

    joined = inside.join(F.broadcast(brought), [group, "part"], "left")
    return joined.select(*rows.columns, *[combined(n, agg).alias(n) for n, (agg, _) in totals.items()])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, two digests of role and text, and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.substring(text, 1, 64).alias("start"),
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), text, role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    placed = running(turns, "conv_id", ("turn", "role", "start", "x", "y"), {"place": (F.sum, F.lit(1).cast("long"))})
    return placed.select("conv_id", "place", "x", "y", "words")


def rebuild(turns: DataFrame) -> DataFrame:
    """Start every conversation with the first turns of the first one of its block.

    How many turns that replaces depends on a checksum of the id. A block may lack its first
    conversation, and that may be too short; then fewer turns or none come from it. Every
    conversation also gets a row of depth 0 without words, so one without any turn stays.
    """
    cut = F.crc32(F.col("conv_id").cast("string")) % HEADS
    block = F.col("conv_id") - F.col("conv_id") % BLOCK
    heads = (
        turns.where((F.col("conv_id") % BLOCK == 0) & (F.col("place") < HEADS))
        .groupBy(F.col("conv_id").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "x", "y", "words"))).alias("head"))
    )
    members = turns.select("conv_id").distinct().select("conv_id", cut.cast("int").alias("cut"), block.alias("block"))
    head = F.slice(F.coalesce("head", F.expr("array()")), F.lit(1), F.col("cut"))
    members = stored(members.join(heads, "block", "left").select("conv_id", "cut", head.alias("head")), "heads")
    own = turns.join(members.select("conv_id", "cut", F.size("head").alias("kept")), "conv_id")
    own = own.where("place > cut").select("conv_id", (F.col("place") - F.col("cut") + F.col("kept")).alias("depth"), "x", "y", "words")
    root = F.struct(F.lit(0).cast("long").alias("place"), *[F.lit(0).cast("long").alias(c) for c in ("x", "y", "words")])
    first = members.select("conv_id", F.explode(F.concat(F.array(root), "head")).alias("t"))
    return own.unionByName(first.select("conv_id", F.col("t.place").alias("depth"), "t.x", "t.y", "t.words"))


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in ascending order and comma-joined.

    The ids are joined to texts in many tasks. What is left of a long list is hashed piece by piece
    as it arrives, so no task holds a list.
    """

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    texts = ends.groupBy(*NODE, F.shiftright("conv_id", RUN_BITS).alias("run")).agg(F.array_join(ids, ",").alias("ids"))
    sorted_runs = texts.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
    return sorted_runs.mapInPandas(work, "depth long, a long, b long, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, over all rebuilt conversations.

    Turns go by `turn`, null first; turns of the same number go by role and text. A null role or
    text counts as empty, and rows without a conv_id are left out. Returns for every node: conv_id
    (the smallest member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves, saved_tokens (words that all but one member repeat, over the whole subtree) and
    ends_sha256 (of the ids that end here). An empty table has no nodes.
    """
    turns = rebuild(numbered_turns(conversations))
    salted = turns.select(
        "conv_id",
        "depth",
        "words",
        *[F.when(F.col("depth") > 0, F.xxhash64("depth", *pair)).otherwise(F.lit(0)).alias(n) for n, pair in (("u", ("x", "y")), ("v", ("y", "x")))],
    )
    sums = {"a": (F.bit_xor, F.col("u")), "b": (F.bit_xor, F.col("v")), "upto": (F.sum, F.col("words"))}
    prefixes = stored(running(salted, "conv_id", ("depth",), sums), "prefixes")

    # Identical conversations become one sequence: its weight, its smallest id and its words.
    last = F.max(F.struct("depth", "a", "b", "upto")).alias("last")
    ends = stored(prefixes.groupBy("conv_id").agg(last).select("conv_id", "last.*"), "ends")
    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("upto").alias("all_words"))

    passed = prefixes.join(sequences.select("conv_id", "weight", "all_words", F.col("depth").alias("length")), "conv_id")
    passed = stored(passed, "passed")
    # A sequence that another one continues isn't a leaf.
    inner = passed.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, list(NODE), "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    passed = stored(passed.join(leaves, "conv_id", "left"), "passed-leaves")

    before = F.col("upto") - F.col("words")
    nodes = passed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum(F.col("weight") * (F.col("all_words") - before)).alias("words_below"),
        F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
        F.first(before).alias("before"),
        F.first(F.struct((F.col("depth") - 1).alias("depth"), F.col("a").bitwiseXOR(F.col("u")).alias("a"), F.col("b").bitwiseXOR(F.col("v")).alias("b"))).alias("parent"),
    )
    nodes = stored(nodes, "nodes")

    # Each node belongs to the smallest leaf below it, so a leaf owns the end of its path. The
    # distinct words of a subtree are those that its leaves own in it.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("before").alias("owned_from"))
    distinct = (
        passed.where("leaf")
        .join(owned, "conv_id")
        .groupBy(*NODE)
        .agg(F.sum(F.col("all_words") - F.greatest(before, F.col("owned_from"))).alias("distinct_words"))
    )
    children = nodes.where("depth > 0").select("parent.*").groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(distinct, list(NODE))
        .join(children, list(NODE), "left")
        .join(list_digests(ends), list(NODE), "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            (F.col("words_below") - F.col("distinct_words")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
