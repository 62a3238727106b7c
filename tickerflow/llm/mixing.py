"""Mix sources to target weights, repeating small sources up to a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.columns import WORD
from tickerflow.llm.storage import stored

# Documents of a source are dealt over seeded groups, so no source is sorted as a whole. There are at
# least this many, and so many that even a source with all documents has groups of limited size.
LEAST_GROUPS, GROUP_DOCS = 1024, 20_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3
) -> DataFrame:
    """Share the words of all sources by weight, none above `max_epochs` times its own size.

    `sizes` has one row per source: source, source_size. Sources take the weights in turn,
    ordered by code point with null last. A source whose share would exceed its limit stops
    there, and the rest is shared by weight among the others until nobody is above the limit.
    Adds `target`; the targets sum to the size of all sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    everyone = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.lit([float(w) for w in weights])
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.get(turn, (F.col("place") - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    )
    # In the order in which sources reach their limit: the level per unit of weight that
    # this source and all later ones would get once the earlier ones have stopped.
    level = (
        F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level).withColumn("rank", F.row_number().over(by_limit))
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    water = F.min(F.when(fits, F.struct("rank", "level"))).over(everyone)["level"]
    return levels.withColumn("water", water).select(
        "source",
        "source_size",
        F.coalesce(F.least("limit", F.col("water") * F.col("weight")), F.lit(0.0)).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes, repetitions counted.

    A source is taken whole as often as its target allows. What is then missing comes from
    its documents in a seeded order; the last of them gives only the words still needed, so
    every source meets its target to the word. Returns one row per input row: doc_id, size,
    source_size, target, taken. Null or blank texts have size 0 and take nothing; a null
    source is a source of its own; repeated rows count once each; an empty table gives no rows.
    """
    rows = stored(_sized(docs, seed), "mix-sizes")
    return _with_taken(rows, weights, max_epochs).select("doc_id", "size", "source_size", "target", "taken")


def _sized(docs: DataFrame, seed: int, *carried: Column) -> DataFrame:
    """Size and seeded place of every document, with the `carried` columns."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Documents without an id are dealt by their texts, or all would be in one group.
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(
        F.xxhash64("doc_id", F.lit(seed))
    )
    groups = max(LEAST_GROUPS, docs.count() // GROUP_DOCS)
    return docs.select(
        *carried,
        "doc_id",
        "source",
        size.alias("size"),
        draw.alias("draw"),
        F.pmod(draw, F.lit(groups)).cast("int").alias("part"),
    )


def _with_taken(rows: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add source_size, target and taken to the rows of `_sized`."""
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    earlier = Window.partitionBy("p.source").orderBy("part")
    placed = (
        parts.alias("p")
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(
            "p.source",
            "part",
            "source_size",
            "target",
            (F.sum("part_size").over(earlier) - F.col("part_size")).alias("part_start"),
        )
    )
    placed = stored(placed, "mix-parts")
    same = F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.part") == F.col("q.part"))
    inside = (
        Window.partitionBy("r.source", "r.part")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    start = F.col("part_start") + F.sum("size").over(inside) - F.col("size")
    missing = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), missing - F.col("start")))
    return (
        rows.alias("r")
        .join(placed.alias("q"), same)
        .withColumn("start", start)
        .withColumn("whole", F.coalesce(whole, F.lit(0)))
        .select(
            "r.*",
            "source_size",
            "target",
            (F.col("whole") * F.col("size") + extra).cast("long").alias("taken"),
        )
    )


def draw_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17
) -> DataFrame:
    """The mixed corpus: the documents, repeated as often as the mix takes them.

    All columns are kept, and `repetition` counts from 1. The last document that a source gives
    in part has its text cut after the words still needed. Documents that the mix takes no word
    of are left out. Ids can be null, and repeated rows count once each.
    """
    rows = _sized(docs, seed, F.struct("*").alias("row"))
    taken = _with_taken(rows, weights, max_epochs).where("taken > 0")
    rounds = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    left = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    pieces = F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(cut)
    return (
        taken.select("row", "size", "taken", F.explode(rounds).alias("repetition"))
        .select(F.col("row").withField("text", text).alias("row"), "repetition")
        .select("row.*", "repetition")
    )
