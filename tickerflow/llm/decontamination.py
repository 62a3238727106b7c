"""Find benchmark items inside documents, also when slightly edited.

Windows as long as an item get a SimHash fingerprint. A multi-index of 16-bit blocks finds every
item within a Hamming radius, and an exact comparison of the weighted shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

SHINGLE = 5
# Two fingerprints that differ in at most 15 of 64 bits differ in at most 3 bits of one block.
BLOCKS, BLOCK_BITS, FLIPS = 4, 16, 3
RADIUS = BLOCKS * (FLIPS + 1) - 1

WINDOW = ("doc_id", "start", "length")


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words, in order. Case and punctuation don't count."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= SHINGLE,
            F.transform(
                F.sequence(F.lit(1), F.size(w) - SHINGLE + 1),
                lambda i: F.xxhash64(F.slice(w, i, F.lit(SHINGLE))),
            ),
        ),
    )[0]


def simhash(shingles: DataFrame, *keys: str) -> DataFrame:
    """Fingerprint of every group of rows: `keys`, fingerprint, n_shingles.

    Each bit is the majority of that bit over the hashes, repetitions counted. A sum holds the
    counts of two bits, one in each half of a long.
    """
    halves = F.lit((1 << 32) | 1)
    sums = [
        F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(halves)).alias(f"s{i}") for i in range(32)
    ]
    grouped = shingles.groupBy(*keys).agg(F.count("*").alias("n_shingles"), *sums)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low = F.col(f"s{i}").bitwiseAND(F.lit((1 << 32) - 1))
        high = F.shiftrightunsigned(f"s{i}", 32)
        for count, place in ((low, i), (high, i + 32)):
            bit = (count * 2 > F.col("n_shingles")).cast("long")
            bits = bits.bitwiseOR(F.shiftleft(bit, place))
    return grouped.select(*keys, "n_shingles", bits.alias("fingerprint"))


def blocks(fingerprint: Column) -> Column:
    """The blocks of a fingerprint, each with its place, as one integer."""
    mask = F.lit((1 << BLOCK_BITS) - 1)
    return F.array(
        *[
            F.shiftrightunsigned(fingerprint, b * BLOCK_BITS).bitwiseAND(mask) + (b << BLOCK_BITS)
            for b in range(BLOCKS)
        ]
    )


def near_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a window and an item of its length whose fingerprints are within the radius."""
    flips = F.filter(
        F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda x: F.bit_count(x) <= FLIPS
    )
    masks = items.sparkSession.range(1).select(flips.alias("masks")).first()["masks"]
    index = items.select(
        "item_id", "length", F.col("fingerprint").alias("other"), F.explode(blocks(F.col("fingerprint"))).alias("exact")
    ).select("item_id", "length", "other", F.explode(F.transform(F.lit(masks), lambda m: F.col("exact").bitwiseXOR(m.cast("long")))).alias("block"))
    looked_up = windows.select(*WINDOW, "fingerprint", F.explode(blocks(F.col("fingerprint"))).alias("block"))
    return (
        looked_up.join(index, ["length", "block"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS)
        .select(*WINDOW, "item_id")
        .distinct()
    )


def find_items(docs: DataFrame, items: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain.

    `items` has item_id and text. Returns one row per document and item found: doc_id, item_id,
    likeness (shared shingles over all shingles of window and item, repetitions counted) and
    first_word, the place of the best window. Clean documents have no row. Windows are laid
    wherever a document shares a shingle with an item, in line with that item; a window that
    shares none has likeness 0, so this loses nothing. Items or documents that are null or have
    fewer than five words have no shingles and never match.
    """
    parts = stored(
        items.select("item_id", F.posexplode(shingle_hashes(F.col("text"))).alias("place", "hash")),
        "item-shingles",
    )
    known = simhash(parts, "item_id").withColumnRenamed("n_shingles", "length")
    known = stored(known, "item-fingerprints")
    anchors = stored(parts.select("hash").distinct(), "anchors")
    texts = docs.select("doc_id", "text")
    met = texts.select("doc_id", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "hash"))
    met = stored(met.join(anchors, "hash"), "shared-shingles")
    aligned = met.join(parts, "hash").join(known.select("item_id", "length"), "item_id")
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    windows = stored(aligned.select("doc_id", start.alias("start"), "length").distinct(), "windows")

    hit = texts.join(windows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("w")), "doc_id")
    inside = hit.select("doc_id", "w", shingle_hashes(F.col("text")).alias("all")).select(
        "doc_id", F.explode(F.transform("w", lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), F.slice("all", w["start"] + 1, w["length"].cast("int")).alias("hashes")))).alias("x")
    )
    inside = stored(inside.select("doc_id", "x.start", "x.length", F.explode("x.hashes").alias("hash")), "window-shingles")
    prints = simhash(inside, *WINDOW)
    pairs = near_items(prints, known)

    weights = inside.groupBy(*WINDOW, "hash").agg(F.count("*").alias("n"))
    item_weights = parts.groupBy("item_id", "hash").agg(F.count("*").alias("m"))
    common = (
        pairs.join(weights, list(WINDOW))
        .join(item_weights, ["item_id", "hash"])
        .groupBy(*WINDOW, "item_id")
        .agg(F.sum(F.least("n", "m")).alias("common"))
    )
    likeness = F.col("common") / (F.col("n_shingles") + F.col("length") - F.col("common"))
    return (
        common.join(prints.select(*WINDOW, "n_shingles"), list(WINDOW))
        .select("doc_id", "item_id", likeness.alias("likeness"), "start")
        .where(F.col("likeness") >= min_likeness)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("likeness", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", "best.likeness", (-F.col("best.back")).alias("first_word"))
    )
