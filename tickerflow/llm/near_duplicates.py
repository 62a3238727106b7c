"""Group near-duplicate texts by the word shingles they share.

SuperMinHash signatures put likely partners into common buckets. Every link is confirmed on the
full shingle sets, and linked texts are grouped by union-find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.columns import map_by_id
from tickerflow.llm.components import components
from tickerflow.llm.storage import stored

# 32 bands of 4 values find a pair of likeness 0.8 with all but 5 in 100 million.
BANDS, BAND_SIZE = 32, 4
SLOTS = BANDS * BAND_SIZE
# Whether a set holds an odd number of hashes per bin, packed into 64-bit words.
PARITY_WORDS = 32
ROWS_AT_ONCE = 200


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of `size` words.

    Letters A to Z count as lower case; words end at white space. A text with fewer words is one
    shingle, a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return np.unique(out)


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set, one row of SLOTS values.

    Every element visits all slots in an order of its own and brings a value that grows with each
    visit. A slot keeps the smallest. As soon as all slots of a set are filled in some round,
    later rounds can't change them, so the set is done.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sets), SLOTS), empty)
    flat = out.reshape(-1)
    order = mixed(elements + np.uint64(1))
    first = (order & np.uint64(0xFFFF)).astype(np.int64)
    stride = ((order >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64) | 1
    for visit in range(SLOTS):
        if not len(owner):
            break
        slot = owner * SLOTS + (first + stride * visit) % SLOTS
        value = mixed(elements + np.uint64(2 + visit)) >> np.uint64(8) | np.uint64(visit << 56)
        np.minimum.at(flat, slot, value)
        open_sets = (out == empty).any(1)
        left = open_sets[owner]
        owner, elements, first, stride = owner[left], elements[left], first[left], stride[left]
    return out


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; bands differ in their keys for equal values."""
    bands = found.reshape(len(found), BANDS, BAND_SIZE)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for k in range(BAND_SIZE):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per bin of hashes: whether the set has an odd number of them.

    Shared elements cancel out, so two sketches differ in no more bits than the sets do in elements.
    """
    bins = (shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    odd = np.bincount(bins, minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Shingle count, a digest of the set, its parity sketch and the band keys of every text."""

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start : start + ROWS_AT_ONCE]
                sets = [shingle_set(t, size) for t in rows["text"]]
                keys = band_keys(signatures(sets))
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"],
                        "n_shingles": [len(s) for s in sets],
                        "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "parity": [parity_sketch(s) for s in sets],
                        "bands": list(keys),
                    }
                )

    columns = "n_shingles long, digest binary, parity array<long>, bands array<long>"
    return map_by_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), work, columns)


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The whole shingle set of each wanted document, as the bytes of its sorted hashes."""

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    return rows.mapInPandas(work, "doc_id long, shingles binary")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets share at least `percent` of their union."""

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = []
            for a, b in zip(batch["a"], batch["b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.concatenate([a, b])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                alike.append(100 * same >= percent * (len(both) - same))
            yield batch.loc[alike, ["u", "v"]]

    sides = pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u")
    sides = sides.join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v")
    return sides.select("u", "v", "a", "b").mapInPandas(work, "u long, v long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a likeness of at least `percent` of their shingles of `size` words.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, itself included) and kept (whether that is the document's own). Texts with equal
    sets are one class from the start, so copies never form pairs. A bucket first compares its
    members with its smallest one. Whatever is still apart after grouping is then compared with all
    others, unless the parity sketches prove that a pair differs too much, so no link is lost. Null
    and blank texts have no shingles and stay alone. Rows that share an id are linked with each
    other's partners.
    """
    described = stored(describe_sets(docs, size), "signatures")
    classes = (
        described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class"))
    )
    heads = described.join(
        classes, (described.digest == classes.digest) & (described.doc_id == classes["class"]), "left_semi"
    )
    keys = heads.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
    shared = stored(keys.join(leaders.where("n > 1"), "key").select("key", "leader", "doc_id", "n_shingles"), "buckets")

    def alike_in_size(a: str, b: str):
        return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)

    sizes = shared.where("doc_id = leader").select("key", F.col("n_shingles").alias("n_leader"))
    stars = (
        shared.where("doc_id <> leader")
        .join(sizes, "key")
        .where(alike_in_size("n_shingles", "n_leader"))
        .select(F.col("leader").alias("u"), F.col("doc_id").alias("v"))
        .distinct()
    )
    stars = stored(stars, "star-pairs")
    wanted = shared.select("doc_id").distinct()
    sets = stored(full_sets(docs, wanted, size).dropDuplicates(["doc_id"]), "shingle-sets")
    links = stored(confirm(stars, sets, percent), "links")
    groups = components(links)

    # Members of one bucket that are still in different groups and have not met yet.
    placed = shared.join(groups, shared.doc_id == groups.node, "left").select(
        "key", "leader", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    apart = placed.where("doc_id <> leader").join(split.where("a <> b"), "key", "left_semi")
    sketches = described.select("doc_id", "n_shingles", "parity")
    apart = stored(apart.join(sketches, ["doc_id", "n_shingles"]), "split-buckets")
    left, right = apart.alias("l"), apart.alias("r")

    # Sets this alike differ in at most (100 - percent) / (100 + percent) of their summed sizes.
    unlike = sum(
        F.bit_count(F.col("l.parity")[i].bitwiseXOR(F.col("r.parity")[i])) for i in range(PARITY_WORDS)
    )
    may_link = unlike * (100 + percent) <= (F.col("l.n_shingles") + F.col("r.n_shingles")) * (100 - percent)
    rest = (
        left.join(right, F.col("l.key") == F.col("r.key"))
        .where("l.doc_id < r.doc_id and l.component <> r.component")
        .where(alike_in_size("l.n_shingles", "r.n_shingles") & may_link)
        .select(F.col("l.doc_id").alias("u"), F.col("r.doc_id").alias("v"))
        .distinct()
    )
    more = stored(confirm(rest, sets, percent), "links")
    equal = described.join(classes, "digest").select(F.col("class").alias("u"), F.col("doc_id").alias("v"))
    every = components(groups.toDF("u", "v").unionByName(more).unionByName(equal))
    component = F.coalesce("component", "doc_id")
    return described.join(every, described.doc_id == every.node, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
