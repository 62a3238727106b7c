"""Fingerprints of texts as multisets of paragraphs.

A paragraph hashes to a wide vector, and a text's fingerprint is the sum of its paragraphs'
vectors modulo powers of two. Paragraphs can be added to or removed from a fingerprint without
the rest of the text, and their order does not matter.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.columns import map_by_id

# The first lanes add up a digest of each paragraph modulo 2**64 and decide equality. The others
# count its byte grams with random signs modulo 2**32 and tell how alike two texts are. No text is
# long enough for a count to reach half of that.
EXACT_LANES = 8
LIKENESS_LANES = 256
GRAM = 8

# Texts are hashed together up to this many bytes, which bounds the memory of a batch.
BLOCK_BYTES = 1 << 20


def fingerprint_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Exact lanes (n x 8, uint64) and likeness lanes (n x 256, uint32) of every text."""
    exact = np.zeros((len(texts), EXACT_LANES), np.uint64)
    alike = np.zeros((len(texts), LIKENESS_LANES), np.uint32)
    start = size = 0
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    for i, text in enumerate(raw):
        size += len(text)
        if size >= BLOCK_BYTES or i == len(raw) - 1:
            _hash_block(raw[start : i + 1], exact[start : i + 1], alike[start : i + 1])
            start, size = i + 1, 0
    return exact, alike


def _hash_block(raw: list[bytes], exact: np.ndarray, alike: np.ndarray) -> None:
    paragraphs = [t.split(b"\n") if t else [] for t in raw]
    owner = np.repeat(np.arange(len(raw)), [len(p) for p in paragraphs])
    if not len(owner):
        return
    digests = b"".join(hashlib.blake2b(p).digest() for ps in paragraphs for p in ps)
    lanes = np.frombuffer(digests, np.uint64).reshape(-1, EXACT_LANES)
    np.add.at(exact, owner, lanes)
    _count(alike, owner, lanes[:, 0])

    data = np.frombuffer(b"\n".join(raw) + b"\n" * GRAM, np.uint8)
    n = len(data) - GRAM
    grams = np.ndarray((n,), "<u8", data.tobytes(), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    # A gram belongs to one paragraph, so those that touch a line end don't count.
    ends = np.concatenate([[0], np.cumsum(data == 10)])
    whole = ends[GRAM : GRAM + n] == ends[:n]
    owner = np.repeat(np.arange(len(raw)), [len(t) + 1 for t in raw])[:n]
    _count(alike, owner[whole[: len(owner)]], grams[: len(owner)][whole[: len(owner)]])


def _count(alike: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> None:
    """Add one, with the sign the hash says, to the lane the hash names."""
    lane = (hashes >> np.uint64(56)).astype(np.int64)
    sign = ((hashes >> np.uint64(55)) & np.uint64(1)).astype(np.float64) * 2 - 1
    sums = np.bincount(owner * LIKENESS_LANES + lane, sign, minlength=alike.size)
    alike += sums.reshape(alike.shape).astype(np.int64).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the texts of two arrays of likeness lanes are, row by row, from 0 to 1."""
    a, b = a.view(np.int32).astype(np.float64), b.view(np.int32).astype(np.float64)
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    same = (a == b).all(1)
    cosine = np.divide((a * b).sum(1), size, out=np.zeros(len(a)), where=size > 0)
    return np.where(same, 1.0, np.clip(cosine, 0.0, 1.0))


def as_text(exact: np.ndarray, alike: np.ndarray) -> list[str]:
    """Fingerprints in base 64, the exact lanes first."""
    return [
        base64.b64encode(e.tobytes() + a.tobytes()).decode("ascii")
        for e, a in zip(exact, alike, strict=True)
    ]


def with_next_text(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Deal documents out in runs of neighbouring ids, each run followed by its next document.

    Returns part, follows (True for the row that only completes a run), doc_id and text, sorted
    within the partitions. The last document is followed by the first. Null ids come first.
    `parts` bounds the split points the driver sees; it defaults to four per shuffle partition.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    edges = docs.agg(
        F.min("doc_id").alias("first"),
        F.percentile_approx("doc_id", shares, 100 * parts).alias("cuts"),
        F.count_if(F.col("doc_id").isNull()).alias("nulls"),
    ).first()
    cuts = sorted({edges["first"], *(edges["cuts"] or [])} - {None}) or [0]
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    table = F.lit(cuts)

    def climb(place: Column, step: Column) -> Column:
        beyond = F.get(table, place + step) <= F.col("doc_id")
        return F.when(beyond, place + step).otherwise(place)

    part = F.aggregate(F.lit(steps), F.lit(0), climb)
    starts_all = F.col("doc_id").isNull() if edges["nulls"] else F.col("part") == 0
    starts_run = F.coalesce(F.get(table, F.col("part")) == F.col("doc_id"), F.lit(False))
    leads = F.when(F.col("part") > 0, starts_run).otherwise(
        starts_all if edges["nulls"] else starts_run
    )
    before = F.when(F.col("part") > 0, F.col("part") - 1).otherwise(len(cuts) - 1)
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("follows"))
    extra = F.struct(before.alias("part"), F.lit(True).alias("follows"))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
        .select("doc_id", "text", F.explode(F.when(leads, F.array(own, extra)).otherwise(F.array(own))).alias("p"))
        .select("p.part", "p.follows", "doc_id", "text")
        .repartition("part")
        .sortWithinPartitions("part", "follows", "doc_id", "text")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    In the edited text, the last quarter of the code points (rounded down) gives way to as many
    from the start of the next document, by ascending doc_id; the first follows the last. Returns
    one row per input row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited and to the next text. A null text
    counts as empty, and two empty texts are alike. Rows that share an id follow each other in
    the order of their texts; a single document follows itself.
    """
    columns = (
        "n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: pd.DataFrame | None = None
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                rows = rows if kept is None else pd.concat([kept, rows])
                kept = rows.iloc[-1:]
                yield _edit_rows(rows)

    return map_by_id(with_next_text(docs), work, columns)


def _edit_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Results for all rows but the last, which only gives its text to the one before."""
    texts = rows["text"].tolist()
    edited = []
    for text, after in zip(texts, texts[1:]):
        quarter = len(text) // 4
        edited.append(text[: len(text) - quarter] + after[:quarter])
    exact, alike = fingerprint_texts(texts)
    exact_edited, alike_edited = fingerprint_texts(edited)
    out = pd.DataFrame(
        {
            "doc_id": rows["doc_id"].iloc[:-1],
            "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited],
            "fingerprint": as_text(exact[:-1], alike[:-1]),
            "edited_fingerprint": as_text(exact_edited, alike_edited),
            "near_edited": likeness(alike[:-1], alike_edited),
            "near_next": likeness(alike[:-1], alike[1:]),
        }
    )
    return out[~rows["follows"].to_numpy()[:-1]]
