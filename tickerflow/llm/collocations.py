"""Find word sequences that occur together more often than their parts do apart.

Every word starts a suffix of up to four words. Suffixes are dealt by their leading words, so that
equal starts meet, and each group is sorted word by word. The size of a part with equal words is
the count of a phrase; parts too small to hold a frequent phrase are dropped at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

LONGEST, LEAST_COUNT = 4, 30
SCORE_SCALE = 2_000_000
CONTAINED_PERCENT = 80

# Texts are worked on in blocks of about so many bytes, cut between pieces.
BLOCK = 4 << 20
# Pieces end at . , ; : ! ? and line breaks; words end at spaces and tabs.
PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
BREAK = b"\xff"  # no UTF-8 text has this byte

# Suffixes in one sorted group, on average. No single word may bring more than a quarter of that.
GROUP = 1_000_000
# Frequent words are marked in this many bits. A word that shares its bit only costs some work.
WORD_BITS = 26
SEED = 42


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Words of a batch, by language and in blocks; BREAK stands wherever a piece ends."""
    frame = batch.to_pandas()
    for lang, texts in frame.groupby("lang")["text"]:
        data = "\n".join(texts).encode("utf-8", "surrogatepass").lower()
        start = 0
        while start < len(data):
            cut = PIECE_END.search(data, start + BLOCK)
            end = cut.end() if cut else len(data)
            yield lang, data[start:end].translate(PLAIN).replace(b"\n", b" " + BREAK + b" ").split(b" ")
            start = end


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, words in blocks(batch):
                counts.setdefault(lang, Counter()).update(words)
            for lang, found in counts.items():
                del found[BREAK]
                found.pop(b"", None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                    ["lang", "word", "f"],
                )

    counted = texts.mapInArrow(work, "lang string, word binary, f long")
    return counted.groupBy("lang", "word").agg(F.sum("f").alias("f"))


class WordMarks:
    """Which words are frequent, by bits of a fixed number, and which ones are too common to deal by."""

    def __init__(self, frequent: DataFrame, group: int):
        place = F.col("code").bitwiseXOR(F.xxhash64("lang")).bitwiseAND(F.lit((1 << WORD_BITS) - 1))
        rows = frequent.select(F.shiftright(place, 15).alias("row"), (place % 32768).alias("bit"))
        marks = np.zeros(1 << (WORD_BITS - 3), np.uint8)
        for row in rows.groupBy("row").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).toLocalIterator():
            marks[row["row"] * 4096 : (row["row"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
        self.marks = marks
        # At most 4 words in `group` occurrences are this common.
        common = frequent.where(F.col("f") > group // 4).select(F.col("code").bitwiseXOR(F.xxhash64("lang")).alias("code"))
        self.common = np.sort(common.toPandas()["code"].to_numpy(np.int64).view(np.uint64))

    def is_frequent(self, code: np.ndarray) -> np.ndarray:
        place = code & np.uint64((1 << WORD_BITS) - 1)
        return (self.marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def is_common(self, code: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.zeros(len(code), bool)
        near = np.minimum(np.searchsorted(self.common, code), len(self.common) - 1)
        return self.common[near] == code


def text_code(text: str | bytes) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(text, SEED))


def suffixes(words: list[bytes], lang: str, marks: WordMarks) -> np.ndarray:
    """The next four words from every word on, as hashes; 0 after a piece ends or at a rare word."""
    code = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))
    own = text_code(lang)
    code[(code == text_code(BREAK)) | ~marks.is_frequent(code ^ own)] = 0
    code = np.concatenate([code, np.zeros(LONGEST, np.uint64)])
    out = np.stack([code[i : len(words) + i] for i in range(LONGEST)], axis=1)
    out = out[(out[:, 0] != 0) & (out[:, 1] != 0)]
    out[out[:, 2] == 0, 3] = 0
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def deal_suffixes(texts: DataFrame, marks: WordMarks, groups: int) -> DataFrame:
    """Distinct suffixes of each block with their counts, packed by group.

    A group is chosen by the first two words. Where both are very common, the third counts too, and
    then the fourth, so no group grows with the most common words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in blocks(batch):
                rows = suffixes([w for w in words if w], lang, shared.value)
                if not len(rows):
                    continue
                own = text_code(lang)
                route = mixed(mixed(rows[:, 0]) + rows[:, 1])
                common = shared.value.is_common(rows[:, 0] ^ own) & shared.value.is_common(rows[:, 1] ^ own)
                for column in (2, 3):
                    route[common] = mixed(route[common] + rows[common, column])
                    common &= shared.value.is_common(rows[:, column] ^ own)
                group = (route >> np.uint64(20)) % np.uint64(groups)
                # Equal suffixes become neighbours; within a group, equal first words do as well.
                whole = mixed(mixed(mixed(rows[:, 0]) + rows[:, 1]) + rows[:, 2]) + rows[:, 3]
                order = np.lexsort(((rows[:, 0] >> np.uint64(32) << np.uint64(32)) | (mixed(whole) >> np.uint64(32)), group))
                rows, group = rows[order], group[order]
                new = np.append(True, (rows[1:] != rows[:-1]).any(1))
                first = np.flatnonzero(new)
                packed = np.empty(len(first), SUFFIX)
                packed["words"], packed["count"] = rows[first], np.diff(np.append(first, len(rows)))
                group = group[first]
                edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
                offsets = pa.py_buffer((np.append(edges, len(packed)) * SUFFIX.itemsize).astype(np.int64).tobytes())
                data = pa.Array.from_buffers(pa.large_binary(), len(edges), [None, offsets, pa.py_buffer(packed.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(edges)), pa.array(group[edges].astype(np.int64)), data.cast(pa.binary())],
                    ["lang", "part", "suffixes"],
                )

    return texts.mapInArrow(work, "lang string, part long, suffixes binary")


SUFFIX = np.dtype([("words", np.uint64, LONGEST), ("count", np.uint32)])


def count_starts(words: np.ndarray, counts: np.ndarray, common: np.ndarray) -> list[tuple[int, int, int]]:
    """Multikey quicksort: (row, length, count) of each phrase of two words or more at a suffix start.

    Suffixes are split into those whose next word is smaller than, equal to or larger than that of
    a pivot. An equal part goes on with the next word. Parts that can't reach LEAST_COUNT are
    dropped, unless they start with common words only: other groups may hold the rest of those.
    """
    found = []
    parts = [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        word = words[rows, depth]
        pivot = word[len(word) // 2]
        equal = word == pivot
        if equal.all():
            same = rows
        else:
            same = rows[equal]
            for side in (rows[word < pivot], rows[word > pivot]):
                if len(side) and (counts[side].sum() >= LEAST_COUNT or common[side, depth].any()):
                    parts.append((side, depth))
        total = int(counts[same].sum())
        if pivot and (total >= LEAST_COUNT or common[same[0], depth]):
            if depth:
                found.append((int(same[0]), depth + 1, total))
            if depth + 1 < LONGEST:
                parts.append((same, depth + 1))
    return found


def count_phrases(dealt: DataFrame, marks: WordMarks) -> DataFrame:
    """Frequent phrases as arrays of word hashes, with their counts."""
    shared = dealt.sparkSession.sparkContext.broadcast(marks)

    def work(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(s, SUFFIX) for s in group["suffixes"]])
        words, own = rows["words"], text_code(key[0])
        common = np.stack([shared.value.is_common(words[:, i] ^ own) for i in range(LONGEST)], axis=1)
        common = np.logical_and.accumulate(common, axis=1)
        found = count_starts(words, rows["count"].astype(np.int64), common)
        signed = words.view(np.int64)
        return pd.DataFrame(
            {"lang": key[0], "codes": [signed[row, :length] for row, length, _ in found], "a": [total for *_, total in found]},
            columns=["lang", "codes", "a"],
        )

    parts = dealt.groupBy("lang", "part").applyInPandas(work, "lang string, codes array<long>, a long")
    return parts.groupBy("lang", "codes").agg(F.sum("a").alias("a")).where(F.col("a") >= LEAST_COUNT)


def with_texts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the hashes of each phrase by its words, joined with spaces."""
    names = []
    for i in range(LONGEST):
        names.append(f"w{i}")
        word = words.select("lang", F.col("code").alias(f"c{i}"), F.col("word").cast("string").alias(f"w{i}"))
        phrases = phrases.withColumn(f"c{i}", F.get("codes", F.lit(i))).join(word, ["lang", f"c{i}"], "left")
    return phrases.select("lang", F.concat_ws(" ", *names).alias("phrase"), F.size("codes").alias("length"), "a")


def first_words(phrase: str, k: str) -> Column:
    return F.expr(f"substring_index({phrase}, ' ', {k})")


def score_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The count of both parts and the score at the weakest cut of each phrase."""
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.withColumns({"head": first_words("phrase", "k"), "tail": first_words("phrase", "k - length")})
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    scored = cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"])
    # Decimals are exact where the product no longer fits into 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "length", "a").agg(weakest).select("lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score")


def without_contained(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase."""
    inner = phrases.where("length > 2").select(
        "lang",
        F.col("a").alias("outer_a"),
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, length - 1), n -> transform(sequence(n, length),"
                " e -> substring_index(substring_index(phrase, ' ', e), ' ', -n))))"
            )
        ).alias("phrase"),
    )
    largest = inner.groupBy("lang", "phrase").agg(F.max("outer_a").alias("outer_a"))
    inside = F.coalesce(F.col("outer_a") * 100 >= F.col("a") * CONTAINED_PERCENT, F.lit(False))
    return scored.join(largest, ["lang", "phrase"], "left").where(~inside).drop("outer_a")


def collocations(docs: DataFrame, most: int = 2000) -> DataFrame:
    """The `most` strongest phrases of two to four words in each language.

    Letters A to Z count as lower case; phrases don't cross punctuation or line breaks. A phrase
    needs LEAST_COUNT occurrences. Returns lang (`und` for null), rank, phrase, a (its count), l and
    r (the counts of its parts at the weakest cut), n (all words of the language) and score. Null
    and empty texts have no words, repeated rows count once each, and an empty table gives no rows.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stored(count_words(texts), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    words = stored(counted.where(F.col("f") >= LEAST_COUNT).withColumn("code", F.xxhash64("word")), "frequent-words")
    total = counted.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]

    marks = WordMarks(words, GROUP)
    found = count_phrases(deal_suffixes(texts, marks, total // GROUP + 1), marks)
    phrases = stored(with_texts(found, words), "phrases")
    single = words.select("lang", F.col("word").cast("string").alias("phrase"), F.col("f").alias("a"))
    scored = score_cuts(phrases, phrases.select("lang", "phrase", "a").unionByName(single))
    kept = without_contained(scored, phrases).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))

    # The best of each part first, so no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        kept = kept.withColumn("rank", rank).where(F.col("rank") <= most)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
