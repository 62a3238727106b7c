"""Remove passages that an earlier document already has, by suffix arrays.

Every window of `LENGTH` bytes is keyed by the smallest hash among its grams, so equal windows
meet in one bucket wherever they occur. Neighbouring windows with one key travel as one stretch of
text. A bucket sorts the suffixes of its stretches in two stages and finds equal windows by the
common prefixes of neighbours. Stretches without a window whose digest occurs twice are left out.

Grams that occur very often are counted first and key no stretch, or a passage that many documents
share would bring them all into one bucket. Windows made of nothing else are told apart by a digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.columns import map_by_id
from tickerflow.llm.near_duplicates import mixed

LENGTH = 50
GRAM = 12
# Suffixes are sorted by this many bytes, which settles all windows of LENGTH.
DEPTH = 56
CHUNK_BYTES = 2 << 20
# Stretches travel in large buckets, which compress well, and are compared in smaller parts.
BUCKET_BYTES = 32 << 20
PARTS = 8
# Digests are summed over about so many bytes at a time, which fit into a core's cache.
BLOCK = 1 << 15
# A gram is common from this many occurrences on, and from OFTEN in every chunk on average.
COMMON = 4_000
OFTEN = 8
ODD = 0x9E3779B97F4A7C15
# Set in the keys of common grams, so any other gram of a window goes first.
TOP = np.uint64(1 << 63)


@dataclass
class Stretches:
    """Stretches of text, one after the other: `count` windows start in each, at `at` in `doc`."""

    key: np.ndarray
    doc: np.ndarray
    at: np.ndarray
    count: np.ndarray
    text: np.ndarray
    digest: np.ndarray | None = None

    def starts(self) -> np.ndarray:
        sizes = self.count + LENGTH - 1
        return np.cumsum(sizes) - sizes

    def take(self, chosen: np.ndarray) -> Stretches:
        sizes = (self.count + LENGTH - 1)[chosen]
        text = gather(self.text, self.starts()[chosen], sizes)
        return Stretches(self.key[chosen], self.doc[chosen], self.at[chosen], self.count[chosen], text)

    def split(self, cuts: np.ndarray) -> Iterator[Stretches]:
        """Consecutive parts, each looked up at once however many there are."""
        bounds, ends = [0, *cuts, len(self.key)], np.append(self.starts(), len(self.text))
        for a, b in zip(bounds, bounds[1:]):
            text = self.text[ends[a] : ends[b]]
            yield Stretches(self.key[a:b], self.doc[a:b], self.at[a:b], self.count[a:b], text)


@dataclass
class CommonWindows:
    """Runs of equal windows made of common grams: `count` windows from `at` on in `doc`."""

    digest: np.ndarray
    doc: np.ndarray
    at: np.ndarray
    count: np.ndarray

    def take(self, chosen: np.ndarray) -> CommonWindows:
        return CommonWindows(self.digest[chosen], self.doc[chosen], self.at[chosen], self.count[chosen])


def first_documents(digest: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct digests in order, each with its smallest document."""
    order = np.lexsort([doc, digest])
    digest, doc = digest[order], doc[order]
    new = np.append(True, digest[1:] != digest[:-1])[: len(digest)]
    return digest[new], doc[new]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pieces of `data`, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    places = np.repeat(shift.astype(np.int32), sizes)
    places += np.arange(len(places), dtype=np.int32)
    return data[places]


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as big-endian integers; `data` is padded with zeros."""
    padded = data.tobytes() + bytes(8)
    return np.ndarray((len(data),), ">u8", padded, strides=(1,)).astype(np.uint64)


def gram_hashes(eight: np.ndarray) -> np.ndarray:
    """A hash below TOP for every gram of a text, given its eight bytes from every place on."""
    hashes = mixed(mixed(eight[: 8 - GRAM]) + eight[GRAM - 8 :] * np.uint64(ODD))
    return hashes[: max(0, len(eight) - GRAM + 1)] >> np.uint64(1)


def places_among(hashes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Where `hashes` has a value of the sorted array `chosen`."""
    if not len(chosen):
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 20) - 1)
    seen = np.zeros(1 << 20, bool)
    seen[chosen & low] = True
    maybe = np.flatnonzero(seen[hashes & low])
    found = np.minimum(np.searchsorted(chosen, hashes[maybe]), len(chosen) - 1)
    return maybe[chosen[found] == hashes[maybe]]


def window_digests(eight: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A digest of the whole window at each place."""
    out = np.zeros(len(places), np.uint64)
    for step in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        out = mixed(out * np.uint64(ODD) + eight[places + step] + np.uint64(1))
    return out


def cut_stretches(texts: list[bytes], docs: np.ndarray, common: np.ndarray) -> tuple[Stretches, CommonWindows]:
    """All windows of the texts, cut where their key changes; those of `common` grams apart."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    n = len(data) - LENGTH + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        none = empty.astype(np.uint64)
        return Stretches(none, empty, empty, empty, empty.astype(np.uint8)), CommonWindows(none, empty, empty, empty)
    eight = words_at(data)
    low = gram_hashes(eight)
    low[places_among(low, common)] |= TOP
    span, reach = LENGTH - GRAM + 1, 1
    while reach * 2 <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: n], low[span - reach : span - reach + n])
    alike = np.flatnonzero(low >= TOP)
    low[alike] = window_digests(eight, alike) | TOP
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:n] == owner[LENGTH - 1 :]
    new = np.append(True, (low[1:] != low[:-1]) | (owner[1:n] != owner[: n - 1]) | ~inside[:-1])
    # Windows that reach into the next text come last in their text and are cut off as one run.
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    kept = inside[first]
    first, count = first[kept], count[kept]
    key, doc, at = low[first], docs[owner[first]], first - begin[owner[first]]
    windows = CommonWindows(key, doc, at, count).take(key >= TOP)
    rest = key < TOP
    first, sizes = first[rest], count[rest] + LENGTH - 1
    digest = piece_digests(data, first, sizes)
    return Stretches(key[rest], doc[rest], at[rest], count[rest], gather(data, first, sizes), digest), windows


def settle_windows(w: CommonWindows, first: tuple[np.ndarray, np.ndarray]) -> tuple[CommonWindows, CommonWindows]:
    """Windows that an earlier document has, given the first one of each digest, and the others.

    Neighbours among the former are joined, whatever their digests.
    """
    digests, docs = first
    copy = w.doc > docs[np.searchsorted(digests, w.digest)]
    gone = w.take(copy)
    if len(gone.doc):
        follows = (gone.doc[1:] == gone.doc[:-1]) & (gone.at[1:] == gone.at[:-1] + gone.count[:-1])
        new = np.flatnonzero(np.append(True, ~follows))
        gone = CommonWindows(gone.digest[new], gone.doc[new], gone.at[new], np.add.reduceat(gone.count, new))
    return gone, w.take(~copy)


def piece_digests(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A digest of each piece of the text, in order of their starts; overlaps cost nothing extra."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.append(np.searchsorted(starts, np.arange(0, len(text), BLOCK)), len(starts))
    blocks = [(a, b, starts[a], (starts[a:b] + sizes[a:b]).max()) for a, b in zip(cuts, cuts[1:]) if a < b]
    longest = max((end - begin for _, _, begin, end in blocks), default=0)
    powers, inverse = (np.cumprod(np.full(longest, x, np.uint64)) for x in (ODD, pow(ODD, -1, 1 << 64)))
    sums = np.zeros(longest + 1, np.uint64)
    for a, b, begin, end in blocks:
        values = text[begin:end].astype(np.uint64)
        values += np.uint64(1)
        values *= powers[: end - begin]
        np.cumsum(values, out=sums[1 : end - begin + 1])
        first = starts[a:b] - begin
        out[a:b] = mixed((sums[first + sizes[a:b]] - sums[first]) * inverse[first])
    return out


def settle_copies(s: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches equal one of an earlier document, and which are still open.

    Of equal stretches only those of the first document stay open, and only if another stretch
    has their key, since a window can't repeat otherwise.
    """
    if not len(s.key):
        return np.zeros(0, bool), np.zeros(0, bool)
    digest = piece_digests(s.text, s.starts(), s.count + LENGTH - 1) if s.digest is None else s.digest
    digest = digest + s.count.astype(np.uint64)
    digest = mixed(digest * np.uint64(ODD) + s.key)
    order = np.lexsort([s.doc, digest])
    digest, doc = digest[order], s.doc[order]
    new = np.append(True, digest[1:] != digest[:-1])
    group = np.cumsum(new) - 1
    copy = np.zeros(len(order), bool)
    copy[order] = doc > doc[np.flatnonzero(new)][group]
    return copy, ~copy


def may_repeat(s: Stretches) -> np.ndarray:
    """Stretches with a window whose digest occurs more than once; no window of the others can repeat."""
    if not len(s.key):
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(s.key)), s.count)
    # A stretch has LENGTH - 1 bytes more than windows.
    digest = piece_digests(s.text, np.arange(len(owner)) + (LENGTH - 1) * owner, np.full(len(owner), LENGTH))
    # Few digests share their upper bits with another one, and only those are sorted.
    upper = (digest >> np.uint64(42)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(upper)[upper] > 1)
    maybe = maybe[np.argsort(digest[maybe])]
    same = np.flatnonzero(digest[maybe[1:]] == digest[maybe[:-1]])
    return np.unique(owner[maybe[np.concatenate([same, same + 1])]])


def sort_places(places: np.ndarray, eight: np.ndarray) -> np.ndarray:
    """Sort suffixes by eight bytes at a time; each step looks only at those still tied."""
    first = eight[places]
    order = np.argsort(first)
    places, first = places[order], first[order]
    new = np.append(True, first[1:] != first[:-1])
    for step in range(8, DEPTH, 8):
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        group, word = np.cumsum(new)[tied], eight[places[tied] + step]
        order = np.lexsort([word, group])
        places[tied] = places[tied][order]
        word = word[order]
        new[tied[1:]] |= word[1:] != word[:-1]
    return places


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, sorted by their first DEPTH bytes at least, in two stages.

    Suffixes smaller than their successor are sorted directly. A larger one directly precedes its
    successor in the text, so scanning the buckets of first bytes in order yields the others.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    at = np.searchsorted(change, np.arange(n))
    rises = np.append(text[1:][change] > text[:-1][change], False)
    smaller = rises[at]
    eight = words_at(np.concatenate([text, np.zeros(DEPTH, np.uint8)]))
    direct = sort_places(np.flatnonzero(smaller), eight)
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Hand the larger predecessors to their buckets; return those of this very bucket."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        own = before[:0]
        for part in np.split(before, cuts[1:]) if len(first) else []:
            if text[part[0]] == byte:
                own = part
            else:
                induced[text[part[0]]].append(part)
        return own

    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(wave):
            out.append(wave)
            wave = induce(wave, byte)
        out.append(direct[byte])
        induce(direct[byte], byte)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that neighbours in the suffix array have in common, compared up to DEPTH."""
    out = np.zeros(max(0, len(order) - 1), np.int64)
    left = np.arange(len(out))
    eight = words_at(np.concatenate([text, np.zeros(DEPTH, np.uint8)]))
    for step in range(0, DEPTH, 8):
        differ = eight[order[left] + step] ^ eight[order[left + 1] + step]
        # A difference below 256 ** k leaves the first 8 - k bytes equal.
        out[left] += sum((differ < np.uint64(256**k)).astype(np.int64) for k in range(8))
        left = left[differ == 0]
    return out


def repeated_windows(s: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Windows that an earlier document has too, as (stretch, offset in the stretch)."""
    starts, sizes = s.starts(), s.count + LENGTH - 1
    order = suffix_array(s.text)
    owner = np.repeat(np.arange(len(s.key)), sizes)
    offset = np.arange(len(s.text)) - starts[owner]
    order = order[offset[order] < s.count[owner[order]]]
    if not len(order):
        return order, order
    new = np.flatnonzero(np.append(True, common_prefixes(s.text, order) < LENGTH))
    doc = s.doc[owner[order]]
    first = np.repeat(np.minimum.reduceat(doc, new), np.diff(np.append(new, len(order))))
    hit = order[doc > first]
    return owner[hit], offset[hit]


def joined(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single windows as runs of neighbours: document, first place and number of windows."""
    order = np.lexsort([at, doc])
    doc, at = doc[order], at[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1))[: len(doc)])
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return doc[new], at[new], at[last] - at[new] + 1


def _chunks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Texts and their ids, about CHUNK_BYTES at a time."""
    texts, ids, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            texts.append(text.encode("utf-8"))
            ids.append(doc_id)
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield texts, ids
                texts, ids, size = [], [], 0
    if texts:
        yield texts, ids


def common_grams(docs: DataFrame, volume: int) -> np.ndarray:
    """Sorted hashes of the grams that are common in `volume` bytes of text.

    A chunk reports the grams it has OFTEN times or more, so a count is short by less than OFTEN a
    chunk. No more than CHUNK_BYTES / OFTEN grams can be common, however long the table is.
    """

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts, _ in _chunks(batches):
            data = np.frombuffer(b"".join(texts), np.uint8)
            if len(data) >= LENGTH:
                gram, times = np.unique(gram_hashes(words_at(data)), return_counts=True)
                yield pd.DataFrame({"gram": gram.astype(np.int64), "times": times})[times >= OFTEN]

    limit = max(COMMON, OFTEN * volume // CHUNK_BYTES)
    counts = docs.mapInPandas(work, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    found = counts.where(F.col("times") >= limit).select("gram").toPandas()["gram"]
    return np.sort(found.to_numpy(np.int64)).astype(np.uint64)


def _packed(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """Stretches of all texts by bucket, compressed; copies settled on the spot have bucket -1.

    Common windows have buckets of their own, from `buckets` on. A chunk sends each of them for
    its first document only.
    """
    window_buckets = 1 + buckets // 4

    def pack(s: Stretches, bucket: int) -> tuple:
        """24 bits of the key are enough to group stretches; their text decides what is equal."""
        at, doc = np.diff(s.at, prepend=0).astype(np.int32), np.diff(s.doc, prepend=0)
        places = [(s.key >> np.uint64(40)).astype(np.uint32), at, s.count.astype(np.int32), doc]
        text = s.text.tobytes() if bucket >= 0 else b""
        return bucket, squeeze(b"".join(map(by_byte, places))), squeeze(text)

    def pack_windows(w: CommonWindows) -> Iterator[tuple]:
        target = (w.digest % np.uint64(window_buckets)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
            if len(part):
                p = w.take(part)
                places = [p.digest, p.doc, p.at.astype(np.int32), p.count.astype(np.int32)]
                yield buckets + int(target[part[0]]), squeeze(b"".join(a.tobytes() for a in places)), b""

    def deal(texts: list[bytes], ids: list[int]) -> pd.DataFrame:
        s, windows = cut_stretches(texts, np.array(ids, np.int64), common)
        copy, rest = settle_copies(s)
        rows = [pack(s.take(np.flatnonzero(copy)), -1)] if copy.any() else []
        target = (s.key % np.uint64(buckets)).astype(np.int64)
        chosen = np.flatnonzero(rest)
        chosen = chosen[np.argsort(target[chosen], kind="stable")]
        target = target[chosen]
        cuts = np.flatnonzero(np.diff(target)) + 1
        if len(chosen):
            rows += [pack(part, int(target[at])) for part, at in zip(s.take(chosen).split(cuts), [0, *cuts])]
        gone, left = settle_windows(windows, first_documents(windows.digest, windows.doc))
        if len(gone.doc):
            rows.append(pack(Stretches(gone.digest, gone.doc, gone.at, gone.count, s.text[:0]), -1))
        rows += pack_windows(left)
        return pd.DataFrame(rows, columns=["bucket", "places", "text"])

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts, ids in _chunks(batches):
            yield deal(texts, ids)

    return docs.mapInPandas(work, "bucket long, places binary, text binary")


def squeeze(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=5).compress(data)


def unsqueeze(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def by_byte(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, then the next ones: the upper bytes of small numbers compress to nothing."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_bytes(data: bytes, kind: type, n: int, offset: int) -> np.ndarray:
    """The `n` numbers that `by_byte` wrote at `offset`."""
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8, width * n, offset).reshape(width, n).T.copy().view(kind).ravel()


def _unpack(rows: list[tuple[bytes, bytes]]) -> Stretches:
    keys, docs, ats, counts = [], [], [], []
    for places, _ in rows:
        data = unsqueeze(places)
        n = len(data) // 20
        keys.append(from_bytes(data, np.uint32, n, 0))
        ats.append(np.cumsum(from_bytes(data, np.int32, n, 4 * n), dtype=np.int64))
        counts.append(from_bytes(data, np.int32, n, 8 * n))
        docs.append(np.cumsum(from_bytes(data, np.int64, n, 12 * n)))
    text = np.frombuffer(b"".join(unsqueeze(t) for _, t in rows), np.uint8)
    key, doc, at, count = map(np.concatenate, (keys, docs, ats, counts))
    return Stretches(key.astype(np.uint64), doc, at, count.astype(np.int64), text)


def _unpack_windows(places: bytes) -> CommonWindows:
    data = unsqueeze(places)
    n = len(data) // 24
    digest, doc = np.frombuffer(data, np.uint64, n), np.frombuffer(data, np.int64, n, 8 * n)
    at, count = np.frombuffer(data, np.int32, n, 16 * n), np.frombuffer(data, np.int32, n, 20 * n)
    return CommonWindows(digest, doc, at.astype(np.int64), count.astype(np.int64))


def _first_of_all(found: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The first document of each digest in a bucket, with few of its windows unpacked at a time."""
    digests, docs, waiting = [], [], 0
    for places, _ in found:
        w = _unpack_windows(places)
        digests.append(w.digest)
        docs.append(w.doc)
        waiting += len(w.doc)
        if waiting > max(1 << 20, len(digests[0])):
            digest, doc = first_documents(np.concatenate(digests), np.concatenate(docs))
            digests, docs, waiting = [digest], [doc], 0
    return first_documents(np.concatenate(digests), np.concatenate(docs))


def _squeezed(texts: DataFrame) -> DataFrame:
    """The texts as compressed bytes, which halves what a join has to move."""

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [squeeze(t.encode("utf-8")) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": data})

    return map_by_id(texts, work, "text binary")


def _removed(packed: DataFrame, buckets: int) -> DataFrame:
    """Runs of windows to remove: doc_id, at, count."""

    def rows(doc: np.ndarray, at: np.ndarray, count: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": doc, "at": at.astype(np.int32), "count": count.astype(np.int32)})

    def settle(bucket: int, found: list[tuple[bytes, bytes]]) -> Iterator[pd.DataFrame]:
        if bucket >= buckets:
            first = _first_of_all(found)
            for places, _ in found:
                gone, _ = settle_windows(_unpack_windows(places), first)
                yield rows(gone.doc, gone.at, gone.count)
            return
        s = _unpack(found)
        if bucket < 0:
            yield rows(s.doc, s.at, s.count)
            return
        for part in range(PARTS):
            yield from compare(s.take(np.flatnonzero(s.key % np.uint64(PARTS) == part)))

    def compare(s: Stretches) -> Iterator[pd.DataFrame]:
        copy, left = settle_copies(s)
        yield rows(s.doc[copy], s.at[copy], s.count[copy])
        key, times = np.unique(s.key[left], return_counts=True)
        s = s.take(np.flatnonzero(left & np.isin(s.key, key[times > 1])))
        s = s.take(may_repeat(s))
        stretch, offset = repeated_windows(s)
        yield rows(*joined(s.doc[stretch], s.at[stretch] + offset))

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, found = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if found and (row.bucket != bucket or bucket < 0):
                    yield from settle(bucket, found)
                    found = []
                bucket = row.bucket
                found.append((row.places, row.text))
        if found:
            yield from settle(bucket, found)

    return packed.mapInPandas(work, "doc_id long, at int, count int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop every byte covered by a 50-byte string that also starts in an earlier document.

    Earlier means a smaller doc_id; strings are judged on the input, and matches never cross
    documents. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (runs removed),
    kept (the remaining bytes). Null texts count as empty, and texts under 50 bytes stay whole. A
    document without an id stays whole and removes nothing. Rows that share an id count as versions
    of one document: they don't remove each other's passages, and a place that goes in one goes in all.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A window travels with about four times its share of the text.
    buckets = max(1, 4 * volume // BUCKET_BYTES)
    named = texts.where("doc_id is not null")
    packed = _packed(named, buckets, common_grams(named, volume))
    spread = F.when(F.col("bucket") < 0, F.xxhash64("places")).otherwise(F.col("bucket"))
    removed = _removed(packed.repartition(spread).sortWithinPartitions("bucket"), buckets)
    runs = removed.groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("count").alias("count"))

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(r.doc_id, *_cut(unsqueeze(r.text), r.at, r.count_)) for r in batch.itertuples(index=False)],
                columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    found = _squeezed(texts).join(runs.withColumnRenamed("count", "count_"), "doc_id", "left")
    columns = "n_bytes long, n_removed long, n_spans long, kept binary"
    return map_by_id(found.select("doc_id", "text", "at", "count_"), work, columns)


def _cut(text: bytes, at: np.ndarray | None, count: np.ndarray | None) -> tuple[int, int, int, bytes]:
    if at is None:
        return len(text), 0, 0, text
    change = np.zeros(len(text) + 1, np.int64)
    at = np.asarray(at)
    # Runs of a longer row with the same id may reach beyond this text.
    np.add.at(change, np.minimum(at, len(text)), 1)
    np.add.at(change, np.minimum(at + np.asarray(count) + LENGTH - 1, len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
    return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()
