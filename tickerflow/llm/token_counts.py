"""Count the tokens of texts by merging byte pairs on arrays.

Texts are cut into pre-tokens that no vocabulary piece spans. All new pre-tokens of a batch are
held in one ragged array, cut again between characters that are neighbours in no piece, and every
round applies to each part its best merge, until none is left. The symbols that survive are the
tokens. Long texts without spaces thus fall into short parts, or have few different pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickerflow.llm.columns import map_by_id

SPACE = "▁"
# A run of spaces and what follows it. Pieces have spaces only at their start.
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Counts remembered between batches of a task; beyond this many they start afresh.
MAX_REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.vocab_size())
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        pieces = [i for i in ids if not any(test(i) for test in special)]
        score = {self.model.id_to_piece(i): self.model.get_score(i) for i in pieces}
        if any(SPACE in p.lstrip(SPACE) for p in score):
            raise ValueError("the model has pieces that span words")
        self._learn_merges(score)
        self.remembered: dict[str, int] = {}

    def _learn_merges(self, score: dict[str, float]) -> None:
        """Number the symbols and list every pair that makes a piece, with its rank."""
        symbols = {p: i for i, p in enumerate(score)}
        for piece in score:
            for c in piece:
                symbols.setdefault(c, len(symbols))
        self.known_char = np.full(0x110000, -1, np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.known_char[ord(symbol)] = i
        self.in_vocabulary = np.array([s in score for s in symbols])
        inside = {symbols[a] << 32 | symbols[b] for p in score for a, b in zip(p, p[1:])}
        self.neighbours = np.array(sorted(inside), np.int64)
        ranks = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        merges = sorted(
            (symbols[p[:k]] << 32 | symbols[p[k:]], ranks[s], symbols[p])
            for p, s in score.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        )
        self.pairs = np.array([m[0] for m in merges], np.int64)
        self.rank = np.array([m[1] for m in merges], np.int64)
        self.merged = np.array([m[2] for m in merges], np.int64)
        # A merge may be applied everywhere at once if what it makes can never merge earlier.
        soonest = np.full(len(symbols), np.iinfo(np.int64).max)
        np.minimum.at(soonest, self.pairs >> 32, self.rank)
        np.minimum.at(soonest, self.pairs & 0xFFFFFFFF, self.rank)
        self.everywhere = soonest[self.merged] > self.rank
        self.reach = 2 * max(map(len, score)) + 2

    def count_words(self, words: Sequence[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        counts = np.zeros(len(words), np.int64)
        if not len(words):
            return counts
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.known_char[points]
        apart = (word[1:] != word[:-1]) | ~np.isin(symbol[:-1] << 32 | symbol[1:], self.neighbours)
        # Merges stay within a part; `word_of` leads from there to the pre-token.
        owner = np.cumsum(np.append(0, apart))
        word_of = word[np.flatnonzero(np.append(True, apart))]
        # A character without a piece of its own counts as its bytes.
        fallback = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
        none = np.iinfo(np.int64).max
        while len(owner):
            at, fits = self._merge_of(symbol[:-1], symbol[1:])
            fits &= owner[:-1] == owner[1:]
            rank = np.append(np.where(fits, self.rank[at], none), none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == none
            if done.any():
                piece = (symbol >= 0) & self.in_vocabulary[symbol]
                np.add.at(counts, word_of[owner[done]], np.where(piece, 1, fallback)[done])
                left = ~done
                owner, symbol, fallback = owner[left], symbol[left], fallback[left]
                rank, best, at = rank[left], best[left], np.append(at, 0)[left]
                if not len(owner):
                    break
            else:
                at = np.append(at, 0)
            chosen = self._choose(owner, symbol, rank == best, at)
            symbol = symbol.copy()
            symbol[chosen] = self.merged[at[chosen]]
            keep = np.ones(len(owner), bool)
            keep[chosen + 1] = False
            owner, symbol, fallback = owner[keep], symbol[keep], fallback[keep]
        return counts

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each pair among the merges, and whether it is one at all."""
        pair = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return at, self.pairs[at] == pair

    def _calm(self, owner: np.ndarray, symbol: np.ndarray, places: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether merging at a place leaves its new neighbours no merge that comes sooner."""
        calm = self.everywhere[at[places]]
        unsure = np.flatnonzero(~calm)
        here = places[unsure]
        made, rank = self.merged[at[here]], self.rank[at[here]]
        before, after = np.maximum(here - 1, 0), np.minimum(here + 2, len(owner) - 1)
        sooner = np.zeros(len(here), bool)
        # The neighbour may be the result of the same merge.
        for left, right in ((symbol[before], made), (made, symbol[after]), (made, made)):
            found, fits = self._merge_of(left, right)
            sooner |= fits & (self.rank[found] < rank)
        calm[unsure] = ~sooner
        return calm

    def _choose(self, owner: np.ndarray, symbol: np.ndarray, best: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Places to merge now, with the same outcome as merging them one by one from the left.

        Places further apart than two pieces can't affect each other, so each group of near ones
        has its own leftmost place. The same pair is merged along with it, up to a place where a
        merge would allow a sooner one.
        """
        places = np.flatnonzero(best)
        near = (owner[places][1:] == owner[places][:-1]) & (np.diff(places) <= self.reach)
        first = np.append(True, ~near)
        start = np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
        # In a run such as a-a-a, neighbouring pairs overlap: every other one counts.
        run = first | np.append(True, np.diff(places) != 1)
        run_start = places[np.maximum.accumulate(np.where(run, np.arange(len(places)), 0))]
        counts = (places - run_start) % 2 == 0
        fine = self._calm(owner, symbol, places, at) & (at[places] == at[places[start]])
        stops = np.cumsum(np.append(0, counts & ~fine))
        return places[first | (counts & fine & (stops[:-1] == stops[start]))]

    def count(self, texts: Sequence[str]) -> list[int]:
        """Tokens of each text."""
        split = [PRE_TOKEN.findall(t) for t in self.model.normalize(list(texts))]
        if len(self.remembered) > MAX_REMEMBERED:
            self.remembered.clear()
        known = self.remembered
        new = [w for w in set().union(*split) if w not in known]
        known.update(zip(new, self.count_words(new).tolist(), strict=True))
        return [sum(map(known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text, as the model's own library counts them.

    `model_file` is a sentencepiece BPE model with byte fallback that every executor can read.
    Returns one row per input row: doc_id, n_bytes, n_tokens, over_limit (more than `limit`
    tokens). A null or empty text has no tokens.
    """
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(model_file)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                texts = [t or "" for t in rows["text"]]
                tokens = np.array(counter.count(texts), np.int64)
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"],
                        "n_bytes": [len(t.encode("utf-8")) for t in texts],
                        "n_tokens": tokens,
                        "over_limit": tokens > limit,
                    }
                )

    return map_by_id(docs.select("doc_id", "text"), work, "n_bytes long, n_tokens long, over_limit boolean")
