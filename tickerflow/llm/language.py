"""Identify the language of texts with a small convolutional network over bytes.

Texts are read in windows of fixed length. Filters of several widths slide over the bytes, each
keeps its strongest response in the window, and a softmax turns these into languages. The
windows of a text vote with the logarithms of their probabilities.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.columns import map_by_id

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# Candidates for letters; among them are signs such as ½, which Unicode doesn't class as letters.
LETTER_LIKE = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
# How many times likelier than by a mere guess a text's language must be. Whole sentences get nearly
# all of the probability, and even a few letters usually more than this.
LEAST_LIFT = 1.4

# Windows scored together; bounds the memory of a batch.
BLOCK = 128


@dataclass
class ByteNetwork:
    """Weights: one vector per byte, the filters of all widths padded to the largest, a softmax."""

    labels: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, and where it was."""
        n, size = windows.shape
        places = size - max(WIDTHS) + 1
        seen = _patches(self.vectors[windows])
        found = (seen.reshape(n * places, -1) @ self.filters).reshape(n, places, -1)
        at = found.argmax(1)
        best = np.take_along_axis(found, at[:, None], 1)[:, 0] + self.bias
        return np.maximum(best, 0), at

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.responses(windows)[0] @ self.weights + self.offset
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _patches(vectors: np.ndarray) -> np.ndarray:
    """Vectors of the bytes under a filter at every place: n x places x (width * embedding)."""
    places = vectors.shape[1] - max(WIDTHS) + 1
    return np.concatenate([vectors[:, k : k + places] for k in range(max(WIDTHS))], axis=2)


def has_letter(text: str | None) -> bool:
    return any(unicodedata.category(m[0])[0] == "L" for m in LETTER_LIKE.finditer(text or ""))


def text_windows(text: str) -> np.ndarray:
    """The whole text in windows of fixed length, the last filled up with zero bytes."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    out.reshape(-1)[: len(data)] = data
    return out


def train_network(
    texts: Sequence[str], langs: Sequence[str], epochs: int = 8, max_windows: int = 12_000, seed: int = 5
) -> ByteNetwork:
    """Fit the network by Adam on at most `max_windows` windows, an equal share per language.

    Without any text the network has no labels, and every prediction is `und`.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    if not labels:
        none = np.zeros((0, 0), np.float32)
        return ByteNetwork([], none, none, none, none, none)
    share = max(1, max_windows // max(1, len(labels)))
    xs, ys = [], []
    for k, lang in enumerate(labels):
        of_lang = np.concatenate([text_windows(t) for t, g in zip(texts, langs) if g == lang])
        pick = rng.choice(len(of_lang), share, replace=len(of_lang) < share)
        xs.append(of_lang[pick])
        ys.append(np.full(share, k))
    x, y = np.concatenate(xs), np.concatenate(ys)
    # Short texts must work too, so some windows keep only their beginning.
    cut = rng.integers(8, WINDOW, len(x))
    short = rng.random(len(x)) < 0.3
    x = np.where(short[:, None] & (np.arange(WINDOW) >= cut[:, None]), 0, x)

    n_filters = FILTERS * len(WIDTHS)
    mask = np.zeros((max(WIDTHS) * EMBEDDING, n_filters), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    net = ByteNetwork(
        labels,
        rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32),
        draw(max(WIDTHS) * EMBEDDING, n_filters) * mask,
        np.zeros(n_filters, np.float32),
        draw(n_filters, len(labels)),
        np.zeros(len(labels), np.float32),
    )
    names = ("vectors", "filters", "bias", "weights", "offset")
    first = {name: np.zeros_like(getattr(net, name)) for name in names}
    second = {name: np.zeros_like(getattr(net, name)) for name in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(order), BLOCK):
            batch = order[start : start + BLOCK]
            step += 1
            for name, slope in _slopes(net, x[batch], y[batch], mask).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.001 * (slope * slope - second[name])
                size = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                value = getattr(net, name)
                value -= (0.003 * first[name] / (1 - 0.9**step) / size).astype(np.float32)
    return net


def _slopes(net: ByteNetwork, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy; only the strongest place of each filter matters."""
    best, at = net.responses(x)
    scores = best @ net.weights + net.offset
    error = np.exp(scores - scores.max(1, keepdims=True))
    error /= error.sum(1, keepdims=True)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.weights.T) * (best > 0)
    under = at[:, :, None] + np.arange(max(WIDTHS))
    codes = x[np.arange(len(x))[:, None, None], under]
    seen = net.vectors[codes].reshape(len(x), at.shape[1], -1)
    to_bytes = back[:, :, None] * net.filters.T
    vectors = np.zeros_like(net.vectors)
    np.add.at(vectors, codes.reshape(-1), to_bytes.reshape(-1, EMBEDDING))
    return {
        "vectors": vectors,
        "filters": np.einsum("nf,nfd->df", back, seen) * mask,
        "bias": back.sum(0),
        "weights": best.T @ error,
        "offset": error.sum(0),
    }


def predict_texts(net: ByteNetwork, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
    """Language and probability of each text; `und` and 0 for texts without a letter."""
    langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    known = [i for i, t in enumerate(texts) if has_letter(t)]
    if not known or not net.labels:
        return langs, scores
    windows = [text_windows(texts[i]) for i in known]
    starts = np.cumsum([0, *[len(w) for w in windows[:-1]]])
    every = np.concatenate(windows)
    logs = np.concatenate(
        [net.log_probabilities(every[i : i + BLOCK]) for i in range(0, len(every), BLOCK)]
    )
    mean = np.add.reduceat(logs, starts) / np.array([len(w) for w in windows])[:, None]
    chances = np.exp(mean - mean.max(1, keepdims=True))
    chances /= chances.sum(1, keepdims=True)
    for i, row in zip(known, chances):
        langs[i], scores[i] = net.labels[int(row.argmax())], float(row.max())
    return langs, scores


def labelled_sample(docs: DataFrame, usable: Column, per_lang: int = 500) -> DataFrame:
    """About `per_lang` texts of each language, chosen by a hash of the id: text, lang."""
    rows = docs.select("doc_id", "text", "lang").where(
        usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # The network has one output per language, so there are few.
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.col("draw") < per_lang / n))
    return (
        rows.withColumn("draw", draw)
        .where(chosen)
        .orderBy("draw", "doc_id", "text")
        .select("text", "lang")
    )


def train_on(docs: DataFrame, usable: Column, per_lang: int = 500) -> ByteNetwork:
    """Train on a bounded sample of the labelled documents for which `usable` holds."""
    sample = labelled_sample(docs, usable, per_lang).collect()
    return train_network([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_language(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Language of every whole text.

    Returns one row per input row: doc_id, lang_pred, score (0 to 1). A text that is null, empty
    or without a letter gets `und` with score 0, as does every text if nothing was learned.
    """
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                langs, scores = predict_texts(net, rows["text"].tolist())
                yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": langs, "score": scores})

    return map_by_id(docs.select("doc_id", "text"), work, "lang_pred string, score double")


def with_language(docs: DataFrame, net: ByteNetwork, lift: float = LEAST_LIFT) -> DataFrame:
    """The documents, all columns kept, whose text is in a known language.

    Texts without a letter go, and so do those for which no language is `lift` times as likely as
    by a guess. With fewer than two languages only the letters decide.
    """

    least = lift / len(net.labels) if len(net.labels) > 1 else 0

    @F.pandas_udf("boolean")
    def readable(texts: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(texts), 500):
            rows = texts.iloc[start : start + 500].tolist()
            found = zip(rows, *predict_texts(net, rows))
            out += [has_letter(t) and score >= least for t, _, score in found]
        return pd.Series(out, dtype=bool)

    return docs.where(readable("text"))
