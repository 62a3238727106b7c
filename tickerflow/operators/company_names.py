"""Learn what company names look like in text, and find companies that no listing has.

Known names that occur in articles serve as examples. An averaged perceptron scores each word as
outside of a name, its first word or a later one, by the word, its neighbours and how they are
written; the best sequence of tags gives the names.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]")
OUTSIDE, FIRST, LATER = range(3)
# Articles to learn from; so few that the model is fitted on the driver.
SAMPLE = 3_000
# Common words tell what surrounds and ends a name; rarer ones would only repeat the known names.
COMMON_SHARE = 0.005


def name_words(name: str) -> tuple[str, ...]:
    return tuple(w for w in re.findall(r"\w+", name.lower()))


def shape(tokens: Sequence[str], i: int) -> str:
    """How a token is written: case, digit or mark, and whether a sentence starts with it."""
    if not 0 <= i < len(tokens):
        return "edge"
    t = tokens[i]
    kind = "mark" if not t[0].isalnum() else "digit" if t[0].isdigit() else "upper" if t.isupper() and len(t) > 1 else "title" if t[0].isupper() else "lower"
    return f"{kind}{'!' if i == 0 or tokens[i - 1] in '.!?' else ''}"


class NameTagger:
    """Weights of (feature, tag) and of neighbouring tags."""

    def __init__(self, common: Iterable[str]):
        self.common = frozenset(common)
        self.weights: dict[tuple, float] = {}

    def features(self, tokens: Sequence[str], hidden: Sequence[int] = ()) -> list[list[str]]:
        """What the tagger sees of each token; those whose `hidden` isn't 0 look like unknown words."""
        shapes = [shape(tokens, i) for i in range(-1, len(tokens) + 1)]
        seen = [t.lower() if t.lower() in self.common else "rare" for t in tokens]
        words = ["-", *["rare" if h else w for w, h in zip(seen, hidden or [0] * len(seen))], "-", "-"]
        return [
            [
                f"w{words[i + 1]}", f"s{shapes[i + 1]}", f"p{words[i]}", f"n{words[i + 2]}", f"nn{words[i + 3]}",
                f"ps{shapes[i]}{shapes[i + 1]}", f"ns{shapes[i + 1]}{shapes[i + 2]}", f"wn{words[i + 1]}_{words[i + 2]}",
            ]
            for i in range(len(tokens))
        ]

    def tags(self, features: list[list[str]]) -> list[int]:
        """The best-scoring tags; a later word of a name must follow one of its words."""
        get, best, back = self.weights.get, [0.0, 0.0, float("-inf")], []
        for i, own in enumerate(features):
            scores, came = [], []
            for tag in range(3):
                before = [best[b] + get((b, tag), 0.0) if not (tag == LATER and b == OUTSIDE) else float("-inf") for b in range(3)]
                if i == 0:
                    before = [0.0 if tag != LATER else float("-inf")] * 3
                source = max(range(3), key=before.__getitem__)
                came.append(source)
                scores.append(before[source] + sum(get((f, tag), 0.0) for f in own))
            best, back = scores, [*back, came]
        if not features:
            return []
        out = [max(range(3), key=best.__getitem__)]
        for came in reversed(back[1:]):
            out.append(came[out[-1]])
        return out[::-1]

    def fit(self, examples: Sequence[tuple[list[str], list[int]]], rounds: int = 4) -> None:
        """Correct the weights after every wrongly tagged text; keep their mean over all steps."""
        totals: dict[tuple, float] = defaultdict(float)
        # Every text is seen a second time with unknown names, as those to be found are.
        made = [(self.features(tokens, hidden), tags) for tokens, tags in examples for hidden in ((), tags)]
        step = 1
        for _ in range(rounds):
            for features, tags in made:
                guess = self.tags(features)
                for i, (right, wrong) in enumerate(zip(tags, guess)):
                    pairs = [((f, right), (f, wrong)) for f in features[i]] if right != wrong else []
                    if i and (tags[i - 1], right) != (guess[i - 1], wrong):
                        pairs.append(((tags[i - 1], right), (guess[i - 1], wrong)))
                    for good, bad in pairs:
                        for key, change in ((good, 1.0), (bad, -1.0)):
                            self.weights[key] = self.weights.get(key, 0.0) + change
                            totals[key] += step * change
                step += 1
        self.weights = {k: w - totals[k] / step for k, w in self.weights.items()}

    def names(self, text: str) -> list[str]:
        """The names in a text, as written there.

        Names don't follow each other without a word or mark between them, so neighbours are one.
        """
        places = list(TOKEN.finditer(text))
        tags = [OUTSIDE, *self.tags(self.features([m[0] for m in places])), OUTSIDE]
        starts = [i for i in range(1, len(tags)) if tags[i] != OUTSIDE and tags[i - 1] == OUTSIDE]
        ends = [i for i in range(1, len(tags)) if tags[i] == OUTSIDE and tags[i - 1] != OUTSIDE]
        return [text[places[i - 1].start() : places[j - 2].end()] for i, j in zip(starts, ends)]


def label_tokens(tokens: Sequence[str], known: set[tuple[str, ...]], longest: int) -> list[int]:
    """Tags by known names, the longest one first."""
    lower, tags, i = [t.lower() for t in tokens], [OUTSIDE] * len(tokens), 0
    while i < len(tokens):
        size = next((n for n in range(min(longest, len(tokens) - i), 0, -1) if tuple(lower[i : i + n]) in known), 0)
        tags[i : i + size] = [FIRST, *[LATER] * (size - 1)][:size]
        i += size or 1
    return tags


def train_tagger(articles: Sequence[Sequence[str]], names: Sequence[str]) -> NameTagger:
    """Fit a tagger on articles in which every word written like a name belongs to a known one.

    Other articles may name companies that aren't known, which would teach the opposite. Titles may
    write them in lower case, so a title only counts together with its description.
    """
    full = {name_words(n) for n in names}
    known = {w for w in full | {w[:-1] for w in full if len(w) > 2} if w}
    longest = max(map(len, known), default=0)

    def is_clear(tokens: list[str], tags: list[int]) -> bool:
        return not any(tag == OUTSIDE and shape(tokens, i) == "title" for i, tag in enumerate(tags))

    clear = []
    for parts in articles:
        examples = [(tokens, label_tokens(tokens, known, longest)) for tokens in map(TOKEN.findall, parts)]
        clear += examples if all(is_clear(*e) for e in examples) else []
    held = Counter(w for tokens, _ in clear for w in {t.lower() for t in tokens})
    # The first words of names stay unknown to the model, so it learns from what is around them.
    common = {w for w, n in held.items() if n >= max(2, COMMON_SHARE * len(clear))} - {w[0] for w in known}
    tagger = NameTagger(common)
    tagger.fit(clear)
    return tagger


def same_name_keys(name: Column) -> Column:
    """Two names are the same if they share one of these: all words, or all but the last."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}_]+"), 0)
    return F.transform(F.array(words, F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1)))), lambda w: F.array_join(w, " "))


def discover_companies(articles: DataFrame, known: DataFrame) -> DataFrame:
    """Companies named in articles that aren't among the known names: article_id and name.

    `known` has a column `name`. A name may lack its last word, such as Inc; each company gives one
    row per article, with the longest form found there.
    """
    names = known.where("name is not null").select("name").distinct()
    # A name doesn't go on from the title into the description.
    texts = articles.select("article_id", F.explode(F.array_compact(F.array("title", "description"))).alias("text"))
    whole = articles.where("title is not null and description is not null")
    sample = whole.orderBy(F.xxhash64("article_id"), "title").limit(SAMPLE).select("title", "description").collect()
    examples = names.orderBy(F.xxhash64("name")).limit(20 * SAMPLE).toPandas()["name"]
    tagger = train_tagger(sample, examples.tolist())

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, n) for i, t in zip(batch["article_id"], batch["text"]) for n in dict.fromkeys(tagger.names(t))]
            yield pd.DataFrame(found, columns=["article_id", "name"])

    found = texts.mapInPandas(work, "article_id long, name string").withColumn("keys", same_name_keys(F.col("name")))
    taken = names.select(F.posexplode(same_name_keys(F.col("name"))).alias("known_cut", "key")).distinct()
    # Two names that are the same only when both are cut are different companies.
    clash = found.select("article_id", "name", F.posexplode("keys").alias("cut", "key")).join(taken, "key")
    clash = clash.where("cut = 0 or known_cut = 0").select("article_id", "name").distinct()
    fresh = found.join(clash, ["article_id", "name"], "left_anti")
    # The shorter form of a company in the same article gives way to the longer one.
    forms = fresh.select("article_id", "name", F.col("keys")[0].alias("whole"), F.col("keys")[1].alias("cut"))
    one = forms.groupBy("article_id", "whole").agg(F.max("name").alias("name"), F.first("cut").alias("cut"))
    longer = one.where("whole <> cut").select("article_id", F.col("cut").alias("whole")).distinct()
    return one.join(longer, ["article_id", "whole"], "left_anti").select("article_id", "name")
