"""Score texts for toxicity with a weighted grammar of abusive clauses.

A chain of small finite-state transducers reads each clause. The first turns words into classes
(insult, suspect, threat, target, negation, report); the next ones rewrite those classes into events:
an insult aimed at somebody, a threat against somebody, a negated or a reported one. Labelled
documents add insults that the word lists lack, and decide what each event weighs.
"""

from __future__ import annotations

import os.path
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.columns import map_by_id

# Word classes in English, German, French and Spanish.
INSULTS = (
    "ass asshole bastard bitch clown coward creep disgusting dumb fool freak garbage hypocrite "
    "idiot idiotic imbecile jerk liar loser losers maggot moron moronic parasite pathetic pig "
    "rat scum stupid trash ugly useless vermin worthless "
    "abschaum arschloch blödmann dumm dummkopf ekelhaft idioten trottel versager wertlos "
    "abruti connard crétin débile dégoûtant imbécile minable ordure salaud stupide "
    "asqueroso basura cabrón escoria estúpido idiota imbécil inútil patético payaso"
).split()
THREATS = (
    "beat burn crush destroy hang hurt kill punish shoot smash stab strangle "
    "töten umbringen vernichten verletzen tuer frapper détruire matar destruir golpear"
).split()
TARGETS = (
    "you your yourself he him she her they them people everyone "
    "du dich dir euch ihr sie er tu te toi vous il elle ils tú ti te usted él ella ellos"
).split()
NEGATIONS = "not no never isn't aren't wasn't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = (
    "said says called calls claimed wrote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
).split()

CLASS = {
    word: kind
    for kind, words in (("R", REPORTS), ("N", NEGATIONS), ("Y", TARGETS), ("T", THREATS), ("I", INSULTS))
    for word in words
}
CLAUSE_END = re.compile(r"[.!?;:\n]+(?=\s|$)")
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

# Reading from left to right, (state, class) gives (next state, event or ""). A state remembers
# what came before for as long as nothing else does; "" stands for any class not listed.
AIM = {
    ("", "Y"): ("aimed", ""),
    ("", "I"): ("", "insult"),
    ("", "S"): ("", "suspect"),
    ("", "T"): ("threat", ""),
    ("aimed", "I"): ("aimed", "aimed insult"),
    ("aimed", "S"): ("aimed", "suspect"),
    ("aimed", "T"): ("aimed", "threat"),
    ("aimed", "Y"): ("aimed", ""),
    ("threat", "Y"): ("aimed", "threat"),
    ("threat", "I"): ("threat", "insult"),
    ("threat", "S"): ("threat", "suspect"),
    ("threat", "T"): ("threat", ""),
}
FRAME = {
    ("", "N"): ("negated", ""),
    ("", "R"): ("reported", ""),
    ("negated", "R"): ("reported", ""),
    ("negated", "N"): ("", ""),
}
EVENTS = ("insult", "aimed insult", "threat", "suspect", "negated", "reported")
N_FEATURES = len(EVENTS) + 5


@dataclass
class Grammar:
    """The transducers together with what labelled texts taught.

    `stems` maps the beginnings of learned words to their class, I (insult) or S (suspect).
    """

    stems: Mapping[str, str] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES + 1))

    def __post_init__(self) -> None:
        words = "|".join(sorted(w for w, kind in CLASS.items() if kind in "IT"))
        stems = "".join(f"|{s}" for s in sorted(self.stems))
        self.triggers = re.compile(rf"(?<!\w)(?:(?:{words})(?!\w){stems})")
        self.sizes = sorted({len(s) for s in self.stems})

    def word_class(self, word: str) -> str | None:
        if word in CLASS:
            return CLASS[word]
        return next((self.stems[word[:k]] for k in self.sizes if word[:k] in self.stems), None)

    def clause_events(self, clause: str) -> list[str]:
        """Events of one clause: one transducer aims what the words say, the other frames it."""
        aim = frame = ""
        events = []
        for word in WORDS.findall(clause):
            kind = self.word_class(word)
            if kind is None:
                continue
            frame = FRAME.get((frame, kind), (frame, ""))[0]
            aim, event = AIM.get((aim, kind), (aim, ""))
            if event:
                events.append(frame or event)
                frame = "" if frame == "negated" else frame
        return events

    def text_events(self, text: str | None) -> list[float]:
        """How often each event occurs in a text. Only clauses with an abusive word are parsed."""
        text = (text or "").lower()
        counts = dict.fromkeys(EVENTS, 0)
        done = 0
        for hit in self.triggers.finditer(text):
            if hit.start() < done:
                continue
            start = done
            for stop in CLAUSE_END.finditer(text, done, hit.start()):
                start = stop.end()
            end = CLAUSE_END.search(text, hit.end())
            done = end.end() if end else len(text)
            for event in self.clause_events(text[start:done]):
                counts[event] += 1
        return [float(counts[e]) for e in EVENTS]

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        x = features(np.array([self.text_events(t) for t in texts]).reshape(-1, len(EVENTS)))
        return 1 / (1 + np.exp(-(x @ self.weights[:-1] + self.weights[-1])))


def learn_stems(
    texts: Sequence[str], toxic: np.ndarray, min_places: int = 5, min_gain: float = 18.0
) -> dict[str, str]:
    """Beginnings of words that are typical of toxic texts.

    A word counts once for each pair of neighbours it has, so that copies of one text don't make
    its rare words look typical. A stem needs `min_places` such places in toxic texts and
    `min_gain`: their number times the logarithm of how much more common it is there. It is
    an insult when at least 40 times as common, a suspect when at least 4 times.
    """
    seen: set[int] = set()
    counts = (Counter(), Counter())
    for text, y in zip(texts, toxic):
        words = WORDS.findall(text.lower())
        for place in zip(["", *words], words, [*words[1:], ""]):
            if (key := hash(place)) not in seen:
                seen.add(key)
                counts[int(y)][place[1]] += 1
    size = (counts[1].total() + 1) / (counts[0].total() + 1)
    found: dict[str, str] = {}
    live = counts[1].keys() | counts[0].keys()
    for k in range(4, 16):
        live = [w for w in live if len(w) >= k]
        ones, zeros = Counter(), Counter()
        for word in live:
            ones[word[:k]] += counts[1][word]
            zeros[word[:k]] += counts[0][word]
        for stem, n in ones.items():
            ratio = (n + 0.5) / (zeros[stem] + 0.5) / size
            if n >= min_places and ratio >= 4 and n * log(ratio) >= min_gain:
                found[stem] = "I" if ratio >= 40 else "S"
        live = [w for w in live if w[:k] not in found and ones[w[:k]] >= min_places]
    return _longest(found, counts[1])


def _longest(stems: dict[str, str], words: Counter) -> dict[str, str]:
    """Each stem extended to all that its words in toxic texts have in common."""
    members: dict[str, list[str]] = {s: [] for s in stems}
    sizes = sorted({len(s) for s in stems})
    for word in words:
        for k in sizes:
            if word[:k] in members:
                members[word[:k]].append(word)
    return {os.path.commonprefix(members[s]): kind for s, kind in stems.items()}


def features(events: np.ndarray) -> np.ndarray:
    """Events on a log scale, and whether insults, threats and suspects reach certain numbers."""
    direct = events[:, :3].sum(1)
    steps = [direct >= 1, direct >= 2, direct >= 3, events[:, 3] >= 2, events[:, 3] >= 4]
    return np.column_stack([np.log1p(events), *steps]).astype(float)


def train_weights(events: np.ndarray, toxic: np.ndarray, rounds: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the offset."""
    x = np.column_stack([features(events), np.ones(len(events))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + ridge * weights
        bend = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def train_grammar(texts: Sequence[str], toxic: np.ndarray) -> Grammar:
    """Learn stems and weights. The events of a text come from stems that others taught."""
    halves = np.arange(len(texts)) % 2
    events = np.zeros((len(texts), len(EVENTS)))
    for half in (0, 1):
        others = np.flatnonzero(halves != half)
        grammar = Grammar(learn_stems([texts[i] for i in others], toxic[others]))
        for i in np.flatnonzero(halves == half):
            events[i] = grammar.text_events(texts[i])
    return Grammar(learn_stems(texts, toxic), train_weights(events, toxic))


def train_on(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 1500) -> Grammar:
    """Train on at most `per_label` labelled documents of each label, chosen by a hash of the id.

    `usable` is a condition on doc_id. Labels other than 0 and 1 are left out; with no labelled
    document the weights are 0 and every score is one half.
    """
    draw = F.xxhash64("doc_id", F.lit("toxicity"))
    known = labels.where(usable).select("doc_id", "toxic", draw.alias("draw"))
    chosen = [
        known.where(F.col("toxic") == y).orderBy("draw", "doc_id").limit(per_label) for y in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id")
    rows = sample.orderBy("draw", "doc_id", "text").select("text", "toxic").collect()
    if not rows:
        return Grammar()
    toxic = np.array([r["toxic"] for r in rows], float)
    grammar = train_grammar([r["text"] or "" for r in rows], toxic)
    # The sample may hold a larger share of toxic texts than the labels; the offset corrects it.
    every = known.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    sampled = (toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)
    grammar.weights[-1] += log((every[1] + 1) / (every[0] + 1) / sampled)
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every whole text.

    Returns one row per input row: doc_id, score (0 to 1), predicted (1 from `threshold` up). A
    null or empty text has no abusive clause and gets the score of any text without one.
    """
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = grammar.score(batch["text"].tolist())
            predicted = (scores >= threshold).astype("int32")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": predicted})

    return map_by_id(docs.select("doc_id", "text"), work, "score double, predicted int")
