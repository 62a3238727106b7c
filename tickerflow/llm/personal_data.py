"""Find personal data in texts: fixed formats, and loosely written contacts judged by labelers.

Loose candidates (numbers grouped like telephone numbers, addresses without a full domain) have
no labels. Several labelers vote on each: its format, a gazetteer and the words before it.
Expectation-maximisation estimates how far each labeler can be trusted, and a naive Bayes
classifier of the span's own shape is then trained on the resulting probabilities.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.columns import bind, regex_spans, total
from tickerflow.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "mail_like", "phone_like")

# A match starts where the previous one ended or where a run of name characters or digits begins.
# Any other start in the run would fail in the same way, so long runs are read once.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"

MAIL_LIKE = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
PHONE_LIKE = r"[(0-9](?:[\x20().-]?[0-9)])++"

# Words that announce a contact, common mail hosts, and prefixes of reachable numbers.
CUES = r"(?i)(?:call|contact|mail|mobile|phone|reach|tel|telefon|teléfono|téléphone|write)\W*$"
HOSTS = r"(?i)@(?:example|gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo)"
PREFIXES = r"^\(?(?:0|555|800|877|888)"
CONTEXT = 24

LABELERS = ("format", "gazetteer", "context")
SHAPES = ("kind", "digits", "grouped", "lead")


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))
    doubled = F.transform(
        places, lambda d, i: F.when(i % 2 == 0, d).otherwise((d * 2 / 10).cast("int") + d * 2 % 10)
    )
    return total(doubled) % 10 == 0


def fixed_spans(text: Column) -> Column:
    """Addresses, IPs, cards and telephone numbers in their fixed formats, by kind, then start."""

    def placed(pattern: str, kind: int, valid) -> Column:
        return F.transform(
            F.filter(regex_spans(text, pattern), lambda s: valid(s["match"])),
            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        )

    def is_card(match: Column) -> Column:
        return bind(digits_of(match), lambda d: F.length(d).between(16, 19) & passes_luhn(d))

    return F.concat(
        placed(EMAIL, 0, lambda m: F.lit(True)),
        placed(IP, 1, lambda m: F.forall(F.split(m, r"\."), lambda part: part.rlike(BYTE))),
        placed(CARD, 2, is_card),
        placed(PHONE, 3, lambda m: F.length(digits_of(m)).between(8, 15)),
    )


def loose_candidates(text: Column, known: Column) -> Column:
    """Loosely written contacts outside the known spans, with labeler votes and shape features.

    A labeler votes 1 (contact), -1 (not one) or 0 (no opinion).
    """

    def free(span: Column) -> Column:
        return ~F.exists(known, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    def described(span: Column, kind: int) -> Column:
        match = span["match"]
        before = F.substring(
            text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))
        )
        grouped = match.rlike(r"[0-9)][\x20.-][0-9]")
        good = match.rlike(r"^\(?[0-9]{2,4}\)?[\x20.-]+[0-9]{3}[\x20.-]?[0-9]{4}$") if kind == 5 else match.rlike(r"^[A-Za-z]")
        bad = match.rlike(r"^[0-9]+$") if kind == 5 else match.rlike(r"^[0-9._%+-]+@")
        listed = match.rlike(PREFIXES if kind == 5 else HOSTS)
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.when(good, 1).when(bad, -1).otherwise(0).alias("format"),
            F.when(listed, 1).otherwise(0).alias("gazetteer"),
            F.when(before.rlike(CUES), 1).when(before.rlike(r"[0-9][\x20,;:]*$"), -1).otherwise(0).alias("context"),
            F.length(digits_of(match)).alias("digits"),
            grouped.cast("int").alias("grouped"),
            F.when(match.startswith("("), 2).when(match.startswith("0"), 1).otherwise(0).alias("lead"),
        )

    def found(pattern: str, kind: int, valid) -> Column:
        spans = F.filter(regex_spans(text, pattern), lambda s: valid(s["match"]) & free(s))
        return F.transform(spans, lambda s: described(s, kind))

    return F.concat(
        found(MAIL_LIKE, 4, lambda m: F.lit(True)),
        found(PHONE_LIKE, 5, lambda m: F.length(digits_of(m)).between(7, 15)),
    )


def trust_labelers(votes: DataFrame, rounds: int = 12) -> DataFrame:
    """Probability that a candidate is a contact, for each combination of votes.

    `votes` has one row per candidate. Its combinations number 27 at most, and every round of
    expectation-maximisation works on their counts alone. Each labeler starts as right four
    times out of five when it votes; counts of one keep every rate above zero.
    """
    counts = stored(votes.groupBy(*LABELERS).count(), "vote-counts")
    rates = {(name, v): {1: 0.8, 0: 0.5, -1: 0.2}[v] for name in LABELERS for v in (-1, 0, 1)}
    against = {key: 1 - rate for key, rate in rates.items()}
    prior = 0.5

    def posterior() -> Column:
        odds = F.lit(math.log(prior / (1 - prior)))
        for name in LABELERS:
            for v in (-1, 0, 1):
                gain = math.log(rates[name, v] / against[name, v])
                odds = odds + F.when(F.col(name) == v, F.lit(gain)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))

    for _ in range(rounds):
        p = F.col("p")
        sums = [F.sum(p * F.col("count")).alias("yes"), F.sum((1 - p) * F.col("count")).alias("no")]
        for name in LABELERS:
            for v in (-1, 0, 1):
                n = F.when(F.col(name) == v, F.col("count")).otherwise(0)
                sums += [F.sum(p * n).alias(f"{name}{v}yes"), F.sum((1 - p) * n).alias(f"{name}{v}no")]
        row = counts.withColumn("p", posterior()).agg(*sums).first()
        if row["yes"] is None:
            break
        prior = (row["yes"] + 1) / (row["yes"] + row["no"] + 2)
        for name, v in rates:
            rates[name, v] = (row[f"{name}{v}yes"] + 1) / (row["yes"] + 3)
            against[name, v] = (row[f"{name}{v}no"] + 1) / (row["no"] + 3)
    return counts.select(*LABELERS, posterior().alias("probability"))


def train_shapes(candidates: DataFrame, trust: DataFrame) -> dict[tuple[str, int], float]:
    """Log-odds of being a contact for every value of the shape features, and their prior.

    Naive Bayes on the candidates, each weighted by its probability. The features have a few
    dozen values in all. The prior has the key ("prior", 0).
    """
    weighed = candidates.join(trust, list(LABELERS)).select(
        "probability",
        F.explode(
            F.array(
                F.struct(F.lit("prior").alias("name"), F.lit(0).alias("value")),
                *[F.struct(F.lit(s).alias("name"), F.col(s).alias("value")) for s in SHAPES],
            )
        ).alias("feature"),
    )
    sums = (
        weighed.groupBy("feature.name", "feature.value")
        .agg(F.sum("probability").alias("yes"), F.sum(1 - F.col("probability")).alias("no"))
        .collect()
    )
    odds = {(r["name"], r["value"]): math.log((r["yes"] + 1) / (r["no"] + 1)) for r in sums}
    prior = odds.get(("prior", 0), 0.0)
    return {key: value if key[0] == "prior" else value - prior for key, value in odds.items()}


def find_personal_data(docs: DataFrame, min_probability: float = 0.8) -> DataFrame:
    """Personal data in every text, as `base` (fixed formats) and `spans` (all).

    Both are arrays of struct(kind, start, end), kind being the place in KINDS, sorted; positions
    count code points and `end` is exclusive. A loose candidate becomes a span when the
    classifier gives it at least `min_probability`. Returns one row per input row: doc_id, base,
    spans. A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(
        docs.select("doc_id", text.alias("text"))
        .withColumn("base", F.array_sort(fixed_spans(F.col("text"))))
        .select("doc_id", "base", loose_candidates(F.col("text"), F.col("base")).alias("loose")),
        "personal-data",
    )
    candidates = found.select(F.inline("loose"))
    odds = train_shapes(candidates, trust_labelers(candidates.select(*LABELERS)))

    def score(c: Column) -> Column:
        out = F.lit(odds.get(("prior", 0), 0.0))
        for name in SHAPES:
            values = [(v, gain) for (n, v), gain in sorted(odds.items()) if n == name]
            pick = F.lit(0.0)
            for v, gain in values:
                pick = F.when(c[name] == v, F.lit(gain)).otherwise(pick)
            out = out + pick
        return out

    least = math.log(min_probability / (1 - min_probability))
    added = F.transform(
        F.filter("loose", lambda c: score(c) >= least),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    return found.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))
