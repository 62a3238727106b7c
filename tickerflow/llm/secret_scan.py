"""Find credentials in texts: fixed formats, and strings that look random rather than written.

Two character Markov models, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A long token counts as random when the first model explains it
better than the second by a set log-likelihood ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.columns import WORD, bind, regex_spans

# Key names in either case, a separator, and the value as the second group.
ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6

# The characters of keys and identifiers. Anything else ends a token.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

# Weight, in pairs, of a character's own frequency against the pairs seen.
BACKOFF = 16

# Random samples made for each sampled document, enough for small corpora too.
KEYS_PER_DOC = 16

KINDS = ("assign", "access", "hex", "random")


def made_identifiers(words: DataFrame) -> DataFrame:
    """Names as programs, paths and addresses have them, from the words of each document.

    Words are joined in the usual styles, with years, days and counters between them. Ruled lines
    count as ordinary, too.
    """

    def draw(k: int) -> Column:
        return F.abs(F.xxhash64("doc_id", "i", F.lit(k)) % 1_000_003)

    def word(k: int) -> Column:
        return F.get("words", (draw(k) % F.size("words")).cast("int"))

    def number(k: int, most: int) -> Column:
        return (draw(k) % most).cast("string")

    day = F.concat_ws("/", (2000 + draw(4) % 30).cast("string"), F.lpad(number(5, 12), 2, "0"), F.lpad(number(6, 31), 2, "0"))
    upper, title = [F.upper(word(k)) for k in range(3)], [F.initcap(word(k)) for k in range(3)]
    lower = [F.lower(word(k)) for k in range(4)]
    styles = [
        F.concat_ws("_", *upper),
        F.concat(*title, number(4, 100)),
        F.concat(lower[0], *title[1:]),
        F.concat_ws("_", *lower[:3], number(4, 1000)),
        F.concat(F.lit("/"), F.concat_ws("/", lower[0], day, F.concat_ws("-", *lower[1:]))),
        F.concat_ws("/", lower[0], F.concat_ws("-", lower[1], number(4, 10_000)), lower[2]),
        F.concat_ws("-", *lower, number(5, 10)),
        F.concat(title[0], F.lit("_"), number(4, 100_000), F.lit("_"), lower[1]),
        *[F.lit(mark * 20) for mark in "=-_/"],
    ]
    many = words.where(F.size("words") > 0).select("*", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("i"))
    return many.select(F.explode(F.array(*styles)).alias("token"))


def labelled_tokens(docs: DataFrame, max_docs: int = 2000) -> DataFrame:
    """Samples to train on: token, random (boolean).

    Ordinary ones are the words of about `max_docs` documents, chosen by a hash of their id, and
    identifiers, paths and addresses made of them; words with digits are left out, so no key is
    among them. Random ones are digests of the same ids, written in hexadecimal and in base 64 as
    keys are.
    """
    share = max_docs / max(1, docs.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = docs.select("doc_id", "text").where(draw < share)
    seeds = chosen.select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(KEYS_PER_DOC))).alias("i"))
    digest = F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), "i"), 256)
    keys = seeds.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("token"))
    every = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    words = chosen.select("doc_id", F.filter(every, lambda w: w.rlike("^[A-Za-z/_=-]{2,}$")).alias("words"))
    ordinary = words.select(F.explode("words").alias("token")).unionByName(made_identifiers(words))
    return ordinary.withColumn("random", F.lit(False)).unionByName(keys.withColumn("random", F.lit(True)))


def train_markov_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every pair of neighbouring characters.

    The list holds one value per ordered pair of ALPHABET, row by row; its size is fixed.
    Rare pairs fall back on how common the second character is, so every ratio is finite, and
    empty samples give ratios of 0.
    """
    k = len(ALPHABET)
    pairs = (
        samples.select(
            "random",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length("token") - 1, F.lit(1))),
                    lambda i: F.substring(F.col("token"), i, F.lit(2)),
                )
            ).alias("pair"),
        )
        .select(
            "random",
            F.instr(F.lit(ALPHABET), F.substring("pair", 1, 1)).alias("a"),
            F.instr(F.lit(ALPHABET), F.substring("pair", 2, 1)).alias("b"),
        )
        .where((F.col("a") > 0) & (F.col("b") > 0))
        .groupBy("a", "b")
        .agg(
            F.count_if("random").alias("n_random"),
            F.count_if(~F.col("random")).alias("n_ordinary"),
        )
    )
    every = samples.sparkSession.range(k * k).select(
        F.col("id"), (F.col("id") / k).cast("int").alias("i"), (F.col("id") % k).alias("j")
    )
    filled = every.join(pairs, (F.col("i") + 1 == F.col("a")) & (F.col("j") + 1 == F.col("b")), "left")
    after, of_char = Window.partitionBy("i"), Window.partitionBy("j")

    def chance(count: str) -> Column:
        n = F.coalesce(count, F.lit(0))
        common = (F.sum(n).over(of_char) + 1) / (F.sum(n).over(Window.partitionBy()) + k)
        return (n + BACKOFF * common) / (F.sum(n).over(after) + BACKOFF)

    ratio = F.log(chance("n_random")) - F.log(chance("n_ordinary"))
    cells = filled.select("i", "j", ratio.alias("ratio"))
    rows = cells.groupBy("i").agg(F.collect_list(F.struct("j", "ratio")).alias("cells"))
    ratio = F.transform(F.array_sort("cells"), lambda c: c["ratio"])
    table = rows.select("i", ratio.alias("ratios")).orderBy("i").collect()
    return [value for row in table for value in row["ratios"]]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much better the random model explains `token`, in nats."""
    k = len(ALPHABET)
    # One text literal is parsed once per query; thousands of literals would swell the plan.
    table = F.from_json(F.lit("[" + ",".join(f"{r:.6f}" for r in ratios) + "]"), "array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(acc: Column, code: Column) -> Column:
        gain = F.when(acc["last"] >= 0, F.get(table, acc["last"] * k + code)).otherwise(F.lit(0.0))
        return F.struct(code.alias("last"), (acc["sum"] + gain).alias("sum"))

    return F.aggregate(F.filter(codes, lambda c: c >= 0), start, step, lambda acc: acc["sum"])


def with_spans(texts: DataFrame, ratios: list[float], min_ratio: float) -> DataFrame:
    """Add `base` and `spans` to a table whose column `text` has no nulls."""
    text = F.col("text")

    def placed(found: Column, kind: int) -> Column:
        return F.transform(
            found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
        )

    def value_size(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGN, 2))

    assign = F.filter(regex_spans(text, ASSIGN), lambda s: value_size(s["match"]) >= MIN_VALUE)
    base = F.array_sort(
        F.concat(
            placed(assign, 0),
            placed(regex_spans(text, ACCESS), 1),
            placed(regex_spans(text, HEX), 2),
        )
    )

    def random_spans(known: Column) -> Column:
        free = F.filter(
            regex_spans(text, TOKEN),
            lambda s: (log_ratio(s["match"], ratios) >= min_ratio)
            & ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        )
        return placed(free, 3)

    every = bind(F.col("base"), lambda known: F.array_sort(F.concat(known, random_spans(known))))
    return texts.withColumn("base", base).withColumn("spans", every)


def find_secrets(docs: DataFrame, ratios: list[float], min_ratio: float = 12.0) -> DataFrame:
    """Secrets in every text, as `base` (fixed formats) and `spans` (all).

    Both are arrays of struct(start, kind, end), kind being the place in KINDS, sorted; positions
    count code points and `end` is exclusive. A token becomes a `random` span when its log ratio
    reaches `min_ratio` and it overlaps no base span. Returns one row per input row: doc_id,
    base, spans. A null or empty text has no spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_spans(texts, ratios, min_ratio).select("doc_id", "base", "spans")


def redact_secrets(
    docs: DataFrame, ratios: list[float], min_ratio: float = 12.0, mask: str = "[secret]"
) -> DataFrame:
    """The documents, all columns kept, with every secret in `text` replaced by `mask`.

    Overlapping spans are replaced once. Texts without a secret, also null ones, stay as they are.
    """
    texts = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("kept"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), acc["at"] + 1, span["start"] - acc["at"])
        more = F.when(span["start"] >= acc["at"], F.array(gap, F.lit(mask))).otherwise(
            F.expr("cast(array() as array<string>)")
        )
        return F.struct(
            F.greatest(acc["at"], span["end"]).alias("at"), F.concat(acc["kept"], more).alias("kept")
        )

    def finish(acc: Column) -> Column:
        rest = F.substring(F.col("text"), acc["at"] + 1, F.length("text"))
        return F.concat(F.array_join(acc["kept"], ""), rest)

    clean = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(
        F.aggregate("spans", start, step, finish)
    )
    redacted = with_spans(texts, ratios, min_ratio).select(F.col("row").withField("text", clean).alias("row"))
    return redacted.select("row.*")
