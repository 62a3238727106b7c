"""Phrases that belong together, compared with counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tickerflow.llm import collocations

SCHEMA = "doc_id long, text string, lang string, a string, word int"


def plain_collocations(rows, most):
    """Every phrase of up to four words, counted and scored one by one."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= 30}
        inner = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i : i + size]] = max(inner[p[i : i + size]], a)
        kept = []
        for p, a in phrases.items():
            cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if not 100 * inner[p] >= 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group", [1_000_000, 400])
def test_phrases_match_plain_counts(spark, monkeypatch, group):
    # Small groups make the most common words so common that suffixes are dealt by later words.
    monkeypatch.setattr(collocations, "GROUP", group)
    draw = random.Random(group)
    usual = ["The", "of", "and", "new", "york", "Été", "a\x00b", "\x01", "x-1"]
    rare = [f"rare{i}" for i in range(300)]
    rows = []
    for i in range(900):
        words = draw.choices(usual, [9, 8, 7, 3, 3, 2, 1, 1, 1], k=40) + draw.choices(rare, k=10)
        draw.shuffle(words)
        marks = draw.choices([" ", "\t ", ", ", ".", "\r\n", " ! "], [20, 2, 1, 1, 1, 1], k=50)
        text = "".join(w + m for w, m in zip(words, marks)) + "in the year of our lord"
        rows.append((i, text, draw.choice(["en", "en", "fr", None, "und", ""]), "x", 1))
    rows += [(None, t, "en", None, None) for t in (None, "", " ", "...", "of the " * 20_000)] + rows[:5]
    for most in (2000, 7):
        got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), most).collect()
        assert sorted(tuple(r) for r in got) == plain_collocations(rows, most)


def test_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
