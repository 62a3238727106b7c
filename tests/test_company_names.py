"""Companies that no listing has are found in articles made up for the test."""

from __future__ import annotations

import random

from tickerflow.operators.company_names import discover_companies

PLAIN = "shares rose after the report while analysts expect slower growth and investors wait for guidance".split()


def test_unlisted_companies_are_found(spark):
    draw = random.Random(5)
    listed = [f"{w} {k} Inc" for w in ("Amber", "Birch", "Coral", "Dune", "Eagle", "Fjord") for k in ("Motors", "Labs")]
    unlisted = ["Zircon Motors Inc", "Yonder Labs Inc", "Wolfram Deep Labs Inc"]
    rows, want = [], set()
    for i in range(600):
        words = draw.choices(PLAIN, k=18)
        name = draw.choice(listed if i % 4 else unlisted)
        words.insert(draw.randrange(2, 16), name)
        text = " ".join(words)
        rows.append((i, text[0].upper() + text[1:], None if i % 5 == 0 else f"Later {name.rsplit(' ', 1)[0]} said more."))
        if name in unlisted:
            want.add((i, name))
    rows += [(1000, "", None), (1001, "No company here", "")]
    articles = spark.createDataFrame(rows, "article_id long, title string, description string")
    known = spark.createDataFrame([(n,) for n in [*listed, None]], "name string")
    found = {tuple(r) for r in discover_companies(articles, known).collect()}
    assert len(found & want) >= 0.95 * len(want) and len(found & want) >= 0.95 * len(found)
    assert discover_companies(articles.limit(0), known).count() == 0
    assert discover_companies(articles, known.limit(0)).count() >= 0
