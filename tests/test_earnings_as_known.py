"""Quarters as they were known on each day, against a search over all fetches."""

from __future__ import annotations

import datetime as dt
import random

from tickerflow.operators.earnings import join_known_quarter

BARS = "stock string, date date, close double"
REPORTS = (
    "stock string, fiscal_date_ending string, reported_date string, reported_eps string, estimated_eps string, "
    "surprise string, fetched_at timestamp"
)


def known_that_day(reports, stock, day):
    """The latest complete quarter among the newest versions fetched before the day."""
    midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    newest = {}
    for s, fiscal, reported, eps, estimate, _, fetched in reports:
        if s == stock and fetched < midnight:
            version = (fetched, reported, float(eps) if eps else None, float(estimate) if estimate else None)
            if fiscal not in newest or fetched > newest[fiscal][0]:
                newest[fiscal] = version
    sound = [(r, f, e, m, at) for f, (at, r, e, m) in newest.items() if r and e is not None and m is not None and r < day.isoformat()]
    return max(sound, default=None)


def test_every_day_sees_only_earlier_fetches(spark):
    draw = random.Random(3)
    start = dt.date(2022, 1, 3)
    reports = []
    for stock in ("AAA", "BBB"):
        for moment in sorted(draw.sample(range(24 * 300), 90)):
            quarter = draw.randrange(5)
            reported = start + dt.timedelta(days=50 * quarter + draw.randrange(30))
            fetched = dt.datetime(2022, 1, 3, tzinfo=dt.timezone.utc) + dt.timedelta(hours=moment)
            eps = draw.choice(["", "1.5", "2.25", "-1"])
            reports.append((stock, f"202{quarter}-12-31", draw.choice([None, reported.isoformat()]) if draw.random() < 0.2 else reported.isoformat(), eps, "1", "0", fetched))
    days = [start + dt.timedelta(days=i) for i in range(320)]
    bars = [(s, d, 1.0) for s in ("AAA", "BBB", "NONE") for d in days]
    found = join_known_quarter(spark.createDataFrame(bars, BARS), spark.createDataFrame(reports, REPORTS)).collect()
    got = {(r["stock"], r["date"]): (r["earnings_reported_date"].isoformat(), r["earnings_fiscal_date_ending"].isoformat(), r["earnings_reported_eps"]) for r in found}
    want = {(s, d): k[:3] for s, d, _ in bars if (k := known_that_day(reports, s, d))}
    assert got == want

    # Landing another fetch changes no row up to the day of the fetch.
    late = ("AAA", "2020-12-31", "2022-09-01", "9", "9", "0", dt.datetime(2022, 9, 10, 8, tzinfo=dt.timezone.utc))
    again = join_known_quarter(spark.createDataFrame(bars, BARS), spark.createDataFrame([*reports, late], REPORTS)).collect()
    cut = dt.date(2022, 9, 10)
    assert sorted(r for r in found if r["date"] <= cut) == sorted(r for r in again if r["date"] <= cut)
