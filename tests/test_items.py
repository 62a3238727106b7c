"""Importing all-text price items: name variants, lenient numbers and dates, repeated keys.

The item lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from tickerflow.plans.ingest import import_price_items

LINES = [
    {"Stock": "aaa", "Date": "2023-06-30 00:00:00", "open": "1.5", "high": "2.0", "low": "1.25", "close": "1.75",
     "adj_close": "1.75", "volume": "1200.0", "dividend": "0.0", "split": "1.0"},
    # The same key revised with a higher close wins; other spellings of three attributes.
    {"Stock": "AAA", "Date": "2023-06-30", "open": "1.5", "high": "2.5", "low": "1.25", "close": "2.25",
     "adjusted_close": "2.25", "volume": "1300", "dividend_amount": "0.0", "split_coefficient": "1.0"},
    {"stock": "BBB", "Date": "2023-06-29 00:00:00", "open": "nan", "high": "None", "low": "", "close": "3.0",
     "adj_close": "inf", "volume": "12x", "dividend": "0.0", "split": "1.0"},
    {"Stock": "CCC", "Date": "not a date", "close": "1.0"},
    {"Stock": "  ", "Date": "2023-06-28", "close": "1.0"},
]


def test_import(spark, tmp_path):
    path = tmp_path / "items"
    path.mkdir()
    text = "\n".join([json.dumps(x) for x in LINES] + ["[1, 2]", "{broken"])
    (path / "part-0.json").write_text(text + "\n")
    got = {(r["stock"], r["date"]): r.asDict() for r in import_price_items(spark, str(path)).collect()}
    assert set(got) == {("AAA", dt.date(2023, 6, 30)), ("BBB", dt.date(2023, 6, 29))}
    aaa = got[("AAA", dt.date(2023, 6, 30))]
    assert (aaa["close"], aaa["adj_close"], aaa["volume"], aaa["high"]) == (2.25, 2.25, 1300, 2.5)
    bbb = got[("BBB", dt.date(2023, 6, 29))]
    assert (bbb["open"], bbb["high"], bbb["low"], bbb["adj_close"], bbb["volume"]) == (None,) * 5
    assert bbb["close"] == 3.0
