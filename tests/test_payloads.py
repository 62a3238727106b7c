"""Payload triage on made-up bodies: every status, and the stocks left with no usable payload.

The payload bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

SERIES = "Time Series (Daily)"


def ok_body(symbol):
    day = {"1. open": "1.5", "2. high": "2", "3. low": "1", "4. close": "1.75", "5. adjusted close": "1.75",
           "6. volume": "100", "7. dividend amount": "0", "8. split coefficient": "1"}
    return json.dumps({"Meta Data": {"2. Symbol": symbol}, SERIES: {"2023-06-30": day}})


BODIES = [
    (1, "AAA", ok_body("AAA")),
    (2, "AAA", '{"Note": "call frequency exceeded"}'),
    (3, "BBB", '{"Note": "call frequency exceeded"}'),
    (4, "BBB", '{"Error Message": "Invalid API call"}'),
    (5, "BBB", "{not json"),
    (6, "CCC", json.dumps({"Meta Data": {"2. Symbol": "CCC"}, SERIES: {}})),
    (7, "CCC", json.dumps({"Meta Data": {"2. Symbol": "CCC"}})),
    (8, "DDD", "[1, 2]"),
]


def payloads(spark):
    at = dt.datetime(2023, 7, 1, 12, 0)
    rows = [(pid, stock, at, body) for pid, stock, body in BODIES]
    return spark.createDataFrame(rows, "payload_id long, stock_requested string, fetched_at timestamp, body string")


def test_one_stock_equals_all_stocks_filtered(spark, sf001):
    from pyspark.sql import functions as F

    from tickerflow.plans.ingest import feed_mentions, stock_feed_mentions
    from tickerflow.sources.tables import read_table

    items = read_table(spark, sf001, "feed_items")
    everything = feed_mentions(items)
    for stock in ("QMX", " qmx", "AAD"):
        one = stock_feed_mentions(items, stock)
        want = everything.where(F.col("stock") == stock.strip().upper())
        order = ["stock", "time_published"]
        got_rows = [tuple(r) for r in one.orderBy(*order).collect()]
        assert got_rows == [tuple(r) for r in want.orderBy(*order).collect()]
    assert stock_feed_mentions(items, "QMX").count() > 0
