"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = (
    "news_mentions", "feed_items", "daily_bars", "price_payloads", "earnings_reports",
    "earnings_calendar", "listings", "overview_payloads", "wire_articles", "sentiment_words",
    "item_exports",
)


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def spark_rows(df):
    """Collected rows with timestamps as UTC epoch microseconds (independent of local zones)."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple(
        (0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row
    )


def _same(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str) -> int:
    """Spark rows equal DuckDB rows as multisets; doubles compared to 1e-7."""
    lcols, left = spark_rows(spark_df)
    rcols, right = duckdb_rows(root, sql)
    assert lcols == rcols, (lcols, rcols)
    a = sorted([tuple(_norm(x) for x in r) for r in left], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in right], key=_key)
    assert len(a) == len(b), f"{len(a)} Spark rows vs {len(b)} DuckDB rows"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_same(p, q) for p, q in zip(x, y)), f"row {i}: spark {x} != duckdb {y}"
    return len(a)
