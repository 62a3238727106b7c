"""Per-stock CSV folders, readable report names and complete-row filtering, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from tickerflow.operators.frames import complete_rows
from tickerflow.plans.ingest import nightly_refresh
from tickerflow.sinks import display_columns
from tickerflow.sources.files import read_price_files, read_stock_csvs

SCHEMA = StructType([StructField("date", DateType()), StructField("close", DoubleType())])


def test_stock_from_file_name(spark, tmp_path):
    folder = tmp_path / "prices"
    folder.mkdir()
    (folder / "aapl_daily.csv").write_text("date,close\n2023-06-29,1.5\n2023-06-30,2.0\n")
    (folder / "BRK.B_daily.csv").write_text("date,close\n2023-06-30,3.25\n")
    (folder / "_all_daily.csv").write_text("date,close\n2023-06-30,9.0\n")
    got = sorted(tuple(r) for r in read_stock_csvs(spark, str(folder), SCHEMA, suffix="_daily").collect())
    assert got == [
        ("AAPL", dt.date(2023, 6, 29), 1.5),
        ("AAPL", dt.date(2023, 6, 30), 2.0),
        ("BRK.B", dt.date(2023, 6, 30), 3.25),
    ]
    plain = read_stock_csvs(spark, str(folder), SCHEMA).select("stock").distinct().collect()
    assert sorted(r[0] for r in plain) == ["AAPL_DAILY", "BRK.B_DAILY"]


def test_display_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0, 5.0)], "volume int, adj_close double, ma_200 double, "
                               "close double, adjusted_eps double")
    names = display_columns(df).columns
    assert names == ["close", "volume", "adjusted close", "adjusted eps", "moving average 200"]


def test_complete_rows(spark):
    df = spark.createDataFrame(
        [("A", 1.0, 1), ("B", float("nan"), 1), ("C", float("inf"), 1), ("D", None, 1), ("E", 2.0, None)],
        "stock string, x double, n int",
    )
    assert [r[0] for r in complete_rows(df, ["x"]).orderBy("stock").collect()] == ["A", "E"]
    assert [r[0] for r in complete_rows(df, ["x", "n"]).collect()] == ["A"]


def test_price_files_of_several_layouts(spark, tmp_path):
    folder = tmp_path / "prices"
    folder.mkdir()
    (folder / "ABC.B_daily_prices.csv").write_text(
        "date,open,adjusted_close,volume,dividend_amount\n2023-06-29,1.5,1.4,1200.0,0.10\n2023-06-29,1.5,1.4,1200.0,0.10\n"
    )
    (folder / "ABC.B.csv").write_bytes(b"Date,Adj Close,Open\r\n2023-06-30,null,2\r\nbad,nan,\r\n")
    (folder / "old.csv").write_text("split,stock,date,close\n2.0,XYZ,2023-06-30,7\n")
    (folder / "NEW.csv").write_text("date,close\n")
    columns = ["file_name", "stock", "date", "open", "close", "adj_close", "volume", "dividend", "split"]
    got = [tuple(r) for r in read_price_files(spark, str(folder)).select(*columns).collect()]
    first = ("ABC.B_daily_prices.csv", "ABC.B", dt.date(2023, 6, 29), 1.5, None, 1.4, 1200, 0.1, None)
    assert sorted(got, key=str) == sorted(
        [
            first,
            first,
            ("ABC.B.csv", "ABC.B", dt.date(2023, 6, 30), 2.0, None, None, None, None, None),
            ("ABC.B.csv", "ABC.B", None, None, None, None, None, None, None),
            ("old.csv", "old", dt.date(2023, 6, 30), None, 7.0, None, None, None, 2.0),
        ],
        key=str,
    )


def test_second_nightly_refresh_adds_nothing(spark, sf0001, tmp_path):
    def rows():
        return {r["stock"]: r for r in nightly_refresh(spark, sf0001, str(tmp_path / "store")).collect()}

    first, second = rows(), rows()
    assert sum(r["added_mentions"] for r in first.values()) > 0
    assert all(r["added_mentions"] == r["added_bars"] == 0 for r in second.values())
    same = ["rank", "mentions", "last_date", "zscore"]
    assert {s: [r[c] for c in same] for s, r in first.items()} == {s: [r[c] for c in same] for s, r in second.items()}
