"""Folders of per-stock files: one CSV per ticker, the ticker taken from the file name.

A single scan reads every file of the folder in parallel; the stock comes from
Spark's per-row file metadata, so no file is opened on the driver. Only the
extension (and an optional fixed suffix such as `_daily`) is stripped, so a
ticker with a dot, like `BRK.B`, survives. Files whose names start with `_`
or `.` are skipped by Spark's scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.functions import as_double, as_long, clean_ticker, parse_iso_date


def stock_from_file_name(suffix: str = ""):
    """The file name without its extension and without `suffix` right before it."""
    pattern = f"^(.*){re.escape(suffix)}\\.[^.]+$"
    return clean_ticker(F.nullif(F.regexp_extract(F.col("_metadata.file_name"), pattern, 1), F.lit("")))


def read_stock_csvs(spark: SparkSession, folder: str, schema: StructType, suffix: str = "") -> DataFrame:
    """Every CSV file below `folder` (with a header row) stacked, plus a `stock` column from its name."""
    rows = spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(folder)
    return rows.select(stock_from_file_name(suffix).alias("stock"), *schema.fieldNames())


# Header names, in lower case, that a price file may use for each column.
PRICE_FILE_NAMES = {
    "date": ["date"],
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close"],
    "adj_close": ["adj_close", "adjusted_close", "adj close"],
    "volume": ["volume"],
    "dividend": ["dividend", "dividend_amount"],
    "split": ["split", "split_coefficient"],
}


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data line of every price file below `folder`, whatever its column names and order.

    The stock is the file name without `.csv` and `_daily_prices`. Values go by header name; a
    missing column and an unreadable value give null, and the line stays. A file holds one stock's
    days, so each is read whole and split into lines inside its task.
    """
    name = F.col("_metadata.file_name")
    files = spark.read.text(folder, wholetext=True).select(
        name.alias("file_name"),
        F.regexp_replace(name, r"(_daily_prices)?\.csv$", "").alias("stock"),
        F.split("value", r"\r?\n").alias("lines"),
    )
    header = F.transform(F.split(F.lower(F.get("lines", F.lit(0))), ","), F.trim)
    lines = files.select(
        "file_name", "stock", header.alias("header"),
        F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"),
    ).where(F.trim("line") != "")
    rows = lines.withColumn("cells", F.split("line", ","))

    def cell(column: str):
        places = [F.array_position("header", alias).cast("int") - 1 for alias in PRICE_FILE_NAMES[column]]
        return F.trim(F.coalesce(*[F.get("cells", place) for place in places]))

    readers = {"date": parse_iso_date, "volume": as_long}
    return rows.select("file_name", "stock", *[readers.get(c, as_double)(cell(c)).alias(c) for c in PRICE_FILE_NAMES])
