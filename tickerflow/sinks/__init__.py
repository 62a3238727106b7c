"""Writers: keyed appends, snapshot replacement, per-stock exports and CSV reports.

Plain Parquet has no transactions, so these assume one writer per target.
None of them overwrites a path that the plan being written also reads.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.operators.dedup import assert_unique, keep_one


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def append_new(
    batch: DataFrame,
    target: str,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
) -> int:
    """Append the batch rows whose key the target lacks; the stored row always wins.

    Within the batch one row per key survives, chosen by `order` (smallest
    first); without `order` the batch must already be unique on `keys`.
    Running the same batch again appends nothing. Returns the number of rows
    appended.
    """
    spark = batch.sparkSession
    fresh = keep_one(batch, keys, order).select(*batch.columns) if order else batch
    stored = read_if_exists(spark, target, batch.schema)
    if stored is not None:
        # A null key equals a stored null key; otherwise every rerun would append it again.
        held = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
        fresh = fresh.join(held, same, "left_anti")
    # The stored file list is fixed when `stored` is created, so a retried write
    # task compares against the same stored keys.
    written = Observation()
    fresh.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    return written.get["rows"]


def replace_table(df: DataFrame, target: str, keys: Sequence[str] | None = None) -> None:
    """Replace a snapshot table as a whole; with `keys`, fail before writing if they repeat."""
    if keys:
        assert_unique(df, keys, target)
    df.write.mode("overwrite").parquet(target)


def write_by_stock(df: DataFrame, target: str, columns: Sequence[str]) -> None:
    """One CSV folder per stock (`stock=<ticker>`), with a header.

    Dynamic partition overwrite replaces only the folders of stocks present
    in `df`. Rows are clustered by stock first so each stock gets one file.
    """
    (
        df.select("stock", *columns)
        .repartition("stock")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("stock")
        .csv(target)
    )


def read_by_stock(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a `write_by_stock` folder back; the stock comes from the folder name."""
    return spark.read.option("header", True).schema(schema).csv(target)


def export_csv(df: DataFrame, target: str, sort: Sequence[Column] = (), compression: str = "gzip") -> None:
    """One CSV file with a header, optionally compressed, for a bounded report."""
    out = df.orderBy(*sort) if sort else df
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("compression", compression)
        .csv(target)
    )


# Whole words expanded in report column names.
DISPLAY_WORDS = {"ma": "moving average", "adj": "adjusted"}


def display_name(column: str, expanded: dict[str, str] = DISPLAY_WORDS) -> str:
    """`adj_close` -> `adjusted close`, `ma_30` -> `moving average 30`: words split on `_`, lower case."""
    words = [w for w in re.split(r"[_\s]+", column.lower()) if w]
    return " ".join(expanded.get(w, w) for w in words)


def display_columns(df: DataFrame) -> DataFrame:
    """Readable report column names, shortest first (ties keep their order).

    Moving averages count with their full name, adjusted prices with their short one.
    """
    averages = {"ma": DISPLAY_WORDS["ma"]}
    order = sorted(df.columns, key=lambda c: len(display_name(c, averages)))
    return df.select(*[df[c].alias(display_name(c)) for c in order])
