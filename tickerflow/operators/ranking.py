"""Top-n reports, globally and per group, with a total order (ties resolved)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.frames import materialize


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows by `order`, numbered 1..n.

    `orderBy().limit()` plans as TakeOrderedAndProject: each task keeps its own
    n best rows, so only n rows per task reach the final merge. Numbering then
    runs over at most n rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first n rows by `order` within each group, numbered 1..n.

    A `row_number() <= n` filter plans as WindowGroupLimit, applied before and
    after the shuffle, so a hot group ships at most n rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def number_all(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Number every row 1..N by `order`, which must be a total order, without one-task windows.

    A global sort range-partitions the rows; each row's number is its offset
    inside its sorted partition plus the sizes of all earlier partitions. The
    sorted rows are checkpointed once to the shared checkpoint folder so the
    per-partition counts and the rows come from the same sort. Only one row
    per partition reaches the broadcast side, so it is bounded by the
    partition count, not the data.
    """
    sorted_rows = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        col, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_id", "_first", "_offset")
