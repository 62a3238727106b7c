"""Running a micro-batch job until the landing folder is drained, and exactly-once batch output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerflow.sinks import read_if_exists

BATCH = "batch_id"


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                  schema: StructType | None = None) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest file first.

    Without `files_per_batch` a micro-batch takes every file landed since the
    previous one, so files landed together are processed together. Without
    `schema`, the schema is taken from the files already landed.
    """
    schema = schema or spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str) -> None:
    """Process everything landed so far in micro-batches, then stop; progress lives in `checkpoint`."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"{name} stopped: {err}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into partition batch_id, replacing that partition only.

    The partition's own folder is the target. A write to the whole table would make Spark drop
    every cached result that reads earlier batches, and work it out again.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")


def stored_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything `write_batch` stored under `path`, with its batch_id; empty before the first rows."""
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    stored = read_if_exists(spark, path, full)
    return stored if stored is not None else spark.createDataFrame([], full)


def written_before(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows written by earlier micro-batches (a retried batch never sees its own earlier output)."""
    return stored_batches(spark, path, schema).where(F.col(BATCH) < int(batch_id))


def latest_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    cols = [c for c in df.columns if c not in keys and c != BATCH]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
