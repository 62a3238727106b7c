"""Streaming news: storing feed mentions once, and keeping tone and mention counts current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.dedup import keep_one
from tickerflow.operators.news import clean_mention_rows
from tickerflow.plans.ingest import MENTION_KEYS, feed_mentions
from tickerflow.sources.payloads import MENTION_ROW_COLUMNS
from tickerflow.streaming.runner import (
    BATCH,
    landed_stream,
    run_until_drained,
    stored_batches,
    write_batch,
    written_before,
)


def unseen(rows: DataFrame, stored: DataFrame, time_col: str = "time_published") -> DataFrame:
    """Rows whose key earlier micro-batches have not stored.

    Stored keys are read only within the batch's own time range, which the
    Parquet scan turns into row-group skipping.
    """
    bounds = rows.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    keys = stored.where(F.col(time_col).between(bounds["lo"], bounds["hi"])).select(*MENTION_KEYS)
    return rows.join(keys, MENTION_KEYS, "left_anti")


def stream_mentions(spark: SparkSession, landing: str, target: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Store every feed mention key once, however many polls repeat it.

    Items are flattened per micro-batch; within a batch the earliest poll wins
    (then item id, then array position), and across batches the key stored
    first wins, so polls processed in order give the batch job's result.
    """

    stream = landed_stream(spark, landing, files_per_batch)
    schema = feed_mentions(spark.read.schema(stream.schema).parquet(landing)).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = feed_mentions(batch)
        fresh = unseen(rows, written_before(spark, target, batch_id, schema))
        write_batch(fresh, target, batch_id)

    run_until_drained(stream, handle, checkpoint, "stream_mentions")
    return stored_batches(spark, target, schema).select(*MENTION_ROW_COLUMNS)


def window_counts(rows: DataFrame) -> DataFrame:
    """Per stock: one-day windows and 7-day windows sliding by a day, with row count and tone sums."""
    out = []
    for kind, win in (("daily", F.window("time_published", "1 day")),
                      ("sliding", F.window("time_published", "7 days", "1 day"))):
        out.append(
            rows.groupBy("stock", win.alias("w")).agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("sentiment").alias("s_sum"),
                F.count("sentiment").alias("s_n"),
            ).select(
                F.lit(kind).alias("kind"), "stock", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "n", "s_sum", "s_n",
            )
        )
    return out[0].unionByName(out[1])


def stream_trending(spark: SparkSession, landing: str, store: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Daily tone and trailing 7-day counts per stock, kept current as mention rows land.

    Each micro-batch keeps the lowest ingest_seq per key, drops keys stored by
    earlier batches, stores the new keys and adds their window counts. The
    result sums the per-batch counts, so a late row lands in its own window.
    """
    keys_path, counts_path = f"{store}/mentions", f"{store}/window_counts"
    stream = landed_stream(spark, landing, files_per_batch)
    sample = clean_mention_rows(spark.read.schema(stream.schema).parquet(landing))
    key_schema = sample.select(*MENTION_KEYS, "sentiment", "ingest_seq").schema
    count_schema = window_counts(sample).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_mention_rows(batch).select(*key_schema.fieldNames())
        rows = keep_one(cleaned, MENTION_KEYS, [F.col("ingest_seq")]).persist()
        fresh = unseen(rows, written_before(spark, keys_path, batch_id, key_schema)).persist()
        write_batch(fresh, keys_path, batch_id)
        write_batch(window_counts(fresh), counts_path, batch_id)
        for df in (fresh, rows):
            df.unpersist()

    run_until_drained(stream, handle, checkpoint, "stream_trending")
    return trending_windows(stored_batches(spark, counts_path, count_schema))


def trending_windows(counts: DataFrame) -> DataFrame:
    """Window counts of all micro-batches combined: rows and mean tone per stock and window."""
    return (
        counts.drop(BATCH)
        .groupBy("kind", "stock", "window_start", "window_end")
        .agg(F.sum("n").alias("n"), F.try_divide(F.sum("s_sum"), F.sum("s_n")).alias("mean_sentiment"))
        .select("kind", "stock", "window_start", "window_end", "n", "mean_sentiment")
    )
