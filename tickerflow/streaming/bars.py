"""Streaming prices: indicators for newly landed bars, warmed up from a per-stock tail of stored bars.

The widest indicator looks back 363 bars, so a new bar's indicators depend
only on the 363 clean bars before it. The stream keeps each stock's newest
726 clean bars as its state. A micro-batch reads and writes the state of the
stocks it brings bars for; now and then it also writes all of them together,
so that a later batch looks at a bounded number of changes. Neither grows
with the stored history.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.operators.prices import (
    BAR_COLUMNS,
    EXTREME_SPANS,
    INDICATOR_COLUMNS,
    MA_SPANS,
    clean_bars,
    finite_bars,
    with_indicators,
)
from tickerflow.operators.ranking import top_n_per_group
from tickerflow.streaming.runner import (
    BATCH,
    landed_stream,
    latest_version,
    run_until_drained,
    stored_batches,
    write_batch,
    written_before,
)

OUTPUT = ["stock", "date", "adj_close", *INDICATOR_COLUMNS]
# Bars before a row that its widest indicator reads.
WARMUP = max([*MA_SPANS, *[n for _, n in EXTREME_SPANS]]) - 1
# Bars kept per stock as state: twice the warm-up, so a bar that is somewhat
# late still finds its warm-up in the state.
TAIL = 2 * WARMUP
# Micro-batches after which the tails of all stocks are written together.
COPY_EVERY = 20


def last_bars(bars: DataFrame, n: int = TAIL) -> DataFrame:
    """Each stock's n newest bars (a per-group top-n, limited before the shuffle)."""
    return top_n_per_group(bars, ["stock"], [F.col("date").desc()], n).drop("rank")


def newest_batch(stored: DataFrame, batch_id: int) -> int | None:
    """The latest micro-batch before `batch_id` that wrote to a table of `write_batch`, by its folder names."""
    found = [int(n) for file in stored.inputFiles() for n in re.findall(rf"/{BATCH}=(\d+)/[^/]*$", file)]
    return max((n for n in found if n < batch_id), default=None)


def kept_tails(spark: SparkSession, path: str, batch_id: int, schema: StructType,
               streamed: DataFrame) -> tuple[DataFrame, int] | None:
    """Every stock's tail before a micro-batch, and how many batches ago all of them were written.

    That is the last complete copy, with the tails of stocks that changed since then in their place.
    A batch changes the tails of the stocks it brings bars for, so the `streamed` bars, far fewer
    than those of the tails, tell which batch wrote a stock's latest tail.
    """
    full = written_before(spark, f"{path}/all", batch_id, schema)
    written = newest_batch(full, batch_id)
    if written is None:
        return None
    latest = streamed.where(F.col(BATCH) > written).groupBy("stock").agg(F.max(BATCH).alias(BATCH))
    # At most COPY_EVERY numbers; the folders of tails that were all replaced since are not read.
    current = [r[0] for r in latest.select(BATCH).distinct().collect()]
    changed = written_before(spark, f"{path}/changed", batch_id, schema).where(F.col(BATCH).isin(current))
    same = full.where(F.col(BATCH) == written).join(latest.select("stock"), "stock", "left_anti")
    tails = same.unionByName(changed.join(latest, ["stock", BATCH], "left_semi")).drop(BATCH)
    return tails, int(batch_id) - written


def stream_indicators(spark: SparkSession, history: str, landing: str, store: str, checkpoint: str,
                      since: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Indicator rows for bars as they land, warmed up from each stock's stored bars.

    A micro-batch recomputes only the stocks it brings bars for, from the
    earliest new bar on: a bar that arrives late (older than the stock's
    newest) rewrites every later row of that stock. When a bar is older than
    what the tail holds, that stock is rebuilt from the stored history and all
    bars streamed so far. The output keeps every version; readers take the
    latest one per (stock, date). With `since`, rows dated before it are not
    emitted.
    """
    bars_path, out_path, tail_path = f"{store}/bars", f"{store}/indicators", f"{store}/tail"
    stored = spark.read.parquet(history).select(*BAR_COLUMNS)
    bar_schema = finite_bars(stored).schema
    clean_schema = clean_bars(stored).schema
    out_schema = with_indicators(clean_bars(stored)).select(*OUTPUT).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = finite_bars(batch.select(*BAR_COLUMNS)).persist()
        write_batch(fresh, bars_path, batch_id)
        starts = fresh.groupBy("stock").agg(F.min("date").alias("_from")).persist()

        streamed = written_before(spark, bars_path, batch_id, bar_schema)
        kept = kept_tails(spark, tail_path, batch_id, clean_schema, streamed)
        tails, age = kept or (last_bars(clean_bars(stored)), COPY_EVERY)
        tail = tails.join(starts.select("stock"), "stock", "left_semi")
        # A batch that writes the tails of all stocks reads them all again at its end.
        held = (tails if age >= COPY_EVERY else tail).persist()

        # Stocks whose earliest new bar has fewer than WARMUP held bars
        # before it while the tail is full (so older bars exist): only these
        # need the stored history.
        reach = tail.join(starts, "stock").groupBy("stock").agg(
            F.count(F.when(F.col("date") < F.col("_from"), F.lit(1))).alias("_before"),
            F.count(F.lit(1)).alias("_held"),
        )
        rebuild = reach.where((F.col("_before") < WARMUP) & (F.col("_held") >= TAIL)).select("stock")
        prior = tail
        if rebuild.limit(1).count():
            everything = stored.unionByName(streamed.select(*BAR_COLUMNS))
            prior = prior.join(rebuild, "stock", "left_anti").unionByName(
                finite_bars(everything.join(rebuild, "stock", "left_semi")).select(*clean_schema.fieldNames())
            )
        bars = clean_bars(prior.unionByName(fresh.select(*clean_schema.fieldNames()))).persist()

        rows = with_indicators(bars).join(starts, "stock").where(F.col("date") >= F.col("_from"))
        if since is not None:
            rows = rows.where(F.col("date") >= F.to_date(F.lit(since)))
        # Rows that lost their indicators are written without values, which withdraws older versions.
        touched = bars.join(starts, "stock").where(F.col("date") >= F.col("_from")).select("stock", "date")
        write_batch(touched.join(rows, ["stock", "date"], "left").select(*OUTPUT), out_path, batch_id)
        changed = last_bars(bars)
        if age >= COPY_EVERY:
            others = tails.join(starts.select("stock"), "stock", "left_anti")
            write_batch(others.unionByName(changed), f"{tail_path}/all", batch_id)
        else:
            write_batch(changed, f"{tail_path}/changed", batch_id)
        for df in (fresh, starts, held, bars):
            df.unpersist()

    run_until_drained(landed_stream(spark, landing, files_per_batch), handle, checkpoint, "stream_indicators")
    latest = latest_version(stored_batches(spark, out_path, out_schema), ["stock", "date"])
    return latest.where(F.col(INDICATOR_COLUMNS[0]).isNotNull()).select(*OUTPUT)
