"""Forecasts of the older key-value store: typed rows, the actual closes beside them, and their profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import as_double, clean_ticker, parse_iso_date
from tickerflow.operators.dedup import keep_one
from tickerflow.operators.frames import by_stock, carry_forward

FORECAST_ITEM = "Stock struct<S string>, Date struct<S string>, Close struct<N string>"


def forecast_items(exports: DataFrame) -> DataFrame:
    """Every exported forecast with its typed fields and, for an unusable one, the reason."""
    item = F.from_json("item", FORECAST_ITEM)
    rows = exports.where(F.col("store") == "StockPredictions").select(
        "item_id",
        "item",
        clean_ticker(item["Stock"]["S"]).alias("stock"),
        parse_iso_date(item["Date"]["S"]).alias("date"),
        as_double(item["Close"]["N"]).alias("prediction"),
    )
    reason = (
        F.when(F.col("stock").isNull(), "no stock")
        .when(F.col("date").isNull(), "no valid date")
        .when(F.col("prediction").isNull(), "no finite close")
    )
    return rows.withColumn("reason", reason)


def latest_forecasts(items: DataFrame) -> DataFrame:
    """One usable forecast per (stock, date): the item put last."""
    usable = items.where(F.col("reason").isNull()).select("stock", "date", "prediction", "item_id")
    return keep_one(usable, ["stock", "date"], [F.col("item_id")], largest=True).drop("item_id")


def with_actual_bar(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Each forecast with `actual`, the stock's first bar on or after its date, and the bar before that.

    Forecasts and bars are stacked into one series per stock and read from the newest day back, so
    the bar seen last is the wanted one. One sort per stock and no inequality join.
    """
    w = by_stock()
    bar = F.struct(
        "date", "close", "adj_close",
        F.lag("close").over(w).alias("prev_close"), F.lag("adj_close").over(w).alias("prev_adj_close"),
    )
    priced = bars.select("stock", "date", F.lit(None).cast("double").alias("prediction"), bar.alias("bar"))
    asked = forecasts.select("stock", "date", "prediction", F.lit(None).cast(priced.schema["bar"].dataType).alias("bar"))
    newest_first = by_stock([F.col("date").desc(), F.col("bar").isNull()])
    stacked = priced.unionByName(asked).withColumn("actual", carry_forward("bar", newest_first))
    return stacked.where(F.col("bar").isNull()).select("stock", "date", "prediction", "actual")


def forecast_errors(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Each forecast beside the close of the first bar on or after its date."""
    return with_actual_bar(forecasts, bars).select(
        "stock", "date", "prediction",
        F.col("actual.date").alias("actual_date"),
        F.col("actual.close").alias("actual_close"),
        (F.col("prediction") - F.col("actual.close")).alias("error"),
    )


def forecast_profit(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """What buying before every forecast rise would have earned per stock, against holding it.

    A trade buys at the close before the actual bar and sells at the actual close, without costs.
    Gains come from adjusted closes, so splits don't matter. Of several forecasts of one bar, the
    one with the latest date counts.
    """
    a = F.col("actual")
    usable = with_actual_bar(forecasts, bars).where(
        a["close"].isNotNull() & a["prev_close"].isNotNull() & (a["adj_close"] > 0) & (a["prev_adj_close"] > 0)
    )
    per_bar = usable.select(
        "stock", "date", a["date"].alias("actual_date"),
        (F.col("prediction") > a["prev_close"]).alias("trade"),
        (a["adj_close"] / a["prev_adj_close"]).alias("growth"),
    )
    counted = keep_one(per_bar, ["stock", "actual_date"], [F.col("date")], largest=True)
    won = F.when(F.col("trade"), (F.col("growth") > 1).cast("double"))
    return counted.groupBy("stock").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if("trade").alias("trades"),
        F.avg(won).alias("win_rate"),
        (F.product(F.when(F.col("trade"), F.col("growth")).otherwise(1.0)) - 1).alias("profit"),
        (F.product("growth") - 1).alias("hold_profit"),
    )
