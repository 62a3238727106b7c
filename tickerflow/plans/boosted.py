"""Next-close forecasts by one boosted-tree model over all stocks, stored with its accuracy.

The model learns the close relative to the last known one, from the values of the bar before. It
needs nothing of the day it forecasts, so the newest bar is enough for the next close.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.operators import features as feats
from tickerflow.operators import models as ops
from tickerflow.operators.frames import by_stock, carry_forward, materialize
from tickerflow.plans.models import MISSING, eligible, feature_rows, gbt, tune_price_model
from tickerflow.session import new_store_path
from tickerflow.sinks import read_if_exists

# Amounts per share, read relative to the last close.
PER_SHARE = ["adj_close", "ma_30", "ma_200", "high_52w", "low_52w", "earnings_reported_eps"]

FORECAST = (
    "stock string, n_test long, rmse double, nrmse double, r2 double, feature_date date, last_close double, "
    "prediction double"
)


def bar_inputs(bar: str, level: Column) -> Column:
    """The values of one bar (`prev` or `cur`) as a feature vector."""
    values = [F.col(f"{bar}_{c}") / level for c in PER_SHARE]
    values.append(F.log1p(F.greatest(F.col(f"{bar}_volume").cast("double"), F.lit(0.0))))
    values += [F.col(f"{bar}_{c}") for c in feats.SENTIMENT_COLUMNS]
    return array_to_vector(F.array(*[F.coalesce(F.nanvl(v, F.lit(None)), F.lit(MISSING)) for v in values]))


def next_close_rows(rows: DataFrame, months: int = 2) -> DataFrame:
    """Feature rows with split, inputs and label, and the same inputs one bar on.

    `level` is the last positive close before the row, `level_now` that up to and including it.
    The first row of a stock falls back on its adjusted close or open.
    """
    w = by_stock()
    close, adjusted, opened = (F.when(F.col(c) > 0, F.col(c)) for c in ("target", "prev_adj_close", "open"))
    before = F.last(close, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    levels = feats.with_split(rows, months).withColumns({
        "level": F.coalesce(before, adjusted, opened),
        "level_now": F.coalesce(carry_forward(close, w), adjusted, opened),
    })
    return levels.select(
        "stock", "date", "split", "target", "level", "level_now",
        (F.col("target") / F.col("level")).alias("label"),
        bar_inputs("prev", F.col("level")).alias("features"),
        bar_inputs("cur", F.col("level_now")).alias("features_now"),
    )


def holdout_forecasts(model: GBTRegressionModel, rows: DataFrame) -> DataFrame:
    """The held-out rows with their forecast close."""
    scored = model.transform(rows.where("split = 'test'"))
    return scored.select("stock", "target", (F.col("prediction") * F.col("level")).alias("forecast"))


def holdout_rmse(model: GBTRegressionModel, rows: DataFrame) -> float | None:
    """RMSE of the model on the held-out rows, or None without any."""
    error = F.col("target") - F.col("forecast")
    return holdout_forecasts(model, rows).agg(F.sqrt(F.avg(error * error)).alias("rmse")).first()["rmse"]


def stored_model(spark: SparkSession, store: str) -> tuple[GBTRegressionModel, float] | None:
    """The model in force at `store` and its RMSE when it was trained, or None when nothing was stored."""
    kept = read_if_exists(spark, f"{store}/accuracy")
    newest = None if kept is None else kept.orderBy(F.desc("trained_at"), "rmse").first()
    return None if newest is None else (GBTRegressionModel.load(f"{store}/{newest['model']}"), newest["rmse"])


def settings_of(model: GBTRegressionModel) -> dict:
    """The settings that a model was trained with, as `gbt` takes them."""
    return {
        "learning_rate": model.getStepSize(),
        "max_depth": model.getMaxDepth(),
        "row_sampling": model.getSubsamplingRate(),
        "feature_sampling": float(model.getFeatureSubsetStrategy()),
    }


def offer_model(model: GBTRegressionModel, rows: DataFrame, store: str) -> None:
    """Store the model with training time and RMSE, unless the stored one does as well on the same rows."""
    spark = rows.sparkSession
    rmse = holdout_rmse(model, rows)
    held = stored_model(spark, store)
    if held is not None:
        rival = holdout_rmse(held[0], rows)
        if rmse is None or (rival is not None and rival <= rmse):
            return
    name = f"model-{uuid.uuid4().hex}"
    model.write().save(f"{store}/{name}")
    entry = spark.range(1).select(
        F.lit(name).alias("model"), F.current_timestamp().alias("trained_at"), F.lit(rmse).cast("double").alias("rmse")
    )
    entry.write.mode("append").parquet(f"{store}/accuracy")


def boosted_close_forecast(spark: SparkSession, root: str, store: str | None = None, train: bool = True,
                           settings: dict | None = None, trees: int = 20, retune: bool = False) -> DataFrame:
    """Holdout accuracy and next close per stock, by the boosted-tree model kept at `store`.

    A new model is trained with `settings`, or with the best ones that `tune_price_model` finds,
    and replaces the stored one only if its RMSE on the same days is lower. That search runs for the
    first model; later ones take over the stored model's settings, unless `retune` asks for a new
    search. With `train=False` the stored model forecasts at once. Stocks without training or held-out rows are left out, so tables too short
    to train on give no rows.
    """
    store = store or new_store_path(spark, "boosted_close")
    features = feature_rows(spark, root)
    if train:
        features = materialize(features)
    rows = materialize(next_close_rows(features))
    known = rows.where("split = 'train' and label is not null")
    if train and not known.isEmpty():
        held = None if settings or retune else stored_model(spark, store)
        if held is not None:
            settings = settings_of(held[0])
        settings = settings or tune_price_model(spark, root, rows=features).where("best").first().asDict()
        offer_model(gbt(settings, trees).fit(known), rows, store)
    held = stored_model(spark, store)
    if held is None:
        if train:
            return spark.createDataFrame([], FORECAST)
        raise ValueError(f"no model is stored at {store}")
    model = held[0]

    accuracy = ops.holdout_metrics(holdout_forecasts(model, rows), ["stock"], "target", "forecast")
    newest = rows.groupBy("stock").agg(
        F.max("date").alias("feature_date"),
        F.max_by(F.struct("target", "level_now", F.col("features_now").alias("features")), "date").alias("bar"),
    )
    ahead = model.transform(newest.select("stock", "feature_date", "bar.*")).select(
        "stock", "feature_date", F.col("target").alias("last_close"),
        (F.col("prediction") * F.col("level_now")).alias("prediction"),
    )
    both = eligible(rows, ["stock"], 1, 1).select("stock")
    return both.join(accuracy, "stock").join(ahead, "stock")
