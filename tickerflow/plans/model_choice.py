"""Which kind of model forecasts closes best, by its error and by the profit of trading on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.operators import features as feats
from tickerflow.operators import models as ops
from tickerflow.operators.frames import by_stock, materialize
from tickerflow.plans import common
from tickerflow.plans.models import MIN_TEST, MIN_TRAIN, assembled, eligible, feature_table, gbt

# How many earlier moves the time-series model reads.
LAGS = 5
# A day's move is mostly noise, which deep boosted trees would learn by heart.
SHALLOW = {"learning_rate": 0.1, "max_depth": 2, "row_sampling": 0.8, "feature_sampling": 0.8}


def earlier_closes(bars: DataFrame, lags: int = LAGS) -> DataFrame:
    """Per bar, the latest close before it and the `lags` moves that led there, newest first."""
    w = by_stock()
    last_close = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    moves = bars.select("stock", "date", "close", last_close.alias("last_close")).withColumn(
        "move", F.try_divide("close", "last_close") - 1
    )
    earlier = F.array(*[F.lag("move", i).over(w) for i in range(1, lags + 1)])
    return moves.select("stock", "date", "last_close", earlier.alias("moves"))


def fit_moves(train: DataFrame, inputs: str, k: int) -> DataFrame:
    """Per stock, a linear model of the close's relative move, as one struct named like its inputs."""
    move = F.try_divide("target", "last_close") - 1
    rows = train.select("stock", F.col(inputs).alias("x"), move.alias("y")).where("y is not null")
    fits = ops.fit_least_squares(rows, ["stock"], k).where("status = 'ok'")
    return fits.select("stock", F.struct("coef", "means", "intercept").alias(f"{inputs}_model"))


def moved_close(inputs: str) -> Column:
    """The last close after the forecast move; a stock without a model is expected to stand still."""
    model = f"{inputs}_model"
    move = ops.predict(inputs, f"{model}.coef", f"{model}.means", f"{model}.intercept")
    return F.col("last_close") * (1 + F.coalesce(move, F.lit(0.0)))


def trading_report(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Error of forecasts, and what buying at the open and selling at the close would have earned.

    A day is traded when its forecast close lies above a positive open. Without trades the profit
    is 0. Days without a forecast or a close don't count.
    """
    trade = (F.col("forecast") > F.col("open")) & (F.col("open") > 0)
    error = F.col("target") - F.col("forecast")
    return forecasts.where(error.isNotNull()).groupBy(*keys).agg(
        F.try_divide(F.sqrt(F.avg(error * error)), F.avg("target")).alias("nrmse"),
        F.count_if(trade).alias("trades"),
        (F.coalesce(F.product(F.when(trade, F.col("target") / F.col("open"))), F.lit(1.0)) - 1).alias("profit"),
    )


def comparison_rows(table: DataFrame, bars: DataFrame, months: int = 2) -> DataFrame:
    """Feature rows with split, tree inputs, the last close with its moves, and the news tone."""
    rows = feats.with_split(table, months).join(earlier_closes(bars), ["stock", "date"]).withColumns({
        "open_price": F.col("open"), "tone": ops.feature_vector(feats.SENTIMENT_FEATURES),
    })
    carried = ("split", "open_price", "last_close", "moves", "tone")
    return assembled(rows, *carried).select("stock", "date", "target", "level", "label", "features", *carried)


def forecast_held_out(rows: DataFrame, trees: int = 20) -> DataFrame:
    """Forecasts of every kind of model for the held-out rows: stock, date, open, target, model, forecast."""
    train = rows.where("split = 'train'")
    forest = RandomForestRegressor(numTrees=trees, maxDepth=8, seed=42, predictionCol="forest").fit(train)
    boosted = gbt(SHALLOW, trees).setPredictionCol("boosted").fit(train)
    in_news = train.where(F.col("tone")[0].isNotNull())
    test = (
        boosted.transform(forest.transform(rows.where("split = 'test'")))
        .join(fit_moves(train, "moves", LAGS), "stock", "left")
        .join(fit_moves(in_news, "tone", len(feats.SENTIMENT_FEATURES)), "stock", "left")
    )
    forecasts = {
        "previous": F.col("last_close"),
        "series": moved_close("moves"),
        "forest": F.col("forest") * F.col("level"),
        "boosted": F.col("boosted") * F.col("level"),
        "news": F.when(F.col("tone")[0].isNotNull(), moved_close("tone")),
    }
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), f.alias("forecast")) for m, f in forecasts.items()]))
    return test.select("stock", "date", F.col("open_price").alias("open"), "target", each.alias("by")).select(
        "stock", "date", "open", "target", "by.*"
    )


def compare_models(spark: SparkSession, root: str, months: int = 2, trees: int = 20) -> DataFrame:
    """Five ways to forecast a stock's close, compared on its last `months`.

    `previous` repeats the last close. `series` continues the stock's own last moves. `forest` and
    `boosted` are trees over all features, grown on all stocks together. `news` moves the last close
    by the tone of the news, for stocks that have any. All learn from the days before the held-out
    ones. Stocks with fewer than 30 of those or 2 held-out days are left out.
    """
    table = materialize(feature_table(spark, root))
    rows = materialize(comparison_rows(table, common.bars(spark, root), months))
    if rows.where("split = 'train'").isEmpty():
        return spark.createDataFrame([], "stock string, model string, n_test long, nrmse double, trades long, profit double")
    enough = eligible(feats.with_split(table, months), ["stock"], MIN_TRAIN, MIN_TEST).select("stock", "n_test")
    report = trading_report(forecast_held_out(rows, trees), ["stock", "model"])
    return enough.join(report, "stock").select("stock", "model", "n_test", "nrmse", "trades", "profit")
