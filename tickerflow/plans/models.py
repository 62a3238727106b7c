"""Forecast jobs: feature tables, per-stock close models, predictions, metrics and picks.

Per-stock linear models come from `operators.models` (normal equations built
by Spark aggregates). The pooled boosted-tree jobs use MLlib's
`GBTRegressor` on all stocks at once, with prices expressed relative to the
day's open so stocks of any price level share one model. The search for its
settings grows the same kind of trees for all trials together (`operators.tree_search`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions import utc_instant
from tickerflow.operators import features as feats
from tickerflow.operators import forecasts as stored_forecasts
from tickerflow.operators import models as ops
from tickerflow.operators.frames import by_stock, materialize
from tickerflow.operators.news import clean_mention_rows, daily_sentiment
from tickerflow.operators.prices import INDICATOR_COLUMNS, price_indicators
from tickerflow.operators.ranking import top_n, top_n_per_group
from tickerflow.operators.tree_search import validation_rmse
from tickerflow.plans import common
from tickerflow.session import new_store_path
from tickerflow.sinks import append_new, replace_table
from tickerflow.sources.tables import read_table

AS_OF = "2023-07-01 00:00:00"
MIN_TRAIN, MIN_TEST = 30, 2


# ---------------------------------------------------------------- feature tables

def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Internal wide feature rows: published columns plus the current-bar inputs."""
    mentions = common.mentions(spark, root, ["sentiment", "relevance_score"])
    enriched = feats.enriched_bars(common.bars(spark, root), common.quarters(spark, root), mentions)
    return feats.feature_rows(enriched)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time training rows: today's open, target close and the previous bar's values."""
    return feats.feature_table(feature_rows(spark, root))


def time_split(spark: SparkSession, root: str, months: int = 2) -> DataFrame:
    """Train or test per feature row: the last `months` before each stock's latest date are test."""
    return feats.with_split(feature_table(spark, root), months).select("stock", "date", "cutoff", "split")


def resample_features(spark: SparkSession, root: str, period: str = "weekly") -> DataFrame:
    """Weekly or monthly model inputs from the daily indicator rows."""
    indicators = price_indicators(common.bars(spark, root))
    daily = daily_sentiment(common.mentions(spark, root, ["sentiment", "relevance_score"]))
    return feats.resample_features(indicators, daily, period)


# ---------------------------------------------------------------- per-stock models

def modelling_rows(spark: SparkSession, root: str, months: int = 2, through: str | None = None) -> DataFrame:
    """Feature rows with split, model input `x`, current-bar input `x_now` and target `y`.

    With `through`, later bars are left out, so a model is trained as it would have been on that day.
    """
    rows = feature_rows(spark, root)
    if through is not None:
        rows = rows.where(F.col("date") <= F.to_date(F.lit(through)))
    rows = feats.with_split(rows, months)
    current = ["open"] + [f"cur_{c}" for c in feats.LAGGED]
    return rows.select(
        "stock", "date", "split", ops.feature_vector(feats.FEATURES, "x"), ops.feature_vector(current, "x_now"),
        F.col("target").alias("y"),
    )


def eligible(rows: DataFrame, keys: Sequence[str], min_train: int, min_test: int) -> DataFrame:
    """Keys with enough train and test rows, with both counts."""
    counts = rows.groupBy(*keys).agg(
        F.count(F.when(F.col("split") == "train", F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("split") == "test", F.lit(1))).alias("n_test"),
    )
    return counts.where((F.col("n_train") >= min_train) & (F.col("n_test") >= min_test))


def fit_and_evaluate(rows: DataFrame, keys: Sequence[str], k: int, min_train: int = MIN_TRAIN,
                     min_test: int = MIN_TEST) -> DataFrame:
    """Fit per key on train rows, score the test rows; one row per eligible key with model and metrics.

    The rows are read several times, so callers pass a stored copy.
    """
    keys = list(keys)
    ok_keys = eligible(rows, keys, min_train, min_test)
    fits = ops.fit_least_squares(rows.where(F.col("split") == "train"), keys, k)
    scored = rows.where(F.col("split") == "test").join(fits.where(F.col("status") == "ok"), keys).withColumn(
        "prediction", ops.predict()
    )
    metrics = ops.holdout_metrics(scored, keys).drop("n_test")
    return (
        ok_keys.join(fits.drop("n_train"), keys, "left")
        .join(metrics, keys, "left")
        .withColumn("status", F.coalesce(F.col("status"), F.lit("failed")))
    )


def price_models(spark: SparkSession, root: str, as_of=AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """One least-squares close model per stock with holdout metrics (not stored)."""
    rows = materialize(modelling_rows(spark, root)) if rows is None else rows
    fitted = fit_and_evaluate(rows, ["stock"], len(feats.FEATURES))
    return fitted.withColumn("trained_at", utc_instant(as_of)).withColumn(
        "features", F.array(*[F.lit(f) for f in feats.FEATURES])
    )


MODEL_COLUMNS = ["stock", "trained_at", "rmse", "n_train", "n_test", "features", "coef", "means", "intercept",
                 "status", "nrmse", "r2"]


def train_price_models(spark: SparkSession, root: str, target: str | None = None, as_of=AS_OF,
                       rows: DataFrame | None = None) -> DataFrame:
    """Fit and store one close model per stock; report holdout accuracy and failures per stock."""
    target = target or new_store_path(spark, "price_models")
    price_models(spark, root, as_of, rows).select(*MODEL_COLUMNS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("stock", "n_train", "n_test", "rmse", "nrmse", "r2", "status")


def stored_models(spark: SparkSession, root: str, models: str | None = None,
                  rows: DataFrame | None = None) -> DataFrame:
    """The model table at `models`, or freshly trained and stored ones."""
    if models is None:
        models = new_store_path(spark, "price_models")
        train_price_models(spark, root, models, rows=rows)
    return spark.read.parquet(models)


def score_range(rows: DataFrame, models: DataFrame, requested: DataFrame, start: str, end: str) -> DataFrame:
    """Forecasts for rows dated start..end from the current-bar inputs, dated one day later.

    Status: ok, no_model (stock has no model), failed (the model or its score
    is unusable); a requested stock without rows in range gets one no_data row.
    """
    in_range = rows.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).join(
        requested, "stock", "left_semi"
    )
    m = models.select("stock", "coef", "means", "intercept", F.col("status").alias("_fit"))
    scored = in_range.join(m, "stock", "left").withColumn("_p", ops.predict("x_now"))
    status = (
        F.when(F.col("_fit").isNull(), "no_model")
        .when((F.col("_fit") != "ok") | F.col("_p").isNull() | F.isnan("_p"), "failed")
        .otherwise("ok")
    )
    out = scored.select(
        "stock",
        F.date_add("date", 1).alias("date"),
        F.col("date").alias("feature_date"),
        F.when(status == "ok", F.col("_p")).alias("prediction"),
        status.alias("status"),
    )
    missing = requested.join(in_range.select("stock").distinct(), "stock", "left_anti").select(
        "stock",
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("date").alias("feature_date"),
        F.lit(None).cast("double").alias("prediction"),
        F.lit("no_data").alias("status"),
    )
    return out.unionByName(missing)


def predict_prices(spark: SparkSession, root: str, start: str = "2023-05-01", end: str = "2023-06-30",
                   stocks: Sequence[str] | None = None, models: str | None = None,
                   target: str | None = None) -> DataFrame:
    """Score each bar in start..end with its stock's model; store and return the forecasts."""
    bars = common.bars(spark, root)
    if stocks is None:
        requested = bars.select("stock").distinct()
    else:
        requested = spark.createDataFrame([(s.strip().upper(),) for s in stocks], "stock string").distinct()
    rows = materialize(modelling_rows(spark, root))
    forecasts = score_range(rows, stored_models(spark, root, models, rows), requested, start, end)
    target = target or new_store_path(spark, "predictions")
    # That a stock had no rows is true of this range only, so it isn't stored.
    append_new(forecasts.where("status <> 'no_data'"), target, ["stock", "feature_date"])
    made = spark.read.parquet(target).where(F.col("feature_date").between(start, end))
    return requested.join(made, "stock", "left").withColumn("status", F.coalesce("status", F.lit("no_data")))


def next_bar_actuals(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ok forecast beside the close of the stock's next bar after the feature date."""
    w = by_stock()
    nxt = bars.select(
        "stock", F.col("date").alias("feature_date"),
        F.lead("date").over(w).alias("actual_date"), F.lead("close").over(w).alias("actual_close"),
    )
    ok = forecasts.where(F.col("status") == "ok").select("stock", "feature_date", "prediction")
    joined = ok.join(nxt, ["stock", "feature_date"], "left")
    return joined.select(
        "stock", "feature_date", "prediction", "actual_date", "actual_close",
        (F.col("prediction") - F.col("actual_close")).alias("error"),
    )


def predictions_vs_actual(spark: SparkSession, root: str, forecasts: str | None = None) -> DataFrame:
    """Forecasts beside the actual close of the next bar.

    `forecasts` names a table that `predict_prices` stored; without it, forecasts are made now.
    """
    made = predict_prices(spark, root) if forecasts is None else spark.read.parquet(forecasts)
    return next_bar_actuals(made, common.bars(spark, root))


def worst_predictions(spark: SparkSession, root: str, n: int = 5, forecasts: str | None = None) -> DataFrame:
    """Per stock, the n forecast dates with the largest absolute error."""
    pairs = predictions_vs_actual(spark, root, forecasts).where(F.col("error").isNotNull()).withColumn(
        "abs_error", F.abs("error")
    )
    ranked = top_n_per_group(pairs, ["stock"], [F.col("abs_error").desc(), F.col("feature_date").asc()], n)
    return ranked.select("stock", "rank", "feature_date", "abs_error")


def regression_metrics(spark: SparkSession, root: str, p: int | None = None,
                       forecasts: str | None = None) -> DataFrame:
    """RMSE, normalised RMSE, R squared and adjusted R squared of the forecasts per stock."""
    return ops.regression_metrics(predictions_vs_actual(spark, root, forecasts), len(feats.FEATURES) if p is None else p)


def ablation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows of stocks in the news, once with and once without the sentiment inputs.

    The variant without sentiment sets those inputs to a constant, which the
    fit gives zero weight: the same as leaving them out, on the same rows.
    """
    in_news = clean_mention_rows(read_table(spark, root, "news_mentions")).select("stock").distinct()
    rows = materialize(modelling_rows(spark, root).join(in_news, "stock", "left_semi"))
    drop = [feats.FEATURES.index(c) for c in feats.SENTIMENT_FEATURES]
    without = F.transform("x", lambda v, i: F.when(i.isin(drop), F.lit(0.0)).otherwise(v))
    return rows.withColumn("variant", F.lit("with")).unionByName(
        rows.withColumn("x", without).withColumn("variant", F.lit("without"))
    )


def sentiment_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy with and without the sentiment inputs, for stocks in the news."""
    fitted = fit_and_evaluate(ablation_rows(spark, root), ["stock", "variant"], len(feats.FEATURES))
    return fitted.select("stock", "variant", "n_test", "rmse", "nrmse", "r2")


def sentiment_benefit(spark: SparkSession, root: str) -> DataFrame:
    """By how much sentiment lowers each stock's forecast error, and whether that can be chance."""
    keys = ["stock", "variant"]
    rows = ablation_rows(spark, root)
    models = materialize(fit_and_evaluate(rows, keys, len(feats.FEATURES)).where("status = 'ok'"))
    scored = rows.where("split = 'test'").join(models.select(*keys, "coef", "means", "intercept"), keys)
    error = (F.col("y") - ops.predict()) ** 2
    squares = scored.groupBy("stock", "date").agg(
        *[F.max(F.when(F.col("variant") == v, error)).alias(f"{v}_sq") for v in ("with", "without")]
    )
    return ops.benefit_intervals(squares)


# ---------------------------------------------------------------- forecasts of the older store

def import_forecasts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the exported forecasts as a typed table and set each beside the actual close.

    The table beside it, `<target>_rejected`, keeps the unusable items with the reason. Importing
    the same items again gives the same tables.
    """
    target = target or new_store_path(spark, "old_forecasts")
    items = stored_forecasts.forecast_items(read_table(spark, root, "item_exports"))
    replace_table(items.where(F.col("reason").isNotNull()).select("item_id", "item", "reason"), f"{target}_rejected")
    replace_table(stored_forecasts.latest_forecasts(items), target)
    return stored_forecasts.forecast_errors(spark.read.parquet(target), common.bars(spark, root))


def forecast_profit(spark: SparkSession, root: str, forecasts: str | None = None) -> DataFrame:
    """Profit per stock of trading on the forecasts stored at `forecasts`, or on the exported ones."""
    if forecasts is None:
        rows = stored_forecasts.latest_forecasts(
            stored_forecasts.forecast_items(read_table(spark, root, "item_exports"))
        )
    else:
        rows = spark.read.parquet(forecasts)
    return stored_forecasts.forecast_profit(rows, common.bars(spark, root))


# ---------------------------------------------------------------- horizons and picks

DAILY_INPUTS = ["adj_close", "volume", *INDICATOR_COLUMNS]
PERIOD_INPUTS = ["adj_close", "volume", "ma_30", "ma_200", "high_52w", "low_52w", "sentiment"]
HOLDOUT_MONTHS = {"daily": 12, "weekly": 2, "monthly": 2}


def horizon_rows(series: DataFrame, horizon: str, inputs: list[str], width: int) -> DataFrame:
    """Lagged inputs (padded to `width` with constants), target close and current inputs per row."""
    w = by_stock()
    pad = [F.lit(0.0)] * (width - len(inputs))
    lagged = series.select(
        "stock", "date", "close",
        F.array(*[F.nanvl(F.lag(c).over(w).cast("double"), F.lit(None).cast("double")) for c in inputs], *pad).alias("x"),
        F.array(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in inputs], *pad).alias("x_now"),
        F.row_number().over(w).alias("_n"),
    )
    out = feats.with_split(lagged, HOLDOUT_MONTHS[horizon])
    return out.select(
        "stock", F.lit(horizon).alias("horizon"), "date", "split", "x", "x_now", F.col("close").alias("y"),
        (F.col("_n") == 1).alias("_first"),
    )


def score_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Per stock and horizon: fit on lagged rows, holdout metrics, and a forecast from the newest row."""
    bars = common.bars(spark, root)
    indicators = price_indicators(bars)
    daily = daily_sentiment(common.mentions(spark, root, ["sentiment", "relevance_score"]))
    width = len(DAILY_INPUTS)
    series = [horizon_rows(indicators, "daily", DAILY_INPUTS, width)]
    for period in ("weekly", "monthly"):
        resampled = feats.resample_features(indicators, daily, period).withColumnRenamed("period_end", "date")
        series.append(horizon_rows(resampled, period, PERIOD_INPUTS, width))
    rows = materialize(series[0].unionByName(series[1]).unionByName(series[2]))
    keys = ["stock", "horizon"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct("x_now", "y"), "date").alias("_last"))
    fitted = fit_and_evaluate(rows.where(~F.col("_first")), keys, width, min_train=10)
    p = F.when(F.col("horizon") == "daily", F.lit(len(DAILY_INPUTS))).otherwise(F.lit(len(PERIOD_INPUTS)))
    out = fitted.where(F.col("status") == "ok").join(newest, keys).select(
        *keys, "n_test", "nrmse", "r2", ops.adjusted_r2(F.col("r2"), F.col("n_test"), p).alias("adj_r2"),
        ops.predict("_last.x_now").alias("prediction"), F.col("_last.y").alias("cur_price"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("prediction"), F.col("cur_price")))


def accurate(scores: DataFrame, horizon: str) -> DataFrame:
    """Rows of one horizon whose adjusted R squared is below 2 or NULL; daily also needs r2 > 0."""
    rows = scores.where((F.col("horizon") == horizon) & (F.col("adj_r2").isNull() | (F.col("adj_r2") < 2)))
    if horizon == "daily":
        rows = rows.where(F.col("r2") > 0)
    return rows


def best_upside(scores: DataFrame, horizon: str, n: int = 10) -> DataFrame:
    return top_n(accurate(scores, horizon), [F.col("ratio").desc_nulls_last(), F.col("stock").asc()], n)


def pick(scores: DataFrame, horizon: str = "daily", upside: int = 10, n: int = 5) -> DataFrame:
    """From the `upside` best forecast ratios, the n most accurate models."""
    best = best_upside(scores, horizon, upside).drop("rank")
    picks = top_n(best, [F.col("nrmse").asc_nulls_last(), F.col("stock").asc()], n)
    return picks.select("horizon", "rank", "stock", "ratio", "nrmse", "r2", "adj_r2")


def recommend(spark: SparkSession, root: str, horizon: str = "daily") -> DataFrame:
    """Five picks per horizon: best upside among accurate models, then lowest normalised RMSE."""
    return pick(score_stocks(spark, root), horizon)


def consensus_picks(spark: SparkSession, root: str) -> DataFrame:
    """Stocks in both the weekly and the monthly top ten by forecast upside."""
    scores = materialize(score_stocks(spark, root))
    sides = []
    for h in ("weekly", "monthly"):
        sides.append(best_upside(scores, h).select(
            "stock", *[F.col(c).alias(f"{h}_{c}") for c in ("ratio", "nrmse", "adj_r2")]
        ))
    return sides[0].join(sides[1], "stock").select(
        "stock", "weekly_ratio", "weekly_nrmse", "weekly_adj_r2", "monthly_ratio", "monthly_nrmse", "monthly_adj_r2"
    )


# ---------------------------------------------------------------- close-on-open line

def close_on_open(bars: DataFrame, months: int = 12) -> DataFrame:
    """Per stock: least-squares close = intercept + slope * open on train rows, metrics on the holdout."""
    rows = feats.with_split(bars.where(F.col("open").isNotNull() & F.col("close").isNotNull()), months)
    train = rows.where(F.col("split") == "train")
    fit = train.groupBy("stock").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.var_pop("open").alias("_vx"),
        F.regr_slope("close", "open").alias("_slope"),
        F.regr_intercept("close", "open").alias("_intercept"),
    )
    usable = (F.col("n_train") >= 2) & (F.col("_vx") > 0)
    fit = fit.select(
        "stock", "n_train", F.when(usable, F.col("_slope")).alias("slope"),
        F.when(usable, F.col("_intercept")).alias("intercept"),
    )
    test = rows.where(F.col("split") == "test").join(fit, "stock").withColumn(
        "prediction", F.col("intercept") + F.col("slope") * F.col("open")
    ).withColumn("y", F.col("close"))
    counts = rows.where(F.col("split") == "test").groupBy("stock").agg(F.count(F.lit(1)).alias("n_test"))
    metrics = ops.holdout_metrics(test.where(F.col("prediction").isNotNull()), ["stock"]).drop("n_test")
    return (
        fit.join(counts, "stock", "left")
        .join(metrics, "stock", "left")
        .select(
            "stock", "n_train", F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
            "slope", "intercept", "rmse", "nrmse", "r2",
        )
    )


def linear_close_forecast(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Per stock close-on-open line with holdout RMSE, normalised RMSE and R squared."""
    return close_on_open(common.bars(spark, root), months)


# ---------------------------------------------------------------- pooled boosted trees

PRICE_INPUTS = ["prev_adj_close", "prev_ma_30", "prev_ma_200", "prev_high_52w", "prev_low_52w"]
MISSING = -1e9


def relative_rows(rows: DataFrame, *carried: str) -> DataFrame:
    """Pooled-model rows: prices and EPS over the day's price level, log volume; label close/level.

    The level is today's open or, where that is missing, the previous adjusted close, so no row
    is lost. `open` itself enters as its change from the previous adjusted close. Columns named in
    `carried` are kept as they are.
    """
    levels = [F.when(F.col(c) > 0, F.col(c)) for c in ("open", "prev_adj_close")]
    rows = rows.withColumn("level", F.coalesce(*levels, F.lit(1.0)))
    o = F.col("level")
    return rows.where(F.col("target").isNotNull()).select(
        "stock", "date", "level", "target", *carried,
        F.coalesce(levels[0] / levels[1], F.lit(MISSING)).alias("open"),
        *[F.coalesce(F.col(c) / o, F.lit(MISSING)).alias(c) for c in PRICE_INPUTS],
        F.coalesce(F.log1p(F.greatest(F.col("prev_volume").cast("double"), F.lit(0.0))), F.lit(MISSING)).alias(
            "prev_volume"
        ),
        F.coalesce(F.col("prev_earnings_reported_eps") / o, F.lit(MISSING)).alias("prev_earnings_reported_eps"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in feats.SENTIMENT_FEATURES],
        (F.col("target") / o).alias("label"),
    )


TREE_INPUTS = ["open"] + PRICE_INPUTS + ["prev_volume", "prev_earnings_reported_eps", *feats.SENTIMENT_FEATURES]


def assembled(rows: DataFrame, *carried: str) -> DataFrame:
    return VectorAssembler(inputCols=TREE_INPUTS, outputCol="features").transform(relative_rows(rows, *carried))


def trial_settings(trial: int) -> dict:
    """Seeded random setting of one trial: learning rate log-uniform, depth, sampling rates."""
    rng = np.random.default_rng(trial)
    return {
        "learning_rate": float(10 ** rng.uniform(-5, 0)),
        "max_depth": int(rng.integers(3, 11)),
        "row_sampling": float(rng.uniform(0.1, 1.0)),
        "feature_sampling": float(rng.uniform(0.1, 1.0)),
    }


def gbt(settings: dict | None = None, trees: int = 20, seed: int = 42, early_stop: bool = False) -> GBTRegressor:
    """MLlib boosted trees; with `early_stop`, rows flagged `is_valid` stop boosting once it stalls."""
    s = settings or {"learning_rate": 0.1, "max_depth": 5, "row_sampling": 0.8, "feature_sampling": 0.8}
    # Labels vary by a few hundredths, so boosting goes on as long as the error shrinks at all.
    model = GBTRegressor(
        validationTol=0.0,
        featuresCol="features", labelCol="label", maxIter=trees, stepSize=s["learning_rate"],
        maxDepth=s["max_depth"], subsamplingRate=s["row_sampling"],
        featureSubsetStrategy=str(round(s["feature_sampling"], 4)), seed=seed,
    )
    if early_stop:
        model = model.setValidationIndicatorCol("is_valid")
    return model


def tune_price_model(spark: SparkSession, root: str, trials: int = 100, trees: int = 20,
                     rows: DataFrame | None = None) -> DataFrame:
    """Random search over boosted-tree settings, scored on time-ordered validation rows.

    Validation is the last two calendar months of each stock's training rows;
    test rows never take part. Boosting stops early once the validation error
    grows, as the searched model would in use. All trials grow their trees in the
    same passes over one stored copy of the training rows. Without any such rows there are no
    trials. `rows` are feature rows that the caller has already.
    """
    table = feature_table(spark, root) if rows is None else feats.feature_table(rows)
    train = feats.with_split(table, 2).where(F.col("split") == "train").drop("cutoff", "split")
    inner = feats.with_split(train, 2).withColumn("is_valid", F.col("split") == "test")
    ready = materialize(relative_rows(inner, "is_valid"))
    if ready.where(~F.col("is_valid")).isEmpty():
        trials = 0
    settings = [trial_settings(t) for t in range(trials)]
    errors = validation_rmse(ready, TREE_INPUTS, settings, trees) if trials else []
    results = [(t, *s.values(), e) for t, (s, e) in enumerate(zip(settings, errors))]
    table = spark.createDataFrame(
        results, "trial int, learning_rate double, max_depth int, row_sampling double, feature_sampling double, rmse double"
    )
    best = top_n(table, [F.col("rmse").asc_nulls_last(), F.col("trial").asc()], 1).select("trial")
    return table.join(best.withColumn("best", F.lit(True)), "trial", "left").select(
        "trial", "learning_rate", "max_depth", "row_sampling", "feature_sampling", "rmse",
        F.coalesce(F.col("best"), F.lit(False)).alias("best"),
    )


def feature_importance(spark: SparkSession, root: str, trees: int = 20) -> DataFrame:
    """Features ranked by importance in a pooled boosted-tree model of close over the price level."""
    train = feats.with_split(feature_table(spark, root), 2).where(F.col("split") == "train")
    model = gbt(trees=trees).fit(assembled(train))
    weights = dict(zip(TREE_INPUTS, model.featureImportances.toArray().tolist()))
    rows = [(f, float(weights.get(f, 0.0))) for f in feats.FEATURES]
    table = spark.createDataFrame(rows, "feature string, importance double")
    ranked = top_n(table, [F.col("importance").desc(), F.col("feature").asc()], len(rows))
    return ranked.select("rank", "feature", "importance")
