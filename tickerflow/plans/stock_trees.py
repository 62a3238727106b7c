"""One boosted-tree model per stock, each with settings tuned for it, kept with its accuracy.

Settings compete in rounds: all of them with few trees, the best quarter with more, and so on. Spark
deals the stocks, and a stock's settings grow their trees side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions import utc_instant
from tickerflow.operators import features as feats
from tickerflow.operators import models as ops
from tickerflow.operators.frames import by_stock, materialize
from tickerflow.operators.trees import Boosting, Trees, TreeSettings, fit_trees
from tickerflow.plans.models import AS_OF, MISSING, feature_rows
from tickerflow.session import new_store_path
from tickerflow.sinks import read_if_exists

MIN_TRAIN = 30
# Trees per round, and how many times fewer settings each round has. The last count is the model's.
ROUND_TREES, ROUND_SHARE = (5, 15, 40), 4

SETTINGS = (
    "learning_rate double, max_depth int, row_sampling double, feature_sampling double, gamma double, "
    "min_child_weight double, l1 double, l2 double"
)
TREES = (
    "base double, roots array<int>, feature array<int>, threshold array<double>, left array<int>, value array<double>"
)
PRICES = ["open", *(f"prev_{c}" for c in ("adj_close", "ma_30", "ma_200", "high_52w", "low_52w", "earnings_reported_eps"))]
OTHERS = ["prev_volume", *feats.SENTIMENT_FEATURES]


def trial_settings(trial: int) -> TreeSettings:
    """Random settings drawn from the trial's number; rates and penalties evenly by magnitude."""
    draw = np.random.default_rng(trial)
    return TreeSettings(
        learning_rate=float(10 ** draw.uniform(-5, 0)),
        max_depth=int(draw.integers(3, 11)),
        row_sampling=float(draw.uniform(0.1, 1)),
        feature_sampling=float(draw.uniform(0.1, 1)),
        gamma=float(10 ** draw.uniform(-5, 0)),
        min_child_weight=float(10 ** draw.uniform(-5, 2)),
        l1=float(10 ** draw.uniform(-5, 2)),
        l2=float(10 ** draw.uniform(-5, 2)),
    )


def stock_histories(rows: DataFrame, months: int = 2) -> DataFrame:
    """One row per stock with its days in order: inputs (flat), price levels and targets.

    The last `n_test` days are held out, and the last `n_valid` of the `n_train` before them choose settings.
    Prices count relative to the day's open, or to the last close where that is missing. A stock has
    one row per day, so even a century of them is small. Stocks with too few rows are left out.
    """
    before = F.last(F.when(F.col("target") > 0, F.col("target")), ignorenulls=True)
    before = before.over(by_stock().rowsBetween(Window.unboundedPreceding, -1))
    split = feats.with_split(rows.where("target is not null"), months)
    latest = F.max(F.when(F.col("split") == "train", F.col("date"))).over(Window.partitionBy("stock"))
    part = F.when(F.col("split") == "test", "test").when(F.col("date") > F.add_months(latest, -months), "valid")
    levels = split.withColumns({
        "part": part.otherwise("train"),
        "level": F.coalesce(F.when(F.col("open") > 0, F.col("open")), before, F.lit(1.0)),
    })

    def known(c: Column) -> Column:
        return F.coalesce(F.nanvl(c.cast("double"), F.lit(None)), F.lit(MISSING))

    x = F.array(*[known(F.col(c) / (before if c == "open" else F.col("level"))) for c in PRICES], *[known(F.col(c)) for c in OTHERS])
    days = levels.select("stock", F.struct("date", "part", x.alias("x"), "level", "target").alias("day"))
    packed = days.groupBy("stock").agg(F.sort_array(F.collect_list("day")).alias("days"))
    count = {p: F.size(F.filter("days", lambda d: d["part"] == p)) for p in ("train", "valid", "test")}
    return packed.where((count["train"] >= MIN_TRAIN) & (count["test"] > 0)).select(
        "stock", F.flatten("days.x").alias("x"), *[F.col(f"days.{c}").cast("array<double>").alias(c) for c in ("level", "target")],
        (count["train"] + count["valid"]).cast("long").alias("n_train"), count["valid"].cast("long").alias("n_valid"),
        count["test"].cast("long").alias("n_test"),
    )


DAYS = ["x", "level", "target", "n_valid", "n_test"]


class History:
    """A stock's days as arrays, from a row of `stock_histories`."""

    def __init__(self, row):
        self.level, self.target = row.level, row.target
        self.x = row.x.reshape(len(self.level), -1)
        held_out = len(self.level) - row.n_test
        self.train, self.valid = slice(0, held_out - row.n_valid), slice(held_out - row.n_valid, held_out)
        self.known, self.test = slice(0, held_out), slice(held_out, None)

    def moves(self, days: slice) -> tuple[np.ndarray, float]:
        """The close over the level, less 1, in units of its usual distance from 1; and that unit."""
        moved = self.target[days] / self.level[days] - 1
        spread = float(moved.std()) or 1.0
        return moved / spread, spread

    def fit(self, settings: TreeSettings, trees: int) -> Trees:
        """Trees for the moves of all days that aren't held out."""
        moved, spread = self.moves(self.known)
        found = fit_trees(self.x[self.known], moved, settings, trees)
        found.value, found.base = found.value * spread, found.base * spread
        return found

    def forecast(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Target and forecast close of each held-out day."""
        return self.target[self.test], self.level[self.test] * (1 + trees.predict(self.x[self.test]))

    def best_trial(self, trials: int) -> int:
        """The trial with the lowest validation error, or training error without validation days.

        Every round keeps the best quarter of the settings, and their models get more trees.
        """
        moved, spread = self.moves(self.train)
        days = self.valid if self.valid.stop > self.valid.start else self.train
        left, grown = np.arange(trials), 0
        models = Boosting(self.x[self.train], moved, [trial_settings(t) for t in left], self.x[days], spread)
        for trees in ROUND_TREES:
            models.grow(trees - grown)
            errors = [rmse(self.target[days], self.level[days] * (1 + f)) for f in models.forecast[:, len(moved):]]
            trials, grown = max(1, trials // ROUND_SHARE), trees
            best = np.lexsort([left, errors])[:trials]
            models.keep(best)
            left = left[best]
        return int(left[0])


def rmse(target: np.ndarray, forecast: np.ndarray) -> float:
    return float(np.sqrt(np.mean((target - forecast) ** 2))) if len(target) else float("nan")


def spread_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal few but costly rows over all cores; adaptive execution would join them by size."""
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *keys)


def search_settings(histories: DataFrame, trials: int) -> DataFrame:
    """The settings with the lowest validation error of each stock, as stock and trial."""
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [History(row).best_trial(trials) for row in batch.itertuples()]
            yield pd.DataFrame({"stock": batch["stock"], "trial": found})

    return spread_out(histories.select("stock", *DAYS), "stock").mapInPandas(work, "stock string, trial int")


def fit_models(histories: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each stock's model on all its training rows, with its forecasts of the held-out days.

    A stock whose model can't be fitted gets status `failed`, and the others go on.
    """
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                history, settings = History(row), trial_settings(row.trial)
                out = {"stock": row.stock, "status": "failed"}
                trees = history.fit(settings, ROUND_TREES[-1])
                target, forecast = history.forecast(trees)
                if np.isfinite(forecast).all():
                    held_out = [{"target": t, "forecast": f} for t, f in zip(target.tolist(), forecast.tolist())]
                    out |= {"status": "ok", "settings": asdict(settings), "trees": stored_trees(trees), "held_out": held_out}
                    out["rmse"] = rmse(target, forecast)
                yield pd.DataFrame([out], columns=["stock", "status", "settings", "trees", "rmse", "held_out"])

    schema = f"stock string, status string, settings struct<{SETTINGS}>, trees struct<{TREES}>, rmse double, held_out array<struct<target double, forecast double>>"
    return spread_out(histories.select("stock", *DAYS).join(chosen, "stock"), "stock").mapInPandas(work, schema)


def stored_trees(trees: Trees) -> dict:
    return {k: v if isinstance(v, float) else v.tolist() for k, v in vars(trees).items()}


def forecast_held_out(histories: DataFrame, models: DataFrame) -> DataFrame:
    """RMSE of stored models on the days that are held out now: stock and held_rmse."""
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                trees = Trees(**{k: v if k == "base" else np.array(v) for k, v in row.trees.items()})
                yield pd.DataFrame({"stock": [row.stock], "held_rmse": [rmse(*History(row).forecast(trees))]})

    return histories.select("stock", *DAYS).join(models.select("stock", "trees"), "stock").mapInPandas(work, "stock string, held_rmse double")


def train_stock_trees(spark: SparkSession, root: str, trials: int = 100, store: str | None = None, as_of=AS_OF) -> DataFrame:
    """Train a boosted-tree model per stock with its own settings; report its holdout accuracy.

    Models are kept at `store` with settings, training time and RMSE. A stored model is replaced
    only by one with a lower RMSE on the same held-out days. Stocks that failed are in the report
    with null settings and metrics.
    """
    store = store or new_store_path(spark, "stock_trees")
    histories = materialize(stock_histories(feature_rows(spark, root)))
    fitted = materialize(fit_models(histories, search_settings(histories, trials)))
    held_out = fitted.select("stock", F.explode("held_out").alias("day")).select("stock", "day.*")
    accuracy = materialize(ops.holdout_metrics(held_out, ["stock"], "target", "forecast").drop("n_test"))

    kept = read_if_exists(spark, store)
    offered = fitted.where("status = 'ok'").select("stock", utc_instant(as_of).alias("trained_at"), "rmse", "settings", "trees")
    version = 1
    if kept is not None:
        version = kept.agg(F.max("version")).first()[0] + 1
        rivals = forecast_held_out(histories, ops.newest_models(kept, order="version"))
        offered = offered.join(rivals, "stock", "left").where("held_rmse is null or rmse < held_rmse").drop("held_rmse")
    offered.withColumn("version", F.lit(version)).write.mode("append").parquet(store)
    return (
        histories.select("stock", "n_train", "n_test")
        .join(fitted.select("stock", "settings.*", "status"), "stock")
        .join(accuracy, "stock", "left")
        .select("stock", "n_train", "n_test", *[c.split()[0] for c in SETTINGS.split(", ")], "rmse", "nrmse", "r2", "status")
    )
