"""Close-price models per stock: least-squares fits, scoring, metrics and the model registry.

A fit never gathers a stock's rows in one place. Spark aggregates build
each stock's standardised normal equations (sums of feature products), and
they combine map-side like any other aggregate. A small Arrow-batched helper
then solves the k-by-k system of each stock, one row per stock. Models are
stored as plain rows (coefficients, feature means and intercept), so scoring
is a built-in array expression, with no Python or pickles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

# Relative ridge penalty on the standardised system; keeps collinear features solvable.
RIDGE = 1e-6


def feature_vector(cols: Sequence[str], name: str = "x") -> Column:
    """The listed columns as one array<double> (NaN read as missing)."""
    return F.array(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in cols]).alias(name)


@pandas_udf(ArrayType(DoubleType()))
def solve_normal_equations(zz: pd.Series, zy: pd.Series, n: pd.Series) -> pd.Series:
    """Solve (Z'Z + ridge * n * I) b = Z'y for each row's packed upper-triangular Z'Z."""
    out = []
    for packed, rhs, rows in zip(zz, zy, n):
        k = len(rhs)
        a = np.zeros((k, k))
        a[np.triu_indices(k)] = packed
        a = a + np.triu(a, 1).T + RIDGE * max(rows, 1) * np.eye(k)
        try:
            b = np.linalg.lstsq(a, np.asarray(rhs, dtype=float), rcond=None)[0]
            out.append(b.tolist() if np.all(np.isfinite(b)) else None)
        except np.linalg.LinAlgError:
            out.append(None)
    return pd.Series(out)


def fit_least_squares(train: DataFrame, keys: Sequence[str], k: int, x: str = "x", y: str = "y") -> DataFrame:
    """Per key: a linear model y ~ intercept + coef . x fitted on the given rows.

    Missing feature values are replaced by that feature's training mean, so
    they add nothing to the fit and score as the mean later. Features with no
    spread get coefficient 0. Returns keys, n_train, coef, means, intercept
    and status (`ok`, or `failed` when the system cannot be solved).
    """
    keys = list(keys)
    xi = [F.col(x).getItem(i) for i in range(k)]
    stats = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(y).alias("_ybar"),
        F.array(*[F.avg(c) for c in xi]).alias("means"),
        F.array(*[F.stddev_pop(c) for c in xi]).alias("_sd"),
    )
    joined = train.join(stats, keys)
    z = [
        F.when(F.col("_sd")[i] > 0, (F.coalesce(xi[i], F.col("means")[i]) - F.col("means")[i]) / F.col("_sd")[i])
        .otherwise(F.lit(0.0))
        for i in range(k)
    ]
    yc = F.col(y) - F.col("_ybar")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = joined.groupBy(*keys).agg(
        F.array(*[F.sum(z[i] * z[j]) for i, j in pairs]).alias("_zz"),
        F.array(*[F.sum(z[i] * yc) for i in range(k)]).alias("_zy"),
    )
    solved = sums.join(stats, keys).withColumn("_b", solve_normal_equations("_zz", "_zy", "n_train"))
    coef = F.zip_with("_b", "_sd", lambda b, s: F.when(s > 0, b / s).otherwise(F.lit(0.0)))
    solved = solved.withColumn("coef", coef)
    shift = F.aggregate(F.zip_with("coef", "means", lambda c, m: c * F.coalesce(m, F.lit(0.0))), F.lit(0.0),
                        lambda acc, t: acc + t)
    return solved.select(
        *keys,
        "n_train",
        "coef",
        "means",
        (F.col("_ybar") - shift).alias("intercept"),
        F.when(F.col("_b").isNull(), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
    )


def predict(x: str = "x", coef: str = "coef", means: str = "means", intercept: str = "intercept") -> Column:
    """intercept + coef . x, with missing inputs read as the training mean."""
    filled = F.zip_with(x, means, lambda v, m: F.coalesce(v, m, F.lit(0.0)))
    dot = F.aggregate(F.zip_with(coef, filled, lambda c, v: c * v), F.lit(0.0), lambda acc, t: acc + t)
    return F.col(intercept) + dot


def holdout_metrics(scored: DataFrame, keys: Sequence[str], y: str = "y", pred: str = "prediction") -> DataFrame:
    """Per key on scored rows: n_test, rmse, nrmse (rmse over mean actual), r2 = 1 - SSE/SST."""
    err = F.col(y) - F.col(pred)
    stats = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("_sse"),
        F.avg(y).alias("_mean"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    )
    rmse = F.sqrt(F.col("_sse") / F.col("n_test"))
    return stats.select(
        *keys,
        "n_test",
        rmse.alias("rmse"),
        F.try_divide(rmse, F.col("_mean")).alias("nrmse"),
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def adjusted_r2(r2: Column, n: Column, p: Column | int, compat: bool = False) -> Column:
    """1 - (1 - r2)(n - 1)/(n - p - 1); NULL when n - p - 1 <= 0.

    With `compat`, the legacy formula: p also counts the prediction
    column and there is no guard, so few test rows give values above 1
    (only an exact zero denominator gives NULL).
    """
    p = F.lit(p) if isinstance(p, int) else p
    if compat:
        return 1 - F.try_divide((1 - r2) * (n - 1), n - (p + 1) - 1)
    dof = n - p - 1
    return F.when(dof > 0, 1 - (1 - r2) * (n - 1) / dof)


def regression_metrics(pairs: DataFrame, p: int, keys: Sequence[str] = ("stock",)) -> DataFrame:
    """Per key: n, rmse, nrmse, r2 and adjusted r2 of `error` against `actual_close`."""
    rows = pairs.where(F.col("error").isNotNull())
    e, a = F.col("error"), F.col("actual_close")
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.avg(a).alias("_mean"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
    )
    rmse = F.sqrt(F.col("_sse") / F.col("n"))
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return stats.select(
        *keys, "n", rmse.alias("rmse"), F.try_divide(rmse, F.col("_mean")).alias("nrmse"), r2.alias("r2"),
        adjusted_r2(r2, F.col("n"), p).alias("adj_r2"),
    )


def promote_models(stored: DataFrame, candidates: DataFrame, policy: str = "BETTER") -> DataFrame:
    """The registry after offering one candidate model per stock under a policy.

    NEVER keeps the registry as it is (a new stock gets no model), ALWAYS
    takes every candidate, BETTER takes a candidate when the stock has no
    stored model or the candidate's RMSE is strictly lower. `action` tells
    what happened per stock.
    """
    policy = policy.upper()
    if policy not in ("NEVER", "ALWAYS", "BETTER"):
        raise ValueError("policy must be NEVER, ALWAYS or BETTER")
    cols = [c for c in stored.columns if c != "stock"]
    s = stored.select("stock", F.struct(*cols).alias("s"))
    c = candidates.select("stock", F.struct(*cols).alias("c"))
    both = s.join(c, "stock", "full_outer")
    if policy == "NEVER":
        take = F.lit(False)
    elif policy == "ALWAYS":
        take = F.col("c").isNotNull()
    else:
        take = F.col("c").isNotNull() & (
            F.col("s").isNull() | F.coalesce(F.col("c.rmse") < F.col("s.rmse"), F.col("s.rmse").isNull())
        )
    action = (
        F.when(take & F.col("s").isNull(), "added")
        .when(take, "replaced")
        .when(F.col("s").isNotNull(), "kept")
        .otherwise("rejected")
    )
    chosen = both.select("stock", F.when(take, F.col("c")).otherwise(F.col("s")).alias("m"), action.alias("action"))
    return chosen.where(F.col("m").isNotNull()).select("stock", *[F.col(f"m.{x}").alias(x) for x in cols], "action")


def newest_models(registry: DataFrame, keys: Sequence[str] = ("stock",), order: str = "trained_at") -> DataFrame:
    """The stored model with the highest `order` value per key."""
    cols = [c for c in registry.columns if c not in keys]
    return registry.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("m")).select(
        *keys, *[F.col(f"m.{c}").alias(c) for c in cols]
    )


def benefit_intervals(errors: DataFrame, draws: int = 1000, share: float = 0.95) -> DataFrame:
    """How much lower the RMSE is with an input than without, with an interval over time blocks.

    `errors` has stock, date and the squared errors with_sq and without_sq. Neighbouring days err
    alike, so whole calendar weeks are drawn, as many as a stock has and with replacement. A draw
    only needs the sums of its weeks, so all draws come from one row per stock. They are seeded by
    stock and number: a rerun gives the same interval.
    """
    weeks = errors.groupBy("stock", F.date_trunc("week", "date").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("with_sq").alias("a"), F.sum("without_sq").alias("b")
    )
    stocks = weeks.groupBy("stock").agg(F.sort_array(F.collect_list(F.struct("week", "n", "a", "b"))).alias("weeks"))

    def total(drawn: Column, field: str) -> Column:
        return F.aggregate(drawn, F.lit(0.0), lambda acc, w: acc + w[field])

    def gap(drawn: Column) -> Column:
        n = total(drawn, "n")
        return F.sqrt(total(drawn, "b") / n) - F.sqrt(total(drawn, "a") / n)

    places = F.sequence(F.lit(1), F.size("weeks"))
    drawn = F.transform(places, lambda i: F.get("weeks", F.pmod(F.xxhash64("stock", "draw", i), F.size("weeks")).cast("int")))
    resampled = stocks.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).select("stock", gap(drawn).alias("gap"))
    edge = (1 - share) / 2
    spread = resampled.groupBy("stock").agg(F.percentile("gap", F.lit(edge)).alias("low"), F.percentile("gap", F.lit(1 - edge)).alias("high"))
    count = total(F.col("weeks"), "n").cast("long")
    verdict = F.when(F.col("low") > 0, "helps").when(F.col("high") < 0, "harms").otherwise("unclear")
    return stocks.select("stock", count.alias("n_test"), gap(F.col("weeks")).alias("benefit")).join(spread, "stock").withColumn("verdict", verdict)
