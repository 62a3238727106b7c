"""The model registry: price models kept over time and replaced under a policy.

A registry is one Parquet table of accepted models. Nothing in it is overwritten: an update adds the
accepted models under the next `version`, and the newest version of a stock is in force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import models as ops
from tickerflow.operators.frames import materialize
from tickerflow.plans import common
from tickerflow.plans.models import AS_OF, MODEL_COLUMNS, modelling_rows, price_models
from tickerflow.sinks import read_if_exists


def models_in_force(spark: SparkSession, registry: str) -> DataFrame | None:
    """Each stock's newest accepted model, or None before the first update."""
    stored = read_if_exists(spark, registry)
    return None if stored is None else ops.newest_models(stored, order="version")


def add_models(accepted: DataFrame, registry: str) -> None:
    """Store accepted models as the registry's next version."""
    stored = read_if_exists(accepted.sparkSession, registry)
    last = 0 if stored is None else stored.agg(F.max("version")).first()[0] or 0
    accepted.select(*MODEL_COLUMNS, F.lit(last + 1).cast("long").alias("version")).write.mode("append").parquet(registry)


def promote_models(spark: SparkSession, root: str, registry: str, policy: str = "BETTER",
                   candidates: DataFrame | None = None) -> DataFrame:
    """Offer one model per stock to the registry and store those that the policy accepts.

    `candidates` are rows that `train_price_models` stored; without them, models are trained now.
    Returns each stock's model in force and what happened to it: added, replaced or kept.
    """
    offered = price_models(spark, root) if candidates is None else candidates
    offered = offered.where("status = 'ok'").select(*MODEL_COLUMNS)
    held = models_in_force(spark, registry)
    held = offered.limit(0) if held is None else held.select(*MODEL_COLUMNS)
    result = materialize(ops.promote_models(held, offered, policy))
    add_models(result.where(F.col("action").isin("added", "replaced")), registry)
    return result


def resolve_models(spark: SparkSession, root: str, registry: str, stocks: Sequence[str] | None = None,
                   as_of=AS_OF) -> DataFrame:
    """The model in force of each requested stock; missing ones are trained now and stored.

    Without `stocks`, every stock with prices is requested. `source` tells whether a model was
    stored or trained. A stock with too few rows to train on gets no row.
    """
    if stocks is None:
        requested = common.bars(spark, root).select("stock").distinct()
    else:
        requested = spark.createDataFrame([(s.strip().upper(),) for s in stocks], "stock string").distinct()
    held = models_in_force(spark, registry)
    missing = requested if held is None else requested.join(held, "stock", "left_anti")
    rows = materialize(modelling_rows(spark, root).join(missing, "stock", "left_semi"))
    trained = materialize(price_models(spark, root, as_of, rows).where("status = 'ok'").select(*MODEL_COLUMNS))
    out = trained.withColumn("source", F.lit("trained"))
    if held is not None:
        # Taken before the update, so that new models are not read back as stored ones.
        found = materialize(held.join(requested, "stock", "left_semi").select(*MODEL_COLUMNS))
        out = found.withColumn("source", F.lit("stored")).unionByName(out)
    add_models(trained, registry)
    return out
