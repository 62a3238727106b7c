"""Keeping one row per key with an explicit winner rule.

A `row_number` window would send every row of a hot key to one task. An
aggregate combines partially on the map side, so a key holding a third of the
table is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    largest: bool = False,
) -> DataFrame:
    """One row per `keys`: the row whose `order` tuple is smallest (or largest).

    The whole row is appended to the ordering, so exact ties resolve the same
    way on every run and every partitioning.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    # One struct serves as rank and as payload, so each row travels once.
    rank = F.struct(F.struct(*order).alias("order"), F.struct(*others).alias("row"))
    pick = F.max if largest else F.min
    return df.groupBy(*keys).agg(pick(rank).alias("_winner")).select(
        *keys, *[F.col("_winner.row")[c].alias(c) for c in others]
    )


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail before a write if `keys` repeat. One aggregate job, no data on the driver."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"{what}: key ({', '.join(keys)}) is not unique")
