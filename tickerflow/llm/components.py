"""Connected components of a large set of links, by union-find on parts and star contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored


def union_find(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The smallest node each linked node can reach."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in list(parent)}


def _forests(links: DataFrame) -> DataFrame:
    """Replace the links of each batch by links to the smallest node they reach."""

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = union_find(zip(batch["u"].tolist(), batch["v"].tolist()))
            rows = [(node, top) for node, top in found.items() if node != top]
            yield pd.DataFrame(rows, columns=["u", "v"], dtype="int64")

    return links.mapInPandas(work, "u long, v long")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: node, component.

    `links` has two integer columns, u and v. Parts of the links are grouped by union-find.
    Stars are then contracted until every node points at its smallest: each node hangs its larger
    neighbours, and next its smaller ones, on the smallest neighbour it has. Nothing but a count
    and a checksum reaches the driver. Nodes without a link are not returned.
    """
    stars = _forests(links.where("u <> v").select(F.col("u").cast("long"), F.col("v").cast("long")))
    stars = stored(stars.distinct(), "stars")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        # In `stars`, u is the larger end. Every node hangs its larger neighbours on its smallest.
        least = (
            stars.select("u", "v")
            .unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
            .groupBy("u")
            .agg(F.min("v").alias("low"))
        )
        hung = stars.join(least.withColumnRenamed("u", "v"), "v").select(
            "u", F.least("v", "low").alias("v")
        )
        # Then every node hangs itself and its smaller neighbours on the smallest of them.
        low = hung.groupBy("u").agg(F.min("v").alias("low"))
        moved = hung.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")
        )
        stars = stored(moved.select("e.u", "e.v").where("u <> v").distinct(), "stars")
