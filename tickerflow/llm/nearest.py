"""Nearest neighbours from balanced posting lists.

A bounded sample of the vectors is halved until every part is small; the centres of the parts are
held in memory as a graph. Each vector is filed in the list of its nearest centre, and in further
ones that are almost as near, so that neighbours across a boundary still share a list. A search
walks the graph and reads only lists whose centres are near enough, compared with the nearest one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

# The index is fitted on this many vector components at most, and files every vector.
SAMPLE_VALUES = 4_000_000
# Vectors that a list is meant for, and sampled vectors that it takes to place a centre.
LIST_SIZE, LEAST_SAMPLED = 200, 12
# A vector is filed in up to so many lists, none further than this many times its nearest one.
COPIES, FILE_RATIO = 4, 1.15
# A search reads the lists up to this many times as far as the nearest one, and so many at least.
SEARCH_RATIO, LEAST_LISTS = 1.1, 8
# Links of a centre, and how many times more centres than needed a search keeps following.
LINKS, WIDTH = 24, 4
# Long lists are compared in parts: vectors and queries that meet in one task at a time.
PART_VECTORS, PART_QUERIES = 20_000, 2_000
ROWS_AT_ONCE = 500


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T, 0)


def balanced_centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Centres of parts of at most `most` vectors, made by halving along the widest direction."""
    draw = np.random.default_rng(5)
    centres, open_parts = [], [sample]
    while open_parts:
        part = open_parts.pop()
        centre = part.mean(0)
        if len(part) <= most or (part == part[0]).all():
            centres.append(centre)
            continue
        moved = part - centre
        axis = draw.normal(size=part.shape[1])
        for _ in range(6):
            axis = moved.T @ (moved @ axis)
            axis /= np.linalg.norm(axis) or 1
        order = np.argsort(moved @ axis, kind="stable")
        open_parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return np.array(centres)


class CentreGraph:
    """Centres linked with their nearest ones, searched by always following the nearest not yet followed."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        count = min(LINKS, len(centres) - 1)
        links = [
            np.argsort(squared_distances(centres[i : i + 500], centres), axis=1, kind="stable")[:, 1 : count + 1]
            for i in range(0, len(centres), 500)
        ]
        # One far link each keeps distant regions connected.
        far = np.random.default_rng(6).permutation(len(centres))[:, None]
        self.links = np.hstack([np.concatenate(links), far])

    def search(self, x: np.ndarray, ratio: float, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of x, centre) for the centres within `ratio` times the smallest distance.

        Each row gets at least `least` centres and at most `most`. Pairs come by row, nearest first.
        """
        total = len(self.centres)
        least, most, width = min(least, total), min(most, total), min(WIDTH * most, total)
        rows = np.arange(len(x))
        near = np.full((len(x), total), np.inf, np.float32)
        left = near.copy()
        fresh = np.tile(np.linspace(0, total - 1, min(8, total)).astype(int), (len(x), 1))

        def limit(known: np.ndarray) -> np.ndarray:
            bound = known.min(1) * np.float32(ratio**2)
            if least > 1:
                bound = np.maximum(bound, np.partition(known, least - 1, 1)[:, least - 1])
            return np.minimum(bound, np.partition(known, width - 1, 1)[:, width - 1]) if width < total else bound

        while len(rows):
            gaps = self.centres[fresh] - x[rows, None]
            found = np.einsum("ijk,ijk->ij", gaps, gaps)
            new = np.isinf(near[rows[:, None], fresh])
            near[rows[:, None], fresh] = found
            left[rows[:, None], fresh] = np.where(new, found, left[rows[:, None], fresh])
            open_centres = left[rows]
            best = open_centres.argmin(1)
            reach = open_centres[np.arange(len(rows)), best]
            on = np.isfinite(reach) & (reach <= limit(near[rows]))
            rows, best = rows[on], best[on]
            left[rows, best] = np.float32(3e38)
            fresh = self.links[best]
        owner, centre = np.nonzero(near <= limit(near)[:, None])
        order = np.lexsort((centre, near[owner, centre], owner))
        owner, centre = owner[order], centre[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        return owner[place < most], centre[place < most]


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Id and vector of the rows that take part: no null, zero, infinite or odd-sized vectors."""
    given = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = given.where(
        "vec_id is not null and vector is not null and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size("vector") == (sizes["size"] if sizes else 0))


def fit_graph(vectors: DataFrame) -> CentreGraph | None:
    """The graph of list centres, from a random sample bounded by SAMPLE_VALUES components."""
    count = vectors.count()
    if not count:
        return None
    most = max(1, SAMPLE_VALUES // len(vectors.first()["vector"]))
    draw = F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(1_000_003)) / 1_000_003
    sample = vectors.where(draw <= most / count).select("vector").limit(most).toPandas()["vector"]
    sample = np.stack(sample if len(sample) else vectors.limit(1).toPandas()["vector"])
    size = max(LEAST_SAMPLED, LIST_SIZE * len(sample) // count)
    return CentreGraph(balanced_centres(sample, size).astype(np.float32))


def file_vectors(vectors: DataFrame, graph: CentreGraph, ratio: float, least: int, most: int) -> DataFrame:
    """One row per vector and list, for the lists near enough."""
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                owner, centre = shared.value.search(np.stack(part["vector"]).astype(np.float32), ratio, least, most)
                yield part.iloc[owner].assign(list=centre)

    return vectors.mapInPandas(work, "vec_id long, vector array<double>, list int")


def dealt(rows: DataFrame, own: str, other: str, own_parts: Column, other_parts: Column, lists: DataFrame) -> DataFrame:
    """Put each row of a list into one of its own parts, and beside every part of the other side."""
    placed = rows.join(F.broadcast(lists), "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), own_parts).cast("int"))
    parts = F.sequence(F.lit(0), (other_parts - 1).cast("int"))
    return placed.select("vec_id", "vector", "list", own, F.explode(parts).alias(other))


def nearest_in_part(k: int):
    """The k nearest candidates of each query, among the vectors of one part of a list."""

    def work(files: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(files["vec_id"].to_numpy(), kind="stable")
        ids, starts = np.unique(files["vec_id"].to_numpy()[order], return_index=True)
        found = []
        if len(files) and len(queries):
            vectors = np.stack(files["vector"])[order]
            for query, vector in zip(queries["vec_id"], queries["vector"]):
                gaps = vectors - vector
                distance = np.minimum.reduceat(np.sqrt(np.einsum("ij,ij->i", gaps, gaps)), starts)
                distance[ids == query] = np.inf
                last = min(k, len(ids)) - 1
                near = np.flatnonzero((distance <= np.partition(distance, last)[last]) & np.isfinite(distance))
                near = near[np.argsort(distance[near], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": distance[near]}))
        columns = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        return pd.concat(found) if found else pd.DataFrame(columns=list(columns)).astype(columns)

    return work


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """The k nearest other vectors of each row that `queries` selects, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score (the distance in double precision). Equal
    distances go to the smaller vec_id. Vectors that are null or zero, hold a null or non-finite
    component or have another length than most take no part, nor do rows without a vec_id. Rows
    that share an id count as one point, at its smallest distance. An empty table gives no rows.
    """
    vectors = stored(usable_vectors(rows, vector), "vectors")
    graph = fit_graph(vectors)
    if graph is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    files = stored(file_vectors(vectors, graph, FILE_RATIO, 1, COPIES), "posting-lists")
    asked = stored(file_vectors(vectors.where(queries), graph, SEARCH_RATIO, LEAST_LISTS, len(graph.centres)), "searches")

    # One row per list, so as many as the fitted sample allows.
    sizes = files.groupBy("list").agg(F.count("*").alias("held")).join(asked.groupBy("list").agg(F.count("*").alias("wanted")), "list")
    lists = stored(sizes, "list-sizes")
    file_parts, query_parts = F.ceil(F.col("held") / PART_VECTORS), F.ceil(F.col("wanted") / PART_QUERIES)
    left = dealt(files, "file_part", "query_part", file_parts, query_parts, lists)
    right = dealt(asked, "query_part", "file_part", query_parts, file_parts, lists)
    key = ["list", "file_part", "query_part"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(nearest_in_part(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        near.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
