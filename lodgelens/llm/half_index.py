"""Nearest neighbours from an inverted multi-index.

Each half of the vectors has centroids of its own, and a vector belongs to the
cell of the nearest centroid of each half.  A few centroids a half thus make
many cells.  A query visits cells in order of the summed squared distance to
their two centroids, until they hold a certain share of all vectors, and the
vectors found there are ranked by their true distance.

Centroids and share come from a bounded sample; every vector is indexed.  The
share is such that queries from the sample find TARGET_RECALL of their true
neighbours in it.  Clustered vectors need a small share, evenly spread ones
of many dimensions a large one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.ranking import ranked
from lodgelens.session import saved

# The sample that centroids are fitted to, and its part that is searched for the share.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.95
ROUNDS = 10
# Vectors wanted in a cell, and the bounds of the centroids of a half.
CELL_VECTORS = 256
LEAST_CENTROIDS, MOST_CENTROIDS = 8, 256
# What one group of a search compares: vectors of a cell with queries.
GROUP_VECTORS = 2048
GROUP_QUERIES = 256


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids, up to rounding."""
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def fit_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Centroids of k-means, starting from evenly picked distinct points."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(ROUNDS):
        nearest = squared_distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


@dataclass
class Halves:
    """The centroids of both halves."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = vectors.shape[1] // 2
        return squared_distances(vectors[:, :half], self.first), squared_distances(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.distances(vectors)
        return a.argmin(1) * len(self.second) + b.argmin(1)


def nearest_cells(a: np.ndarray, b: np.ndarray) -> Iterator[int]:
    """Cells by the summed distances of their centroids, given the distances of either half."""
    by_a, by_b = np.argsort(a, kind="stable").tolist(), np.argsort(b, kind="stable").tolist()
    waiting = [(a[by_a[0]] + b[by_b[0]], 0, 0)]
    while waiting:
        _, i, j = heapq.heappop(waiting)
        yield by_a[i] * len(b) + by_b[j]
        # Every pair has one predecessor: the one before it in its row, or for the first of a row, in its column.
        if j + 1 < len(b):
            heapq.heappush(waiting, (a[by_a[i]] + b[by_b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(waiting, (a[by_a[i + 1]] + b[by_b[0]], i + 1, 0))


def share_to_visit(sample: np.ndarray, halves: Halves, k: int) -> float:
    """The share of the vectors to visit so that TARGET_RECALL of the neighbours are found."""
    cells = halves.cells(sample)
    sizes = np.bincount(cells, minlength=len(halves.first) * len(halves.second))
    queries = np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int)
    needed = []
    for query, a, b in zip(queries, *halves.distances(sample[queries]), strict=True):
        apart = ((sample - sample[query]) ** 2).sum(1)
        apart[query] = np.inf
        order = np.fromiter(nearest_cells(a, b), int)
        seen = np.empty(len(sizes))
        seen[order] = np.cumsum(sizes[order])
        needed += seen[cells[np.argsort(apart, kind="stable")[:min(k, len(sample) - 1)]]].tolist()
    return float(np.quantile(needed, TARGET_RECALL, method="higher")) / len(sample) if needed else 1.0


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query, the ``k`` nearest candidates found: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score`` (the Euclidean distance).

    Both tables have ``vec_id`` (long) and ``vector`` (array of doubles).  A
    candidate with the query's own id is left out.  Ties go to the smaller id;
    a query with fewer than ``k`` candidates gets all of them.  Rows that are
    equal in both columns count once.  Null ids and vectors, vectors of zeros,
    vectors holding a null, NaN or infinity, and those of another length than
    most candidates take no part.  Empty tables give no rows.
    """
    fit = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(
        "vector", lambda x: x != 0)
    known = vectors.where(fit).select("vec_id", "vector")
    size, rows = known.agg(F.mode(F.size("vector"), deterministic=True), F.count(F.lit(1))).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    known = known.where(F.size("vector") == size)
    sample = np.array([r[0] for r in known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").collect()])
    count = int(min(MOST_CENTROIDS, max(LEAST_CENTROIDS, (rows / CELL_VECTORS) ** 0.5)))
    halves = Halves(fit_centroids(sample[:, :size // 2], count), fit_centroids(sample[:, size // 2:], count))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.array(batch["vector"].tolist()).reshape(-1, size)
            yield pd.DataFrame({"cell": halves.cells(points), "vec_id": batch["vec_id"], "packed": [p.tobytes() for p in points]})

    # Of equal vectors, only those with the k + 1 least ids can be among a query's k nearest.
    first = known.withColumn("copy", F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))).where(
        F.col("copy") <= k + 1)
    placed = saved(first.select("vec_id", "vector").mapInPandas(place, "cell int, vec_id bigint, packed binary"), "vector-cells")
    sizes = np.zeros(len(halves.first) * len(halves.second), np.int64)
    for cell, held in placed.groupBy("cell").count().collect():  # MOST_CENTROIDS squared rows at most
        sizes[cell] = held
    wanted = max(k + 1, share_to_visit(sample, halves, k) * sizes.sum())

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.array(batch["vector"].tolist()).reshape(-1, size)
            for query_id, point, a, b in zip(batch["vec_id"], points, *halves.distances(points), strict=True):
                cells, seen = [], 0
                for cell in nearest_cells(a, b):
                    if seen >= wanted:
                        break
                    if sizes[cell]:
                        cells.append(cell)
                        seen += sizes[cell]
                yield pd.DataFrame({"cell": cells, "query_id": query_id, "query": point.tobytes()})

    # A crowded cell has several parts, and its queries come in blocks.
    asked = queries.where(fit & (F.size("vector") == size)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-asked.count() // GROUP_QUERIES) or 1
    crowds = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / GROUP_VECTORS).cast("int").alias("parts"))
    held = placed.join(F.broadcast(crowds), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    visits = asked.mapInPandas(visit, "cell int, query_id bigint, query binary").join(F.broadcast(crowds), "cell").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - F.lit(1).cast("bigint")))).withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).drop("parts")
    visits = saved(visits, "cell-visits")
    group = ["cell", "part", "block"]
    visited = visits.select(*[F.col(c).alias(f"visited_{c}") for c in group]).distinct()
    met = held.join(visited, (F.col("cell") == F.col("visited_cell")) & (F.col("part") == F.col("visited_part")))

    def search(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.drop_duplicates(["vec_id", "packed"]).sort_values("vec_id", kind="stable")
        ids, points = found["vec_id"].to_numpy(), np.frombuffer(b"".join(found["packed"])).reshape(-1, size)
        out = []
        for query_id, query in zip(asking["query_id"], asking["query"], strict=True):
            apart = np.sqrt(((points - np.frombuffer(query)) ** 2).sum(1))
            apart[ids == query_id] = np.nan
            nearest = np.argsort(apart, kind="stable")[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[nearest], "score": apart[nearest]}).dropna())
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    scored = visits.groupBy(*group).cogroup(met.groupBy(*visited.columns)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    return ranked(scored, ["query_id"], [F.col("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
