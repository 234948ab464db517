"""Exact top-k search by inner product with an M-tree.

An M-tree needs a metric, which the inner product is not.  One more coordinate,
chosen so that all candidates get the same length, turns the largest inner
product into the least Euclidean distance: d(q, x)^2 = |q|^2 + M^2 - 2 q.x, with
M the greatest length of a candidate.  Distances only serve to skip work; scores
are exact integers.

The tree's upper levels are tables: routing vectors, chosen from a bounded
sample, and below each of them nodes of bounded size with covering radii.  A
node is held by one task, which orders it into pages, each with a routing
entry, a covering radius and the entries' distances to it.  Search goes best
first: every query visits its nearest node, which gives it a distance to beat,
and then only the nodes whose balls reach within that distance.  Inside a node,
pages and entries are skipped by the triangle inequality over stored distances.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.session import saved

ROUTING_VECTORS = 64
NODE_VECTORS = 8192
PAGE_VECTORS = 256
BLOCK_QUERIES = 4096
# Distances are rounded, the more the longer the vectors are; a bound counts only
# if it is clear of rounding by this share of their length.
SLACK = 1e-6


def unpack(vectors: pd.Series, size: int) -> np.ndarray:
    """Packed 64-bit integers as rows of ``size``."""
    return np.frombuffer(b"".join(vectors), "<i8").reshape(len(vectors), size)


def raised(vectors: np.ndarray, length: float) -> np.ndarray:
    """Candidates with the coordinate that gives all of them one length."""
    real = vectors.astype(np.float64)
    return np.column_stack([real, np.sqrt(np.maximum(length**2 - (real**2).sum(1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of the rows of ``a`` and ``b``."""
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class Node:
    """Candidates of one node in pages of near ones."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, route: np.ndarray) -> None:
        points = raised(vectors, length)
        to_route = distances(points, route[None])[:, 0]
        order = np.argsort(to_route, kind="stable")
        self.pages = []
        while len(order):
            # The next page's entry is the point nearest to the node's; its neighbours join it.
            own = distances(points[order], points[order[:1]])[:, 0]
            near = np.argsort(own, kind="stable")[:PAGE_VECTORS]
            page = order[near]
            self.pages.append((points[page[0]], to_route[page[0]], own[near].max(), own[near], ids[page], vectors[page]))
            order = np.delete(order, near)

    def search(self, query_id: int, query: np.ndarray, to_route: float, reach: float, k: int,
               length: float) -> list[tuple[int, int]]:
        """The k best (score, -id) within distance ``reach``; ties at the end included."""
        point = np.append(query.astype(np.float64), 0.0)
        square = float((point**2).sum()) + length**2
        slack = SLACK * square**0.5
        waiting = [(max(0.0, abs(to_route - own) - radius), i) for i, (_, own, radius, *_) in enumerate(self.pages)]
        heapq.heapify(waiting)
        best: list[tuple[int, int]] = []
        while waiting and waiting[0][0] <= reach + slack:
            _, i = heapq.heappop(waiting)
            entry, _, radius, within, ids, vectors = self.pages[i]
            to_entry = float(np.sqrt(((point - entry) ** 2).sum()))
            if to_entry - radius > reach + slack:
                continue
            left = (np.abs(to_entry - within) <= reach + slack) & (ids != query_id)
            scores = vectors[left] @ query
            for pair in zip(scores.tolist(), (-ids[left]).tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, pair)
                elif pair > best[0]:
                    heapq.heapreplace(best, pair)
            if len(best) == k:
                reach = min(reach, float(np.sqrt(max(square - 2 * best[0][0], 0))) * (1 + 1e-12))
        return best


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query, its ``k`` best candidates by inner product: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of longs of one
    length).  A candidate with the query's own id is left out.  Ties go to the
    smaller id; a query with fewer candidates gets all of them.  Null ids and
    vectors, and vectors holding a null, take no part.  Repeated candidates
    count as often as they occur.  Empty tables give no rows.
    """
    spark = vectors.sparkSession
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    first = vectors.where(whole).agg(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.count(F.lit(1))).first()
    if not first[2]:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    size, length = first[0], float(np.sqrt(first[1]))
    sample = vectors.where(whole).orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(ROUTING_VECTORS).collect()
    routes = np.unique(raised(np.array([r[0] for r in sample], np.int64), length), axis=0)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array(batch["vector"].tolist(), "<i8").reshape(len(batch), size)
            apart = distances(raised(rows, length), routes)
            nearest = apart.argmin(1)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "packed": [r.tobytes() for r in rows],
                                "route": nearest, "to_route": apart[np.arange(len(rows)), nearest]})

    placed = saved(vectors.where(whole).select("vec_id", "vector").mapInPandas(
        place, "vec_id bigint, packed binary, route int, to_route double"), "vectors-placed")
    counts = placed.groupBy("route").agg(F.ceil(F.count(F.lit(1)) / NODE_VECTORS).alias("parts"))  # one row a routing vector
    # A crowded route has several nodes; equal distances lie together, so that each ball is small.
    entries = saved(placed.join(F.broadcast(counts), "route").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts"), "vectors-nodes")
    nodes = entries.groupBy("route", "part").agg(F.max("to_route").alias("radius"), F.min("to_route").alias("inner"))

    def approach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array(batch["vector"].tolist(), "<i8").reshape(len(batch), size)
            apart = distances(np.column_stack([rows.astype(np.float64), np.zeros(len(rows))]), routes)
            n = len(routes)
            yield pd.DataFrame({
                "query_id": np.repeat(batch["vec_id"].to_numpy(), n), "query": [r.tobytes() for r in rows for _ in range(n)],
                "route": np.tile(np.arange(n), len(rows)), "apart": apart.reshape(-1)})

    asked = queries.where(whole & (F.size("vector") == size)).select("vec_id", "vector").mapInPandas(
        approach, "query_id bigint, query binary, route int, apart double")
    visits = asked.join(nodes, "route").withColumn(
        "bound", F.greatest(F.lit(0.0), F.col("apart") - F.col("radius"), F.col("inner") - F.col("apart")))
    visits = saved(visits.withColumn("visit", F.row_number().over(
        Window.partitionBy("query_id").orderBy("bound", "apart", "route", "part"))), "visits")

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            node = Node(held["vec_id"].to_numpy(), unpack(held["packed"], size), length, routes[int(held["route"].iloc[0])])
            for query_id, query, apart, reach in zip(
                    asking["query_id"], unpack(asking["query"], size), asking["apart"], asking["reach"], strict=True):
                out += [(query_id, -i, s) for s, i in node.search(query_id, query, apart, reach, k, length)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # Queries come in blocks, and a node meets each block that has a query for it.
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")

    def answer(visiting: DataFrame) -> DataFrame:
        visiting = visiting.select("route", "part", block.alias("block"), "query_id", "query", "apart", "reach")
        wanted = visiting.select(*[F.col(c).alias(f"held_{c}") for c in ("route", "part", "block")]).distinct()
        held = entries.join(wanted, (F.col("route") == F.col("held_route")) & (F.col("part") == F.col("held_part")))
        return visiting.groupBy("route", "part", "block").cogroup(
            held.groupBy("held_route", "held_part", "held_block")).applyInPandas(
            search, "query_id bigint, vec_id bigint, score bigint")

    found = saved(answer(visits.where("visit = 1").withColumn("reach", F.lit(float("inf")))), "nearest-node")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    to_beat = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    reach = to_beat.join(queries.select(F.col("vec_id").alias("query_id"), square.alias("square")), "query_id").select(
        "query_id", F.sqrt(F.greatest(F.lit(0.0), F.col("square") + length**2 - 2 * F.col("least"))).alias("reach"),
        (SLACK * F.sqrt(F.col("square") + length**2)).alias("slack"))
    others = visits.where("visit > 1").join(reach, "query_id", "left").withColumn(
        "reach", F.coalesce("reach", F.lit(float("inf")))).where(
        F.col("bound") <= F.col("reach") + F.coalesce("slack", F.lit(0.0)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.union(answer(others)).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
