"""Approximate vector search against brute force.  All vectors here are made up for the tests."""

import heapq

import numpy as np

from lodgelens.llm import half_index

VECTORS = "vec_id bigint, vector array<double>, cell int"


def true_neighbours(vectors, query_id, k):
    query = dict(vectors)[query_id]
    return heapq.nsmallest(k, ((float(np.sqrt(((v - query) ** 2).sum())), i) for i, v in vectors if i != query_id))


def search(spark, rows, queries, k=10):
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    found = {}
    for r in half_index.nearest_vectors(table, table.where(table.vec_id.isin(queries)), k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(0)
    a, b = rng.random(7), rng.random(5)
    order = list(half_index.nearest_cells(a, b))
    assert sorted(order) == list(range(35))
    sums = (a[:, None] + b).reshape(-1)[order]
    assert (np.diff(sums) >= 0).all()


def test_recall_on_clustered_and_spread_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    points = np.concatenate([centres[rng.integers(30, size=2500)] + 0.1 * rng.normal(size=(2500, 16)), rng.normal(size=(500, 16))])
    vectors = list(enumerate(points))
    queries = list(range(0, 3000, 50))
    found = search(spark, [(i, v.tolist(), 0) for i, v in vectors], queries)
    hits = 0
    for query in queries:
        true = true_neighbours(vectors, query, 10)
        apart = dict((i, d) for d, i in true_neighbours(vectors, query, 3000))
        assert found[query] == sorted(found[query]) and all(apart[i] == score for score, i in found[query])
        hits += len(set(found[query]) & set(true))
    assert hits >= 0.9 * 10 * len(queries)


def test_copies_crowded_cells_and_unfit_vectors(spark, monkeypatch):
    monkeypatch.setattr(half_index, "GROUP_VECTORS", 16)
    monkeypatch.setattr(half_index, "GROUP_QUERIES", 4)
    same = [(i, [1.0, 2.0, 3.0], 0) for i in range(300)]
    near = [(i, [1.0, 2.0, 3.0 + i / 1e6], 0) for i in range(1000, 1200)]
    unfit = [(2000, None, 0), (2001, [0.0, 0.0, 0.0], 0), (2002, [1.0, None, 3.0], 0), (2003, [1.0, float("nan"), 3.0], 0),
             (2004, [float("inf"), 2.0, 3.0], 0), (2005, [1.0, 2.0], 0), (None, [1.0, 2.0, 3.0], 0), (2006, [], 0)]
    found = search(spark, [*same, *same[:20], *near, *unfit], [0, 5, 299, 1000, *range(2000, 2007)])
    assert found.keys() == {0, 5, 299, 1000}
    assert found[0] == [(0.0, i) for i in range(1, 11)]
    assert found[5] == [(0.0, i) for i in range(11) if i != 5]
    assert found[299] == [(0.0, i) for i in range(10)]


def test_few_or_no_vectors(spark):
    assert search(spark, [(1, [3.0], 0), (2, [7.0], 0)], [1, 2]) == {1: [(4.0, 2)], 2: [(4.0, 1)]}
    assert search(spark, [(1, [3.0], 0)], [1]) == {}
    assert search(spark, [], [1]) == {}
