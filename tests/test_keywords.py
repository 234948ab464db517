"""TF-IDF operators on hand-built documents."""

from __future__ import annotations

import math

from lodgelens.operators import keywords as K
from lodgelens.plans.requests import answer_keyword_requests


def corpus(spark, rows):
    return spark.createDataFrame(rows, "id bigint, description string")


def test_term_frequencies_example_and_laws(spark):
    docs = K.documents(corpus(spark, [(1, "a a b"), (2, "A. c"), (3, "  c  d "), (4, "")]))
    tf = K.term_frequencies(docs)
    got = {(r.id, r.term): (r.n, r.tf) for r in tf.collect()}
    assert got[(1, "a")] == (2, 2 / 3) and got[(1, "b")] == (1, 1 / 3)
    assert got[(2, "a")] == (1, 0.5)
    assert not any(i == 4 for i, _ in got)
    for doc_id in (1, 2, 3):
        assert math.isclose(sum(v[1] for (i, _), v in got.items() if i == doc_id), 1.0)


def test_document_frequencies_example(spark):
    dfs = {r.term: (r.df, r.idf) for r in
           K.document_frequencies(corpus(spark, [(1, "a a b"), (2, "a c"), (3, "c d")])).collect()}
    assert dfs == {"a": (2, 1.5), "b": (1, 3.0), "c": (2, 1.5), "d": (1, 3.0)}


def test_empty_descriptions_count_in_corpus_size(spark):
    dfs = {r.term: r.idf for r in K.document_frequencies(corpus(spark, [(1, "a"), (2, ""), (3, "")])).collect()}
    assert dfs == {"a": 3.0}


def test_listing_keywords_example(spark):
    rows = K.listing_keywords(corpus(spark, [(1, "a a b"), (2, "a c"), (3, "c d")])).where("id = 1")
    got = [(r.rank, r.term, r.tf_idf) for r in rows.orderBy("rank").collect()]
    assert [(rank, term) for rank, term, _ in got] == [(1, "a"), (2, "b")]
    assert all(math.isclose(w, 1.0) for _, _, w in got)


def test_keywords_keep_top_k(spark):
    text = " ".join(f"w{i}" for i in range(150))
    rows = K.listing_keywords(corpus(spark, [(1, text), (2, "w1")]), k=100).where("id = 1")
    assert rows.count() == 100


def test_neighbourhood_keywords_pool_and_first(spark):
    listings = corpus(spark, [(1, "a a b"), (2, "a c"), (3, "c d")])
    assignments = spark.createDataFrame([(1, "N"), (2, "N"), (2, "N"), (3, "")], "id bigint, neighbourhood string")
    pooled = {r.term: r.tf_idf for r in K.neighbourhood_keywords(listings, assignments).collect()}
    assert set(pooled) == {"a", "b", "c"}
    assert math.isclose(pooled["a"], 0.9) and math.isclose(pooled["b"], 0.6) and math.isclose(pooled["c"], 0.3)
    first = {r.term: r.tf_idf for r in K.neighbourhood_keywords(listings, assignments, mode="first").collect()}
    assert set(first) == {"a", "b"} and math.isclose(first["a"], 1.0)


def test_smallest_description_is_the_document(spark):
    docs = K.documents(corpus(spark, [(1, "b b"), (1, "a")]))
    assert docs.first().tokens == ["a"]


def test_words_of_listings_are_not_sent_to_every_task(spark, capsys):
    listings = corpus(spark, [(1, "a a b"), (2, "a c")])
    assignments = spark.createDataFrame([(1, "N"), (2, "N")], "id bigint, neighbourhood string")
    for mode in ("all", "first"):
        K.neighbourhood_keywords(listings, assignments, mode=mode).explain()
        plan = capsys.readouterr().out
        # Only the vocabulary and, for pools, their sizes are small.
        assert plan.count("BroadcastHashJoin") == (2 if mode == "all" else 1) and "SortMergeJoin" in plan
        assert "BroadcastHashJoin [id" not in plan


def test_large_vocabularies_are_joined_by_term(spark, capsys, monkeypatch):
    listings = corpus(spark, [(1, "a a b"), (2, "a c"), (3, "c d")])
    expected = sorted(K.listing_keywords(listings).collect())
    monkeypatch.setattr(K, "BROADCAST_TERM_LIMIT", 3)
    result = K.listing_keywords(listings)
    result.explain()
    assert "SortMergeJoin [term" in capsys.readouterr().out
    assert sorted(result.collect()) == expected


def test_listing_ids_are_not_sent_to_every_task_to_check_requests(spark, capsys):
    listings = corpus(spark, [(1, "a a b"), (2, "a c")])
    assignments = spark.createDataFrame([(1, "N"), (2, "N")], "id bigint, neighbourhood string")
    requests = spark.createDataFrame([(1, "-l", "1"), (2, "-l", "7")], "request_id bigint, category string, target string")
    _, rejected = answer_keyword_requests(listings, assignments, requests)
    rejected.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [id" in plan and "BroadcastHashJoin [id" not in plan
    assert [tuple(r) for r in rejected.collect()] == [(2, "unknown listing")]
